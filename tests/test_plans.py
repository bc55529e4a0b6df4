"""Test physical plan properties that are not visible in results but determine performance on large tables."""

import re

import pytest

from wardclock.plans import quality, staging, star
from wardclock.queries import dashboards, data_quality
from wardclock.schema import NATURAL_KEY, RAW_COLUMNS
from wardclock.sources.scratch import materialize
from wardclock.sources.tables import Tables

# The JVM never JIT-compiles methods above this size, which makes cleaning about twice as slow.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def tables(spark, data_dir):
    return Tables(spark, str(data_dir / "sf0.001"))


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def build_fact(raw_df, tables):
    return star.fact(
        star.select_best_submissions(staging.submissions(raw_df, tables.aliases)),
        tables.labels,
    )


def test_fact_plan_has_one_shuffle_with_partial_aggregation_and_no_python_udfs(
    tables, plan
):
    post_shuffle, pre_shuffle = plan(build_fact(tables.export, tables)).split(
        "Exchange hashpartitioning"
    )
    assert "partial_min" in pre_shuffle and "BroadcastHashJoin" in pre_shuffle
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", post_shuffle + pre_shuffle
    )


def test_large_alias_table_uses_salted_join(tables, plan, as_if_large):
    plan_text = plan(staging.submissions(tables.export, tables.aliases))
    assert "Broadcast" not in plan_text and re.search(
        r"hashpartitioning\(alias_key#\d+, _salt", plan_text
    )


def test_quality_checks_shuffle_only_keys_and_count_values_map_side(tables, plan):
    fact_df = materialize(build_fact(tables.export, tables))
    plan_text = plan(quality.run_checks(1, fact_df, tables.published_mart), "formatted")
    scans = {
        frozenset(re.findall(r"(\w+):", columns))
        for columns in re.findall("ReadSchema: (.*)", plan_text)
    }
    assert scans == {
        frozenset(),
        frozenset(NATURAL_KEY),
        frozenset(["avg_hours", "pct_within_target", "period_date"]),
    }
    assert plan_text.count("hashpartitioning") == 1


def test_reports_prune_unused_columns(spark, tables, plan):
    plan_text = plan(dashboards.wait_trend_by_region(spark, tables.folder), "formatted")
    columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan_text)[1])
    assert columns == [
        "oh_region",
        "period_date",
        "avg_wait_physician_hrs",
        "volume_physician_assess",
    ]


def test_audit_sample_applies_group_limit_before_shuffle(spark, tables, plan):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan(data_quality.audit_sample(spark, tables.folder)),
    )
