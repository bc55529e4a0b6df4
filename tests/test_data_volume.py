"""Tests for the shuffles and intermediate writes that jobs perform. All hospitals and figures are synthetic."""

import gzip
import re
from datetime import datetime
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_same_rows
from tests.rows import make_arrow_table, fixed_width_line, make_df, raw
from wardclock import schema
from wardclock.operators.narrowing import match_by_token_blocking
from wardclock.plans import legacy, staging, star
from wardclock.queries import star_schema
from wardclock.reports import bi
from wardclock.sources.tables import Tables

HOSPITALS = ("ash", "elm", "oak", "yew")
MONTHS = ("202405", "202406", "202407", "202408")


class CapturedWrite(NamedTuple):
    name: str
    plan: str
    files: list[pa.Table]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_last_shuffle_keys(plan):
    """Return the partitioning columns of the plan's final shuffle."""
    return re.findall(r"(\w+)#", re.search(r"Exchange \w+partitioning(.*)", plan)[1])


@pytest.fixture
def writes(monkeypatch):
    """Capture every Spark Parquet write made during the test, in order."""
    captured = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path):
        original_write(writer, path)
        files = [pq.ParquetFile(file).read() for file in Path(path).rglob("*.parquet")]
        captured.append(
            CapturedWrite(
                Path(path).name.partition("-")[0], get_executed_plan(writer._df), files
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured


@pytest.fixture
def tables(spark, tmp_path):
    """Create inputs where each hospital also reports a higher volume under an alias. Resubmissions make 'ash' a hot key."""
    export = [
        raw(spelling, month, code, hours=str(index + 1), volume=volume)
        for month in MONTHS
        for code in schema.INDICATORS
        for index, name in enumerate(HOSPITALS)
        for spelling, volume in ((name, "100"), (f"{name} site", "200"))
    ]
    late_submission = raw("Elm", volume="300") | {
        "submission_id": 1,
        "submitted_at": datetime(2024, 9, 1),
    }
    for name, table_schema, rows in (
        (
            "ed_export",
            schema.RAW,
            export + [raw("ASH", volume=str(volume)) for volume in range(1000)],
        ),
        ("submission_feed", schema.FEED, [late_submission]),
        (
            "hospital_aliases",
            schema.ALIASES,
            [(f"{name} site", name) for name in HOSPITALS],
        ),
        ("indicator_labels", schema.LABELS, [(schema.PHYSICIAN_WAIT, "Wait")]),
    ):
        pq.write_table(
            make_arrow_table(table_schema, rows), tmp_path / f"{name}.parquet"
        )
    return Tables(spark, str(tmp_path))


def test_token_blocking_does_not_replicate_entry_tokens_per_bucket(spark, writes):
    unique_tokens_expr = "sequence(100 * id + 100, 100 * id + 149 - int(id = 7))"
    entries_df = spark.range(100).selectExpr(
        "id AS entry", f"concat(sequence(0L, 4L), {unique_tokens_expr}) AS tokens"
    )
    matches_df = match_by_token_blocking(
        spark.range(5).selectExpr("id AS probe", "array(id) AS tokens"), entries_df
    )
    assert_same_rows(matches_df.collect(), [(probe, 7, 99) for probe in range(5)])
    written_tokens = [
        file["tokens"].to_pylist()
        for write in writes
        for file in write.files
        if "tokens" in file.column_names
    ]
    assert sum(len(tokens) for file in written_tokens for tokens in file) < 2 * 100 * 55


def build_baseline_fact(tables):
    return star.fact(
        star.select_best_submissions(
            staging.submissions(tables.export, tables.aliases)
        ),
        tables.labels,
    )


def test_large_feed_upsert_shuffles_by_hospital_without_join(
    spark, tables, writes, as_if_large
):
    merged_df = star_schema.fact_merge_resubmissions(spark, tables.folder)
    (comparison_plan,) = (write.plan for write in writes if "to_beat" in write.plan)
    assert "Join" not in comparison_plan and get_last_shuffle_keys(
        comparison_plan
    ) == get_last_shuffle_keys(get_executed_plan(merged_df)) == ["hospital_key"]
    changed_df = merged_df.filter("change_type != 'unchanged'").select(
        "hospital_key", "patient_volume", "change_type"
    )
    assert changed_df.collect() == [("elm", 300, "updated")]


def get_hospital_run_keys(write):
    """Return sorted hospital keys, one for each contiguous run of a hospital's rows in the written files."""
    return sorted(
        key
        for file in write.files
        for key, _ in groupby(file["hospital_key"].to_pylist())
    )


def test_fact_export_is_sorted_from_rows_clustered_by_hospital(
    spark, tables, writes, as_if_large
):
    exported_df = star_schema.fact_csv_export(spark, tables.folder)
    assert get_hospital_run_keys(writes[0]) == sorted(HOSPITALS)
    sorted_rows = sorted(
        exported_df.select(
            "period_date", "hospital_name", "indicator_code", "position"
        ).collect()
    )
    assert [row.position for row in sorted_rows] == list(range(1, 65))


def test_source_reconciliation_reuses_hospital_partitioning(spark, tables, as_if_large):
    export = [
        raw("Ash"),
        raw("Ash", "202408"),
        raw("Ash", "202409"),
        raw("Elm"),
        raw("Yew"),
    ]
    dump = [
        raw("Ash Site"),
        raw("Ash", "202408", hours=""),
        raw("Oak"),
        raw("Yew", "soon"),
    ]
    lines_df = make_df(spark, schema.DUMP_LINES, enumerate(map(fixed_width_line, dump)))
    result_df = legacy.reconcile_sources(
        make_df(spark, schema.RAW, export), lines_df, tables.aliases
    )
    assert (
        get_last_shuffle_keys(get_executed_plan(result_df)) == ["hospital_key"]
        and get_executed_plan(result_df).count("Join") == 1
    )
    assert_same_rows(
        result_df.select("hospital_key", "reporting_period", "finding").collect(),
        [
            ("ash", "202408", "differs"),
            ("ash", "202409", "only_csv"),
            ("oak", "202407", "only_dump"),
        ],
    )


def test_drill_through_does_not_shuffle_export_to_join_large_alias_table(
    spark, tables, setting, tmp_path
):
    setting("spark.sql.autoBroadcastJoinThreshold", "16k")
    aliases = [
        ("old ash", "ash"),
        ("ash", "new ash"),
        *((f"site {number}", f"h{number}") for number in range(5000)),
    ]
    pq.write_table(
        make_arrow_table(schema.ALIASES, aliases), tmp_path / "hospital_aliases.parquet"
    )
    export = [
        raw("Old Ash", hours="9"),
        raw("Old Ash", code="LOS_ADMITTED"),
        raw("Ash", volume="500"),
        raw("Site 1"),
    ]
    result_df = bi.drill_through(
        make_df(spark, schema.RAW, export), tables.aliases, tables.labels, per_month=1
    )
    assert "hashpartitioning(alias_key" not in get_executed_plan(result_df)
    assert_same_rows(
        result_df.select("hospital_key", "avg_hours").collect(),
        [("ash", 9), ("ash", 2.5)],
    )


def avoids_region_shuffle(write):
    return not re.search(r"Exchange hashpartitioning.*oh_region", write.plan)


def test_backfilled_months_are_pivoted_without_shuffle(
    spark, tables, writes, as_if_large
):
    mart_df = star_schema.mart_month_backfill(spark, tables.folder)
    assert [avoids_region_shuffle(write) for write in writes] == [True, True]
    july_df = mart_df.filter("rebuilt AND reporting_period = '202407'").select(
        "hospital_key", "volume_physician_assess"
    )
    assert dict(july_df.collect()) == {"ash": 999, "elm": 300, "oak": 200, "yew": 200}


def test_fact_table_is_clustered_by_hospital_across_aliases(
    spark, tables, writes, as_if_large
):
    fact_df = star_schema.fact_table(spark, tables.folder)
    assert get_hospital_run_keys(writes[0]) == sorted(HOSPITALS)
    assert_same_rows(fact_df.collect(), build_baseline_fact(tables).collect())


def test_mart_has_no_shuffle_after_partitioning_by_hospital(
    spark, tables, writes, as_if_large
):
    mart_df = star_schema.mart_table(spark, tables.folder)
    assert get_last_shuffle_keys(writes[0].plan) == ["hospital_key"]
    assert_same_rows(
        mart_df.collect(), star.mart(build_baseline_fact(tables)).collect()
    )
