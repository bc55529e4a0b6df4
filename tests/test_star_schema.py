"""Test the staging, fact table, mart and data quality rules on rows with known expected results."""

from datetime import date
from itertools import pairwise

import pytest

from tests.compare import assert_same_rows
from tests.rows import make_df, raw
from wardclock import schema
from wardclock.plans import quality, staging, star
from wardclock.rules import Rules


@pytest.fixture
def cleaned(spark):
    def clean(*rows, aliases=()):
        return staging.submissions(
            make_df(spark, schema.RAW, rows), make_df(spark, schema.ALIASES, aliases)
        )

    return clean


@pytest.fixture
def labels(spark):
    return make_df(spark, schema.LABELS, [("WT_PHYS_ASSESS", "Wait")])


def test_staging_normalizes_messy_row(cleaned, labels):
    messy_row = (
        " ASH\u00a0 gen ",
        "north-EAST",
        " small ",
        "15/7/2024",
        " wt_phys_assess",
        "99",
        "1e2",
        "85.5 %",
        "2h",
    )
    df = staging.to_staging_rows(
        cleaned(messy_row, aliases=[("ash gen", "ash and district")]), labels
    )
    hospital = ("ash and district", "Ash and District", "North-East", "small")
    assert df.collect() == [
        (
            *hospital,
            "202407",
            date(2024, 7, 15),
            "WT_PHYS_ASSESS",
            "Wait",
            None,
            100,
            85.5,
            None,
        )
    ]


def test_aliases_are_not_applied_transitively(cleaned):
    assert (
        cleaned(raw("A"), aliases=[("a", "b"), ("b", "c")]).first().hospital_key == "b"
    )


def test_aliases_can_map_to_and_from_empty_name(spark, cleaned):
    rows = [raw("Total"), raw(None), raw("Ash", period="soon")]
    aliases = [("total", ""), ("", "unnamed")]
    assert {row.hospital_key for row in cleaned(*rows, aliases=aliases).collect()} == {
        "unnamed",
        "ash",
    }
    rejected_df = staging.rejected_rows(
        make_df(spark, schema.RAW, rows), make_df(spark, schema.ALIASES, aliases)
    )
    assert_same_rows(
        rejected_df.collect(),
        [(*rows[0].values(), "no_hospital"), (*rows[2].values(), "bad_period")],
    )


def test_deduplication_follows_submission_priority(cleaned):
    best_first = [
        raw(volume="10", hours=""),
        raw(volume="", hours="9"),
        raw(volume="0", oh_region=""),
        raw(volume="0", peer_group="Small"),
        raw(volume="0", pct_within_target="70", target_hours=""),
        raw(volume="0"),
        raw(volume=""),
        raw(volume="0", target_hours=""),
        raw(volume="0", pct_within_target=""),
        raw(volume="0", period="2024-07-02"),
        raw(volume="0", hours="0"),
        raw(volume="0", hours=""),
        raw(volume="-1", hours="70"),
    ]
    duplicates = [
        [row | {"hospital_name": f"h{i}"} for row in pair]
        for i, pair in enumerate(pairwise(best_first))
    ]
    expected_df = cleaned(*(preferred for preferred, _ in duplicates))
    result_df = star.select_best_submissions(
        cleaned(*(row for pair in duplicates for row in reversed(pair)))
    )
    assert_same_rows(
        result_df.select(expected_df.columns).collect(), expected_df.collect()
    )


def test_over_target_flag_requires_non_null_hours_above_non_null_target(
    cleaned, labels
):
    rows = [
        raw("over", hours="2.1"),
        raw("equal", hours="2"),
        raw("no hours", hours=""),
        raw("free", target_hours=""),
    ]
    fact_df = star.fact(star.select_best_submissions(cleaned(*rows)), labels)
    assert [
        row.hospital_key for row in fact_df.filter("over_target_flag = 1").collect()
    ] == ["over"]


def test_mart_splits_month_by_day_and_region_and_leaves_measures_null_for_unknown_code(
    cleaned,
):
    rows = [
        raw(),
        raw(code="LOS_ADMITTED", period="2024-07-15", hours="9"),
        raw(code="", oh_region="South"),
    ]
    mart_df = star.mart(star.select_best_submissions(cleaned(*rows)))
    assert_same_rows(
        mart_df.selectExpr(
            "oh_region",
            "day(period_date)",
            "avg_wait_physician_hrs",
            "avg_los_admitted_hrs",
        ).collect(),
        [("North", 1, 2.5, None), ("North", 15, None, 9.0), ("South", 1, None, None)],
    )


def test_every_quality_check_can_fail(spark):
    key = {"hospital_key": "ash", "reporting_period": "202407", "indicator_code": "X"}
    rows = [
        key,
        key | {"avg_hours": 73.0},
        key | {"avg_hours": 1.0, "pct_within_target": -1.0},
    ]
    fact_df = make_df(spark, schema.FACT, rows)
    assert quality.run_checks(2, fact_df, make_df(spark, schema.MART)).collect() == [
        ("row_count_fact", "FAIL", "fact_ed_wait rows=3"),
        ("row_count_mart", "FAIL", "mart_hospital_month rows=0"),
        ("null_avg_hours_threshold", "FAIL", "null avg_hours pct=33.33"),
        ("avg_hours_in_range", "FAIL", "out_of_range rows (not between 0 and 72)=1"),
        ("no_duplicate_keys", "FAIL", "duplicate natural keys=1"),
        ("pct_within_target_range", "FAIL", "pct_within_target outside 0-100=1"),
        ("period_date_coverage", "FAIL", "null period_date rows=3"),
        ("staging_to_fact_dedupe", "FAIL", "stg=2 fact=3 removed=-1"),
        ("OVERALL", "FAIL", None),
    ]


def test_thresholds_are_inclusive_and_configurable(cleaned):
    fact_df = star.select_best_submissions(
        cleaned(raw(hours=""), *(raw(f"h{i}") for i in range(19)))
    )
    checks = quality.run_checks(
        20, fact_df, star.mart(fact_df), Rules(min_fact_rows=20, min_mart_rows=20)
    ).collect()
    assert ("null_avg_hours_threshold", "PASS", "null avg_hours pct=5.0") in checks
    assert {check.status for check in checks} == {"PASS"}
