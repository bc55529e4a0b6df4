"""Test KPI definitions against known values, dashboard filters, and approximation and sampling error."""

import math
from datetime import date

import pytest

from tests.compare import assert_same_rows, connect_duckdb
from tests.rows import make_df, mart_row, month
from wardclock import schema
from wardclock.plans import audits
from wardclock.queries import analysis
from wardclock.queries.steps_sql import EXPORT_MODEL
from wardclock.reports import bi, dashboard


def test_kpi_definitions_differ_in_null_handling(spark):
    rows = [
        mart_row("a", wait=1, volume=10, stay=5),
        mart_row("b", volume=20, stay=4),
        mart_row("c"),
    ]
    gaps_df = bi.definition_gaps(make_df(spark, schema.MART, rows))
    assert_same_rows(
        gaps_df.collect(), [("North", date(2024, 7, 1), 1.0, 1 / 3, 1 / 3, 1 / 2)]
    )


def test_null_wait_with_patient_volume_is_zero_only_in_wait_trend(spark):
    mart_df = make_df(spark, schema.MART, [mart_row(volume=30, region=None)])
    assert [row.avg_wait_hrs for row in dashboard.wait_trend(mart_df).collect()] == [
        0.0
    ]
    assert [row.wait_text for row in dashboard.kpi_text(mart_df).collect()] == ["—"]
    assert bi.measures_by(mart_df).collect() == [(1, None, None, None, None, -8.0)]


def test_detail_table_filters_by_region_and_month(spark):
    june = date(2024, 6, 1)
    rows = [
        mart_row("a", june),
        mart_row("b", june, wait=1),
        mart_row("c", june, region="South"),
        mart_row("d"),
    ]
    mart_df = make_df(spark, schema.MART, rows)
    assert sorted(
        row[:2] for row in dashboard.detail_table(mart_df, "North", june).collect()
    ) == [(1, "B"), (2, "A")]
    assert dashboard.detail_table(mart_df, "South").isEmpty()


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    mart_pdf = (
        connect_duckdb(data_dir / "sf0.01")
        .sql("SELECT *, year(period_date) AS year FROM hospital_months")
        .df()
    )
    estimates = analysis.approx_hours_percentiles(
        spark, str(data_dir / "sf0.01")
    ).collect()
    assert len(estimates) == len(schema.HOURS_MEASURES) * mart_pdf.year.nunique()
    for row in estimates:
        values = mart_pdf[mart_pdf.year == row.report_year][row.measure].dropna()
        assert row.value_count == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (
                (values < estimate).mean() - 0.005
                <= quantile
                <= (values <= estimate).mean() + 0.005
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        WITH {EXPORT_MODEL}
        SELECT span, count(*), count(DISTINCT hospital_key), count(DISTINCT raw_name)
        FROM (SELECT *, unnest([reporting_period, reporting_period[1:4], 'all']) AS span FROM staged)
        WHERE period_date IS NOT NULL GROUP BY span ORDER BY span
    """
    expected = connect_duckdb(data_dir / "sf0.01").sql(exact_sql).fetchall()
    result = sorted(
        analysis.approx_distinct_hospitals(spark, str(data_dir / "sf0.01"))
        .drop("level")
        .collect()
    )
    assert [row[:2] for row in result] == [row[:2] for row in expected]
    assert [row[2:] for row in result] == [
        pytest.approx(row[2:], rel=0.05) for row in expected
    ]


def test_audit_sample_is_uniform_weighted_and_deterministic(spark):
    rows = [
        mart_row(f"h{i:03}", month(offset)) for i in range(100) for offset in range(120)
    ]
    rows += [
        mart_row("lone", month(0), region=None),
        mart_row("lone", month(1), region=None),
    ]
    sample = audits.audit_sample(make_df(spark, schema.MART, rows)).collect()
    assert_same_rows(
        audits.audit_sample(
            make_df(spark, schema.MART, rows[::-1]).repartition(3)
        ).collect(),
        sample,
    )
    assert_same_rows(
        [row[-2:] for row in set(sample)], [(1200, 60.0)] * 200 + [(2, 1.0)] * 2
    )

    regional = [row for row in sample if row.oh_region]
    for scale in (
        lambda row: (int(row.hospital_key[1:]) + 0.5) / 100,
        lambda row: (row.period_date.month - 0.5) / 12,
    ):
        assert sum(map(scale, regional)) / len(regional) == pytest.approx(
            0.5, abs=1.5 / math.sqrt(len(regional))
        )
