"""Datasets for the interactive dashboard, precomputed for every filter selection so the front end only does lookups."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lead,
    lit,
    nullif,
    row_number,
    when,
)

from wardclock.functions import measures
from wardclock.functions.columns import alias_columns
from wardclock.functions.numbers import null_to_zero
from wardclock.functions.periods import month_label
from wardclock.operators.ranking import asc_nulls_last, with_row_numbers
from wardclock.reports.selection import (
    ALL_REGIONS,
    TIE_BREAK_COLUMNS,
    select,
    totals_by_region_selection,
)
from wardclock.rules import DEFAULT_RULES, Rules


def kpis(mart: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the three KPI card values for each region selection and date that has data."""
    return totals_by_region_selection(mart, rules).select(
        "region",
        "period_date",
        "hospital_rows",
        *alias_columns(
            avg_wait_hrs=measures.weighted_wait_complete_cases(),
            pct_within_target=measures.mean_pct_within_target(),
            share_over_4h=measures.over_target_share_null_as_under(),
        ),
    )


def kpi_text(mart: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Format the KPI card values for display, e.g. '2.0 hrs' and '63%'."""
    return kpis(mart, rules).select(
        "region",
        "period_date",
        *alias_columns(
            month_label=month_label("period_date"),
            wait_text=measures.format_card_value("avg_wait_hrs", 1, " hrs"),
            within_text=measures.format_card_value("pct_within_target", 0, "%"),
            over_text=measures.format_card_value(100 * col("share_over_4h"), 0, "%"),
        ),
    )


def wait_trend(mart: DataFrame) -> DataFrame:
    """Compute the physician wait trend for each region selection."""
    trend_cols = alias_columns(
        total_volume=null_to_zero("patients"),
        avg_wait_hrs=measures.weighted_wait_trend_line(),
    )
    return totals_by_region_selection(mart).select("region", "period_date", *trend_cols)


def hospital_ranking(mart: DataFrame) -> DataFrame:
    """Rank hospitals by wait for each date, shortest first, both overall and within their region."""
    waits = mart.filter("avg_wait_physician_hrs IS NOT NULL").select(
        "period_date",
        "hospital_key",
        "hospital_name",
        "oh_region",
        "peer_group",
        "avg_wait_physician_hrs",
    )
    ranked = with_row_numbers(
        waits,
        asc_nulls_last("avg_wait_physician_hrs", *TIE_BREAK_COLUMNS),
        position_overall=["period_date"],
        position_in_region=["period_date", "oh_region"],
    )
    return ranked.withColumn(
        "position_in_region", when(col("oh_region") != "", col("position_in_region"))
    )


def detail_table(
    mart: DataFrame, region: str = ALL_REGIONS, period_date: date | None = None
) -> DataFrame:
    """Return the detail rows for a region and date, ranked longest wait first. Empty if nothing matches."""
    display_cols = {
        "wait_hrs": "avg_wait_physician_hrs",
        "low_urgency_los_hrs": "avg_los_low_urgency_hrs",
        "pct_within_target": "pct_within_target_low",
        "volume": "volume_physician_assess",
    }
    details = select(mart, region, period_date).select(
        *TIE_BREAK_COLUMNS, *alias_columns(**display_cols)
    )
    ranked = with_row_numbers(
        details,
        [desc_nulls_last("wait_hrs"), *asc_nulls_last(*TIE_BREAK_COLUMNS)],
        position=[],
    )
    return ranked.selectExpr(
        "position", "hospital_name AS hospital", "oh_region AS region", *display_cols
    )


def slicers(mart: DataFrame) -> DataFrame:
    """Return the region and month slicer options with their sort positions and default flags."""
    # Represent 'All regions' as an empty string so that it sorts first.
    all_regions_row = mart.sparkSession.range(1).selectExpr("'region'", "''", "NULL")
    options = (
        mart.selectExpr(
            "stack(2, 'region', oh_region, NULL, 'month', NULL, period_date)"
        )
        .toDF("slicer", "region", "period_date")
        .filter("region != '' OR period_date IS NOT NULL")
        .union(all_regions_row)
        .distinct()
    )
    slicer_window = Window.partitionBy("slicer").orderBy("region", "period_date")
    is_latest = lead("period_date").over(slicer_window).isNull()
    return options.select(
        "slicer",
        row_number().over(slicer_window).alias("position"),
        coalesce(
            month_label("period_date"), nullif("region", lit("")), lit(ALL_REGIONS)
        ).alias("label"),
        "period_date",
        coalesce(col("region") == "", is_latest).alias("is_default"),
    )
