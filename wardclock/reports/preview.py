"""Datasets for the static one-page preview of the latest period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, row_number

from wardclock.functions import measures
from wardclock.functions.columns import alias_columns
from wardclock.functions.periods import month_label
from wardclock.operators.ranking import asc_nulls_last
from wardclock.reports.selection import TIE_BREAK_COLUMNS, select, aggregate_totals
from wardclock.rules import DEFAULT_RULES, Rules


def cards(mart: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the four headline KPIs as one row (no rows for an empty mart). The wait matches the trend's last point."""
    return aggregate_totals(select(mart), "period_date", rules=rules).select(
        "period_date",
        *alias_columns(
            period_label=month_label("period_date"),
            avg_wait_hrs=measures.weighted_wait_trend_line(),
            share_within_target=measures.mean_pct_within_target() / 100,
            share_over_4h=measures.over_target_share_null_as_under(),
            hospitals="hospital_rows",
        ),
    )


def wait_trend(mart: DataFrame) -> DataFrame:
    """Compute the physician wait trend across all hospitals and periods."""
    return aggregate_totals(mart, "period_date").select(
        "period_date", measures.weighted_wait_trend_line().alias("avg_wait_hrs")
    )


def longest_waits(mart: DataFrame, top_n: int = 12) -> DataFrame:
    """Return the `top_n` longest waits, numbered from the bottom of the chart so the longest has the highest `position`."""
    sort_order = [desc("avg_wait_physician_hrs"), *asc_nulls_last(*TIE_BREAK_COLUMNS)]
    top_waits = (
        select(mart)
        .filter("avg_wait_physician_hrs IS NOT NULL")
        .orderBy(*sort_order)
        .limit(top_n)
    )
    rank_window = Window.partitionBy("period_date").orderBy(*sort_order)
    position = count("*").over(
        rank_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    return top_waits.select(
        position.cast("int").alias("position"),
        "hospital_name",
        "period_date",
        "avg_wait_physician_hrs",
    )


def region_breakdown(mart: DataFrame) -> DataFrame:
    """Compute each region's unweighted mean wait and mean percent within target, ranked shortest wait first."""
    regions = (
        select(mart)
        .filter("oh_region != ''")
        .groupBy("period_date", "oh_region")
        .agg(
            *alias_columns(
                mean_wait_hrs=avg("avg_wait_physician_hrs"),
                mean_pct_within=avg("pct_within_target_low"),
            )
        )
    )
    rank_window = Window.partitionBy("period_date").orderBy(
        F.asc_nulls_last(F.round("mean_wait_hrs", 9)), "oh_region"
    )
    return regions.withColumn("position", row_number().over(rank_window)).drop(
        "period_date"
    )
