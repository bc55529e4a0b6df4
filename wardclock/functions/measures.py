"""Shared KPI definitions, each expressed as a ratio of additive totals.

Reports aggregate the mart to their finest grain with `totals`. Subtotals and the 'All regions' option
are rolled up from that small result, so the mart itself is never expanded or scanned twice.

Two KPIs have several definitions in use, which differ in null handling. The function names identify the variant.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    concat,
    count,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from wardclock.functions.columns import ColumnOrName, as_column
from wardclock.functions.numbers import null_to_zero
from wardclock.rules import DEFAULT_RULES, Rules


def weighted_sum(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Sum `value * weight` over rows where both are non-null."""
    return F.sum(as_column(value) * as_column(weight))


def non_null_weight_sum(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Sum `weight` over rows where `value` is non-null."""
    return F.sum(when(isnotnull(value), as_column(weight)))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted mean over rows where both inputs are non-null, or null if their weights sum to 0."""
    return try_divide(weighted_sum(value, weight), non_null_weight_sum(value, weight))


@cache
def totals(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the mart aggregates that the KPI functions below depend on. Spark prunes any that are unused."""
    return {
        "hospital_rows": count("*"),
        "patient_hours": weighted_sum(
            "avg_wait_physician_hrs", "volume_physician_assess"
        ),
        "patients": F.sum("volume_physician_assess"),
        "patients_with_wait": non_null_weight_sum(
            "avg_wait_physician_hrs", "volume_physician_assess"
        ),
        "stays_known": count("avg_los_low_urgency_hrs"),
        "stays_over": count_if(
            col("avg_los_low_urgency_hrs") > rules.low_urgency_target_hrs
        ),
        "percent_sum": F.sum("pct_within_target_low"),
        "percents_known": count("pct_within_target_low"),
        "admitted_hours": F.sum("avg_los_admitted_hrs"),
        "admitted_known": count("avg_los_admitted_hrs"),
    }


def weighted_wait_complete_cases() -> Column:
    """Return the dashboard card's volume-weighted wait, excluding rows with a null wait."""
    return try_divide("patient_hours", "patients_with_wait")


def weighted_wait_all_volume() -> Column:
    """Return the BI report's volume-weighted wait, whose denominator includes rows with a null wait."""
    return try_divide("patient_hours", "patients")


def weighted_wait_trend_line() -> Column:
    """Return the trend line's wait: the BI definition, but 0 for a month with patients and only null waits."""
    return try_divide(null_to_zero("patient_hours"), "patients")


def over_target_share_null_as_under() -> Column:
    """Return the dashboard's share of low-urgency stays over target, treating nulls as within target."""
    return try_divide("stays_over", "hospital_rows")


def over_target_share_non_null() -> Column:
    """Return the BI report's share of low-urgency stays over target, excluding nulls."""
    return try_divide("stays_over", "stays_known")


def mean_pct_within_target() -> Column:
    """Return the unweighted mean of the non-null low-urgency within-target percentages."""
    return try_divide("percent_sum", "percents_known")


def mean_admitted_stay() -> Column:
    """Return the unweighted mean length of stay for admitted patients, excluding nulls."""
    return try_divide("admitted_hours", "admitted_known")


def mean_admitted_stay_null_as_zero() -> Column:
    """Return the unweighted mean length of stay for admitted patients, treating nulls as 0 hours to match BI tools."""
    return try_divide(null_to_zero("admitted_hours"), "hospital_rows")


def format_card_value(value: ColumnOrName, decimals: int, unit: str) -> Column:
    """Format a value for a KPI card, showing null as a dash.

    Rounding to nine decimals first prevents floating-point summation error from affecting how ties are rounded.
    """
    rounded = bround(F.round(value, 9), decimals)
    return when(isnull(value), "—").otherwise(
        concat(format_string(f"%.{decimals}f", rounded), lit(unit))
    )
