"""Monitoring for incoming submissions: running average wait, data quality, monthly completeness and alerts.

These are plain transformations of feed rows, so they support both streaming and batch processing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    last_day,
    least,
    lit,
    to_date,
    try_divide,
    when,
)

from wardclock.functions.columns import alias_columns, sum_columns
from wardclock.functions.numbers import decompose_double, null_to_zero, percent
from wardclock.operators.lookup import lookup_join
from wardclock.operators.tuning import prevent_inlining
from wardclock.plans import staging
from wardclock.plans.quality import with_null_status
from wardclock.rules import DEFAULT_RULES, Rules
from wardclock.schema import HOSPITAL_MONTH, INDICATORS, PHYSICIAN_WAIT

# Maps each indicator to the column that holds its earliest submission time.
ARRIVAL_COLUMNS = {code: f"first_{code.lower()}_at" for code in INDICATORS}

_REGION_MONTH = ("oh_region", "reporting_period")


def physician_waits(
    feed: DataFrame, aliases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return cleaned physician wait submissions that have a hospital and a valid period."""
    return staging.filter_valid_periods(
        staging.submissions(
            staging.filter_indicators(feed, PHYSICIAN_WAIT), aliases, rules
        )
    )


def wait_terms(changes: DataFrame) -> DataFrame:
    """Convert changes to deduplicated physician waits into deltas per region, month and `measure`.

    A `sign` of -1 marks a retraction. Amounts are stored as integer `units`, which sum exactly,
    so retractions leave no floating-point error.
    """
    patients = when(isnotnull("avg_hours"), col("patient_volume"))
    amounts = {
        "hospitals": lit(1.0),
        "patients": patients,
        "patient_hours": patients * col("avg_hours"),
    }
    unpivoted = changes.withColumns(amounts).unpivot(
        [*_REGION_MONTH, "sign"], list(amounts), "measure", "amount"
    )
    unit, units = decompose_double("amount")
    signed_units = (col("sign") * units).cast("decimal(38, 0)")
    return unpivoted.filter("amount != 0").select(
        *_REGION_MONTH, "measure", *alias_columns(unit=unit, units=signed_units)
    )


def sum_wait_terms(terms: DataFrame) -> DataFrame:
    """Sum `wait_terms` by region, month, measure and unit, dropping zero totals."""
    return (
        terms.groupBy(*_REGION_MONTH, "measure", "unit")
        .agg(*sum_columns("units"))
        .filter("units != 0")
    )


def wait_by_region_and_month(terms: DataFrame) -> DataFrame:
    """Compute the volume-weighted average wait per region and month from the output of `sum_wait_terms`."""

    def sum_measure(measure: str) -> Column:
        return null_to_zero(
            F.sum(
                when(
                    col("measure") == measure, col("units").cast("double") * col("unit")
                )
            )
        )

    return terms.groupBy(*_REGION_MONTH).agg(
        *alias_columns(
            hospitals=sum_measure("hospitals").cast("bigint"),
            total_volume=sum_measure("patients"),
            avg_wait_hrs=try_divide(
                sum_measure("patient_hours"), sum_measure("patients")
            ),
        )
    )


def quality_counts(
    feed: DataFrame, aliases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Map each raw submission to its submission `day` and a 0/1 increment for each quality counter."""
    has_hospital = col("has_hospital")
    has_date = isnotnull("period_date")
    conditions = {
        "submissions": lit(True),
        "no_hospital": ~has_hospital,
        "bad_period": has_hospital & ~has_date,
        "usable": has_hospital & has_date,
        "no_hours": has_hospital & has_date & isnull("avg_hours"),
    }
    counts = {name: condition.cast("bigint") for name, condition in conditions.items()}
    cleaned = staging.parse_fields(staging.with_hospital_flag(feed, aliases), rules)
    return cleaned.select(
        *alias_columns(day=col("submitted_at").cast("date"), **counts)
    )


def sum_counts_by_day(counts: DataFrame) -> DataFrame:
    """Sum the quality counts by day."""
    return counts.groupBy("day").agg(*sum_columns(*counts.drop("day").columns))


def quality_windows(
    daily_counts: DataFrame, window_days: int = 7, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum daily counts over sliding windows of `window_days` starting each midnight, and check the null threshold."""
    window_starts = explode(
        array(*(date_sub("day", offset) for offset in range(window_days)))
    )
    windows = sum_counts_by_day(daily_counts.withColumn("day", window_starts)).select(
        col("day").alias("window_start"),
        "submissions",
        "no_hospital",
        "bad_period",
        percent("no_hours", "usable").alias("null_avg_pct"),
    )
    return with_null_status(windows, rules)


def indicator_arrival_times(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each submission of a known indicator to its hospital-month, with its timestamp in that indicator's column."""
    df = staging.filter_valid_periods(
        staging.submissions(staging.filter_indicators(feed, *INDICATORS), aliases)
    )
    indicator_code = col("indicator_code")
    submitted_at = col("submitted_at")
    return df.select(
        *HOSPITAL_MONTH,
        *(
            when(indicator_code == code, submitted_at).alias(name)
            for code, name in ARRIVAL_COLUMNS.items()
        ),
    )


def month_completion(arrivals: DataFrame) -> DataFrame:
    """Return each hospital-month's first arrival per indicator, completion time and lag in days after month end."""
    arrival_cols = list(ARRIVAL_COLUMNS.values())
    indicator_count = sum(isnotnull(name).cast("int") for name in arrival_cols)
    completed_at = when(indicator_count == len(arrival_cols), greatest(*arrival_cols))
    month_end = last_day(to_date("reporting_period", "yyyyMM"))
    return (
        arrivals.groupBy(*HOSPITAL_MONTH)
        .agg(*(F.min(name).alias(name) for name in arrival_cols))
        .withColumns(
            {
                "indicators": indicator_count,
                "first_submitted_at": least(*arrival_cols),
                "completed_at": completed_at,
                "days_after_month": datediff(completed_at.cast("date"), month_end),
            }
        )
    )


def max_wait_by_hospital(mart: DataFrame) -> DataFrame:
    """Return each hospital's maximum published physician wait as `record_hrs`."""
    return mart.groupBy("hospital_key").agg(
        F.max("avg_wait_physician_hrs").alias("record_hrs")
    )


def wait_alerts(waits: DataFrame, max_waits: DataFrame) -> DataFrame:
    """Return one alert per `physician_waits` submission above both its target and the hospital's historical maximum."""
    over_target = prevent_inlining(waits, "avg_hours").filter(
        "avg_hours > target_hours"
    )
    return (
        lookup_join(over_target, max_waits, "hospital_key", "inner")
        .filter("avg_hours > record_hrs")
        .select(
            "submission_id",
            "submitted_at",
            *HOSPITAL_MONTH,
            "avg_hours",
            "target_hours",
            "record_hrs",
        )
        .distinct()
    )
