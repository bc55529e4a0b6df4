"""Wait time trends by hospital and region, including restatements from later submissions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    col,
    collect_set,
    count,
    explode,
    expr,
    lead,
    median,
    month,
    row_number,
    try_divide,
    when,
    year,
)

from wardclock.functions import measures, periods
from wardclock.functions.columns import ColumnOrName, alias_columns, sum_columns
from wardclock.functions.numbers import null_to_zero
from wardclock.plans import monitoring, star
from wardclock.plans.monthly import (
    hospital_month_window,
    latest_month,
    monthly_stays,
    monthly_waits,
)
from wardclock.reports.selection import aggregate_totals
from wardclock.rules import DEFAULT_RULES, Rules
from wardclock.schema import HOSPITAL_MONTH, RAW_COLUMNS

_HAS_WAIT_AND_VOLUME = (
    "avg_wait_physician_hrs IS NOT NULL AND volume_physician_assess > 0"
)

# Ratio of the median absolute deviation (MAD) to the standard deviation for normally distributed data.
_MAD_TO_SIGMA = 0.6745


def filter_valid_regional_waits(mart: DataFrame) -> DataFrame:
    """Filter to mart rows with a non-null region, a non-null wait and a positive volume for weighting."""
    return mart.filter(_HAS_WAIT_AND_VOLUME).filter("oh_region IS NOT NULL")


def over_target_streaks(
    mart: DataFrame, min_months: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find streaks of consecutive calendar months in which a hospital missed the low-urgency target."""
    over_target = monthly_stays(
        mart.filter(col("avg_los_low_urgency_hrs") > rules.low_urgency_target_hrs)
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    streak_id = periods.month_index("month_start") - row_number().over(
        hospital_month_window()
    )
    return (
        over_target.withColumn("run", streak_id)
        .groupBy("hospital_key", "run")
        .agg(
            *alias_columns(
                first_month=F.min("month_start"),
                last_month=F.max("month_start"),
                months=count("*").cast("int"),
                peak_hrs=F.max("stay_hrs"),
            )
        )
        .filter(col("months") >= min_months)
        .withColumn("ongoing", col("last_month") == latest_month(mart))
        .drop("run")
    )


def year_over_year(mart: DataFrame) -> DataFrame:
    """Compare each monthly wait with the previous calendar month and the same month a year earlier."""

    def lag_wait(months: int) -> Column:
        return F.max("wait_hrs").over(
            hospital_month_window().rangeBetween(-months, -months)
        )

    return (
        monthly_waits(mart)
        .withColumns({"prev_month_hrs": lag_wait(1), "prev_year_hrs": lag_wait(12)})
        .withColumn("month_ratio", try_divide("wait_hrs", "prev_month_hrs"))
        .withColumn("year_ratio", try_divide("wait_hrs", "prev_year_hrs"))
    )


def rolling_wait(mart: DataFrame, months: int = 12) -> DataFrame:
    """Compute each hospital's volume-weighted wait over the trailing calendar months. Gaps don't extend the window."""
    weight = when(expr(_HAS_WAIT_AND_VOLUME), col("volume_physician_assess"))
    rolling_window = hospital_month_window().rangeBetween(1 - months, Window.currentRow)
    return (
        mart.groupBy(
            "hospital_key", periods.month_start("period_date").alias("month_start")
        )
        .agg(
            *alias_columns(
                patients=F.sum(weight),
                patient_hours=measures.weighted_sum("avg_wait_physician_hrs", weight),
            )
        )
        .withColumns(
            {
                "months_used": count("patients").over(rolling_window).cast("int"),
                "total_volume": null_to_zero(F.sum("patients").over(rolling_window)),
                "patient_hours": F.sum("patient_hours").over(rolling_window),
            }
        )
        .withColumn("rolling_wait_hrs", try_divide("patient_hours", "total_volume"))
        .drop("patients", "patient_hours")
    )


def wait_outliers(
    mart: DataFrame, threshold: float = 3.5, min_months: int = 12
) -> DataFrame:
    """Detect outliers in monthly waits using a modified z-score based on each hospital's median and MAD."""
    hospital_window = Window.partitionBy("hospital_key")
    deviation = col("wait_hrs") - col("median_hrs")
    return (
        monthly_waits(mart)
        .withColumns(
            {
                "months": count("*").over(hospital_window),
                "median_hrs": median("wait_hrs").over(hospital_window),
            }
        )
        .filter(col("months") >= min_months)
        .withColumn("mad_hrs", median(F.abs(deviation)).over(hospital_window))
        .withColumn("score", try_divide(_MAD_TO_SIGMA * deviation, "mad_hrs"))
        .filter(F.abs("score") > threshold)
        .drop("months")
    )


def seasonal_index(mart: DataFrame) -> DataFrame:
    """Compute wait and volume indices for each month of the year, relative to the region's overall average."""
    region_window = Window.partitionBy("oh_region")

    def compute_index(numerator: str, denominator: str) -> Column:
        return try_divide(
            try_divide(numerator, denominator),
            F.sum(numerator).over(region_window)
            / F.sum(denominator).over(region_window),
        )

    return aggregate_totals(
        filter_valid_regional_waits(mart),
        "oh_region",
        month("period_date").alias("month_of_year"),
    ).select(
        "oh_region",
        "month_of_year",
        "hospital_rows",
        *alias_columns(
            avg_wait_hrs=measures.weighted_wait_all_volume(),
            wait_index=compute_index("patient_hours", denominator="patients"),
            volume_index=compute_index("patients", denominator="hospital_rows"),
        ),
    )


def change_decomposition(mart: DataFrame) -> DataFrame:
    """Decompose each region's yearly change in wait into rate (hospital wait) and mix (volume share) effects.

    Each hospital's change is weighted by the mean of its current and prior year volume shares. The share
    denominators are the same for the whole region, so they are applied after aggregation to avoid a join.
    """
    hospital_cols = ("oh_region", "hospital_key")
    wait = measures.weighted_wait_all_volume()

    def lag_one_year(value: ColumnOrName, *partition_cols: str) -> Column:
        return F.max(value).over(
            Window.partitionBy(*partition_cols)
            .orderBy("report_year")
            .rangeBetween(-1, -1)
        )

    region_totals = (
        aggregate_totals(
            filter_valid_regional_waits(mart),
            *hospital_cols,
            year("period_date").alias("report_year"),
        )
        .withColumns(
            {
                "change": wait - lag_one_year(wait, *hospital_cols),
                "patients_before": lag_one_year("patients", *hospital_cols),
            }
        )
        .groupBy("oh_region", "report_year")
        .agg(
            *sum_columns("patients", "patient_hours"),
            measures.weighted_sum("change", "patients").alias("change_now"),
            measures.weighted_sum("change", "patients_before").alias("change_before"),
        )
    )
    current_weighted_change = try_divide("change_now", "patients")
    prior_weighted_change = try_divide(
        "change_before", lag_one_year("patients", "oh_region")
    )
    effects = alias_columns(
        wait_hrs=wait,
        prev_wait_hrs=lag_one_year(wait, "oh_region"),
        rate_effect_hrs=null_to_zero(
            (current_weighted_change + prior_weighted_change) / 2
        ),
    )
    return (
        region_totals.select("oh_region", "report_year", *effects)
        .filter("prev_wait_hrs IS NOT NULL")
        .selectExpr("*", "wait_hrs - prev_wait_hrs - rate_effect_hrs AS mix_effect_hrs")
    )


def wait_as_of_month_ends(
    export: DataFrame, feed: DataFrame, aliases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each period's point-in-time overall wait as of the end of every month with feed activity.

    To avoid rebuilding the fact table per cutoff, each highest-precedence submission gets a validity
    interval. These are aggregated by interval, and only the few totals are replicated for the cutoffs they cover.
    """
    next_cutoff = add_months(periods.month_start(col("submitted_at").cast("date")), 1)
    # Export rows predate the feed, so their `known_from` is left null.
    feed_submissions = feed.select(*RAW_COLUMNS, next_cutoff.alias("known_from"))
    waits = monitoring.physician_waits(
        export.unionByName(feed_submissions, allowMissingColumns=True), aliases, rules
    )
    history_window = Window.partitionBy(*HOSPITAL_MONTH).orderBy(
        asc_nulls_first("known_from")
    )
    interval_totals = (
        waits.groupBy(*HOSPITAL_MONTH, "known_from")
        .agg(F.min(star.precedence()).alias("best"))
        .withColumns(
            {
                "best": F.min("best").over(history_window),
                "known_until": lead("known_from").over(history_window),
            }
        )
        .withColumns(star.winning_values())
        .groupBy("reporting_period", "known_from", "known_until")
        .agg(
            *alias_columns(
                hospitals=count("*"),
                patient_hours=measures.weighted_sum("avg_hours", "patient_volume"),
                patients_with_wait=measures.non_null_weight_sum(
                    "avg_hours", "patient_volume"
                ),
            )
        )
    )
    return (
        interval_totals.withColumn(
            "cut_offs", feed.select(collect_set(next_cutoff)).scalar()
        )
        .withColumn("as_of", explode("cut_offs"))
        .filter(
            "(known_from IS NULL OR as_of >= known_from) AND (known_until IS NULL OR as_of < known_until)"
        )
        .groupBy("as_of", "reporting_period")
        .agg(*sum_columns("hospitals", "patient_hours", "patients_with_wait"))
        .select(
            "as_of",
            "reporting_period",
            "hospitals",
            measures.weighted_wait_complete_cases().alias("avg_wait_hrs"),
        )
    )
