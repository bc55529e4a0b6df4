"""Audit reports for data stewards: duplicates, reporting gaps, split months, attribute changes and review samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    year,
)

from wardclock.functions import periods
from wardclock.functions.columns import alias_columns
from wardclock.functions.numbers import null_to_zero
from wardclock.operators.lookup import lookup_join
from wardclock.plans import star
from wardclock.plans.staging import filter_valid_periods, with_label
from wardclock.schema import HOSPITAL_MONTH, MART_KEY, NATURAL_KEY
from wardclock.sources.scratch import materialize


def duplicate_submissions(df: DataFrame) -> DataFrame:
    """Return keys submitted more than once, with how much the submissions differ and which values were kept."""
    versions = (
        filter_valid_periods(df)
        .groupBy(*NATURAL_KEY, "avg_hours", "patient_volume", "pct_within_target")
        .agg(*alias_columns(copies=count("*"), best=F.min(star.precedence())))
    )
    key_stats = versions.groupBy(*NATURAL_KEY).agg(
        *alias_columns(
            submissions=F.sum("copies"),
            versions=count("*"),
            min_avg_hours=F.min("avg_hours"),
            max_avg_hours=F.max("avg_hours"),
            best=F.min("best"),
        )
    )
    best_values = star.winning_values()
    return (
        key_stats.filter("submissions > 1")
        .withColumns(
            {
                "kept_volume": best_values["patient_volume"],
                "kept_avg_hours": best_values["avg_hours"],
            }
        )
        .drop("best")
    )


def heavy_resubmitters(df: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Return hot keys with at least `min_share` of all valid-period submissions, a sign of a faulty sender.

    Counts are exact. They are partially aggregated before the shuffle, and the total reuses that shuffle.
    """
    counts = (
        filter_valid_periods(df)
        .groupBy(*NATURAL_KEY)
        .agg(count("*").alias("submissions"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.select(F.sum("submissions")).scalar()
    )
    return with_total.filter(col("submissions") >= min_share * col("total_rows"))


def missing_submissions(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the expected indicators that each hospital did not report between its first and last month.

    Only the missing rows are generated, using each reported month and the gap to the next one.
    """
    reports = (
        with_label(filter_valid_periods(df), labels, "inner")
        .groupBy("hospital_key", periods.month_start("period_date").alias("month"))
        .agg(collect_set("indicator_code").alias("reported"))
    )
    month = periods.month_index("month")
    gap_months = null_to_zero(
        lead(month).over(Window.partitionBy("hospital_key").orderBy("month"))
        - month
        - 1
    )
    is_gap_month = col("months_on") > 0
    missing_codes = when(is_gap_month, col("expected")).otherwise(
        array_except("expected", "reported")
    )
    return (
        reports.withColumn("silent_months", gap_months)
        .withColumn("expected", labels.select(collect_set("indicator_code")).scalar())
        .withColumn("months_on", explode(sequence(lit(0), "silent_months")))
        .select(
            "hospital_key",
            periods.month_code(add_months("month", "months_on")).alias(
                "reporting_period"
            ),
            explode(missing_codes).alias("indicator_code"),
            is_gap_month.alias("whole_month"),
        )
    )


def unusual_targets(best_submissions: DataFrame) -> DataFrame:
    """Return deduplicated submissions whose over-target flag would differ under the indicator's usual target.

    Each row is compared with its own reported target, so a null or inflated target can hide a breach.
    `usual_target_hours` is the mode of the indicator's targets after deduplication; ties go to the lowest value.
    """
    submissions = materialize(
        best_submissions.select(*NATURAL_KEY, "avg_hours", "target_hours")
    )
    target_counts = (
        submissions.filter("target_hours IS NOT NULL")
        .groupBy("indicator_code", "target_hours")
        .count()
    )
    target_mode = min_by("target_hours", struct(-col("count"), "target_hours"))
    usual_targets = materialize(
        target_counts.groupBy("indicator_code").agg(
            target_mode.alias("usual_target_hours")
        )
    )
    flags = alias_columns(
        over_target_flag=star.over_target_flag(),
        usual_flag=star.over_target_flag("usual_target_hours"),
    )
    flagged = lookup_join(submissions, usual_targets, "indicator_code", "inner").select(
        *submissions.columns, "usual_target_hours", *flags
    )
    return flagged.filter("over_target_flag != usual_flag")


def split_hospital_months(mart: DataFrame) -> DataFrame:
    """Return hospital-months with multiple mart rows, which dashboards double-count, and the cause of each split.

    Splits are rare, so a simple count finds them first and distinct counts run only on the affected rows.
    """
    df = mart.withColumn("reporting_period", periods.month_code("period_date"))
    split_keys = df.groupBy(*HOSPITAL_MONTH).count().filter("count > 1")
    # Wrap columns in a struct so that null counts as a distinct value.
    return (
        lookup_join(df, split_keys, HOSPITAL_MONTH, "left_semi")
        .groupBy(*HOSPITAL_MONTH)
        .agg(
            *alias_columns(
                mart_rows=count("*"),
                regions=count_distinct(struct("oh_region")),
                peer_groups=count_distinct(struct("peer_group")),
                dates=count_distinct("period_date"),
                rows_with_wait=count("avg_wait_physician_hrs"),
            )
        )
    )


def attribute_history(best_submissions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each hospital's region and peer group.

    Each month uses the most frequent pair among its deduplicated submissions. Blank values are ignored.
    """
    monthly = (
        best_submissions.filter("oh_region != '' AND peer_group != ''")
        .groupBy(
            "hospital_key",
            periods.month_start("period_date").alias("month"),
            "oh_region",
            "peer_group",
        )
        .count()
        .groupBy("hospital_key", "month")
        .agg(
            expr(
                "min(struct(-count, struct(oh_region, peer_group) AS pair)).pair"
            ).alias("pair")
        )
    )
    hospital_window = Window.partitionBy("hospital_key")
    ordered_window = hospital_window.orderBy("month")
    changes = monthly.withColumns(
        {
            "previous": lag("pair").over(ordered_window),
            "place": row_number().over(ordered_window),
            "months": count("*").over(hospital_window),
        }
    ).filter("pair IS DISTINCT FROM previous")
    next_change_row = coalesce(lead("place").over(ordered_window), col("months") + 1)
    return changes.select(
        "hospital_key",
        *alias_columns(valid_from="month", valid_to=lead("month").over(ordered_window)),
        "pair.*",
        (next_change_row - col("place")).cast("int").alias("months_reported"),
    )


def audit_sample(mart: DataFrame, per_stratum: int = 20, seed: int = 42) -> DataFrame:
    """Return a random sample of mart rows, stratified by region and year, with sampling weights.

    Rows are ranked by a seeded hash of their key, so the sample does not depend on input order.
    Each task shuffles only its top `per_stratum` rows for each stratum.
    """
    df = mart.withColumn(
        "stratum", struct("oh_region", year("period_date").alias("report_year"))
    )
    sample_window = Window.partitionBy("stratum").orderBy(
        xxhash64(lit(seed), *MART_KEY), *MART_KEY
    )
    sampled = df.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= per_stratum
    )
    stratum_size = col("count")
    return sampled.join(df.groupBy("stratum").count(), "stratum").select(
        *MART_KEY,
        "stratum.report_year",
        "avg_wait_physician_hrs",
        *alias_columns(
            stratum_rows=stratum_size,
            weight=stratum_size / least(stratum_size, lit(per_stratum)),
        ),
    )
