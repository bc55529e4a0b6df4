"""Incremental updates to individual tables. Only affected rows are written, avoiding a full rebuild."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    broadcast,
    col,
    collect_set,
    isnotnull,
    isnull,
    struct,
    when,
)

from wardclock import schema
from wardclock.functions import periods
from wardclock.functions.columns import alias_columns
from wardclock.functions.numbers import null_to_zero
from wardclock.jobs.change_log import VERSION, ChangeLog
from wardclock.operators.tuning import fits_broadcast, scaled_scan_partitions
from wardclock.plans import staging, star
from wardclock.rules import DEFAULT_RULES, Rules
from wardclock.schema import (
    FACT_TABLE,
    HOSPITAL_MONTH,
    MART_MEASURES,
    MART_TABLE,
    NATURAL_KEY,
)
from wardclock.sources.scratch import held, materialize_with_metrics
from wardclock.sources.warehouse import MONTH_COLUMN, Warehouse

FACT_LOG = ChangeLog(f"{FACT_TABLE}_log", NATURAL_KEY)
MONTHLY_MART_LOG = ChangeLog("published_hospital_month_log", HOSPITAL_MONTH)


def merge_feed_into_fact(
    warehouse: Warehouse,
    feed_df: DataFrame,
    aliases: DataFrame,
    labels: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Merge late and corrected submissions into `FACT_LOG`, in one batch per submission month.

    Each batch is committed separately. Only rows that take precedence are written, so the whole feed can safely
    be replayed after an interruption. To update the regular tables built by a refresh, see `upkeep.merge_feed`.
    """
    batched_df = feed_df.withColumn("batch", periods.month_index("submitted_at"))
    deduplicated_df = star.clean_and_deduplicate(
        batched_df, aliases, rules, per=["batch"]
    )
    with scaled_scan_partitions(feed_df), held(
        star.fact(deduplicated_df, labels, rules)
    ) as (incoming_df, _):
        # The existing table is by far the largest input, so scan it once for all batches.
        existing_df = warehouse.read(FACT_LOG.name).drop(
            VERSION, "hospital_name", "indicator_label", "over_target_flag"
        )
        if fits_broadcast(incoming_df):
            # Pre-filter only with a broadcast join; otherwise the semi-join would shuffle more data than it saves.
            existing_df = existing_df.join(
                broadcast(incoming_df), list(NATURAL_KEY), "left_semi"
            )
        upserts_df, metrics = materialize_with_metrics(
            _filter_winning_updates(existing_df, incoming_df),
            batches=collect_set("batch"),
        )
    for batch in sorted(metrics["batches"]):
        with warehouse.update() as update:
            FACT_LOG.record(
                update, upserts_df.filter(col("batch") == batch).drop("batch")
            )


def roll_up_mart(mart_df: DataFrame) -> DataFrame:
    """Aggregate the mart to one row per hospital and month, taking the maximum of each measure."""
    hospital_months = mart_df.groupBy(
        "hospital_key", periods.month_code("period_date").alias(MONTH_COLUMN)
    )
    return hospital_months.agg(
        *(F.max(measure).alias(measure) for measure in MART_MEASURES)
    )


def correct_monthly_mart(
    warehouse: Warehouse,
    feed_df: DataFrame,
    aliases: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Apply per-indicator corrections to `MONTHLY_MART_LOG`, whose source submissions are no longer available.

    A submission overwrites its indicator's measures, even with nulls, unless it has a lower patient volume.
    """
    staged_df = staging.submissions(
        staging.filter_indicators(feed_df, *schema.INDICATORS), aliases, rules
    )
    indicator_flags = (
        bool_or(col("indicator_code") == code).alias(code) for code in schema.INDICATORS
    )
    pivoted_df = (
        star.select_best_submissions(staged_df)
        .groupBy(*HOSPITAL_MONTH)
        .agg(*star.pivoted_measures(), *indicator_flags)
    )
    with warehouse.update() as update, held(pivoted_df) as (corrections_df, _):
        affected_df = update.read(MONTHLY_MART_LOG.name).join(
            corrections_df, list(HOSPITAL_MONTH), "left_semi"
        )
        MONTHLY_MART_LOG.record(
            update,
            _apply_corrections(MONTHLY_MART_LOG.latest(affected_df), corrections_df),
        )


def rebuild_open_months(
    warehouse: Warehouse,
    raw_df: DataFrame,
    aliases: DataFrame,
    open_months: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> list[str]:
    """Rebuild the mart from `raw_df` for months after the last closed month, and return the rebuilt months.

    All stored months except the latest `open_months` are closed. If the mart is partitioned by month, closed
    partitions are not rewritten.
    """
    with scaled_scan_partitions(raw_df), warehouse.update() as update:
        stored_months = update.months(MART_TABLE)
        closed_months = stored_months[: max(len(stored_months) - open_months, 0)]
        deduplicated_df = star.clean_and_deduplicate(
            (
                staging.filter_months_after(raw_df, closed_months[-1])
                if closed_months
                else raw_df
            ),
            aliases,
            rules,
        )
        update.replace_months(
            MART_TABLE,
            star.mart(deduplicated_df, rules),
            stored_months[len(closed_months) :],
        )
        return update.months(MART_TABLE)[len(closed_months) :]


def _filter_winning_updates(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return incoming rows that take precedence over both existing rows and earlier batches for the same key.

    The input is already deduplicated to at most one row per key and batch, so each window partition is small.
    """
    batch_window = Window.partitionBy(*NATURAL_KEY).orderBy(asc_nulls_first("batch"))
    return (
        incoming_df.unionByName(existing_df, allowMissingColumns=True)
        .repartition("hospital_key")
        .withColumn(
            "to_beat",
            F.min(star.precedence()).over(
                batch_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(
            isnotnull("batch")
            & (isnull("to_beat") | (star.precedence() < col("to_beat")))
        )
        .drop("to_beat")
        .sortWithinPartitions("batch", *NATURAL_KEY)
    )


def _apply_corrections(existing_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    is_new = isnull("stored")
    should_overwrite = {
        code: is_new
        | col(code) & (null_to_zero(measure) >= null_to_zero(f"stored.{measure}"))
        for measure, (code, field) in MART_MEASURES.items()
        if field == "patient_volume"
    }
    corrected_measures = {
        measure: when(should_overwrite[code], col(measure)).otherwise(
            col(f"stored.{measure}")
        )
        for measure, (code, _) in MART_MEASURES.items()
    }
    nested_df = existing_df.select(
        *HOSPITAL_MONTH, struct(*MART_MEASURES).alias("stored")
    )
    return corrections_df.join(nested_df, list(HOSPITAL_MONTH), "left").select(
        *HOSPITAL_MONTH, *alias_columns(**corrected_measures)
    )
