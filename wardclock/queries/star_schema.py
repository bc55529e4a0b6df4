"""Queries for the dimensions, fact table and mart, including exports and incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardclock import schema
from wardclock.jobs import exports, incremental, upkeep
from wardclock.names.aliases import key_corrections
from wardclock.operators.tuning import scaled_scan_partitions
from wardclock.plans import staging, star
from wardclock.session import run_concurrently
from wardclock.sources.scratch import materialize
from wardclock.sources.tables import Tables
from wardclock.sources.warehouse import Warehouse


def dim_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hospital dimension: one row per canonical hospital."""
    tables = Tables(spark, folder)
    submission_counts = staging.count_submissions(
        tables.export, tables.aliases, "oh_region", "peer_group"
    )
    return Warehouse.temporary(spark).replace(
        schema.DIM_HOSPITAL, star.dim_hospital(submission_counts)
    )


def dim_period(spark: SparkSession, folder: str) -> DataFrame:
    """Write the period dimension: one row per distinct period date."""
    tables = Tables(spark, folder)
    periods = staging.clean_distinct_values(
        tables.export, tables.aliases, "reporting_period"
    )
    return Warehouse.temporary(spark).replace(
        schema.DIM_PERIOD, star.dim_period(periods)
    )


def dim_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Write the indicator dimension: one row per distinct code, label and reported target."""
    tables = Tables(spark, folder)
    code_targets = staging.clean_distinct_values(
        tables.export, tables.aliases, "indicator_code", "target_hours"
    )
    return Warehouse.temporary(spark).replace(
        schema.DIM_INDICATOR, star.dim_indicator(code_targets, tables.labels)
    )


def fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the highest-ranked submission per hospital, month and indicator, with an over-target flag."""
    tables = Tables(spark, folder)
    with scaled_scan_partitions(tables.export):
        return Warehouse.temporary(spark).replace(
            schema.FACT_TABLE, _build_fact(tables)
        )


def mart_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide hospital-by-month mart that dashboards read."""
    tables = Tables(spark, folder)
    with scaled_scan_partitions(tables.export):
        return Warehouse.temporary(spark).replace(
            schema.MART_TABLE, _build_mart(tables)
        )


def fact_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the fact table as sorted CSV and read the records back with their row positions."""
    tables = Tables(spark, folder)
    with scaled_scan_partitions(tables.export):
        fact = materialize(_build_fact(tables))
    return _export_and_load(schema.FACT_EXPORT, fact)


def mart_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the published mart as sorted CSV and read the records back with their row positions."""
    return _export_and_load(schema.MART_EXPORT, Tables(spark, folder).published_mart)


def fact_merge_resubmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed in batches into the fact table built from the export, and report the changes."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.temporary(spark)
    with scaled_scan_partitions(tables.export), warehouse.update() as initial_load:
        incremental.FACT_LOG.record(initial_load, _build_fact(tables))
    incremental.merge_feed_into_fact(
        warehouse, tables.feed_to_clean, tables.aliases, tables.labels
    )
    return incremental.FACT_LOG.changes_since(warehouse.current(), initial_load.version)


def published_mart_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into the published mart and report the changes."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.temporary(spark)
    with warehouse.update() as initial_load:
        incremental.MONTHLY_MART_LOG.record(
            initial_load, incremental.roll_up_mart(tables.published_mart)
        )
    incremental.correct_monthly_mart(warehouse, tables.feed_to_clean, tables.aliases)
    return incremental.MONTHLY_MART_LOG.changes_since(
        warehouse.current(), initial_load.version
    )


def hospital_rekey(spark: SparkSession, folder: str) -> DataFrame:
    """Remap the stored history of misspelt and renamed hospitals to their resolved keys and return the fact table.

    `merged_rows` counts the rows deduplicated into each fact row, and `moved_rows` counts those whose key changed.
    """
    tables = Tables(spark, folder)
    warehouse = Warehouse.temporary(spark)

    def write_initial_tables() -> None:
        with warehouse.update() as update:
            update.replace(
                schema.MART_TABLE,
                star.mart(update.replace(schema.FACT_TABLE, _build_fact(tables))),
            )
            submission_counts = staging.count_submissions(
                tables.export, tables.aliases, "oh_region", "peer_group"
            )
            upkeep.store_hospitals(update, submission_counts)

    with scaled_scan_partitions(tables.export):
        _, corrections = run_concurrently(
            spark,
            write_initial_tables,
            lambda: key_corrections(tables.export, tables.aliases),
        )
    upkeep.rekey_hospitals(warehouse, corrections)
    return upkeep.traced_facts(warehouse.current())


def mart_month_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Write the mart from the export, then backfill only its open months from the union of the export and feed."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.temporary(spark)
    with scaled_scan_partitions(tables.export):
        warehouse.replace(schema.MART_TABLE, _build_mart(tables), by_month=True)
    raw = tables.export.union(tables.feed.select(*schema.RAW_COLUMNS))
    rebuilt_periods = incremental.rebuild_open_months(warehouse, raw, tables.aliases)
    return warehouse.read(schema.MART_TABLE).withColumn(
        "rebuilt", col("reporting_period").isin(rebuilt_periods)
    )


def _build_fact(tables: Tables) -> DataFrame:
    deduplicated = star.clean_and_deduplicate(
        tables.export_to_clean, staging.add_alias_display_names(tables.aliases)
    )
    return star.fact(deduplicated, tables.labels)


def _build_mart(tables: Tables) -> DataFrame:
    return star.mart(star.clean_and_deduplicate(tables.export_to_clean, tables.aliases))


def _export_and_load(export_name: str, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.temporary(df.sparkSession)
    with warehouse.update() as update:
        exports.export(update, export_name, df)
    return exports.load_with_positions(warehouse.current(), export_name)
