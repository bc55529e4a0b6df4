"""Queries that return the live tables after replaying the full archive as a stream, with a restart midway."""

from pyspark.sql import DataFrame, SparkSession

from wardclock.plans.monitoring import ARRIVAL_COLUMNS
from wardclock.schema import STAGING_TABLE
from wardclock.sources.tables import Tables
from wardclock.sources.warehouse import Warehouse
from wardclock.streaming import drop_folder, feed
from wardclock.streaming.replay import replay_feed, replay_files


def stream_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Clean submissions as they arrive, and append each to the staging table exactly once."""
    tables, live_tables = _set_up(spark, folder)
    replay_feed(tables.feed, lambda stream: live_tables.staging(stream, tables.labels))
    return live_tables.warehouse.read(STAGING_TABLE)


def stream_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert submissions into the live fact table, keeping the highest-ranked one per key."""
    tables, live_tables = _set_up(spark, folder)
    replay_feed(tables.feed, lambda stream: live_tables.fact(stream, tables.labels))
    return feed.LIVE_FACT.current(live_tables.warehouse.current())


def stream_mart_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the wide mart as submissions and corrections arrive."""
    tables, live_tables = _set_up(spark, folder)
    replay_feed(tables.feed, live_tables.mart)
    return feed.read_live_mart(live_tables.warehouse.current())


def stream_wait_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the volume-weighted wait time per region and month, retracting superseded submissions."""
    tables, live_tables = _set_up(spark, folder)
    replay_feed(tables.feed, live_tables.wait_trend)
    return live_tables.warehouse.read(feed.WAIT_TREND)


def stream_quality_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the data quality of incoming submissions over a seven-day sliding window."""
    tables, live_tables = _set_up(spark, folder)
    replay_feed(tables.feed, live_tables.quality_windows)
    return live_tables.warehouse.read(feed.QUALITY_WINDOWS)


def stream_month_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Track when all four indicators for a hospital-month have arrived, and the lag from month end."""
    tables, live_tables = _set_up(spark, folder)
    replay_feed(tables.feed, live_tables.month_completion)
    return feed.MONTH_COMPLETION.current(live_tables.warehouse.current()).drop(
        *ARRIVAL_COLUMNS.values()
    )


def stream_wait_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert when an incoming wait time exceeds both the target and the hospital's published maximum."""
    tables, live_tables = _set_up(spark, folder)
    replay_feed(
        tables.feed,
        lambda stream: live_tables.wait_alerts(stream, tables.published_mart),
    )
    return live_tables.warehouse.read(feed.WAIT_ALERTS)


def stream_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and load each CSV file as it arrives in a drop folder, and return the log of all files."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.temporary(spark)
    replay_files(
        tables.delivered_files,
        lambda input_dir: drop_folder.start_file_ingestion(
            warehouse, input_dir, tables.aliases, tables.labels
        ),
    )
    return drop_folder.load_log(warehouse.current())


def _set_up(spark: SparkSession, folder: str) -> tuple[Tables, feed.LiveTables]:
    tables = Tables(spark, folder)
    return tables, feed.LiveTables(Warehouse.temporary(spark), tables.aliases)
