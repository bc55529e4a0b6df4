"""Streaming ingestion of CSV files from a drop folder. Files must appear atomically, for example by a rename."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from wardclock.functions.columns import alias_columns
from wardclock.plans import staging
from wardclock.rules import DEFAULT_RULES, Rules
from wardclock.schema import STAGING_TABLE
from wardclock.sources import deliveries, folders
from wardclock.sources.scratch import held
from wardclock.sources.warehouse import Outputs, Update, Warehouse
from wardclock.streaming.runner import start_streaming_query

LOAD_LOG = "load_log"
_FILE_LOG_SCHEMA = "file_name string, status string, missing_columns string, raw_rows bigint, staged_rows bigint, dated_rows bigint"


def start_file_ingestion(
    warehouse: Warehouse,
    folder: str,
    aliases: DataFrame,
    labels: DataFrame,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append the cleaned rows of each valid file to staging, and log every file as loaded or refused.

    If `every` sets a trigger interval, such as '5 minutes', keep running. Otherwise block until caught up, then stop.
    """

    def process_batch(update: Update, files_df: DataFrame) -> None:
        with held(staging.clean(deliveries.read_records(files_df), aliases, rules)) as (
            cleaned_df,
            _,
        ):
            update.append(
                STAGING_TABLE,
                staging.to_staging_rows(
                    cleaned_df.filter(staging.HAS_HOSPITAL), labels, rules
                ),
            )
            update.append(LOAD_LOG, _build_file_log_entries(files_df, cleaned_df))

    # version() completes any interrupted commit, so the load log is consistent when the stream reads it.
    warehouse.version()
    stream_df = folders.watch_folder(
        warehouse.spark, folder, handled=warehouse.path(LOAD_LOG)
    )
    query = start_streaming_query(
        stream_df, warehouse, LOAD_LOG, process_batch, every or "0 seconds"
    )
    if not every:
        query.processAllAvailable()
        query.stop()
    return query


def load_log(outputs: Outputs) -> DataFrame:
    """Return one row per processed file, with its status, missing columns, and raw, staged and dated row counts."""
    return (
        outputs.read(LOAD_LOG)
        if outputs.has(LOAD_LOG)
        else outputs.spark.createDataFrame([], _FILE_LOG_SCHEMA).limit(0)
    )


def _build_file_log_entries(files_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    is_staged = expr(staging.HAS_HOSPITAL)
    counts_df = cleaned_df.groupBy("file_name").agg(
        *alias_columns(
            raw_rows=count("*"),
            staged_rows=count_if(is_staged),
            dated_rows=count_if(is_staged & isnotnull("period_date")),
        )
    )
    status_df = deliveries.check_headers(files_df).selectExpr(
        "file_name", "if(accepted, 'loaded', 'refused') AS status", "missing_columns"
    )
    return (
        status_df.repartition("file_name")
        .join(counts_df, "file_name", "left")
        .fillna(0)
    )
