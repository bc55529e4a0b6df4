"""Size estimation, partitioning and query plan tuning helpers. None of them affects query results."""

import math
import sys
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from wardclock.session import default_settings

# At a few hundred bytes per row, this many rows can be sorted or grouped in about 200 MB.
ROWS_PER_TASK = 500_000
# Approximate minimum size of ROWS_PER_TASK rows in a compressed file.
FILE_BYTES_PER_TASK = 4 << 20

# A task that only scans and writes shuffle output can hold this many times as much data as a sort task.
_SCAN_FACTOR = 4
_MOST_SCAN_TASKS = 1_000_000
_MOST_INITIAL_PARTITIONS = 20_000
_SHUFFLED_BYTES_PER_TASK = "32m"
_WORTH_A_TASK = 256 << 10
_SPLITS_BY_ITSELF = 10 << 20
_LARGEST_TASK = 1 << 30


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of the files and cached data that a DataFrame reads, without running a job.

    Streams and inputs of unknown size get a very large estimate, so they are never treated as small.
    """
    if rows.isStreaming:
        return sys.maxsize
    leaves = rows._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )


def fits_broadcast(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether a table fits in `max_bytes`, which defaults to the session's broadcast threshold.

    Assumes that the table is no larger than its inputs.
    """
    if max_bytes is None:
        max_bytes = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_input_bytes(table) <= max_bytes


def repartition_small_input(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input to parallelise expensive per-row work. Large inputs are not shuffled.

    A few megabytes of Parquet can hold hundreds of thousands of rows in one or two row groups, giving only
    one or two tasks.
    """
    input_bytes = estimate_input_bytes(rows)
    num_tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism, input_bytes // _WORTH_A_TASK
    )
    return (
        rows.repartition(num_tasks, *partition_cols)
        if num_tasks > 1 and input_bytes < _SPLITS_BY_ITSELF
        else rows
    )


def repartition_unsplittable_files(rows: DataFrame) -> DataFrame:
    """Repartition rows read from unsplittable files if the files are far too few or too large for the cluster."""
    input_bytes = estimate_input_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(cores, input_bytes // _WORTH_A_TASK), input_bytes // _LARGEST_TASK
    )
    return (
        rows.repartition(num_tasks) if num_tasks > 2 * len(rows.inputFiles()) else rows
    )


def repartition_by_key(rows: DataFrame, count: int, *key: str) -> DataFrame:
    """Hash-partition by key into enough partitions to sort or group `count` rows without spilling.

    The session's shuffle partition count does not scale with the table, and adaptive execution only reduces it.
    """
    return rows.repartition(*_estimate_partition_count(rows, count), *key)


def repartition_by_range(rows: DataFrame, count: int, *sort_cols: Column) -> DataFrame:
    """Range-partition by `sort_cols`, choosing the partition count as `repartition_by_key` does."""
    return rows.repartitionByRange(*_estimate_partition_count(rows, count), *sort_cols)


def scaled_shuffle_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales shuffle partitions to the input size. User settings take precedence.

    Unlike `repartition_by_key`, this needs no row count and lets adaptive execution split skewed join partitions.
    """
    spark = rows.sparkSession
    num_tasks = min(
        estimate_input_bytes(rows) // FILE_BYTES_PER_TASK, _MOST_INITIAL_PARTITIONS
    )
    num_partitions = max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLED_BYTES_PER_TASK,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": _SHUFFLED_BYTES_PER_TASK,
    }
    return default_settings(spark, settings)


def scaled_scan_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales file scan partitions to the input size. User settings take precedence.

    A shuffle into more than 200 partitions buffers all of a task's rows in memory, at about 15 times their Parquet
    size. Spark's default of 128 MB of files per task does not fit, so every row would spill before the shuffle.
    """
    spark = rows.sparkSession
    num_tasks = min(
        estimate_input_bytes(rows) // (_SCAN_FACTOR * FILE_BYTES_PER_TASK),
        _MOST_SCAN_TASKS,
    )
    is_large = num_tasks > spark.sparkContext.defaultParallelism
    return default_settings(
        spark, {"spark.sql.files.minPartitionNum": str(num_tasks)} if is_large else {}
    )


def prevent_inlining(rows: DataFrame, column: str) -> DataFrame:
    """Prevent the optimizer from inlining an expensive column expression into downstream filters and lambdas."""
    return rows.withColumn(column, explode(array(column)))


def _estimate_partition_count(rows: DataFrame, count: int) -> list[int]:
    """Return the partition count as a single-element list, or an empty list if Spark's default is sufficient."""
    spark = rows.sparkSession
    num_tasks = math.ceil(count / ROWS_PER_TASK)
    cores = spark.sparkContext.defaultParallelism
    return (
        [max(num_tasks, cores)]
        if num_tasks > min(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
        else []
    )
