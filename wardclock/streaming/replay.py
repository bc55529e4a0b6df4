"""Replay an archive through a streaming job to rebuild a live table or test restart recovery.

The archive is randomly split into a few deliveries. For each one, the job starts, processes the available
data and stops, so every run after the first resumes from the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardclock.sources.folders import write_folder
from wardclock.sources.scratch import short_lived_path
from wardclock.streaming.feed import read_feed


def replay_feed(
    feed_df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_deliveries: int = 2,
) -> None:
    """Replay archived submissions through the query started by `start_query(stream_df)`."""
    with short_lived_path(feed_df.sparkSession, "feed") as feed_folder:
        for delivery_df in feed_df.randomSplit([1.0] * num_deliveries, seed=0):
            delivery_df.write.mode("append").parquet(feed_folder)
            start_query(read_feed(feed_df.sparkSession, feed_folder)).awaitTermination()


def replay_files(
    files_df: DataFrame,
    start_query: Callable[[str], StreamingQuery],
    num_deliveries: int = 2,
) -> None:
    """Replay archived files into a temporary folder read by the query started by `start_query(drop_folder)`."""
    with short_lived_path(files_df.sparkSession, "drop") as drop_folder:
        for delivery_df in files_df.randomSplit([1.0] * num_deliveries, seed=0):
            write_folder(delivery_df, drop_folder)
            start_query(drop_folder).awaitTermination()
