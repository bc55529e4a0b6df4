"""Live tables maintained from the submission feed.

Tables that need upserts are stored as change logs: each batch appends the rows for the keys it updated.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from wardclock import schema
from wardclock.jobs.change_log import ChangeLog
from wardclock.plans import monitoring, staging, star
from wardclock.rules import DEFAULT_RULES, Rules
from wardclock.schema import HOSPITAL_MONTH, NATURAL_KEY, STAGING_TABLE
from wardclock.sources.scratch import materialize
from wardclock.sources.warehouse import Outputs, Update, Warehouse
from wardclock.streaming.runner import BatchHandler, start_streaming_query
from wardclock.streaming.winners import track_best_submission_changes

WAIT_TREND = "wait_trend"
QUALITY_WINDOWS = "quality_windows"
WAIT_ALERTS = "wait_alerts"
LIVE_FACT = ChangeLog("live_fact_log", NATURAL_KEY)
LIVE_MART = ChangeLog("live_mart_log", (*HOSPITAL_MONTH, "other_code"))
MONTH_COMPLETION = ChangeLog("month_completion_log", HOSPITAL_MONTH)

_QUALITY_DAYS = "quality_days"
_WAIT_TERMS = "wait_terms"


def read_feed(
    spark: SparkSession, folder: str, bytes_per_batch: int = 4 << 30
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream of submissions, with a bounded micro-batch size."""
    reader = spark.readStream.schema(schema.to_ddl(schema.FEED))
    return reader.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    ).parquet(folder)


def read_live_mart(outputs: Outputs) -> DataFrame:
    """Read the current state of the mart maintained by `LiveTables.mart`."""
    return star.combine_mart_groups(
        LIVE_MART.latest(outputs.read(LIVE_MART.name).repartition(*HOSPITAL_MONTH))
    )


@dataclass(frozen=True)
class LiveTables:
    """Streaming jobs on the submission feed, one per method. Each running job needs its own warehouse."""

    warehouse: Warehouse
    aliases: DataFrame
    rules: Rules = DEFAULT_RULES
    every: str | None = None

    def staging(self, feed_df: DataFrame, labels: DataFrame) -> StreamingQuery:
        """Deduplicate and clean submissions, then append them to the staging table."""

        def process_batch(update: Update, batch_df: DataFrame) -> None:
            update.append(
                STAGING_TABLE,
                staging.to_staging_rows(
                    self._submissions(batch_df), labels, self.rules
                ),
            )

        return self._follow(
            _deduplicate_submissions(feed_df), STAGING_TABLE, process_batch
        )

    def fact(self, feed_df: DataFrame, labels: DataFrame) -> StreamingQuery:
        """Maintain the best submission per key, along with the submission count and latest submission time."""
        submissions_df = self._dated_submissions(_deduplicate_submissions(feed_df))
        best_df = star.deduplicate_by_key(
            submissions_df,
            submissions=count("*"),
            last_submitted_at=F.max("submitted_at"),
        )

        def process_batch(update: Update, batch_df: DataFrame) -> None:
            LIVE_FACT.record(update, star.fact(batch_df, labels, self.rules))

        return self._follow(best_df, LIVE_FACT.name, process_batch)

    def mart(self, feed_df: DataFrame) -> StreamingQuery:
        """Maintain the wide mart; read it with `read_live_mart`.

        A new best submission can move values to another mart row and leave the old row empty. Each affected
        hospital-month is therefore rewritten in full, which covers inserts, updates and deletes.
        """
        mart_groups_df = star.aggregate_mart_groups(self._dated_submissions(feed_df))

        def process_batch(update: Update, batch_df: DataFrame) -> None:
            LIVE_MART.record(update, star.pivot_mart_groups(batch_df, self.rules))

        return self._follow(mart_groups_df, LIVE_MART.name, process_batch)

    def wait_trend(self, feed_df: DataFrame) -> StreamingQuery:
        """Incrementally maintain the weighted wait time per region and month.

        Each batch adds its new best submissions to the stored totals and retracts the ones they supersede. The
        tables it reads and writes do not grow with the number of hospitals.
        """

        def process_batch(update: Update, changes_df: DataFrame) -> None:
            terms_df = monitoring.wait_terms(changes_df)
            if update.has(_WAIT_TERMS):
                terms_df = update.read(_WAIT_TERMS).unionByName(terms_df)
            totals_df = update.replace(_WAIT_TERMS, monitoring.sum_wait_terms(terms_df))
            update.replace(WAIT_TREND, monitoring.wait_by_region_and_month(totals_df))

        waits_df = monitoring.physician_waits(feed_df, self.aliases, self.rules)
        return self._follow(
            track_best_submission_changes(waits_df), WAIT_TREND, process_batch
        )

    def quality_windows(self, feed_df: DataFrame) -> StreamingQuery:
        """Maintain data quality metrics over a one-week sliding window, from stored counts per submission date."""

        def process_batch(update: Update, batch_df: DataFrame) -> None:
            counts_df = monitoring.quality_counts(batch_df, self.aliases, self.rules)
            if update.has(_QUALITY_DAYS):
                counts_df = update.read(_QUALITY_DAYS).unionByName(counts_df)
            daily_counts_df = update.replace(
                _QUALITY_DAYS, monitoring.sum_counts_by_day(counts_df)
            )
            update.replace(
                QUALITY_WINDOWS,
                monitoring.quality_windows(daily_counts_df, rules=self.rules),
            )

        return self._follow(
            _deduplicate_submissions(feed_df), QUALITY_WINDOWS, process_batch
        )

    def month_completion(self, feed_df: DataFrame) -> StreamingQuery:
        """Track, for each hospital-month, when each indicator first arrived and when the month became complete."""
        status_df = monitoring.month_completion(
            monitoring.indicator_arrival_times(feed_df, self.aliases)
        )
        return self._follow(status_df, MONTH_COMPLETION.name, MONTH_COMPLETION.record)

    def wait_alerts(
        self, feed_df: DataFrame, published_mart_df: DataFrame
    ) -> StreamingQuery:
        """Append an alert for each wait that exceeds both the target and the hospital's published maximum.

        Deduplication state is kept only for submissions that trigger an alert.
        """
        max_waits_df = materialize(monitoring.max_wait_by_hospital(published_mart_df))
        alerts_df = monitoring.wait_alerts(
            monitoring.physician_waits(feed_df, self.aliases, self.rules), max_waits_df
        )
        return self._follow(
            alerts_df,
            WAIT_ALERTS,
            lambda update, batch_df: update.append(WAIT_ALERTS, batch_df),
        )

    def _submissions(self, feed_df: DataFrame) -> DataFrame:
        return staging.submissions(feed_df, self.aliases, self.rules)

    def _dated_submissions(self, feed_df: DataFrame) -> DataFrame:
        return staging.filter_valid_periods(self._submissions(feed_df))

    def _follow(
        self, stream_df: DataFrame, name: str, batch_handler: BatchHandler
    ) -> StreamingQuery:
        return start_streaming_query(
            stream_df, self.warehouse, name, batch_handler, self.every
        )


def _deduplicate_submissions(feed_df: DataFrame) -> DataFrame:
    return feed_df.dropDuplicates(["submission_id"])
