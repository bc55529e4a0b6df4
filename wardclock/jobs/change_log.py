"""Merge-on-read change logs for tables that receive many small batches of upserts.

A batch only appends rows for the keys it changes, so write cost is proportional to batch size. The log is
a regular table with a `version` column. For any reader, a key's current rows are those with its highest version.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, max_by, rank, struct, when

from wardclock.functions.columns import alias_columns
from wardclock.sources.warehouse import Outputs, Update

VERSION = "version"


@dataclass(frozen=True)
class ChangeLog:
    """A versioned change log, published as the table `name`."""

    name: str
    key: Sequence[str]

    def record(self, update: Update, df: DataFrame) -> None:
        """Upsert the rows of `df` by appending them as the latest version of their keys."""
        update.append(self.name, df.withColumn(VERSION, lit(update.version)))

    def current(self, outputs: Outputs) -> DataFrame:
        """Return the current rows for all keys."""
        return self.latest(outputs.read(self.name)).drop(VERSION)

    def latest(self, log_df: DataFrame) -> DataFrame:
        """Filter the given log entries to the highest version of each key."""
        ranked_df = log_df.withColumn(
            "_rank", rank().over(Window.partitionBy(*self.key).orderBy(desc(VERSION)))
        )
        return ranked_df.filter("_rank = 1").drop("_rank")

    def compact(self, update: Update) -> None:
        """Drop superseded entries to speed up reads after many batches. The current rows are unchanged."""
        update.replace(self.name, self.latest(update.read(self.name)))

    def changes_since(self, outputs: Outputs, version: int) -> DataFrame:
        """Return one current row per key, marked as inserted, updated or unchanged since `version`.

        Entries are repartitioned by only the first key column, so related rows stay co-located and compress well.
        """
        log_df = outputs.read(self.name).repartition(self.key[0])
        columns = log_df.drop(VERSION).columns
        values = struct(*(name for name in columns if name not in self.key))
        version_col = col(VERSION)
        comparison_df = log_df.groupBy(*self.key).agg(
            *alias_columns(
                now=max_by(values, version_col),
                before=max_by(values, when(version_col <= version, version_col)),
            )
        )
        change_type = "CASE WHEN before IS NULL THEN 'inserted' WHEN before = now THEN 'unchanged' ELSE 'updated' END"
        return comparison_df.selectExpr(
            *self.key, "now.*", f"{change_type} AS change_type"
        ).select(*columns, "change_type")
