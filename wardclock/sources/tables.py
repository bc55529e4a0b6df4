"""Readers for the input tables, each stored as a Parquet file or folder in a common landing folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardclock import schema
from wardclock.operators.tuning import repartition_small_input
from wardclock.sources.csv_files import read_csv
from wardclock.sources.files import require_exists


def read_table(
    spark: SparkSession, path: str, table_schema: dict[str, str]
) -> DataFrame:
    """Read a table with a known schema, such as the aliases or labels, from Parquet or a .csv file with a header."""
    if path.lower().endswith(".csv"):
        return read_csv(spark, path, table_schema)
    return spark.read.schema(schema.to_ddl(table_schema)).parquet(
        require_exists(spark, path)
    )


@dataclass(frozen=True)
class Tables:
    """Reads each input table with an explicit schema instead of schema inference."""

    spark: SparkSession
    folder: str

    def read(self, name: str, table_schema: dict[str, str]) -> DataFrame:
        return self.spark.read.schema(schema.to_ddl(table_schema)).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def export(self) -> DataFrame:
        """The raw export: nine string columns, one row per submission."""
        return self.read("ed_export", schema.RAW)

    @property
    def export_to_clean(self) -> DataFrame:
        """The raw export, repartitioned if needed so that cleaning uses all cores."""
        return repartition_small_input(self.export, "hospital_name", "reporting_period")

    @property
    def feed(self) -> DataFrame:
        """Incremental submissions sent after the export snapshot, including duplicate deliveries."""
        return self.read("submission_feed", schema.FEED)

    @property
    def feed_to_clean(self) -> DataFrame:
        """The feed, repartitioned if needed so that cleaning uses all cores."""
        return repartition_small_input(self.feed, "submission_id")

    @property
    def dump_lines(self) -> DataFrame:
        """The numbered lines of the legacy system's fixed-width dump."""
        return repartition_small_input(
            self.read("legacy_lines", schema.DUMP_LINES), "line_id"
        )

    @property
    def delivered_files(self) -> DataFrame:
        """The archive of CSV files from individual senders, one row per file."""
        return self.read("export_files", schema.DELIVERED_FILES)

    @property
    def aliases(self) -> DataFrame:
        """The mapping from name variants to canonical hospital keys. Grows with the number of hospitals."""
        return self.read("hospital_aliases", schema.ALIASES)

    @property
    def labels(self) -> DataFrame:
        """The small lookup table of known indicator codes and their display labels."""
        return self.read("indicator_labels", schema.LABELS)

    @property
    def published_mart(self) -> DataFrame:
        """The wide monthly mart as published for earlier years."""
        return self.read("hospital_months", schema.MART)
