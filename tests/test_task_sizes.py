"""Test that the number of rows per task does not grow with table size. All hospitals and values are synthetic."""

import csv

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.rows import make_arrow_table, raw
from wardclock import schema
from wardclock.operators import tuning
from wardclock.queries import star_schema
from wardclock.sources.tables import Tables

HOSPITALS = [f"ward {i}" for i in range(200)]
MONTHS = ("202407", "202408")
FACT_ROW_COUNT = len(HOSPITALS) * len(MONTHS) * len(schema.INDICATORS)


@pytest.fixture
def tables(spark, tmp_path, setting, monkeypatch):
    """Input far above the per-task row limit, with two shuffle partitions. Deduplication keeps the aliased rows."""
    setting("spark.sql.shuffle.partitions", "2")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    monkeypatch.setattr(tuning, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(tuning, "FILE_BYTES_PER_TASK", 10_000)
    export_rows = [
        raw(spelling, month, code, volume=volume)
        for month in MONTHS
        for code in schema.INDICATORS
        for name in HOSPITALS
        for spelling, volume in ((name, "100"), (f"{name} site", "200"))
    ]
    for name, table_schema, rows in (
        ("ed_export", schema.RAW, export_rows),
        (
            "hospital_aliases",
            schema.ALIASES,
            [(f"{name} site", name) for name in HOSPITALS],
        ),
        ("indicator_labels", schema.LABELS, [(schema.PHYSICIAN_WAIT, "Wait")]),
    ):
        pq.write_table(
            make_arrow_table(table_schema, rows), tmp_path / f"{name}.parquet"
        )
    return Tables(spark, str(tmp_path))


@pytest.fixture
def most_rows_read(tables, setting, monkeypatch):
    """Rewrite the export with small row groups and record its max rows per input partition at each Parquet write."""
    setting("spark.sql.files.openCostInBytes", "1")
    monkeypatch.setattr(tuning, "FILE_BYTES_PER_TASK", 1000)
    path = f"{tables.folder}/ed_export.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=25)
    max_row_counts = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        max_row_counts.append(
            tables.export.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return max_row_counts


def max_task_row_fraction(materialized_df):
    """Return the largest fraction of a table's rows written by a single task."""
    row_counts = [
        pq.read_metadata(file).num_rows for file in materialized_df.inputFiles()
    ]
    return max(row_counts) / sum(row_counts)


def test_fact_table_task_count_scales_with_row_count(spark, tables):
    fact_df = star_schema.fact_table(spark, tables.folder)
    assert max_task_row_fraction(fact_df) < 0.25
    expected = [
        (name, month, code, 200)
        for name in HOSPITALS
        for month in MONTHS
        for code in schema.INDICATORS
    ]
    assert sorted(
        fact_df.select(*schema.NATURAL_KEY, "patient_volume").collect()
    ) == sorted(expected)


def test_mart_task_count_scales_with_row_count(spark, tables):
    mart_df = star_schema.mart_table(spark, tables.folder)
    assert max_task_row_fraction(mart_df) < 0.25
    expected = [(name, month, 200) for name in HOSPITALS for month in MONTHS]
    assert sorted(
        mart_df.select(*schema.HOSPITAL_MONTH, "volume_admitted").collect()
    ) == sorted(expected)


def test_fact_table_reads_large_export_in_small_partitions(
    spark, tables, most_rows_read
):
    fact_df = star_schema.fact_table(spark, tables.folder)
    assert (
        max(most_rows_read) <= 150
        and spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    )
    expected = [
        (name, month, code, 200)
        for name in HOSPITALS
        for month in MONTHS
        for code in schema.INDICATORS
    ]
    assert sorted(
        fact_df.select(*schema.NATURAL_KEY, "patient_volume").collect()
    ) == sorted(expected)


def test_mart_reads_large_export_in_small_partitions(spark, tables, most_rows_read):
    mart_df = star_schema.mart_table(spark, tables.folder)
    assert (
        max(most_rows_read) <= 150
        and spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    )
    expected = [(name, month, 200) for name in HOSPITALS for month in MONTHS]
    assert sorted(
        mart_df.select(*schema.HOSPITAL_MONTH, "volume_admitted").collect()
    ) == sorted(expected)
