"""Queries that read and write the extract formats and run the legacy fixed-width job."""

from pyspark.sql import DataFrame, SparkSession

from wardclock.jobs import intake
from wardclock.jobs.legacy import run_legacy_extract
from wardclock.operators.tuning import scaled_scan_partitions
from wardclock.plans import legacy, lineage
from wardclock.schema import RAW_COLUMNS
from wardclock.sources import csv_files, deliveries, fixed_width, folders
from wardclock.sources.scratch import (
    materialize_if_large,
    scratch_path,
    short_lived_path,
)
from wardclock.sources.tables import Tables
from wardclock.sources.warehouse import Warehouse


def fixed_width_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the fixed-width dump to CSV with a header and return the CSV records."""
    dump_path = scratch_path(spark, "dump")
    csv_path = scratch_path(spark, "converted")
    fixed_width.write_dump(Tables(spark, folder).dump_lines, dump_path)
    intake.convert_dump(spark, dump_path, csv_path)
    return csv_files.read_raw_csv(spark, csv_path)


def fixed_width_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw export in fixed-width format for legacy systems and return the written lines."""
    dump_path = scratch_path(spark, "dump")
    fixed_width.write_dump(
        fixed_width.format_lines(Tables(spark, folder).export), dump_path
    )
    return fixed_width.read_dump(spark, dump_path).select("line_text")


def fixed_width_name_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Find hospitals that a fixed-width export would split or merge by truncating names to 45 characters."""
    tables = Tables(spark, folder)
    return legacy.names_lost_in_dump(tables.export, tables.aliases)


def export_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each delivered file's header and report any missing required columns."""
    return deliveries.check_headers(Tables(spark, folder).delivered_files)


def export_files_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of delivered files into one table of string columns, and list the rejected files."""
    return _read_delivered_records(Tables(spark, folder)).select(
        "file_name", *RAW_COLUMNS
    )


def delivery_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivered record's processing outcome and the source record of its key's fact row."""
    tables = Tables(spark, folder)
    return lineage.record_outcomes(_read_delivered_records(tables), tables.aliases)


def legacy_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the legacy statistics job on the dump and return its deduplicated, flagged records."""
    return run_legacy_extract(
        Warehouse.temporary(spark), Tables(spark, folder).dump_lines
    )


def legacy_migration_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the differences between the legacy job and its replacement on the same dump."""
    tables = Tables(spark, folder)
    return legacy.migration_diff(tables.dump_lines, tables.aliases)


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile fact rows from the CSV export and the dump, for hospitals present in the dump."""
    tables = Tables(spark, folder)
    with scaled_scan_partitions(tables.export):
        return materialize_if_large(
            legacy.reconcile_sources(
                tables.export_to_clean, tables.dump_lines, tables.aliases
            )
        )


def _read_delivered_records(tables: Tables) -> DataFrame:
    with short_lived_path(tables.spark, "deliveries") as input_dir, Warehouse.temporary(
        tables.spark
    ).update() as update:
        folders.write_folder(tables.delivered_files, input_dir)
        return intake.from_deliveries(update, input_dir)
