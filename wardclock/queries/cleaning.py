"""Queries that build the staging table and profile how each type of raw value is cleaned."""

from pyspark.sql import DataFrame, SparkSession

from wardclock.jobs import intake
from wardclock.plans import profiling
from wardclock.schema import STAGING_TABLE
from wardclock.sources.tables import Tables
from wardclock.sources.warehouse import Warehouse


def staging_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw export and write it to the typed staging table."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.temporary(spark)
    with warehouse.update() as update:
        intake.store_staging(
            update, tables.export_to_clean, tables.aliases, tables.labels
        )
    return warehouse.read(STAGING_TABLE)


def hospital_name_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw hospital name to its key and display name, flagging names missing from the alias table."""
    tables = Tables(spark, folder)
    return profiling.name_resolution(tables.export, tables.aliases)


def category_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Show how every raw region, peer group and indicator code is standardised."""
    tables = Tables(spark, folder)
    return profiling.category_cleanup(tables.export, tables.labels)


def period_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Show the parsed date and month code of every raw period, and which periods fail to parse."""
    return profiling.period_parsing(Tables(spark, folder).export)


def number_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the raw values of the four numeric fields as blank, unparseable, out of range or valid."""
    return profiling.number_parsing(Tables(spark, folder).export)


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine raw rows that cannot be loaded into the fact table, each with its rejection reason."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.temporary(spark)
    with warehouse.update() as update:
        intake.quarantine(update, tables.export, tables.aliases)
    return warehouse.read(intake.QUARANTINE)
