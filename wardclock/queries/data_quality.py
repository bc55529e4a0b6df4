"""Data quality checks and audit reports for submissions."""

from pyspark.sql import DataFrame, SparkSession

from wardclock.plans import audits, quality, staging, star
from wardclock.sources.tables import Tables


def quality_checks_unrepaired(spark: SparkSession, folder: str) -> DataFrame:
    """Run the row-level checks before repair and deduplication, which would otherwise mask failures."""
    tables = Tables(spark, folder)
    return quality.checks_before_repair(tables.export_to_clean, tables.aliases)


def quality_gate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Check the null-rate threshold and reconcile row counts for each month."""
    return quality.checks_by_month(_submissions(Tables(spark, folder)))


def hospital_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Score each hospital's data quality: name variants, regions, discarded rows and missing hours."""
    tables = Tables(spark, folder)
    return quality.hospital_scorecard(tables.export_to_clean, tables.aliases)


def duplicate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """List keys with duplicate submissions, the range of their values, and the values kept by deduplication."""
    return audits.duplicate_submissions(_submissions(Tables(spark, folder)))


def heavy_resubmitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: keys that account for a large fraction of all submissions."""
    return audits.heavy_resubmitters(_submissions(Tables(spark, folder)))


def missing_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """List the missing (hospital, month, indicator) combinations for follow-up."""
    tables = Tables(spark, folder)
    return audits.missing_submissions(_submissions(tables), tables.labels)


def unusual_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact rows whose over-target flag would change under their indicator's most frequent target."""
    return audits.unusual_targets(
        star.select_best_submissions(_submissions(Tables(spark, folder)))
    )


def hospital_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each hospital's region and peer group history with validity intervals (SCD Type 2)."""
    return audits.attribute_history(
        star.select_best_submissions(_submissions(Tables(spark, folder)))
    )


def split_hospital_months(spark: SparkSession, folder: str) -> DataFrame:
    """Find hospital-months with multiple rows in the published mart, and report the cause."""
    return audits.split_hospital_months(Tables(spark, folder).published_mart)


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic stratified sample of twenty published rows per region and year for manual audit."""
    return audits.audit_sample(Tables(spark, folder).published_mart)


def _submissions(tables: Tables) -> DataFrame:
    return staging.submissions(tables.export_to_clean, tables.aliases)
