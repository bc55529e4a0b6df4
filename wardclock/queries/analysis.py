"""Analytical queries: trends, benchmarks, quantiles and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from wardclock.reports import distributions, trends
from wardclock.sources.tables import Tables


def over_target_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find hospitals that exceeded the low-urgency target for three or more consecutive months."""
    return trends.over_target_streaks(Tables(spark, folder).published_mart)


def wait_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each hospital's monthly wait month over month and year over year."""
    return trends.year_over_year(Tables(spark, folder).published_mart)


def rolling_wait_12_months(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each hospital's trailing twelve-month volume-weighted wait to smooth out seasonality."""
    return trends.rolling_wait(Tables(spark, folder).published_mart)


def wait_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find monthly waits that pass the range check but are outliers relative to the hospital's median."""
    return trends.wait_outliers(Tables(spark, folder).published_mart)


def seasonal_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute seasonal indices of wait and volume per calendar month, relative to the region's overall average."""
    return trends.seasonal_index(Tables(spark, folder).published_mart)


def wait_change_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each region's yearly change in wait into rate (hospital waits) and mix (patient share) effects."""
    return trends.change_decomposition(Tables(spark, folder).published_mart)


def wait_as_of_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each month's overall wait as of every month end, to show restatements."""
    tables = Tables(spark, folder)
    return trends.wait_as_of_month_ends(
        tables.export_to_clean, tables.feed, tables.aliases
    )


def peer_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each hospital's monthly wait with its peer group's median and rank it within the group."""
    return distributions.peer_benchmark(Tables(spark, folder).published_mart)


def volume_weighted_wait_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact volume-weighted p50 and p90 waits per region and month."""
    return distributions.volume_weighted_quantiles(Tables(spark, folder).published_mart)


def approx_hours_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail percentiles of hospitals' reported hours per indicator and year."""
    return distributions.approx_hours_percentiles(Tables(spark, folder).published_mart)


def approx_distinct_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of reporting hospitals and name spellings per month, per year and overall."""
    tables = Tables(spark, folder)
    return distributions.approx_distinct_hospitals(
        tables.export_to_clean, tables.aliases
    )
