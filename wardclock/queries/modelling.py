"""Models fitted on the published mart: effect estimation, forecasting, risk scoring, imputation and clustering."""

from pyspark.sql import DataFrame, SparkSession

from wardclock.models import effects, forecast, imputation, profiles, risk
from wardclock.sources.tables import Tables


def hospital_month_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose wait times into hospital effects and month effects."""
    return effects.hospital_month_effects(Tables(spark, folder).published_mart)


def wait_factor_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit multiplicative season, region and peer group effects and return each combination's expected wait time."""
    return effects.wait_factors(Tables(spark, folder).published_mart)


def wait_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each hospital's wait time forecast against actuals, holding out the latest six months."""
    return forecast.backtest_waits(Tables(spark, folder).published_mart)


def wait_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each hospital's wait time for the six months after the latest published month, for planning."""
    return forecast.forecast_waits(Tables(spark, folder).published_mart)


def over_target_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict, one month ahead, the probability that a hospital misses the low-urgency target."""
    return risk.over_target_risk(Tables(spark, folder).published_mart)


def within_target_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing low-urgency within-target percentages from reported hours, and evaluate on recent months."""
    return imputation.impute_within_target(Tables(spark, folder).published_mart)


def hospital_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster hospitals into five peer groups by observed hours and size."""
    return profiles.cluster_hospitals(Tables(spark, folder).published_mart)
