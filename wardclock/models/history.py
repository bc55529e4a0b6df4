"""Shared helpers for the predictive models: the train/test split by month and seasonality estimation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, element_at, greatest, lit, log, trunc

from wardclock.functions.numbers import clamp

# Clipping bound on the log scale. Larger deviations are one-off spikes with little predictive value.
_MAX_LOG_RATIO = 0.5
_MIN_HOURS = 0.05


def first_test_month(mart: DataFrame, test_months: int) -> Column:
    """Return the first day of the mart's last `test_months` calendar months, as a literal for predicate pushdown."""
    (start_date,) = mart.select(
        add_months(trunc(F.max("period_date"), "month"), 1 - test_months)
    ).first()
    return lit(start_date).cast("date")


def log_hours(hours_col: str) -> Column:
    """Return the natural log of an hours column, clamping the input to a minimum of three minutes."""
    return log(greatest(hours_col, lit(_MIN_HOURS)))


def clip_log_ratio(log_ratio: Column) -> Column:
    """Clip a log ratio to the range of typical months to limit the effect of outliers."""
    return clamp(log_ratio, -_MAX_LOG_RATIO, _MAX_LOG_RATIO)


def estimate_seasonality(deviations: DataFrame) -> Column:
    """Return the mean `deviation` for the calendar month of each row's `month_start`, or 0 for unseen months."""
    month_of_year = F.month("month_start")
    monthly_means = dict(deviations.groupBy(month_of_year).avg("deviation").collect())
    return element_at(
        lit([monthly_means.get(month, 0.0) for month in range(1, 13)]), month_of_year
    )
