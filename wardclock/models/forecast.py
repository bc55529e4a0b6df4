"""Forecast each hospital's wait time to see a physician.

On the log scale, a wait is the hospital's current level plus a seasonal component shared by all hospitals.
The level is an exponentially weighted mean of past months, seasonally adjusted and with outliers clipped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    exp,
    explode,
    median,
)

from wardclock.functions.columns import alias_columns
from wardclock.functions.measures import weighted_mean
from wardclock.functions.numbers import clamp
from wardclock.functions.periods import month_index
from wardclock.models.history import (
    first_test_month,
    estimate_seasonality,
    log_hours,
    clip_log_ratio,
)
from wardclock.plans.monthly import monthly_waits
from wardclock.rules import DEFAULT_RULES, Rules
from wardclock.sources.scratch import materialize

_HALF_LIFE_MONTHS = 4
_MIN_MONTHS = 12


def forecast_waits(
    mart: DataFrame, horizon: int = 6, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Forecast `horizon` months past the mart's latest month, for hospitals with at least 12 months of history."""
    return _forecast(mart, first_test_month(mart, 0), horizon, rules)


def backtest_waits(
    mart: DataFrame, horizon: int = 6, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Forecast the mart's last `horizon` months from the earlier ones, and return the forecasts with the actuals.

    `baseline_hrs` is the hospital's unweighted historical mean, included as a benchmark.
    """
    start_month = first_test_month(mart, horizon)
    actuals = monthly_waits(mart.filter(col("period_date") >= start_month))
    return (
        _forecast(
            mart.filter(col("period_date") < start_month), start_month, horizon, rules
        )
        .join(actuals, ["hospital_key", "month_start"], "left")
        .selectExpr(
            "hospital_key",
            "month_start",
            "wait_hrs AS actual_hrs",
            "baseline_hrs",
            "forecast_hrs",
        )
    )


def _forecast(
    history: DataFrame, start_month: Column, horizon: int, rules: Rules
) -> DataFrame:
    hospital_window = Window.partitionBy("hospital_key")
    log_wait = log_hours("wait_hrs")
    month = month_index("month_start")
    series = materialize(
        monthly_waits(history)
        .withColumns(
            {
                "usual": median(log_wait).over(hospital_window),
                "age": F.max(month).over(hospital_window) - month,
            }
        )
        .withColumn("deviation", clip_log_ratio(log_wait - col("usual")))
    )
    seasonality = estimate_seasonality(series)
    level = weighted_mean(
        col("usual") + col("deviation") - seasonality,
        F.pow(0.5, col("age") / _HALF_LIFE_MONTHS),
    )
    return (
        series.groupBy("hospital_key")
        .agg(
            *alias_columns(months=count("*"), baseline_hrs=avg("wait_hrs"), level=level)
        )
        .filter(col("months") >= _MIN_MONTHS)
        .withColumn(
            "month_start",
            explode(array(*(add_months(start_month, step) for step in range(horizon)))),
        )
        .withColumn(
            "forecast_hrs", clamp(exp(col("level") + seasonality), *rules.hours_range)
        )
        .select("hospital_key", "month_start", "baseline_hrs", "forecast_hrs")
    )
