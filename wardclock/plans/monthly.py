"""Per-hospital monthly time series from the mart.

Split hospital-months are aggregated first, leaving at most one row per hospital and calendar month
regardless of the number of mart rows. This makes it safe to partition windows by hospital.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from wardclock.functions import periods


def monthly_max(
    mart: DataFrame, measure: str, output_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum of `measure` as `output_col` for each hospital and `month_start` with a non-null value."""
    return (
        mart.filter(isnotnull(measure))
        .groupBy(
            "hospital_key",
            *per,
            periods.month_start("period_date").alias("month_start")
        )
        .agg(F.max(measure).alias(output_col))
    )


def monthly_waits(mart: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each hospital's monthly physician wait as `wait_hrs`."""
    return monthly_max(mart, "avg_wait_physician_hrs", "wait_hrs", per)


def monthly_stays(mart: DataFrame) -> DataFrame:
    """Return each hospital's monthly low-urgency length of stay as `stay_hrs`."""
    return monthly_max(mart, "avg_los_low_urgency_hrs", "stay_hrs")


def hospital_month_window() -> WindowSpec:
    """Return a window partitioned by hospital and ordered by month.

    Range frames count calendar months, while row frames count reported months.
    """
    return Window.partitionBy("hospital_key").orderBy(
        periods.month_index("month_start")
    )


def latest_month(mart: DataFrame) -> Column:
    """Return the first day of the mart's latest month as a scalar subquery."""
    return mart.select(periods.month_start(F.max("period_date"))).scalar()
