"""Region and date filters, and the aggregations shared by the reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from wardclock.functions import measures
from wardclock.functions.columns import ColumnOrName, alias_columns, sum_columns
from wardclock.functions.periods import month_label
from wardclock.rules import DEFAULT_RULES, Rules

ALL_REGIONS = "All regions"

# Appended to a chart's sort keys to order mart rows deterministically within a date.
TIE_BREAK_COLUMNS = ("hospital_name", "hospital_key", "oh_region", "peer_group")


def select(
    mart: DataFrame, region: str = ALL_REGIONS, period_date: date | None = None
) -> DataFrame:
    """Filter the mart by region selection and exact date, defaulting to the latest date in the whole mart."""
    target_date = (
        mart.select(F.max("period_date")).scalar()
        if period_date is None
        else lit(period_date)
    )
    period_rows = mart.filter(col("period_date") == target_date)
    return (
        period_rows
        if region == ALL_REGIONS
        else period_rows.filter(col("oh_region") == region)
    )


def resolve_month_label(mart: DataFrame, label: str) -> date | None:
    """Return the earliest mart date matching a month label such as 'Jul 2024', or None if there is no match."""
    return (
        mart.filter(month_label("period_date") == label)
        .select(F.min("period_date"))
        .first()[0]
    )


def aggregate_totals(
    mart: DataFrame, *group_cols: ColumnOrName, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the numerators and denominators of all KPIs by `group_cols`."""
    return mart.groupBy(*group_cols).agg(*alias_columns(**measures.totals(rules)))


def totals_by_region_selection(
    mart: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate totals per `region` selection and date. Rows without a region count only toward 'All regions'."""
    region = col("oh_region")
    all_regions = lit(ALL_REGIONS)
    selections = when(
        ~region.isin("", ALL_REGIONS), array(all_regions, region)
    ).otherwise(array(all_regions))
    return (
        aggregate_totals(mart, region, "period_date", rules=rules)
        .withColumn("region", explode(selections))
        .groupBy("region", "period_date")
        .agg(*sum_columns(*measures.totals(rules)))
    )
