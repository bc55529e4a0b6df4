"""Medians, quantiles and distinct counts over groups that contain a large share of all hospitals.

Exact statistics aggregate each group to one row per distinct wait, then compute partitioned running totals.
Approximate statistics use Spark's mergeable sketches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from wardclock.functions import periods
from wardclock.functions.columns import alias_columns, sum_columns
from wardclock.functions.text import null_to_empty
from wardclock.operators.lookup import lookup_join
from wardclock.operators.ranking import with_running_totals
from wardclock.plans import staging
from wardclock.plans.monthly import monthly_waits
from wardclock.reports.trends import filter_valid_regional_waits
from wardclock.schema import HOURS_MEASURES
from wardclock.sources.scratch import materialize, materialize_if_large

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def peer_benchmark(mart: DataFrame) -> DataFrame:
    """Return each hospital's monthly wait with its peer group's median and its rank within that group."""
    group_cols = ["peer_group", "month_start"]
    waits = materialize_if_large(
        monthly_waits(mart.filter("peer_group != ''"), per=["peer_group"])
    )
    distribution = materialize(_cumulative_distribution(waits, group_cols, count("*")))

    cumulative_count = col("reached")
    peer_count = col("reached_total")
    shorter_count = col("reached") - col("weight")
    median = (
        _quantile_wait(2 * cumulative_count >= peer_count)
        + _quantile_wait(2 * cumulative_count > peer_count)
    ) / 2
    medians = distribution.groupBy(*group_cols).agg(median.alias("peer_median_hrs"))
    peer_stats = lookup_join(distribution, medians, group_cols)
    return lookup_join(waits, peer_stats, [*group_cols, "wait_hrs"]).select(
        *waits.columns,
        peer_count.alias("peers"),
        "peer_median_hrs",
        *alias_columns(
            peer_rank=shorter_count + 1, share_shorter=shorter_count / peer_count
        ),
    )


def volume_weighted_quantiles(mart: DataFrame) -> DataFrame:
    """Compute the exact volume-weighted p50 and p90 waits per region and month."""
    group_cols = ["oh_region", "month_start"]
    waits = filter_valid_regional_waits(mart).withColumns(
        {
            "month_start": periods.month_start("period_date"),
            "wait_hrs": col("avg_wait_physician_hrs"),
        }
    )
    cumulative_volume = col("reached")
    total_volume = col("reached_total")
    return (
        _cumulative_distribution(waits, group_cols, F.sum("volume_physician_assess"))
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                total_volume=F.max(total_volume),
                p50_wait_hrs=_quantile_wait(2 * cumulative_volume >= total_volume),
                p90_wait_hrs=_quantile_wait(10 * cumulative_volume >= 9 * total_volume),
            )
        )
    )


def approx_hours_percentiles(mart: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 of each hours measure per year, with a relative rank error of about 1 / `accuracy`."""
    estimates = percentile_approx("hours", list(_PERCENTILES.values()), accuracy)
    return (
        mart.unpivot("period_date", list(HOURS_MEASURES), "measure", "hours")
        .filter("hours IS NOT NULL")
        .groupBy("measure", year("period_date").alias("report_year"))
        .agg(
            *alias_columns(
                value_count=count("*"),
                **{name: estimates[i] for i, name in enumerate(_PERCENTILES)},
            )
        )
    )


def approx_distinct_hospitals(
    raw: DataFrame, aliases: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate distinct counts of reporting hospitals and raw name spellings per month, per year and overall.

    Builds one HyperLogLog sketch per month with 2 ** `precision` registers (14 gives an error below 1%).
    Yearly and overall counts come from unions of the monthly sketches.
    """
    with_name_hash = raw.withColumn(
        "spelling", xxhash64(null_to_empty("hospital_name"))
    )
    sketch_inputs = {
        "hospitals": xxhash64("hospital_key"),
        "spellings": col("spelling"),
    }
    sketches = {
        name: hll_sketch_agg(value, precision) for name, value in sketch_inputs.items()
    }
    estimates = {
        name: hll_sketch_estimate(hll_union_agg(name)) for name in sketch_inputs
    }
    rollup_expr = "stack(3, 'month', reporting_period, 'year', left(reporting_period, 4), 'all', 'all') AS (level, span)"
    return (
        staging.filter_valid_periods(staging.submissions(with_name_hash, aliases))
        .groupBy("reporting_period")
        .agg(*alias_columns(staged_rows=count("*"), **sketches))
        .selectExpr("*", rollup_expr)
        .groupBy("level", "span")
        .agg(*sum_columns("staged_rows"), *alias_columns(**estimates))
    )


def _cumulative_distribution(
    waits: DataFrame, group_cols: list[str], weight: Column
) -> DataFrame:
    """Return the `weight`, cumulative weight (`reached`) and group total (`reached_total`) per group and distinct wait."""
    histogram = waits.groupBy(*group_cols, "wait_hrs").agg(weight.alias("weight"))
    return with_running_totals(
        histogram, [asc("wait_hrs")], col("weight"), reached=group_cols
    )


def _quantile_wait(meets_threshold: Column) -> Column:
    """Aggregate a cumulative distribution to the minimum wait whose running total meets the quantile threshold."""
    return F.min(when(meets_threshold, col("wait_hrs")))
