"""Least-squares models of log wait time as a sum of effects.

Both are solved to machine precision by conjugate gradients, without forming the normal equations. Each iteration
is one Spark pass over a small materialized aggregate and collects only one value per term, so the same approach
scales to any number of months, regions and peer groups.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    exp,
    explode,
    expr,
    inline,
    lit,
    log,
    month,
    sort_array,
    struct,
)

from wardclock.functions.columns import alias_columns, sum_columns
from wardclock.functions.periods import month_code
from wardclock.models.solver import conjugate_gradients
from wardclock.operators.lookup import lookup_join
from wardclock.plans.monthly import monthly_waits
from wardclock.sources.scratch import materialize


def hospital_month_effects(mart: DataFrame) -> DataFrame:
    """Estimate a multiplier per hospital and a typical wait per month, accounting for hospitals' missing months.

    Minimises the sum of (ln wait - hospital - month)^2 plus the sum of hospital^2. Given the month effects, a
    hospital's effect is sum(residuals) / (month count + 1). Substituting this back in leaves
    one equation per month.
    """
    waits = monthly_waits(mart).filter("wait_hrs > 0")
    report = struct(
        *alias_columns(term=month_code("month_start"), log_wait=log("wait_hrs"))
    )
    # The collected list is bounded: at most one entry per hospital per calendar month.
    aggregates = alias_columns(
        reports=collect_list(report),
        weight=1 / (count("*") + 1),
        total=F.sum(log("wait_hrs")),
    )
    hospitals = materialize(waits.groupBy("hospital_key").agg(*aggregates))
    reports = hospitals.select("hospital_key", "weight", "total", inline("reports"))
    row_count = count("*")

    target = F.sum(col("log_wait") - col("weight") * col("total"))
    months = (
        reports.groupBy("term")
        .agg(*alias_columns(count=row_count, weight=F.sum("weight"), target=target))
        .toArrow()
    )
    counts, weights, targets = (
        months[name].to_numpy() for name in ("count", "weight", "target")
    )
    patterns = materialize(
        hospitals.groupBy(sort_array("reports.term").alias("terms")).agg(
            *sum_columns("weight")
        )
    )
    effects = conjugate_gradients(
        lambda vector: counts * vector
        - _gram_vector_product(patterns, months["term"], vector),
        targets,
        counts - weights,
    )
    joined = lookup_join(
        reports,
        _effects_to_df(mart.sparkSession, months["term"], effects),
        "term",
        "inner",
    )

    def aggregate_factors(kind: str, key_col: str, effect: Column) -> DataFrame:
        factors = joined.groupBy(key_col).agg(
            *alias_columns(observations=row_count, factor=exp(effect))
        )
        return factors.select(
            *alias_columns(kind=lit(kind), member=key_col), "observations", "factor"
        )

    hospital_factors = aggregate_factors(
        "hospital",
        "hospital_key",
        F.sum(col("log_wait") - col("effect")) / (row_count + 1),
    )
    return hospital_factors.union(aggregate_factors("month", "term", F.max("effect")))


def wait_factors(mart: DataFrame) -> DataFrame:
    """Return the observed and expected wait for each combination of month of year, region and peer group.

    The expected wait is the product of one factor per dimension. Each combination's rows are aggregated to their
    mean and weighted by row count, which is equivalent to fitting the individual rows.
    """
    dimensions = ("month_of_year", "oh_region", "peer_group")
    cells = materialize(
        mart.filter(
            "avg_wait_physician_hrs > 0 AND oh_region IS NOT NULL AND peer_group IS NOT NULL"
        )
        .withColumn("month_of_year", month("period_date"))
        .groupBy(*dimensions)
        .agg(
            *alias_columns(
                weight=count("*"), log_wait=avg(log("avg_wait_physician_hrs"))
            )
        )
        .withColumn(
            "terms", array(*(concat_ws(" ", lit(name), name) for name in dimensions))
        )
    )
    cell_terms = cells.withColumn("term", explode("terms"))
    terms = (
        cell_terms.groupBy("term")
        .agg(*sum_columns("weight"), expr("sum(weight * log_wait) AS target"))
        .toArrow()
    )
    # Effects are identifiable only up to constants that cancel out, so any solution gives the same predictions.
    effects = conjugate_gradients(
        lambda vector: _gram_vector_product(cells, terms["term"], vector),
        terms["target"].to_numpy(),
        terms["weight"].to_numpy(),
    )
    return (
        lookup_join(
            cell_terms,
            _effects_to_df(mart.sparkSession, terms["term"], effects),
            "term",
            "inner",
        )
        .groupBy(
            *dimensions,
            *alias_columns(hospital_rows="weight", observed_hrs=exp("log_wait"))
        )
        .agg(exp(F.sum("effect")).alias("expected_hrs"))
    )


def _gram_vector_product(
    df: DataFrame, terms: pa.ChunkedArray, effects: np.ndarray
) -> np.ndarray:
    """Compute X.T @ W @ X @ effects, where X is the indicator matrix of each row's `terms` and W is diag(`weight`)."""
    num_terms = len(terms)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_terms)
        for batch in batches:
            row_indices = batch["terms"].value_parent_indices().to_numpy()
            term_indices = pc.index_in(batch["terms"].flatten(), terms).to_numpy()
            fitted = (
                np.bincount(row_indices, effects[term_indices], len(batch))
                * batch["weight"].to_numpy()
            )
            totals += np.bincount(term_indices, fitted[row_indices], num_terms)
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    partial_sums = df.select("terms", "weight").mapInArrow(
        compute_partial_sums, "term bigint, total double"
    )
    term_totals = partial_sums.groupBy("term").agg(*sum_columns("total")).toArrow()
    product = np.zeros(num_terms)
    product[term_totals["term"].to_numpy()] = term_totals["total"].to_numpy()
    return product


def _effects_to_df(
    spark: SparkSession, terms: pa.ChunkedArray, effects: np.ndarray
) -> DataFrame:
    return spark.createDataFrame(pa.table({"term": terms, "effect": effects}))
