"""Exact edit distance join between two sets of strings that avoids a cross join.

If a string is split into k + 1 segments, any string within k edits contains one of them at nearly the same position
(Li et al., "Pass-Join", 2011). Strings therefore only need to be compared within the buckets of shared segments.

Common substrings such as 'general hospital' produce skewed buckets that grow with the data. Instead of
joining or truncating such a bucket, the shared segment is removed from its strings, which keeps true matches
within k edits, and the remainders are split recursively until every bucket is small.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    when,
    xxhash64,
)

from wardclock.functions.columns import alias_columns
from wardclock.operators.lookup import lookup_join
from wardclock.operators.tuning import prevent_inlining
from wardclock.sources.scratch import materialize, materialize_with_metrics


def edit_distance_join(
    probes: DataFrame,
    references: DataFrame,
    max_edits: int,
    max_bucket_pairs: int = 10_000,
) -> DataFrame:
    """Return (probe, known, edits) for all pairs of non-identical strings at most `max_edits` apart.

    Each input must be a single column of distinct strings. An edit inserts, deletes or replaces one code point.
    Buckets with more than `max_bucket_pairs` pairs are split further, which does not affect the result.
    """
    # `size` is the length of the reference string's remainder, so probes enumerate every possible value.
    length = F.length("text")
    candidate_lengths = explode(
        sequence(greatest(length - max_edits, lit(0)), length + max_edits)
    )
    bucketed = (
        probes.toDF("text")
        .withColumns({"is_probe": lit(True), "size": candidate_lengths})
        .union(
            references.toDF("text").withColumns(
                {"is_probe": lit(False), "size": length}
            )
        )
        .selectExpr("*", "text AS remainder", "0L AS bucket")
    )
    small_bucket_dfs = []
    while True:
        bucketed = materialize(_split_buckets(bucketed, max_edits))
        oversized, metrics = materialize_with_metrics(
            _find_oversized_buckets(bucketed, max_edits, max_bucket_pairs),
            to_cut=count_if("to_cut"),
        )
        small_bucket_dfs.append(lookup_join(bucketed, oversized, "bucket", "left_anti"))
        if not metrics["to_cut"]:
            return _verify_candidate_pairs(
                reduce(DataFrame.unionByName, small_bucket_dfs), max_edits
            )
        bucketed = lookup_join(
            bucketed, oversized.filter("to_cut"), "bucket", "left_semi"
        )


def _split_buckets(bucketed: DataFrame, max_edits: int) -> DataFrame:
    """Assign each string to one sub-bucket per segment. Probes try every offset that `max_edits` allows."""
    size, segment, shift, remainder = map(col, ("size", "piece", "shift", "remainder"))
    start, end = (
        (size * boundary / (max_edits + 1)).cast("int")
        for boundary in (segment, segment + 1)
    )
    width, position = end - start, start + shift + 1
    # At least one unedited segment has at most `segment` edits before it and at most `max_edits - segment` after it.
    shifts = when(col("is_probe"), sequence(-segment, segment)).otherwise(array(lit(0)))
    edits_after = F.abs(F.length(remainder) - size - shift)
    return (
        bucketed.withColumn("piece", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("shift", explode(shifts))
        .filter(
            (edits_after <= max_edits - segment)
            & (position >= 1)
            & (end + shift <= F.length(remainder))
        )
        .select(
            "text",
            "is_probe",
            (size - width).alias("size"),
            overlay(remainder, lit(""), position, width).alias("remainder"),
            xxhash64("bucket", size, segment, substr(remainder, position, width)).alias(
                "bucket"
            ),
        )
    )


def _find_oversized_buckets(
    bucketed: DataFrame, max_edits: int, max_bucket_pairs: int
) -> DataFrame:
    """Return the buckets to exclude from the join: those to split again (`to_cut`) and large one-sided ones.

    Reference strings that differ in at most `max_edits` positions can't be separated by splitting.
    Their count is bounded by the alphabet size, so their bucket is not split further.
    """
    is_probe, one = col("is_probe"), lit(1.0)
    return (
        bucketed.groupBy("bucket")
        .agg(
            *alias_columns(
                probes=count_if(is_probe),
                known=count_if(~is_probe),
                can_cut=F.max("size") > max_edits,
            )
        )
        .filter(greatest("probes", one) * greatest("known", one) > max_bucket_pairs)
        .selectExpr("bucket", "can_cut", "probes > 0 AND known > 0 AS to_cut")
        .filter("can_cut OR NOT to_cut")
        .drop("can_cut")
    )


def _verify_candidate_pairs(bucketed: DataFrame, max_edits: int) -> DataFrame:
    probes = bucketed.filter("is_probe").selectExpr("bucket", "text AS probe")
    references = bucketed.filter("NOT is_probe").selectExpr("bucket", "text AS known")
    pairs = probes.join(references, "bucket").filter("probe != known")
    distances = pairs.select(
        "probe", "known", levenshtein("probe", "known", max_edits).alias("edits")
    )
    return prevent_inlining(distances, "edits").filter("edits > 0").distinct()
