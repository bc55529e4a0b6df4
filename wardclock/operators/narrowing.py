"""Iterative token blocking: match on a combination of common tokens without comparing all pairs that share one."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_set,
    count,
    count_if,
    explode,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    xxhash64,
)

from wardclock.functions.columns import alias_columns
from wardclock.operators.lookup import lookup_join
from wardclock.sources.scratch import materialize, materialize_with_metrics


def match_by_token_blocking(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Match `probes` (probe, tokens) to `entries` (entry, tokens), returning (probe, entry, rivals).

    Each probe starts with all entries as candidates and repeatedly filters them by its rarest discriminating token,
    until one candidate remains or no token narrows the set. The remaining entry with the fewest tokens is selected,
    and `rivals` counts the others. Probes that share no token with any entry are dropped. Probes that select
    the same tokens share a bucket of entries, so cost scales with the number of entries rather than pairs.

    Within a bucket, an entry is reduced to a numeric ID and the tokens it shares with the bucket's probes.
    """
    sorted_entries = entries.selectExpr(
        "entry", "array_distinct(tokens) AS tokens"
    ).orderBy(size("tokens"), "entry")
    ranked_entries = materialize(
        sorted_entries.withColumn("rank", monotonically_increasing_id())
    )
    active_probes = probes.selectExpr(
        "probe", "tokens", "0L AS bucket", f"{2**63 - 1}L AS size"
    )
    candidates = ranked_entries.selectExpr("rank", "tokens", "0L AS bucket")
    iteration_results = []
    while True:
        bucketed_entries = _split_buckets_by_token(candidates)
        bucket_stats = bucketed_entries.groupBy("bucket").agg(
            *alias_columns(finer_size=count("*"), rank=F.min("rank"))
        )
        bucket_sort_key = struct(*alias_columns(size="finer_size"), "bucket", "rank")
        smallest_buckets, metrics = materialize_with_metrics(
            lookup_join(
                _split_buckets_by_token(active_probes), bucket_stats, "bucket", "inner"
            )
            .filter("finer_size < size")
            .groupBy("probe")
            .agg(F.min(bucket_sort_key).alias("choice"))
            .select("probe", "choice.*"),
            undecided=count_if(col("size") > 1),
        )
        iteration_results.append(smallest_buckets)
        if not metrics["undecided"]:
            best_match_exprs = alias_columns(
                rank=min_by("rank", "size"), rivals=F.min("size") - 1
            )
            matches = (
                reduce(DataFrame.union, iteration_results)
                .groupBy("probe")
                .agg(*best_match_exprs)
            )
            return lookup_join(
                matches, ranked_entries.drop("tokens"), "rank", "inner"
            ).select("probe", "entry", "rivals")
        active_probes = materialize(
            smallest_buckets.filter("size > 1").drop("rank").join(probes, "probe")
        )
        candidates = materialize(
            _get_candidate_entries(bucketed_entries, ranked_entries, active_probes)
        )


def _get_candidate_entries(
    bucketed_entries: DataFrame, ranked_entries: DataFrame, active_probes: DataFrame
) -> DataFrame:
    """Return the entries in the active probes' buckets, keeping only tokens shared with a probe in the same bucket."""
    probe_tokens = active_probes.select("bucket", explode("tokens").alias("token"))
    bucket_tokens = probe_tokens.groupBy("bucket").agg(
        collect_set("token").alias("wanted")
    )
    candidates = lookup_join(
        bucketed_entries, bucket_tokens.select("bucket"), "bucket", "left_semi"
    ).join(ranked_entries.drop("entry"), "rank")
    shared_tokens = array_intersect("wanted", "tokens").alias("tokens")
    return lookup_join(candidates, bucket_tokens, "bucket", "inner").select(
        "rank", shared_tokens, "bucket"
    )


def _split_buckets_by_token(df: DataFrame) -> DataFrame:
    """Explode each row into one sub-bucket per token and drop the `tokens` column."""
    sub_buckets = transform("tokens", lambda token: xxhash64("bucket", token))
    return df.withColumn("bucket", explode(sub_buckets)).drop("tokens")
