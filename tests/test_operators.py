"""Test the generic operators against brute force, covering hot keys, ties and nulls."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tests import brute_force
from tests.compare import assert_same_rows
from tests.rows import make_df
from wardclock.operators.edit_join import edit_distance_join
from wardclock.operators.graph import connected_components, resolve_pointer_chains
from wardclock.operators.lookup import lookup_join
from wardclock.operators.ranking import (
    asc_nulls_last,
    with_row_numbers,
    with_running_totals,
)
from wardclock.operators.tuning import fits_broadcast


@pytest.fixture
def skewed(spark):
    """A skewed DataFrame in which 50% of the rows have key 0 and 10% have a null key."""
    return spark.range(0, 40_000, 1, 16).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 != 0 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    table = spark.range(0, 40_000, 3).selectExpr("id AS key", "-id AS value")
    assert Counter(lookup_join(skewed, table, "key", how).collect()) == Counter(
        skewed.join(table, "key", how).collect()
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    joined_df = lookup_join(
        skewed, spark.range(40_000).selectExpr("id AS key", "id AS value"), "key"
    )
    rows_per_task = Counter(
        partition
        for partition, _ in joined_df.select(spark_partition_id(), "value").collect()
    )
    assert max(rows_per_task.values()) < 40_000 / 3


def test_hot_key_is_split_when_lookup_table_is_too_large_to_replicate(
    spark, skewed, as_if_large, setting
):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    df = skewed.withColumn("payload", xxhash64(monotonically_increasing_id()))
    joined_df = lookup_join(
        df, spark.range(600_000).groupBy(col("id").alias("key")).count(), "key"
    )
    rows_per_task = Counter(
        row[0]
        for row in joined_df.select(spark_partition_id(), "payload", "count").collect()
    )
    assert max(rows_per_task.values()) < 40_000 / 3


def test_only_tables_of_known_small_size_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(spark.createDataFrame([(1,)], "of_unknown_size int"))


@pytest.fixture
def tied(spark):
    rng = random.Random(2)
    values = ([1, 1, 1, 2, None], ["a", "b", None], [1.0, 1.0, 1.0, 2.0, None])
    rows = [(i, *map(rng.choice, values)) for i in range(2000)]
    return make_df(
        spark, {"id": "int", "wide": "int", "narrow": "string", "score": "double"}, rows
    )


def test_row_numbers_match_window_row_number(tied, as_if_large):
    order = [desc_nulls_last("score"), *asc_nulls_last("id")]
    groupings = {"overall": [], "in_wide": ["wide"], "in_narrow": ["wide", "narrow"]}
    exprs = {
        name: row_number().over(Window.partitionBy(*keys).orderBy(*order))
        for name, keys in groupings.items()
    }
    assert_same_rows(
        with_row_numbers(tied, order, **groupings).collect(),
        tied.withColumns(exprs).collect(),
    )


def test_running_totals_match_window_sums(tied, as_if_large):
    window = Window.partitionBy("wide")
    expected_df = tied.select(
        "*", F.sum("id").over(window.orderBy("id")), F.sum("id").over(window)
    )
    result_df = with_running_totals(
        tied, asc_nulls_last("id"), col("id"), so_far=["wide"]
    )
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, tied, as_if_large):
    ranked_df = with_row_numbers(tied, asc_nulls_last("score", "id"), position=["wide"])
    expected = ranked_df.collect()
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(ranked_df.collect(), expected)


def test_pointer_chains_resolve_at_any_depth(spark):
    rng = random.Random(3)
    pointers = {node: rng.randrange(1000, 1120) for node in range(1000, 1100)}
    pointers |= {node: node + 1 for node in range(70)} | {200: 200, 201: 200}
    pointers |= {300: 301, 301: 300, 302: 300} | {
        400 + node: 400 + (node + 1) % 4 for node in range(4)
    }
    chains = resolve_pointer_chains(
        make_df(spark, {"node": "int", "target": "int"}, pointers.items())
    ).collect()
    result = {
        node: (target, hops) if is_resolved else (None, None)
        for node, target, hops, is_resolved in chains
    }
    assert result == {node: brute_force.walk(pointers, node) for node in pointers}


@pytest.mark.parametrize("edges_per_batch", ["1", "10000"])
def test_connected_components_match_brute_force_across_batch_sizes(
    spark, setting, edges_per_batch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    rng = random.Random(4)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (999, 999),
        (500, 501),
        (501, 500),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    rng.shuffle(edges)
    result_df = connected_components(
        make_df(spark, {"node": "int", "neighbour": "int"}, edges)
    )
    assert_same_rows(result_df.collect(), brute_force.components(edges).items())


@pytest.mark.parametrize(("max_edits", "bucket_pairs"), [(1, 4), (2, 30), (2, 10**6)])
def test_edit_distance_join_finds_all_pairs_regardless_of_bucket_splits(
    spark, max_edits, bucket_pairs
):
    rng = random.Random(5)

    def generate_strings(count):
        stems = (
            "".join(rng.choices("abé🏥", k=rng.randrange(6))) for _ in range(count)
        )
        return {
            rng.choice(["{}", "{} general", "st {} site"]).format(stem)
            for stem in stems
        }

    probes = generate_strings(120)
    references = generate_strings(160)
    input_dfs = (
        make_df(spark, {"text": "string"}, zip(strings))
        for strings in (probes, references)
    )
    result_df = edit_distance_join(*input_dfs, max_edits, bucket_pairs)
    assert_same_rows(
        result_df.collect(),
        brute_force.pairs_within_edit_distance(probes, references, max_edits),
    )
