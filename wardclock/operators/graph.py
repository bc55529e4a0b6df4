"""Pointer jumping and connected components over edge lists, with iteration counts logarithmic in path length.

Each iteration is materialized to the shared scratch directory to truncate lineage and survive executor loss.
"""

from collections.abc import Hashable, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least

from wardclock.operators.lookup import lookup_join
from wardclock.operators.tuning import estimate_input_bytes
from wardclock.sources.scratch import (
    materialize,
    materialize_with_metrics,
    ship_package,
)

_BYTES_PER_CHUNK = 4 << 20
_BATCHES_PER_CHUNK = 50


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each node to the end of its chain, given (node, target) rows that are unique by node.

    A chain ends at a target that has no row of its own or points to itself. Returns node, target, hops and
    `ended`, which is false for chains that lead to a cycle. Each iteration doubles the jump length.
    The unresolved chain nearest its end always resolves, so if an iteration resolves none, only cycles remain.
    """
    chains = pointers.selectExpr(
        "node", "target", "bigint(node != target) AS hops", "node = target AS ended"
    )
    resolved = chains.filter("ended")
    unresolved = chains.filter("NOT ended")
    while True:
        successors = resolved.union(unresolved).selectExpr(
            "node AS target", "struct(target, hops, ended) AS onward"
        )
        advanced = lookup_join(unresolved, successors, "target").selectExpr(
            "node",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        advanced, metrics = materialize_with_metrics(
            advanced, walks=count("*"), ended=count_if("ended")
        )
        if metrics["ended"] in (0, metrics["walks"]):
            return resolved.union(advanced)
        resolved = resolved.union(advanced.filter("ended"))
        unresolved = advanced.filter("NOT ended")


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges (node, neighbour), label each linked node with the minimum node in its `component`.

    Each task first contracts its local edges into stars, which greatly reduces the number of iterations.
    The iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. The edge list never grows, and a
    high-degree node's neighbours are only aggregated, never collected into a list.
    """
    node = col("node")
    min_neighbour = F.min("neighbour")
    is_root_or_leaf = (node < min_neighbour) | (min_neighbour == F.max("neighbour"))
    agg_exprs = (
        least(node, min_neighbour).alias("component"),
        is_root_or_leaf.alias("in_star"),
    )

    edges = materialize(
        _contract_local_components(
            materialize(edges.filter("node != neighbour").select("node", "neighbour"))
        )
    )
    while True:
        symmetric_edges = edges.union(edges.select("neighbour", "node"))
        nodes, metrics = materialize_with_metrics(
            symmetric_edges.groupBy(node).agg(*agg_exprs),
            loose=count_if(~col("in_star")),
        )
        nodes = nodes.drop("in_star")
        if not metrics["loose"]:
            return nodes
        large_star = lookup_join(
            symmetric_edges.filter("neighbour > node"), nodes, "node"
        ).select("neighbour", "component")
        edges = materialize(_small_star(large_star.toDF("node", "neighbour")))


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum node reachable within its bounded chunk of edges, preserving the components."""
    ship_package(edges.sparkSession)
    coalesced = edges.coalesce(estimate_input_bytes(edges) // _BYTES_PER_CHUNK + 1)
    return coalesced.mapInArrow(
        lambda batches: map(_build_star_edges, batched(batches, _BATCHES_PER_CHUNK)),
        edges.schema,
    )


def _build_star_edges(share: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    parent = {}

    def find_root(node: Hashable) -> Hashable:
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for edge in zip(*pa.Table.from_batches(share).to_pydict().values()):
        low, high = sorted(map(find_root, edge))
        if low != high:
            parent[high] = low
    return pa.record_batch(
        [list(parent), list(map(find_root, parent))], schema=share[0].schema
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to their minimum. `edges` must point from higher to lower nodes."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    return (
        lookup_join(edges, min_neighbours, "node")
        .selectExpr(
            "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
        )
        .distinct()
    )
