"""Exact Jaccard similarity joins on document shingle sets.

Similarity thresholds are integer percentages, so all comparisons use integer arithmetic. Documents already known
to be in one cluster share a `group`. Within a bucket or shingle, only outsiders (documents outside its largest
group) are compared against other documents. This avoids a self-join on a large group of near-duplicates.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from wardclock.functions.columns import alias_columns
from wardclock.llm.batches import store
from wardclock.llm.hashing import is_duplicated
from wardclock.operators.lookup import lookup_join
from wardclock.sources.scratch import ship_package

BLOCK_SHINGLES = 1 << 20

# Even a tiny set takes a row and a column of its block's matrix.
_MIN_SHINGLES_PER_SET = 1 << 10
_SHINGLES_PER_BATCH = 2048


def verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep the `pairs` (doc_id, other_id) whose full `sets` (doc_id, shingles) are at least `threshold_pct` similar."""
    left = sets.select("doc_id", "shingles")
    right = sets.selectExpr("doc_id AS other_id", "shingles AS others")
    joined = lookup_join(
        lookup_join(pairs, left, "doc_id", "inner"), right, "other_id", "inner"
    )
    overlap = size(array_intersect("shingles", "others"))
    total_size = size("shingles") + size("others")
    is_similar = (total_size > 0) & (
        overlap.cast("long") * (100 + threshold_pct)
        >= total_size.cast("long") * threshold_pct
    )
    return joined.filter(is_similar).select(pairs.columns)


def apply_prefix_filter(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the doc_id and size of the `sets` (doc_id, group, shingles) that may match a set in another group.

    Implements the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection" (2008), using aggregates to filter documents rather than pairs. Shingles are ordered rarest first, so
    shared boilerplate makes a document a candidate only if the document contains little else.
    """
    prefixes = store(_prefixes(sets, threshold_pct))
    can_match = "reach >= smallest AND size <= farthest"
    groups = prefixes.groupBy("shingle", "group").agg(
        *alias_columns(n=count("*"), size=F.min("size"), reach=F.max("reach"))
    )
    bounds = alias_columns(smallest=F.min("size"), farthest=F.max("reach"))
    joined = lookup_join(
        prefixes,
        groups.groupBy("shingle").agg(
            *alias_columns(largest=_largest_group()), *bounds
        ),
        "shingle",
        "inner",
    )
    outsiders = store(
        joined.filter(f"group != largest AND {can_match}").select(prefixes.columns)
    )
    candidates = lookup_join(
        prefixes, outsiders.groupBy("shingle").agg(*bounds), "shingle", "inner"
    ).filter(can_match)
    return (
        outsiders.select("doc_id", "size")
        .union(candidates.select("doc_id", "size"))
        .distinct()
    )


def links_in_buckets(
    members: DataFrame,
    sets: DataFrame,
    threshold_pct: int,
    block_size: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return edges (node, neighbour) connecting the groups of similar `members` (bucket, doc_id, group, size).

    Each bucket's outsiders are compared with all its members, with both sides split into blocks of about
    `block_size` shingles. Each task processes one tile (a block from each side) and returns at most one edge per
    group. Buckets with identical members are deduplicated.
    """
    weight = F.sum(greatest("size", lit(_MIN_SHINGLES_PER_SET)))
    fingerprint = bit_xor(xxhash64("doc_id", "size"))
    groups = members.groupBy("bucket", "group").agg(
        *alias_columns(n=weight, mark=fingerprint)
    )
    block_counts = {
        "columns": ceil(F.sum("n") / block_size),
        "rows": ceil((F.sum("n") - F.max("n")) / block_size),
    }
    buckets = groups.groupBy("bucket").agg(
        *alias_columns(largest=_largest_group(), mark=bit_xor("mark"), **block_counts)
    )

    num_rows = col("rows")
    num_columns = col("columns")
    is_outsider = col("group") != col("largest")
    row, column = (
        pmod(xxhash64("doc_id", lit(axis)), col(axis)) for axis in ("rows", "columns")
    )
    column_tiles = sequence(column, num_rows * num_columns - 1, num_columns)
    tiles = when(
        is_outsider,
        array_union(
            column_tiles, sequence(row * num_columns, (row + 1) * num_columns - 1)
        ),
    )
    tiled_members = lookup_join(
        members,
        buckets.filter(num_rows > 0).dropDuplicates(["mark"]),
        "bucket",
        "inner",
    ).select(
        "bucket",
        "doc_id",
        "group",
        *alias_columns(
            is_outsider=is_outsider, tile=explode(tiles.otherwise(column_tiles))
        ),
    )
    ship_package(members.sparkSession)
    by_tile = lookup_join(
        tiled_members, sets.select("doc_id", "shingles"), "doc_id", "inner"
    ).groupBy("bucket", "tile")
    return by_tile.applyInArrow(
        lambda tile: _spanning_edges(tile, threshold_pct), "node long, neighbour long"
    )


def _largest_group() -> Column:
    return max_by("group", struct("n", "group"))


def _prefixes(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest one it shares with a similar set.

    The overlap can only contain that shingle and more frequent ones, which bounds the other set's size by `reach`.
    """
    entries = sets.selectExpr(
        "doc_id",
        "group",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shared = lookup_join(
        entries,
        entries.groupBy("shingle").count().filter("count > 1"),
        "shingle",
        "inner",
    )
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        desc("count"), desc("shingle")
    )
    return (
        shared.withColumn("sharable", row_number().over(frequency_window).cast("long"))
        .filter(f"100 * sharable >= {threshold_pct} * size")
        .selectExpr(
            "shingle",
            "doc_id",
            "group",
            "size",
            f"sharable * {100 + threshold_pct} div {threshold_pct} - size AS reach",
        )
    )


def _spanning_edges(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Return an edge from each group to the lowest group ID in its connected component within the tile."""
    sizes = pc.list_value_length(tile["shingles"]).to_numpy()
    outsiders = np.flatnonzero(tile["is_outsider"])
    groups, group_indices = np.unique(tile["group"], return_inverse=True)
    roots = np.arange(len(groups))
    for outsider, overlaps in zip(
        outsiders, _intersection_sizes(tile["shingles"], outsiders)
    ):
        is_similar = (
            overlaps.astype(int) * (100 + threshold_pct)
            >= (sizes.astype(int) + sizes[outsider]) * threshold_pct
        )
        matched_roots = roots[group_indices[is_similar]]
        if matched_roots.min() < matched_roots.max():
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return pa.table({"node": groups, "neighbour": groups[roots]}).filter(
        groups[roots] != groups
    )


def _intersection_sizes(sets: pa.ChunkedArray, query_indices: np.ndarray) -> np.ndarray:
    """Count the shingles that each query set shares with every set, by multiplying binary incidence matrices."""
    shingles = pc.list_flatten(sets).to_numpy()
    set_indices = pc.list_parent_indices(sets).to_numpy()
    order = np.flatnonzero(is_duplicated(shingles))
    order = order[np.argsort(shingles[order])]
    set_indices = set_indices[order]
    shingle_ids = np.cumsum(np.diff(shingles[order], prepend=shingles[order[:1]]) != 0)

    sizes = np.zeros((len(query_indices), len(sets)), np.int32)
    for first_id in range(0, shingle_ids.max(initial=-1) + 1, _SHINGLES_PER_BATCH):
        batch = slice(
            *np.searchsorted(shingle_ids, [first_id, first_id + _SHINGLES_PER_BATCH])
        )
        incidence = np.zeros(
            (len(sets), shingle_ids[batch][-1] - first_id + 1), np.float32
        )
        incidence[set_indices[batch], shingle_ids[batch] - first_id] = 1
        sizes += (incidence[query_indices] @ incidence.T).astype(np.int32)
    sizes[np.arange(len(query_indices)), query_indices] = pc.list_value_length(
        sets
    ).to_numpy()[query_indices]
    return sizes
