"""Near-duplicate detection using MinHash LSH with a star graph of candidate pairs per bucket.

1. Sketch each text once and deduplicate identical shingle sets, so exact duplicates add no further cost.
2. Compare each bucket member with the bucket's hub only, giving at most one pair per band and document.
   The hub is the member with the most bucket collisions, so it is the most likely to be similar to the rest.
3. Verify the candidate pairs against the full shingle sets and compute connected components.
4. Two bucket members may be similar to each other but not to the hub. If a bucket's non-hub members still span
   several components, an exact prefix filter prunes those that cannot match, and the few that remain are compared
   in blocks. The star graph therefore loses no recall, and no stage produces a row for every pair of members.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    row_number,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from wardclock.functions.columns import alias_columns, unique_column_name
from wardclock.llm.batches import (
    as_bytes,
    sliced_udf,
    store,
    store_with_metrics,
    with_struct_fields,
)
from wardclock.llm.minhash import BandedMinHash, shingle_sets
from wardclock.llm.set_join import (
    apply_prefix_filter,
    verify_candidate_pairs,
    links_in_buckets,
)
from wardclock.operators.graph import connected_components
from wardclock.operators.lookup import lookup_join

_HASHES = pa.list_(pa.int64())
_SKETCH = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "buckets": _HASHES}
)


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each (doc_id, text) row. Ids must be integers.

    Two documents match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `min_percent`.
    `component_id` is the lowest id in the connected component, and `kept` is true for the document with that id.
    A pair exactly at the threshold shares no bucket, and is therefore missed, with probability about 1 in 100,000.

    The full text is split on ASCII whitespace, with A-Z lowercased. A text with too few words yields one shingle.
    Texts that are null or have no words never match. Neither do rows with a null id, which are kept with a null
    component. Duplicate rows get identical results. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles need a word or more, and the similarity is a percent above 0."
        )
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    sketches = store(
        _compute_sketches(texts, shingle_words, BandedMinHash(min_percent / 100))
    )
    distinct_sets = store(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(*alias_columns(doc_id=F.min("doc_id"), buckets=first("buckets")))
    )
    components = _find_components(
        store(_find_candidates(distinct_sets, texts, shingle_words)), min_percent
    )

    groups_by_digest = _with_group_labels(
        distinct_sets.select("digest", "doc_id"), components
    ).select("digest", "group")
    component = when(col("doc_id").isNotNull(), coalesce("group", "doc_id"))
    return lookup_join(sketches.drop("buckets"), groups_by_digest, "digest").select(
        "doc_id",
        "n_shingles",
        *alias_columns(component_id=component, kept=component.eqNullSafe(col("doc_id")))
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep one document per group found by `near_duplicate_groups`, preserving all columns.

    For duplicate ids, the row whose text sorts first is kept. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(documents, shingle_words, min_percent).filter(
        "doc_id IS NOT NULL"
    )
    id_status = groups.groupBy("doc_id").agg(
        *alias_columns(kept=bool_or("kept"), rows=count("*"))
    )
    duplicates, metrics = store_with_metrics(
        id_status.filter("NOT kept OR rows > 1"), repeated_ids=count_if("kept")
    )
    deduped = lookup_join(
        documents, duplicates.filter("NOT kept").select("doc_id"), "doc_id", "left_anti"
    )
    if metrics["repeated_ids"]:
        row_num_col = unique_column_name("place", deduped)
        window = Window.partitionBy("doc_id").orderBy("text")
        ranked = deduped.filter("doc_id IS NOT NULL").withColumn(
            row_num_col, row_number().over(window)
        )
        deduped = (
            ranked.filter(col(row_num_col) == 1)
            .drop(row_num_col)
            .union(deduped.filter("doc_id IS NULL"))
        )
    return deduped.to(documents.schema)


def _compute_sketches(
    texts: DataFrame, shingle_words: int, minhash: BandedMinHash
) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list[tuple]:
        sets = shingle_sets(as_bytes(batch), shingle_words)
        return [
            (len(shingles), xxh3_128_digest(shingles), minhash.buckets(shingles))
            for shingles in sets
        ]

    return with_struct_fields(
        texts, sliced_udf(texts.sparkSession, sketch_batch, _SKETCH)("text")
    ).drop("text")


def _find_candidates(
    distinct_sets: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return documents with LSH collisions, with their shared `buckets`, collision count (`company`) and `shingles`."""

    def compute_shingles(batch: pa.Array) -> list[np.ndarray]:
        return [
            shingles.view(np.int64)
            for shingles in shingle_sets(as_bytes(batch), shingle_words)
        ]

    members = distinct_sets.selectExpr("doc_id", "explode(buckets) AS bucket")
    shared_buckets = store(members.groupBy("bucket").count().filter("count > 1"))
    candidates = store(
        lookup_join(members, shared_buckets, "bucket", "inner")
        .groupBy("doc_id")
        .agg(
            *alias_columns(
                buckets=collect_list("bucket"), company=F.sum(col("count") - 1)
            )
        )
    )
    shingles = sliced_udf(texts.sparkSession, compute_shingles, _HASHES)("text")
    return (
        lookup_join(texts, candidates, "doc_id", "inner")
        .withColumn("shingles", shingles)
        .drop("text")
    )


def _find_components(candidates: DataFrame, min_percent: int) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one verified match."""
    members = candidates.selectExpr("doc_id", "company", "explode(buckets) AS bucket")
    hubs = members.groupBy("bucket").agg(
        F.min(struct(-col("company"), "doc_id"))["doc_id"].alias("other_id")
    )
    spokes = store(
        lookup_join(members, hubs, "bucket", "inner")
        .filter("doc_id != other_id")
        .drop("company")
    )
    star_edges = verify_candidate_pairs(
        spokes.select("doc_id", "other_id").distinct(), candidates, min_percent
    )
    components = connected_components(star_edges.toDF("node", "neighbour"))

    spokes = _with_group_labels(spokes, components)
    is_split = (F.min("group") != F.max("group")).alias("is_split")
    split_buckets = spokes.groupBy("bucket").agg(is_split).filter("is_split")
    unresolved_docs = (
        lookup_join(spokes, split_buckets, "bucket", "left_semi")
        .select("doc_id", "group")
        .distinct()
    )
    sets = (
        candidates.select("doc_id", "shingles")
        .filter("size(shingles) > 0")
        .join(unresolved_docs, "doc_id")
    )
    sets, metrics = store_with_metrics(sets, sets=count("*"))
    if not metrics["sets"]:
        return components

    filtered_members = store(
        spokes.join(apply_prefix_filter(sets, min_percent), "doc_id")
    )
    merged_groups = connected_components(
        links_in_buckets(filtered_members, sets, min_percent)
    )
    non_roots = components.filter("node != component").selectExpr(
        "node", "component AS doc_id"
    )
    return (
        _with_group_labels(non_roots, merged_groups)
        .selectExpr("node", "group AS component")
        .unionByName(merged_groups)
    )


def _with_group_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each `doc_id`'s component as `group`, defaulting to the `doc_id` itself."""
    joined = lookup_join(
        rows, components.selectExpr("node AS doc_id", "component AS group"), "doc_id"
    )
    return joined.withColumn("group", coalesce("group", "doc_id"))
