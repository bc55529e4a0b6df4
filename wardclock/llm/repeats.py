"""Exact substring deduplication: remove long repeated substrings from a corpus using a distributed suffix sort.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). A full suffix array would
be many times larger than the corpus, so only suffixes at anchor positions are sorted, each with its surrounding
bytes; see `suffix_pieces`. The result is still byte-exact.

1. Identical texts are counted and deduplicated. A suffix with a unique prefix (`lead`) can't be part of a repeat,
   so its content is never shuffled.
2. Pieces with a heavily skewed prefix are split into smaller pieces with longer prefixes.
3. Suffixes are range-partitioned by prefix, using sampled splitters as boundaries.
4. Each range is sorted by multikey quicksort, and adjacent suffixes are compared. A suffix at a splitter goes to
   the ranges on both sides of it, so equal suffixes are also compared across the boundary.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from wardclock.functions.columns import alias_columns, unique_column_name
from wardclock.llm.batches import (
    SPANS_TYPE,
    as_bytes,
    map_batches,
    sliced_udf,
    batch_slices,
    store,
    store_with_metrics,
    with_struct_fields,
)
from wardclock.llm.suffix_pieces import (
    PIECES_SCHEMA,
    TextChunker,
    Piece,
    combined_batch,
    read_pieces,
)
from wardclock.llm.suffix_sort import repeated_ranges
from wardclock.operators.lookup import lookup_join

MAX_SPLITTERS = 200_000

_SAMPLES_PER_SPLITTER = 32
_MIN_RANGE_SIZE = 2000
_COMBINE_BATCH_SIZE = 1 << 15
_WINDOWS_PER_SPLIT_PIECE = (64, 16, 4, 1)
_REMOVAL_TYPE = pa.struct({"removed_spans": SPANS_TYPE, "kept_bytes": pa.binary()})


def remove_repeats(
    documents: DataFrame, min_bytes: int = 400, bucket_size: int = 50_000
) -> DataFrame:
    """Remove duplicate substrings from each `text`, adding `removed_spans`, `kept_bytes` and `kept_text`.

    A byte of the full UTF-8 text is removed if it is in a substring of `min_bytes` bytes that also occurs elsewhere,
    in the same row or another. All occurrences are removed, even overlapping ones. Spans are maximal removed byte
    ranges with an exclusive end. In `kept_text`, a partially removed character becomes U+FFFD.
    A task sorts about `bucket_size` suffixes at a time, or more once the range count reaches `MAX_SPLITTERS`.

    Each row is a separate occurrence regardless of its id, so duplicate rows count as repeats of each other.
    A null text is treated as empty, and texts shorter than `min_bytes` are unchanged.
    """
    if min_bytes < 1 or bucket_size < 1:
        raise ValueError("Repeats need a byte or more, and buckets a suffix or more.")
    text = col("text").cast("string")
    join_key = unique_column_name("owner", documents)
    spans_col = unique_column_name("spans", documents)
    text_hash = unhex(substring(sha2(text.cast("binary"), 256), 1, 32))

    texts = documents.select(*alias_columns(owner=text_hash, text=text))
    chunker = TextChunker(min_bytes)
    distinct_texts = _distinct_texts(texts, chunker)
    pieces = _split_oversized_buckets(
        _pieces_with_shared_leads(texts, distinct_texts, chunker), chunker, bucket_size
    )
    duplicate_spans = (
        _find_repeats_by_range(
            pieces.filter("lead IS NOT NULL"), min_bytes, bucket_size
        )
        .union(pieces.filter("is_copy").select("owner", "start", "end"))
        .union(distinct_texts.filter("copies > 1").selectExpr("owner", "0", "size"))
    )
    duplicate_spans = store(
        duplicate_spans.groupBy(col("owner").alias(join_key)).agg(
            collect_set(struct("start", "end")).alias(spans_col)
        )
    )

    remove_spans_udf = sliced_udf(documents.sparkSession, _remove_spans, _REMOVAL_TYPE)
    joined = lookup_join(
        documents.withColumn(join_key, text_hash), duplicate_spans, join_key
    )
    deduplicated = with_struct_fields(
        joined,
        remove_spans_udf(when(col(spans_col).isNotNull(), text), sort_array(spans_col)),
    ).drop(join_key, spans_col)
    kept_bytes = coalesce("kept_bytes", text.cast("binary"), lit(b""))
    return deduplicated.withColumns(
        {
            "kept_bytes": kept_bytes,
            "kept_text": make_valid_utf8(kept_bytes.cast("string")),
        }
    )


def _distinct_texts(texts: DataFrame, chunker: TextChunker) -> DataFrame:
    """Return `size`, `copies` and prefix hashes (`leads`) for each distinct text long enough to contain a repeat."""

    def hash_prefixes(column: pa.Array) -> list[np.ndarray]:
        return list(map(chunker.lead_hashes, as_bytes(column)))

    prefix_hashes = sliced_udf(texts.sparkSession, hash_prefixes, pa.list_(pa.int64()))(
        "text"
    )
    n_bytes = octet_length("text")
    hashed = texts.filter(n_bytes >= chunker.length).select(
        "owner", *alias_columns(size=n_bytes, leads=prefix_hashes)
    )
    return store(
        hashed.groupBy("owner", "size").agg(
            *alias_columns(copies=count("*"), leads=first("leads"))
        )
    )


def _pieces_with_shared_leads(
    texts: DataFrame, distinct_texts: DataFrame, chunker: TextChunker
) -> DataFrame:
    def extract_candidate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in batch_slices(batch["text"])
        ):
            for text_hash, text, piece_indices in zip(
                as_bytes(rows["owner"]),
                as_bytes(rows["text"]),
                rows["wanted"].to_pylist(),
            ):
                yield from chunker.pieces(text_hash, text, piece_indices)

    prefixes = distinct_texts.selectExpr("owner", "posexplode(leads) AS (place, lead)")
    shared_prefixes = lookup_join(
        prefixes,
        store(prefixes.groupBy("lead").count().filter("count > 1").select("lead")),
        "lead",
        "left_semi",
    )
    candidates = store(
        shared_prefixes.groupBy("owner").agg(collect_set("place").alias("wanted"))
    )
    return _materialize_pieces(
        lookup_join(texts, candidates, "owner", "inner"), extract_candidate_pieces
    )


def _split_oversized_buckets(
    pieces: DataFrame, chunker: TextChunker, bucket_size: int
) -> DataFrame:
    """Split pieces, preserving their windows, until at most `bucket_size` share a prefix or it is a full window."""

    def split_pieces(skewed_pieces: DataFrame, n_windows: int) -> DataFrame:
        def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
            return (
                part
                for piece in read_pieces(batches)
                for part in piece.split(chunker.length, n_windows)
            )

        return _materialize_pieces(skewed_pieces, split_batches)

    non_skewed_dfs = []
    for n_windows in (
        n_windows
        for n_windows in _WINDOWS_PER_SPLIT_PIECE
        if n_windows <= chunker.length - chunker.lead_size
    ):
        prefix_counts = pieces.filter("lead IS NOT NULL").groupBy("lead").count()
        skewed_prefixes, metrics = store_with_metrics(
            prefix_counts.filter(col("count") > bucket_size).select("lead"),
            leads=count("*"),
        )
        if not metrics["leads"]:
            break
        non_skewed_dfs.append(lookup_join(pieces, skewed_prefixes, "lead", "left_anti"))
        pieces = split_pieces(
            lookup_join(pieces, skewed_prefixes, "lead", "left_semi"), n_windows
        )
    return reduce(DataFrame.unionByName, non_skewed_dfs, pieces)


def _find_repeats_by_range(
    pieces: DataFrame, min_bytes: int, bucket_size: int
) -> DataFrame:
    """Return (owner, start, end) for the repeated span of each piece that has one."""
    # Identical single-window pieces could overload one range, so salt their keys with the text hash and offset.
    salt = concat("owner", col("start").cast("string").cast("binary"))
    partition_key = when(
        col("lead_size") == min_bytes, concat("content", salt)
    ).otherwise(_lead())
    keyed_pieces = pieces.select(
        "owner", "start", "anchor", "content", partition_key.alias("key")
    )
    splitters = pieces.sparkSession.sparkContext.broadcast(
        _sample_splitters(keyed_pieces, bucket_size)
    )

    def assign_buckets(keys: pa.Array) -> list[set[int]]:
        return [
            {bisect_left(splitters.value, key), bisect_right(splitters.value, key)}
            for key in as_bytes(keys)
        ]

    def find_bucket_repeats(bucket: pa.Table) -> pa.Table:
        starts, ends = repeated_ranges(
            as_bytes(bucket["content"]), bucket["anchor"].to_numpy(), min_bytes
        )
        offsets = bucket["start"].to_numpy()
        return pa.table(
            {"owner": bucket["owner"], "start": offsets + starts, "end": offsets + ends}
        ).filter(ends > 0)

    bucket_ids = sliced_udf(
        keyed_pieces.sparkSession, assign_buckets, pa.list_(pa.int32())
    )("key")
    bucketed = keyed_pieces.withColumn("bucket", explode(bucket_ids)).drop("key")
    return bucketed.groupBy("bucket").applyInArrow(
        find_bucket_repeats, "owner binary, start long, end long"
    )


def _sample_splitters(keyed_pieces: DataFrame, bucket_size: int) -> list[bytes]:
    """Pick evenly spaced range boundaries from a sorted key sample. They affect load balance, never the result."""
    n_rows = keyed_pieces.count()
    n_partitions = int(
        keyed_pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Ranges are hash-partitioned, so the load is balanced only if each partition gets several.
    n_ranges = min(
        max(n_rows // bucket_size, min(4 * n_partitions, n_rows // _MIN_RANGE_SIZE)),
        MAX_SPLITTERS,
    )
    if n_ranges < 2:
        return []
    step = max(min(_SAMPLES_PER_SPLITTER, n_rows // n_ranges), 1)
    sample = store(
        keyed_pieces.filter(
            xxhash64("owner", "start") % max(n_rows // (n_ranges * step), 1) == 0
        ).select("key")
    )
    splitters = (
        sample.orderBy("key")
        .withColumn("rank", monotonically_increasing_id())
        .filter(col("rank") % step == 0)
    )
    return sorted(set(splitters.select("key").toArrow()["key"].to_pylist()))


def _lead() -> Column:
    return substring("content", col("anchor") + 1, col("lead_size"))


def _materialize_pieces(
    df: DataFrame,
    generate_pieces: Callable[[Iterator[pa.RecordBatch]], Iterator[Piece]],
) -> DataFrame:
    """Materialize pieces, combining duplicates map-side. Pieces with content get a prefix hash in `lead`."""

    def combine_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            combined_batch, batched(generate_pieces(batches), _COMBINE_BATCH_SIZE)
        )

    prefix_hash = when(col("content").isNotNull(), xxhash64(_lead()))
    return store(
        map_batches(df, combine_pieces, PIECES_SCHEMA).withColumn("lead", prefix_hash)
    )


def _remove_spans(texts: pa.Array, sorted_spans: pa.Array) -> list[tuple]:
    results = []
    for text, spans in zip(as_bytes(texts), sorted_spans.to_pylist()):
        merged_spans, kept_parts, offset = [], [], 0
        for span in spans or ():
            if not merged_spans or span["start"] > offset:
                kept_parts.append(text[offset : span["start"]])
                merged_spans.append(span)
            merged_spans[-1]["end"] = offset = max(offset, span["end"])
        results.append(
            (
                merged_spans,
                b"".join([*kept_parts, text[offset:]]) if merged_spans else None,
            )
        )
    return results
