"""Detect benchmark contamination in a corpus to keep test data out of the training set.

Every word n-gram of the normalized questions and answers is added to an Aho-Corasick automaton. Each document is
normalized the same way and scanned once, regardless of the number of patterns, and matches are mapped back to
offsets in the original text. The corpus is not shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from wardclock.functions.columns import unique_column_name
from wardclock.llm.batches import (
    SPANS_TYPE,
    as_bytes,
    sliced_udf,
    store,
    store_with_metrics,
    with_struct_fields,
)
from wardclock.operators.lookup import lookup_join

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    value if _WORD.match(chr(value)) else 0x20 for value in range(256)
).lower()
_HITS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "hit_words": SPANS_TYPE,
        "hit_spans": SPANS_TYPE,
    }
)


def _split_normalized_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _to_automaton_input(words: list[bytes]) -> str:
    """Join words into a string with one character per byte. Surrounding spaces enforce whole-word matches."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


@dataclass(frozen=True)
class _BenchmarkScanner:
    """Matches documents against benchmark (item id, text) pairs. Each Python worker builds the automaton once."""

    items: Sequence[tuple[str | None, bytes]]
    window_words: int

    def scan(self, text: bytes, prior_hits: dict | None) -> tuple:
        """Scan `text` and return a `_HITS_TYPE` row, merged with `prior_hits` from other benchmark items."""
        words = _split_normalized_words(text)
        normalized = _to_automaton_input(words)
        matches = list(self._automaton.iter(normalized)) if len(self._automaton) else []
        if not matches and not prior_hits:
            return len(words), 0, [], [], []

        space_offsets = np.flatnonzero(
            np.frombuffer(normalized.encode("latin-1"), np.uint8) == 0x20
        )
        is_hit = np.zeros(len(words), bool)
        item_ids = set().union(*{ids for _, (_, ids) in matches})
        for end, (_, (size, _)) in zip(
            np.searchsorted(space_offsets, [offset for offset, _ in matches]), matches
        ):
            is_hit[end - size : end] = True
        if prior_hits:
            item_ids.update(prior_hits["item_ids"])
            for span in prior_hits["hit_words"]:
                is_hit[span["start"] : span["end"]] = True

        boundaries = np.flatnonzero(
            np.diff(is_hit, prepend=False, append=False)
        ).tolist()
        word_spans = list(zip(boundaries[0::2], boundaries[1::2]))
        word_offsets = [
            word.span() for word in _WORD.finditer(text.decode(errors="replace"))
        ]
        char_spans = [
            (word_offsets[start][0], word_offsets[end - 1][1])
            for start, end in word_spans
        ]
        return (
            len(words),
            np.count_nonzero(is_hit),
            sorted(item_ids - {None}),
            word_spans,
            char_spans,
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        item_ids_by_ngram = defaultdict(set)
        for item_id, text in self.items:
            words = _split_normalized_words(text)
            size = min(len(words), self.window_words)
            for start in range(len(words) - size + 1 if words else 0):
                item_ids_by_ngram[
                    _to_automaton_input(words[start : start + size]), size
                ].add(item_id)
        automaton = ahocorasick.Automaton()
        for (ngram, size), item_ids in item_ids_by_ngram.items():
            automaton.add_word(ngram, (size, frozenset(item_ids)))
        automaton.make_automaton()
        return automaton


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = 13,
    min_percent: int = 5,
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Add columns describing the n-gram overlap between each full `text` and `benchmark` (item_id, `text_columns`).

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    `window_words` consecutive words of one benchmark text, such as a question or answer, or the whole text if shorter.

    - n_words, n_hit: total and matched word counts; item_ids: sorted ids of the matched items, as strings.
    - hit_words, hit_spans: end-exclusive ranges of matched words, by word index and by code point offset.
    - contaminated: whether at least one word, and at least `min_percent` percent of all words, matched.

    Texts that are null or have no words never match, on either side. Rows sharing an item_id form one item. Items with
    a null id still match but are omitted from item_ids. An automaton uses about 600 times its text size in memory, so
    a benchmark larger than `automaton_bytes` is sharded. This costs one scan per shard plus a join and does not
    change the result.
    """
    texts = array(*(col(name).cast("string") for name in text_columns))
    items = benchmark.select(
        col("item_id").cast("string"), explode(texts).alias("text")
    ).filter("text != ''")
    items, metrics = store_with_metrics(
        items.distinct(), bytes=F.sum(octet_length("text"))
    )
    n_shards = max(math.ceil((metrics["bytes"] or 0) / automaton_bytes), 1)
    final_shard, *other_shards = (
        items.filter(pmod(xxhash64("item_id", "text"), n_shards) == i)
        for i in range(n_shards)
    )

    text = col("text").cast("string")
    join_key = unique_column_name("key", documents)
    prior_col = unique_column_name("earlier", documents)
    if other_shards:
        keyed_docs = documents.withColumn(join_key, md5(text))
        scan_input = lookup_join(
            keyed_docs,
            _hits_by_text(documents.select(text), other_shards, window_words).toDF(
                join_key, prior_col
            ),
            join_key,
        )
    else:
        scan_input = documents.withColumn(prior_col, lit(None).cast("boolean"))
    scanned = with_struct_fields(
        scan_input, _scan_for_hits(final_shard, window_words, text, col(prior_col))
    ).drop(join_key, prior_col)
    hit_count = col("n_hit")
    return scanned.withColumn(
        "contaminated",
        (hit_count > 0) & (100 * hit_count >= min_percent * col("n_words")),
    )


def _scan_for_hits(
    items: DataFrame, window_words: int, text: Column, prior_hits: Column
) -> Column:
    table = items.toArrow()
    scanner = _BenchmarkScanner(
        list(zip(table["item_id"].to_pylist(), as_bytes(table["text"]))), window_words
    )
    scanner_bc = items.sparkSession.sparkContext.broadcast(scanner)

    def scan_batch(texts: pa.Array, batch_prior_hits: pa.Array) -> list[tuple]:
        return list(
            map(scanner_bc.value.scan, as_bytes(texts), batch_prior_hits.to_pylist())
        )

    return sliced_udf(items.sparkSession, scan_batch, _HITS_TYPE)(text, prior_hits)


def _hits_by_text(
    texts: DataFrame, shards: Sequence[DataFrame], window_words: int
) -> DataFrame:
    """Return the matched word ranges and item ids across benchmark `shards`, keyed by each matching text's MD5."""

    def scan_shard(shard: DataFrame) -> DataFrame:
        scanned = with_struct_fields(
            texts,
            _scan_for_hits(shard, window_words, col("text"), lit(None).cast("boolean")),
        )
        return store(
            scanned.filter("n_hit > 0")
            .select(md5("text").alias("key"), "hit_words", "item_ids")
            .distinct()
        )

    hit_aggs = (
        flatten(collect_list(name)).alias(name) for name in ("hit_words", "item_ids")
    )
    return store(
        reduce(DataFrame.union, map(scan_shard, shards))
        .groupBy("key")
        .agg(struct(*hit_aggs).alias("hits"))
    )
