"""Queries that run each operator with production settings. Each takes (spark, folder) and reads Parquet tables.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, toxic), `benchmark` (item_id, text),
`pages` (page_id, url) and `conversations` (conv_id, turn, role, text). Where an operator returns full texts
or lists of ids, its query reports their SHA-256 instead, so that two runs can be compared cheaply.
"""

import os
from collections.abc import Sequence
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from wardclock.functions.columns import alias_columns
from wardclock.llm import bpe, pii, quality, secret_scan
from wardclock.llm.chat import format_conversations
from wardclock.llm.decontamination import find_contamination
from wardclock.llm.near_duplicates import near_duplicate_groups
from wardclock.llm.repeats import remove_repeats
from wardclock.llm.toxicity import score_toxicity, train_toxicity
from wardclock.llm.urls import ALLOW, BLOCK, Rule, evaluate_urls
from wardclock.operators.lookup import lookup_join
from wardclock.operators.tuning import (
    estimate_input_bytes,
    repartition_unsplittable_files,
)

RANK_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

_ROW_GROUP_BYTES = 128 << 20
# At two numbers per row, a few million labels fit on any executor. Broadcasting them avoids shuffling the texts.
_BROADCAST_LABEL_BYTES = 16 << 20


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `folder`, repartitioning a single small file that would otherwise run as one task."""
    df = spark.read.parquet(f"{folder}/{table_name}.parquet")
    return (
        repartition_unsplittable_files(df)
        if estimate_input_bytes(df) < _ROW_GROUP_BYTES
        else df
    )


@cache
def default_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """Load the 50,000-token byte-level BPE tokenizer from `folder`, which defaults to $TOKENIZER_DIR."""
    return bpe.Tokenizer.from_rank_file(
        Path(folder or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=3, min_percent=85
    )


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any that is a prefix of a longer one."""
    return format_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate removal counts and filter flags."""
    verdict_cols = (
        "base_failed",
        "kept",
        "depleted",
        "n_lines_removed",
        "n_words_left",
    )
    return quality.evaluate_quality(read_table(spark, folder, "documents")).select(
        "doc_id", *quality.MEASURES, *verdict_cols
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the `held_out` third of the labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    labels = (
        spark.read.parquet(f"{folder}/labels.parquet")
        .filter(~held_out)
        .select("doc_id", "toxic")
    )
    model = train_toxicity(
        lookup_join(documents, labels, "doc_id", "inner", _BROADCAST_LABEL_BYTES)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    encoded = bpe.encode(
        read_table(spark, folder, "documents"),
        default_tokenizer(tokenizer_folder),
        round_trip=True,
    )
    token_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    digests = alias_columns(
        ids_sha256=_sha256(token_ids), decoded_sha256=_sha256(col("decoded"))
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's email, IP address, card and phone number counts, along with all its PII spans."""
    annotated = pii.find_pii(read_table(spark, folder, "documents"))
    return annotated.select(
        "doc_id",
        *_span_report(
            col("pii_spans"),
            [recognizer.kind for recognizer in pii.CERTAIN_RECOGNIZERS],
        ),
    )


def repeat_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is in duplicate substrings of 400+ bytes, with a digest of the remainder."""
    n_bytes = zeroifnull(octet_length(col("text").cast("string"))).cast("long")
    return remove_repeats(read_table(spark, folder, "documents"), min_bytes=400).select(
        "doc_id",
        *alias_columns(
            n_bytes=n_bytes,
            n_removed=n_bytes - length("kept_bytes"),
            n_spans=size("removed_spans").cast("long"),
        ),
        *alias_columns(kept_sha256=_sha256(col("kept_bytes"))),
    )


def url_verdicts(spark: SparkSession, folder: str, blocklist: DataFrame) -> DataFrame:
    """Evaluate each page's URL against `URL_RULES`, falling back to matching the blocklist's `entry` column."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return evaluate_urls(pages, blocklist, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "listed_as"
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and summarize the matched items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    item_cols = alias_columns(
        n_items=size("item_ids").cast("long"),
        items_sha256=_sha256(array_join("item_ids", ",")),
    )
    annotated = find_contamination(read_table(spark, folder, "documents"), benchmark)
    return annotated.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by pattern, and the spans of those secrets and of random-looking tokens."""
    annotated = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    pattern_kinds = (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)
    return annotated.select("doc_id", *_span_report(col("secret_spans"), pattern_kinds))


def _span_report(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build summary columns: a count per base kind, a digest of those spans, and all spans as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    counts = {
        f"n_{kind}": size(filter_by_kind(kind)).cast("long") for kind in base_kinds
    }
    return alias_columns(
        **counts,
        base_sha256=_sha256(format_spans(filter_by_kind(*base_kinds))),
        spans=format_spans(spans),
    )


def _sha256(content: Column) -> Column:
    return sha2(content.cast("binary"), 256)
