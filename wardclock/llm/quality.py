"""Quality filters for short or repetitive texts and per-host boilerplate lines.

Menus, footers and licence notices appear as lines shared by many documents from the same host. These lines are
removed, and documents that are mostly boilerplate are rejected. Texts are read once to hash their lines. The hashes
are counted with partial aggregation, so neither a large host nor a very common line causes task skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    md5,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from wardclock.functions.columns import alias_columns, unique_column_name
from wardclock.llm.arrays import let
from wardclock.llm.batches import (
    as_bytes,
    sliced_udf,
    store,
    flatten_struct,
    with_struct_fields,
)
from wardclock.llm.hashing import is_duplicated, window_hashes, word_hashes
from wardclock.operators.lookup import lookup_join

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")
_REPEAT_WINDOW = 3
_LINE_TYPE = pa.struct({"number": pa.int32(), "key": pa.int64(), "words": pa.int32()})
_PROFILE_TYPE = pa.struct(
    dict.fromkeys(MEASURES, pa.int64()) | {"lines": pa.list_(_LINE_TYPE)}
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `evaluate_quality`.

    A text fails the base checks if it has fewer than `min_words` words, or more than `max_repeat_percent` of them
    are in repeated n-grams. A line is removed as boilerplate if the number of a host's documents containing it
    exceeds both `max_line_documents` and `max_line_share` of that host's total. A text with lines removed is
    flagged `depleted` if fewer than `min_words_left` words, or less than `min_percent_left` of its words, remain.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.002
    min_words_left: int = 25
    min_percent_left: int = 30


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Add quality metrics for each full `text`, a `clean_text` without the host's boilerplate, and filter flags.

    - n_words: count of words, split on ASCII whitespace. word_chars: count of code points in those words.
    - n_symbols: count of `#*$%&|<>` characters. n_dup_lines: count of non-blank lines equal to an earlier line.
    - n_repeat_words: count of words covered by a trigram that occurs more than once in the text.
    - n_lines_removed, n_words_left and clean_text: the result of boilerplate removal. Lines are compared
      after lowercasing, collapsing whitespace and mapping all digits to zero. Blank lines are preserved.
    - base_failed and depleted: see `QualityRules`. kept: true if neither flag is set.

    Identical texts from the same host, including duplicate rows, count as one document and get the same result;
    the output is not deduplicated. Null hosts are grouped together. A null text has no words, fails, and stays null.
    """
    text = col("text").cast("string")
    host_key = xxhash64(col(host_col).cast("string"))
    doc_hash = unhex(md5(concat_ws(" ", host_key, text)))
    join_key = unique_column_name("version", documents)
    result_col = unique_column_name("findings", documents)

    profile = sliced_udf(documents.sparkSession, _profile_batch, _PROFILE_TYPE)("text")
    profiles = with_struct_fields(
        documents.select(*alias_columns(host=host_key, version=doc_hash, text=text)),
        profile,
    )
    profiles = store(profiles.drop("text").dropDuplicates(["version"]))
    verdicts = store(_compute_verdicts(profiles, rules))

    verdict_lookup = verdicts.select(
        col("version").alias(join_key),
        struct(*verdicts.drop("version").columns).alias(result_col),
    )
    joined = lookup_join(
        documents.withColumn(join_key, doc_hash), verdict_lookup, join_key
    ).drop(join_key)
    clean_text = _remove_lines(text, col(result_col)["removed"])
    result_struct = (
        col(result_col).withField("clean_text", clean_text).dropFields("removed")
    )
    return flatten_struct(joined.withColumn(result_col, result_struct), result_col)


def _compute_verdicts(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    lines = profiles.select("host", "version", inline("lines"))
    removal_stats = (
        lookup_join(
            lines,
            store(_find_boilerplate_lines(profiles, rules)),
            ["host", "key"],
            "left_semi",
        )
        .groupBy("version")
        .agg(
            *alias_columns(
                removed=collect_list("number"),
                lines_lost=count("*"),
                words_lost=F.sum("words"),
            )
        )
    )
    n_words = col("n_words")
    n_remaining = col("n_words") - zeroifnull("words_lost")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (n_remaining < n_words) & (
        (n_remaining < rules.min_words_left)
        | (100 * n_remaining < rules.min_percent_left * n_words)
    )
    return profiles.join(removal_stats, "version", "left").select(
        "version",
        "removed",
        *MEASURES,
        *alias_columns(
            base_failed=base_failed, kept=~base_failed & ~depleted, depleted=depleted
        ),
        *alias_columns(
            n_lines_removed=zeroifnull("lines_lost"), n_words_left=n_remaining
        ),
    )


def _find_boilerplate_lines(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    distinct_doc_lines = profiles.select(
        "host", explode(array_distinct("lines.key")).alias("key")
    )
    frequent_lines = (
        distinct_doc_lines.groupBy("host", "key")
        .count()
        .filter(col("count") > rules.max_line_documents)
    )
    host_doc_counts = profiles.groupBy("host").agg(count("*").alias("documents"))
    boilerplate = lookup_join(frequent_lines, host_doc_counts, "host", "inner").filter(
        col("count") > rules.max_line_share * col("documents")
    )
    return boilerplate.select("host", "key")


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(line_indices.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )


def _profile_batch(column: pa.Array) -> list[tuple]:
    texts = as_bytes(column)
    return list(map(_profile_text, texts, word_hashes(texts)))


def _profile_text(text: bytes, words: np.ndarray) -> tuple:
    normalised = (
        text.decode(errors="replace").lower().encode().translate(_DIGITS_AS_ZERO)
    )
    lines = [
        (index, xxh3_64_intdigest(b" ".join(line_words)) - 2**63, len(line_words))
        for index, line in enumerate(normalised.split(b"\n"))
        if (line_words := line.split())
    ]
    in_repeat = np.zeros(len(words), bool)
    repeat_starts = np.flatnonzero(is_duplicated(window_hashes(words, _REPEAT_WINDOW)))
    in_repeat[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return (
        len(words),
        len(text.translate(None, _WHITE_SPACE + _UTF8_CONTINUATIONS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len({line for line in text.split(b"\n") if line.strip()}),
        np.count_nonzero(in_repeat),
        lines,
    )
