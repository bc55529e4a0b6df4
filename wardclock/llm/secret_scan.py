"""Detect and redact credentials using only built-in Spark expressions, without a shuffle.

Regex patterns match secrets with a known format. Keys with no recognizable name or prefix are detected by their
randomness: every other long token is run through the tests in `randomness` and flagged as a secret if it passes.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from wardclock.functions.columns import alias_columns
from wardclock.llm import randomness
from wardclock.llm.arrays import let, prefix_scan
from wardclock.operators.tuning import prevent_inlining

ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_LONG_HEX = "[0-9a-f]{24,}"


def find_secrets(
    documents: DataFrame,
    min_length: int = 20,
    false_discovery_rate: float = 0.02,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Scan the full `text` and add `secret_spans` and `redacted_text`, with one `placeholder` per merged span.

    A span is (start, end, kind, encoding, p_value), with offsets in code points and an exclusive end. Spans are
    sorted by start, then by kind in this order:

    - assign: a password, secret, token or API key assigned a value of six or more characters, including its name.
    - access: a cloud access key ID.
    - hex: 24 or more lowercase hex digits.
    - random: a token of at least `min_length` characters in a known encoding that the randomness tests don't
      reject, unless earlier spans cover it. The `false_discovery_rate` is controlled over the tokens of each
      text, so a text's result never depends on other rows. Only these spans have an encoding and a p-value.

    Spans of different kinds may overlap. A null text has no spans and stays null.
    """
    if min_length < 8:
        raise ValueError("Tokens under eight characters are too short to test.")
    text = col("text").cast("string")
    spans = _spans(coalesce(text, lit("")), min_length, false_discovery_rate)
    scanned = prevent_inlining(
        documents.withColumn("secret_spans", spans), "secret_spans"
    )
    return scanned.withColumn(
        "redacted_text", _redact_spans(text, col("secret_spans"), placeholder)
    )


def _spans(text: Column, min_length: int, false_discovery_rate: float) -> Column:
    def has_min_value_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["text"], _ASSIGNMENT, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def score_token(match: Column) -> Column:
        def build_random_span(encoding: Column) -> Column:
            span = _build_span(
                match,
                RANDOM,
                encoding,
                randomness.randomness_p_value(match["text"], encoding),
            )
            return when(encoding.isNotNull(), span)

        return let(randomness.infer_encoding(match["text"]), build_random_span)

    def make_span_builder(kind: str) -> Callable[[Column], Column]:
        return lambda match: _build_span(match, kind, lit(None), lit(None))

    tokens = array_compact(
        transform(_find_matches(text, f"[A-Za-z0-9+/_-]{{{min_length},}}"), score_token)
    )
    spans = concat(
        transform(
            F.filter(_find_matches(text, _ASSIGNMENT), has_min_value_length),
            make_span_builder(ASSIGN),
        ),
        transform(_find_matches(text, _ACCESS_KEY), make_span_builder(ACCESS)),
        transform(_find_matches(text, _LONG_HEX), make_span_builder(HEX)),
        randomness.filter_random_tokens(tokens, false_discovery_rate),
    )
    return transform(
        let(sort_array(spans), _drop_covered_tokens),
        lambda span: span.dropFields("rank"),
    )


def _build_span(match: Column, kind: str, encoding: Column, p_value: Column) -> Column:
    base_fields = alias_columns(
        start=match["start"],
        rank=lit(KINDS.index(kind)),
        end=match["end"],
        kind=lit(kind),
    )
    return struct(
        *base_fields,
        *alias_columns(
            encoding=encoding.cast("string"), p_value=p_value.cast("double")
        ),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the text, start and end of each match. Offsets are cumulative sums of the match and gap lengths."""

    def add_offsets(matches: Column) -> Column:
        gaps = when(
            size(matches) > 0, F.slice(split(text, pattern), 1, size(matches))
        ).otherwise(matches)
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return zip_with(matches, F.slice(ends, 2, size(matches)), build_match_struct)

    def build_match_struct(match: Column, end: Column) -> Column:
        return struct(*alias_columns(text=match, start=end - length(match), end=end))

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _drop_covered_tokens(spans: Column) -> Column:
    def keep_uncovered(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, index: (span["kind"] != RANDOM)
            | (span["end"] > max_ends[index]),
        )

    return let(prefix_scan(spans["end"], greatest), keep_uncovered)


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace spans with `placeholder`. Uses UTF-32 so that a slice's cost depends on its length, not its offset."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def redact_span(span: Column, index: Column) -> Column:
            return when(
                span["start"] >= max_ends[index],
                concat(slice_text(max_ends[index], span["start"]), lit(placeholder)),
            )

        tail = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, redact_span), ""), tail)

    running_max = prefix_scan(spans["end"], greatest)
    redacted = let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            running_max, lambda max_ends: build_redacted_text(utf32, max_ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
