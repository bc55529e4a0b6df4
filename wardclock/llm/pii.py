"""Detect and mask personally identifiable information (PII).

For each PII type, a regex finds candidate spans and a validator confirms them, using a checksum where one exists.
Context words then raise or lower the confidence score: nine digits that pass the Luhn check are weak evidence
alone, but after "SIN" they indicate a social insurance number. Every pattern runs in linear time on any input.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from wardclock.llm import checksums
from wardclock.llm.batches import as_strings, sliced_udf, with_struct_fields

_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_SUPPORT, _DOUBT = 0.35, 0.3
# Context words suggesting that a number identifies an object rather than a person.
_NON_PII_CONTEXT_WORDS = frozenset(
    "order invoice isbn sku serial version build tracking part model release doi ref".split()
)
_WORD = regex.compile(r"\p{L}+")
_DIGITS = "0123456789"
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_FINDINGS_TYPE = pa.struct(
    {"pii_spans": pa.list_(_SPAN_TYPE), "masked_text": pa.string()}
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """A regex-based detector for one PII type.

    A match of `pattern` that passes `is_valid` gets the base `score`, boosted if any of the space-separated
    `context` words appears nearby. If `certain` is set, matches are reported regardless of score. Texts that
    contain none of the characters in `needs` are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: str
    is_valid: Callable[[str], bool] = bool
    certain: bool = False
    needs: str = _DIGITS

    def find(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches, skipping those that fail validation."""
        if any(char in text for char in self.needs):
            for match in self._compiled.finditer(text):
                if self.is_valid(match[0]):
                    yield Span(
                        self.kind, *match.span(), self._score(text, *match.span())
                    )

    def _score(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(start - _CONTEXT_BEFORE, 0) : start]} {text[end : end + _CONTEXT_AFTER]}"
        words = set(_WORD.findall(context_text.lower()))
        has_pii_context = not words.isdisjoint(self.context.split())
        has_non_pii_context = not words.isdisjoint(_NON_PII_CONTEXT_WORDS)
        return round(
            min(
                max(
                    self.score
                    + _SUPPORT * has_pii_context
                    - _DOUBT * has_non_pii_context,
                    0.0,
                ),
                1.0,
            ),
            6,
        )

    @cached_property
    def _compiled(self) -> regex.Pattern:
        return regex.compile(self.pattern)


def _with_word_boundaries(pattern: str) -> str:
    """Wrap a pattern so that it does not match inside a longer word or number."""
    return rf"(?<![\w+]|\w[.:-])(?:{pattern})(?![.:-]?\w)"


def _iban_pattern(countries: str, length: int) -> str:
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"


# IBAN length -> space-separated country codes.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
_PHONE_CONTEXT_WORDS = (
    "phone telephone tel call mobile cell fax telefon téléphone teléfono"
)
_IP_CONTEXT_WORDS = "ip ipv address host client server login"

# (*SKIP) resumes the search after a run that failed to match, since retrying inside it would fail the same way.
CERTAIN_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        "email mail contact mailto courriel correo",
        certain=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9]+(*SKIP)(?:\.[0-9]++){3}",
        0.6,
        _IP_CONTEXT_WORDS,
        checksums.is_ipv4,
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.6,
        "card credit debit visa mastercard amex karte carte tarjeta",
        checksums.is_card_number,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        _PHONE_CONTEXT_WORDS,
        checksums.is_phone_number,
        certain=True,
        needs="+",
    ),
)
LIKELY_RECOGNIZERS = (
    Recognizer(
        "iban",
        "(?=[A-Z]{2}[0-9])"
        + _with_word_boundaries(
            "|".join(
                _iban_pattern(countries, length)
                for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
            )
        ),
        0.8,
        "iban bank account transfer konto compte cuenta",
        checksums.passes_mod_97,
    ),
    Recognizer(
        "ssn",
        _with_word_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        0.5,
        "ssn social security",
        checksums.is_social_security_number,
    ),
    Recognizer(
        "sin",
        _with_word_boundaries(r"[0-9]{3}([ -]?)[0-9]{3}\1[0-9]{3}"),
        0.25,
        "sin insurance assurance",
        checksums.passes_luhn,
    ),
    Recognizer(
        "health_number",
        _with_word_boundaries(r"[1-9][0-9]{3}([ -]?)[0-9]{3}\1[0-9]{3}(?:-[A-Z]{2})?"),
        0.25,
        "health ohip hcn patient santé",
        checksums.passes_luhn,
    ),
    Recognizer(
        "local_phone",
        _with_word_boundaries(r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"),
        0.4,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        _with_word_boundaries(r"[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){1,7}"),
        0.4,
        _IP_CONTEXT_WORDS,
        checksums.is_ipv6,
        needs=":",
    ),
)
RECOGNIZERS = CERTAIN_RECOGNIZERS + LIKELY_RECOGNIZERS


def find_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Scan each full `text`, adding `pii_spans` and a `masked_text` with placeholders such as [EMAIL].

    A span is (kind, start, end, score), with code point offsets and an exclusive end. Spans are ordered by
    recognizer, then by start. Spans from `certain` recognizers are always kept, even if they overlap. Other spans
    must reach `min_score` and not be fully covered by earlier ones. Overlapping spans share the placeholder of the
    span that starts first, with ties broken by recognizer order. A null text has no spans and stays null.
    """

    def detect_and_mask(texts: pa.Array) -> list[tuple]:
        detections = (
            (text, _spans(text, recognizers, min_score)) for text in as_strings(texts)
        )
        return [
            (spans, _mask_spans(text, spans) if spans else None)
            for text, spans in detections
        ]

    text = col("text").cast("string")
    annotated = with_struct_fields(
        documents,
        sliced_udf(documents.sparkSession, detect_and_mask, _FINDINGS_TYPE)(text),
    )
    return annotated.withColumn("masked_text", coalesce("masked_text", text))


def _spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> list[Span]:
    spans, covered = [], bytearray(len(text))
    for recognizer in recognizers:
        for span in recognizer.find(text):
            if recognizer.certain or (
                span.score >= min_score and not all(covered[span.start : span.end])
            ):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                spans.append(span)
    return spans


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join(parts) + text[offset:]
