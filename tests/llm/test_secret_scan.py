"""Tests for secret patterns, randomness checks and redaction. All credentials are synthetic."""

import math
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.texts import (
    documents,
    collect_sorted,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from wardclock.llm import randomness
from wardclock.llm.secret_scan import RANDOM, find_secrets

KEY = "".join(random.Random(1).choices(randomness.ALPHABETS["base62"], k=40))
HEX_KEY = "".join(random.Random(1).choices(randomness.ALPHABETS["hex"], k=40))
NON_RANDOM_TOKENS = [
    "internationalisationalisation",
    "getUserAccountByIdentifier2FromRemoteServer",
    "com/en/2024/some-long-article-title",
    "src/main/java/org/Example2/internal/utilities",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "aB3aB3aB3aB3aB3aB3aB3aB3aB3aB3",
    "XXXXXXXXXXXXXXXXXXXXXXXXXXXXXX2",
    "123456789012345678901",
]
REDACTION_CASES = {
    f"😀 sent {KEY}, \ufeffthen é {KEY}\ufeff.": "😀 sent [SECRET], \ufeffthen é [SECRET]\ufeff.",
    f"TOKEN: {HEX_KEY} rest": "[SECRET] rest",
    f"{HEX_KEY}": "[SECRET]",
    "password=short but api_key = 'longer'": "password=short but [SECRET]'",
    "token: token: abcdefg": "token: token: abcdefg",
    "": "",
    None: None,
} | {text: text for text in NON_RANDOM_TOKENS}


def test_redacts_secrets_and_preserves_non_random_tokens(spark, capsys):
    redacted_df = find_secrets(
        with_conflicting_columns(documents(spark, [*REDACTION_CASES, *REDACTION_CASES]))
    )
    result = redacted_df.collect()
    assert {row.text: row.redacted_text for row in result} == REDACTION_CASES
    assert len(result) == 2 * len(REDACTION_CASES) and preserves_conflicting_columns(
        result
    )
    redacted_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_pattern_spans_match_brute_force_even_with_thousands_of_matches(spark):
    rng = random.Random(9)
    parts = [
        *"=: '😀\n",
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "AKIA",
        "0123456789AB",
        "abcdef012345",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)]
    texts.append(f"é {'a' * 24}" * 5000)
    for row in find_secrets(documents(spark, texts)).collect():
        spans = [
            (span.kind, span.start, span.end)
            for span in row.secret_spans
            if span.kind != RANDOM
        ]
        assert spans == brute_force.find_secret_spans(row.text)
        redacted_offsets = {
            offset
            for span in row.secret_spans
            for offset in range(span.start, span.end)
        }
        remaining_text = "".join(
            character
            for offset, character in enumerate(row.text)
            if offset not in redacted_offsets
        )
        assert row.redacted_text.replace("[SECRET]", "") == remaining_text


def test_detects_random_keys_with_high_recall_across_encodings(spark):
    rng = random.Random(10)
    encodings = [name for name in randomness.ALPHABETS if name != "hex"]
    sizes = [32, 200] * 100
    keys = [
        (name, rng.choices(randomness.ALPHABETS[name], k=size))
        for name in encodings
        for size in sizes
    ]
    result = collect_sorted(
        find_secrets(documents(spark, [f"see {''.join(key)}." for _, key in keys]))
    )
    for encoding in encodings:
        key_spans = [
            (key, row.secret_spans)
            for (name, key), row in zip(keys, result)
            if name == encoding
        ]
        detected = [
            span
            for key, spans in key_spans
            for span in spans
            if (span.start, span.end) == (4, 4 + len(key))
        ]
        assert len(detected) >= 0.94 * len(key_spans)
        assert sum(span.encoding == encoding for span in detected) >= 0.75 * len(
            detected
        )


def test_very_long_tokens_are_evaluated_without_truncation(spark):
    key = "".join(random.Random(11).choices(randomness.ALPHABETS["base64"], k=60_000))
    token_with_periodic_suffix = key[:50_000] + "aB3" * 3000
    result = collect_sorted(
        find_secrets(documents(spark, [f"data {key}.", token_with_periodic_suffix]))
    )
    assert [row.redacted_text for row in result] == [
        "data [SECRET].",
        token_with_periodic_suffix,
    ]


def test_randomness_statistics_match_textbook_values(spark):
    symbols = lit([0, 1, 2, 3, 3, 3, 3, 3])
    alphabet_size = lit(4)
    scorers = (
        randomness.uniformity_score,
        randomness.runs_score,
        randomness.serial_correlation_score,
    )
    scores_df = spark.range(1).select(
        *(scorer(symbols, alphabet_size) for scorer in scorers),
        randomness.two_sided_p_value(lit(-1.96)),
    )
    # Bin counts are 2 and 6 (expected 4); one of seven transitions crosses the midpoint; lag-1 products sum to 10.25.
    uniformity = (2 ** (1 / 3) - 7 / 9) / math.sqrt(2 / 9)
    assert scores_df.first() == pytest.approx(
        (uniformity, -5 / math.sqrt(7), 10.25 / 1.25 / math.sqrt(7), 0.05), abs=1e-4
    )


def test_random_token_filter_applies_step_up_correction_and_favours_long_tokens(spark):
    token_groups = [
        [(0, 20, 0.04), (0, 20, 0.9)],
        [(0, 20, 0.04), (0, 20, 0.045)],
        [(0, 20, 0.03), (0, 180, 0.03)],
        [],
    ]
    df = spark.createDataFrame(
        zip(token_groups),
        "tokens array<struct<start: long, end: long, p_value: double>>",
    )
    result = [
        row[0]
        for row in df.select(
            randomness.filter_random_tokens(col("tokens"), 0.05)
        ).collect()
    ]
    assert result == [token_groups[0], [], [(0, 180, 0.03)], []]
