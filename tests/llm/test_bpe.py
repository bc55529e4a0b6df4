"""Tests that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import os
import random
import sys
import unicodedata
from functools import cache
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import library_encoding
from tests.llm.texts import (
    documents,
    collect_sorted,
    preserves_conflicting_columns,
    generate_sentence,
    with_conflicting_columns,
)
from wardclock.llm import bpe, pre_tokens
from wardclock.llm.perfect_hash import PerfectHash

RANK_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
SINGLE_BYTES = {bytes([value]): value for value in range(256)}
TEXT_FRAGMENTS = st.sampled_from(
    [*" \n\x1c\x85\u00a0é中😀7!", "  ", "'s", "'LL", "the", "ing", "aa"]
)


@cache
def tokenizer(file_name=RANK_FILES[0]):
    return bpe.Tokenizer.from_rank_file(Path(os.environ["TOKENIZER_DIR"]) / file_name)


def assert_matches_reference_tokenizer(texts, file_name=RANK_FILES[0]):
    token_ids = tokenizer(file_name).encode(texts)
    assert token_ids.to_pylist() == list(
        map(library_encoding(file_name).encode_ordinary, texts)
    )
    assert tokenizer(file_name).decode(token_ids).to_pylist() == [
        text.encode() for text in texts
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 1000])
def test_hash_is_minimal_and_perfect(size):
    keys = [b"%d" % i for i in range(size)]
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(size))


@pytest.mark.parametrize("file_name", RANK_FILES)
@settings(deadline=None)
@given(texts=st.lists(st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), max_size=5))
def test_encoding_matches_tiktoken(file_name, texts):
    assert_matches_reference_tokenizer(texts, file_name)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.text(" \n\u00a0'stlrevdmé7!😀", max_size=12), max_size=4))
def test_vectorized_split_matches_regex(texts):
    expected = [
        [match.encode() for match in regex.findall(pre_tokens.SPLIT_PATTERN, text)]
        for text in texts
    ]
    assert pre_tokens.split(texts).to_pylist() == expected
    assert (
        pre_tokens.split(texts, f"(?:{pre_tokens.SPLIT_PATTERN})").to_pylist()
        == expected
    )


def test_split_matches_tiktoken_across_unicode_categories():
    assigned = [
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    assert_matches_reference_tokenizer(
        [f"a{char}1 {char} !" for char in assigned[:12_000] + assigned[12_000::25]]
    )


def test_code_point_classification_matches_tiktoken():
    # Each of the three prefixes merges with any byte, so the ids show whether a character shares its pre-token.
    pairs = [bytes([prefix, value]) for prefix in b"a1!" for value in range(256)]
    ranks = SINGLE_BYTES | {pair: rank for rank, pair in enumerate(pairs, 256)}
    reference = tiktoken.Encoding(
        "pairs",
        pat_str=pre_tokens.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    characters = [
        char for char in map(chr, range(0x40000)) if unicodedata.category(char) != "Cs"
    ]
    for prefix in "a1!":
        texts = [prefix + char for char in characters]
        split_flags = (
            size == 2 for size in pre_tokens.split(texts).value_lengths().to_pylist()
        )
        assert not [
            text
            for text, is_split in zip(texts, split_flags)
            if is_split != (reference.encode_ordinary(text)[0] < 256)
        ]


def test_pattern_with_capture_groups_or_empty_matches_yields_full_pre_tokens():
    custom_tokenizer = bpe.Tokenizer(
        SINGLE_BYTES | {b"ab": 300, b"b ": 299}, r"(\w)+|(\s)*"
    )
    assert custom_tokenizer.encode(["ab ab", ""]).to_pylist() == [[300, 32, 300], []]


def test_long_pre_token_merges_match_tiktoken():
    assert_matches_reference_tokenizer(
        [
            "a" * 20_001,
            " " * 20_000,
            "".join(random.Random(6).choices("aeinrst", k=20_000)),
        ]
    )


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    custom_tokenizer = bpe.Tokenizer(
        SINGLE_BYTES | {b"bc": 300, b"ab": 301, b"aa": 302, b"xyz": 400}
    )
    expected = [[97, 300], [302, 97], [400], [120, 121, 122, 122]]
    assert (
        custom_tokenizer.encode(["abc", "aaa", "xyz", "xyzz"]).to_pylist() == expected
    )


@pytest.mark.parametrize(
    "ranks",
    [{b"a": 0}, SINGLE_BYTES | {b"ab": 7}, SINGLE_BYTES | {b"ab": bpe.MAX_TOKENS}],
)
def test_rejects_invalid_vocabularies(ranks):
    with pytest.raises(ValueError):
        bpe.Tokenizer(ranks)


def test_edge_case_rows_round_trip(spark):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "\0😀",
        "\0😀",
        generate_sentence(1, 100) * 3000,
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, texts)), tokenizer()
    )
    actual = collect_sorted(bpe.decode(encoded_df, tokenizer()))
    assert [row.decoded.decode() for row in actual] == [
        text or "" for text in texts
    ] and preserves_conflicting_columns(actual)
    assert [row.n_tokens for row in actual] == [
        len(library_encoding().encode_ordinary(text or "")) for text in texts
    ]


def test_out_of_vocabulary_ids_decode_to_null(spark):
    df = spark.createDataFrame(
        zip([[64, 65], [], None, [64, None], [-1], [50_256], [127]]),
        "token_ids array<int>",
    )
    actual = [row.decoded for row in bpe.decode(df, tokenizer()).collect()]
    assert actual == [b"ab", b"", None, None, None, None, b"\xc3"]
