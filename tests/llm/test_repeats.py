"""Tests for suffix sorting, text chunking and repeated-span removal, checked against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    documents,
    collect_sorted,
    preserves_conflicting_columns,
    generate_sentence,
    with_conflicting_columns,
)
from tests.rows import make_df
from wardclock.llm.repeats import remove_repeats
from wardclock.llm.suffix_pieces import TextChunker, combined_batch
from wardclock.llm.suffix_sort import multikey_quicksort


def assert_matches_brute_force(rows, length):
    expected = brute_force.remove_repeated_spans([row.text for row in rows], length)
    assert [
        (list(map(tuple, row.removed_spans)), row.kept_bytes) for row in rows
    ] == expected


def generate_texts_with_repeats(seed, count):
    """Generate texts that mix slices of shared passages with random noise, producing repeats of varying length."""
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abcé😀 ", k=150)) for _ in range(4)] + [
        "ab" * 75,
        "z" * 150,
    ]

    def generate_fragment():
        start = rng.randrange(100)
        noise = "".join(rng.choices("abcdefgh", k=rng.randrange(40)))
        return rng.choice(passages)[start : start + rng.randrange(90)] + noise

    return [
        "".join(generate_fragment() for _ in range(rng.randrange(5)))
        for _ in range(count)
    ]


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2**63, 2**64 - 1]), min_size=4, max_size=4),
        max_size=80,
    )
)
def test_multikey_quicksort_sorts(rows):
    order = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 4))
    assert sorted(order) == list(range(len(rows))) and [
        rows[index] for index in order
    ] == sorted(rows)


@given(st.text("ab", max_size=200), st.integers(1, 12), st.integers(0, 4))
def test_chunks_cover_each_window_once_and_equal_windows_share_anchor_offset(
    text, length, split_size
):
    data, chunker = text.encode(), TextChunker(length)
    chunks = list(chunker.pieces(b"", data, range(len(chunker.lead_hashes(data)))))
    if 0 < split_size <= length:
        chunks = [
            subchunk for chunk in chunks for subchunk in chunk.split(length, split_size)
        ]
    starts, offset_by_window = [], {}
    for chunk in chunks:
        assert chunk.content == data[chunk.start : chunk.end]
        for start in range(chunk.start, chunk.end - length + 1):
            offset = chunk.start + chunk.anchor - start
            assert (
                0 <= offset <= length - chunk.lead_size
                and offset_by_window.setdefault(data[start:][:length], offset) == offset
            )
            starts.append(start)
    assert starts == list(range(len(data) - length + 1))


def test_periodic_text_chunks_are_combined_into_few_rows():
    text, chunker = b"ab " * 50_000, TextChunker(400)
    chunks = list(chunker.pieces(b"", text, range(len(chunker.lead_hashes(text)))))
    combined = combined_batch(chunks).to_pylist()
    assert len(chunks) > 49_000 and len(combined) < 30
    assert set().union(*(range(row["start"], row["end"]) for row in combined)) == set(
        range(len(text))
    )


@pytest.mark.parametrize("length", [1, 9, 60])
def test_remove_repeats_matches_brute_force(spark, length):
    assert_matches_brute_force(
        collect_sorted(
            remove_repeats(
                documents(spark, generate_texts_with_repeats(length, 80)), length
            )
        ),
        length,
    )


def test_finds_all_repeats_with_skewed_keys_and_equal_suffixes_split_across_ranges(
    spark, as_if_large
):
    passage = generate_sentence(0, 8)
    texts = [
        f"{generate_sentence(seed, 3)}{passage}{generate_sentence(seed % 7, 3)}"
        for seed in range(1, 40)
    ] + generate_texts_with_repeats(1, 20)
    assert_matches_brute_force(
        collect_sorted(
            remove_repeats(documents(spark, texts), min_bytes=30, bucket_size=2)
        ),
        30,
    )


def test_remove_repeats_handles_edge_case_rows(spark):
    long_text = generate_sentence(1, 40_000)
    shared_text = generate_sentence(2, 100)[:400]
    short_text = generate_sentence(3, 100)[:399]
    rows = [
        (1, None),
        (2, ""),
        (3, short_text),
        (4, short_text),
        (5, f"{long_text}è{shared_text}|"),
        (None, f"¨{shared_text}"),
    ]
    rows += [
        (6, generate_sentence(4, 100)),
        (6, generate_sentence(4, 100)),
        (6, generate_sentence(5, 100)),
        (None, long_text[32_700:33_300]),
    ]
    rows += [
        (
            7,
            f"{generate_sentence(6, 9)}{'ab ' * 30_000}{generate_sentence(7, 9)}{'z' * 401}",
        )
    ]
    result = remove_repeats(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    ).collect()
    assert_matches_brute_force(result, 400)
    assert len(result) == len(rows) and preserves_conflicting_columns(result)
    assert sorted(row.kept_text for row in result if row.doc_id is None) == [
        "",
        "\ufffd",
    ]
