"""Tests for the hashing, batch slicing and array helpers shared by the operators."""

import random
from itertools import accumulate

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest

from tests.llm.texts import documents
from wardclock.llm import hashing
from wardclock.llm.arrays import prefix_scan
from wardclock.llm.batches import batch_slices
from wardclock.llm.pii import find_pii

BYTE_FRAGMENTS = st.sampled_from(
    [b"a", b"b", b"\0", b"abcdefgh", b" ", b"\n", b"\x0b", b"\x1c", "é".encode()]
)


@given(st.lists(st.lists(BYTE_FRAGMENTS, max_size=30).map(b"".join), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes_per_text = hashing.word_hashes(texts)
    assert list(map(len, hashes_per_text)) == [len(text.split()) for text in texts]
    pairs = {
        pair
        for text, hashes in zip(texts, hashes_per_text)
        for pair in zip(text.split(), hashes.tolist())
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(st.lists(st.none() | st.text(max_size=300), max_size=40))
def test_batch_slices_cover_each_row_once_and_fit_size_limit_excluding_first_row(texts):
    batches = [
        texts[row_slice]
        for row_slice in batch_slices(pa.array(texts, pa.string()), size=400)
    ]
    assert [text for batch in batches for text in batch] == texts
    assert all(
        batch and sum(len((text or "").encode()) for text in batch[1:]) < 400
        for batch in batches
    )


def test_prefix_scan_accumulates_across_block_boundaries(spark):
    rng = random.Random(1)
    arrays = [
        [rng.randrange(9) for _ in range(size)] for size in (0, 1, 255, 256, 257, 1000)
    ]
    df = spark.createDataFrame(zip(arrays), "numbers array<int>")
    actual = df.select(
        prefix_scan(col("numbers")), prefix_scan(col("numbers"), greatest)
    ).collect()
    assert actual == [
        ([*accumulate(array, initial=0)], [*accumulate(array, max, initial=0)])
        for array in arrays
    ]


def test_filter_on_udf_output_does_not_evaluate_udf_twice(spark, capsys):
    find_pii(documents(spark, ["text"])).filter("size(pii_spans) > 0").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
