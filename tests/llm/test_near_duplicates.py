"""Tests for MinHash signatures, the exact similarity join that backs up hub comparisons, and the resulting groups."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.brute_force import components
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    preserves_conflicting_columns,
    generate_words,
    generate_sentence,
    with_conflicting_columns,
)
from tests.rows import make_df
from wardclock.llm import near_duplicates
from wardclock.llm.minhash import BandedMinHash
from wardclock.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from wardclock.llm.set_join import apply_prefix_filter, links_in_buckets

SHINGLE_SETS_SCHEMA = "doc_id long, group long, shingles array<long>"


def generate_near_duplicate_texts(count):
    """Generate (doc_id, text) rows by mutating earlier texts, so similarities fall on both sides of the threshold."""
    rng = random.Random(3)
    texts = [generate_words(seed, 60) for seed in range(4)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(words))
            words[start : start + rng.randrange(3)] = generate_words(
                rng.random(), rng.randrange(2)
            )
        texts.append(words)
    return list(zip(rng.sample(range(-count, count), count), map(" ".join, texts)))


@pytest.mark.parametrize("size", [10, 100, 2000])
def test_signatures_estimate_jaccard_similarity_even_with_mostly_empty_bins(size):
    minhash = BandedMinHash(0.8)
    rng = np.random.default_rng(size)
    estimates = []
    for _ in range(200):
        values = rng.integers(0, 2**64, size, np.uint64)
        left = np.sort(values[size // 10 :])
        right = np.sort(values[: -size // 10])
        estimates.append(np.mean(minhash.signature(left) == minhash.signature(right)))
        assert set(minhash.buckets(left)) & set(minhash.buckets(right))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)


def test_groups_match_brute_force_with_large_table_plans(spark, as_if_large):
    rows = generate_near_duplicate_texts(300)
    groups_df = near_duplicate_groups(make_df(spark, DOCUMENTS_SCHEMA, rows))
    assert_same_rows(groups_df.collect(), brute_force.near_duplicates(rows, 5, 80))


def test_finds_all_near_duplicates_when_hub_matches_few_bucket_members(
    spark, monkeypatch
):
    class SingleBucketMinHash(BandedMinHash):
        """Worst-case LSH: all documents collide in one bucket with a single hub."""

        def buckets(self, shingles):
            return np.zeros(1, np.int64)

    monkeypatch.setattr(near_duplicates, "BandedMinHash", SingleBucketMinHash)
    rows = generate_near_duplicate_texts(120)
    groups_df = near_duplicate_groups(
        make_df(spark, DOCUMENTS_SCHEMA, rows), shingle_words=3, min_percent=85
    )
    assert_same_rows(groups_df.collect(), brute_force.near_duplicates(rows, 3, 85))


@pytest.fixture(scope="module")
def small_sets():
    """Return (doc_id, group, shingles) rows and the cross-group pairs with Jaccard similarity >= 0.8."""
    rng = random.Random(4)
    rows = [
        (doc_id, min(doc_id, 100), rng.sample(range(18), rng.randint(1, 14)))
        for doc_id in range(150)
    ]
    pairs = [(a, b) for a, b in combinations(rows, 2) if a[1] != b[1]]
    return rows, [
        (a, b)
        for a, b in pairs
        if 5 * len({*a[2]} & {*b[2]}) >= 4 * len({*a[2], *b[2]})
    ]


def test_prefix_filter_has_no_false_negatives(spark, small_sets):
    rows, similar_pairs = small_sets
    candidate_ids = {
        row.doc_id
        for row in apply_prefix_filter(
            spark.createDataFrame(rows, SHINGLE_SETS_SCHEMA), 80
        ).collect()
    }
    assert similar_pairs and candidate_ids >= {
        doc_id for pair in similar_pairs for doc_id, _, _ in pair
    }


def test_prefix_filter_prunes_documents_sharing_only_boilerplate(spark):
    rows = [
        (doc_id, doc_id, [*range(85), *range(100 * doc_id, 100 * doc_id + 15)])
        for doc_id in range(1, 500)
    ]
    assert apply_prefix_filter(
        spark.createDataFrame(rows, SHINGLE_SETS_SCHEMA), 80
    ).isEmpty()


@pytest.mark.parametrize("block", [20_000, 10**9])
def test_bucket_join_components_match_brute_force_for_any_block_size(
    spark, small_sets, block
):
    sets_df = spark.createDataFrame(small_sets[0], SHINGLE_SETS_SCHEMA)
    similar_pairs = small_sets[1]
    members_df = sets_df.selectExpr(
        "explode(array(1, 2)) AS bucket", "doc_id", "group", "size(shingles) AS size"
    )
    edges = list(map(tuple, links_in_buckets(members_df, sets_df, 80, block).collect()))
    assert components(edges) == components([(a[1], b[1]) for a, b in similar_pairs])


def test_grouping_uses_inclusive_threshold_and_handles_edge_case_rows(spark):
    words = generate_words(1, 10)
    long_text = generate_sentence(2, 200_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:8]).upper()),
        (3, " ".join(words[3:])),
    ]
    rows += [
        (4, None),
        (5, None),
        (6, " \n"),
        (7, long_text),
        (8, f"{long_text} more"),
        (None, long_text),
    ]
    rows += [(9, "é"), (9, "é"), (10, "É")]
    n_shingles = len(set(long_text.split()))
    expected = [
        (1, 10, 1, True),
        (2, 8, 1, False),
        (3, 7, 3, True),
        (4, 0, 4, True),
        (5, 0, 5, True),
        (6, 0, 6, True),
    ]
    expected += [
        (7, n_shingles, 7, True),
        (8, len({*long_text.split(), "more"}), 7, False),
        (None, n_shingles, None, True),
    ]
    expected += [(9, 1, 9, True), (9, 1, 9, True), (10, 1, 10, True)]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)),
        shingle_words=1,
    )
    assert_same_rows(groups_df.collect(), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (4, "A  B"),
        (5, "z"),
        (5, "y"),
        (6, None),
        (None, "a b"),
        (None, "a b"),
    ]
    df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).selectExpr(
        "1 AS kept", "*"
    )
    deduplicated_df = drop_near_duplicates(df)
    actual = deduplicated_df.collect()
    assert deduplicated_df.columns == df.columns and preserves_conflicting_columns(
        actual
    )
    assert_same_rows(
        [row[1:3] for row in actual],
        [(3, "a b"), (5, "y"), (6, None), (None, "a b"), (None, "a b")],
    )
