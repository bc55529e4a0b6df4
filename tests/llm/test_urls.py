"""Tests for URL rules, the digest index and its join fallback. All URLs are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import preserves_conflicting_columns, with_conflicting_columns
from tests.rows import make_df
from wardclock.llm.digest_index import DigestIndex
from wardclock.llm.urls import ALLOW, BLOCK, Rule, evaluate_urls

BLOCKLIST_ENTRIES = [
    *["bad.example"] * 2,
    " HTTPS://Mixed.Example/Forum/ ",
    "deep.bad.example/a/b",
    "é.example",
    "",
    None,
]
RULES = [
    Rule(ALLOW, "bad.example", "/fine"),
    Rule(ALLOW, "a.tie", "/"),
    Rule(BLOCK, "tie", "/xy"),
]
EXPECTED_VERDICTS = {
    "http://bad.example": (None, "bad.example", BLOCK),
    "http://user:pw@WWW.Bad.example.:8080/x?y": (None, "bad.example", BLOCK),
    "http://bad.example/finest": ("bad.example/fine", "bad.example", ALLOW),
    "http://notbad.example/fine": (None, None, ALLOW),
    "http://bad.example.org/?bad.example": (None, None, ALLOW),
    "http://x.deep.bad.example/a/b/c": (None, "deep.bad.example/a/b", BLOCK),
    "http://mixed.example/Forum/1": (None, "mixed.example/Forum", BLOCK),
    "http://mixed.example/Forums": (None, None, ALLOW),
    "http://mixed.example/forum": (None, None, ALLOW),
    "http://é.example#": (None, "é.example", BLOCK),
    "http://a.tie/xyz": ("tie/xy", None, BLOCK),
    f"http://{'a.' * 100_000}bad.example{'/a' * 100_000}": (None, "bad.example", BLOCK),
    "bad.example": (None, None, ALLOW),
    "": (None, None, ALLOW),
    None: (None, None, ALLOW),
}


def make_single_column_df(spark, column_name, values):
    return make_df(spark, {column_name: "string"}, zip(values))


@pytest.mark.parametrize("max_index_bytes", [0, 1 << 20])
def test_index_lookup_and_join_return_same_verdicts(spark, max_index_bytes):
    pages_df = with_conflicting_columns(
        make_single_column_df(spark, "url", [*EXPECTED_VERDICTS, *EXPECTED_VERDICTS])
    ).selectExpr("*", "1 AS host")
    result = evaluate_urls(
        pages_df,
        make_single_column_df(spark, "entry", BLOCKLIST_ENTRIES),
        RULES,
        max_index_bytes,
    ).collect()
    assert {
        row.url: (row.rule, row.listed_as, row.verdict) for row in result
    } == EXPECTED_VERDICTS
    assert len(result) == 2 * len(EXPECTED_VERDICTS) and preserves_conflicting_columns(
        result
    )


def test_empty_blocklist_and_rules_allow_all_urls_without_shuffle(spark, capsys):
    verdicts_df = evaluate_urls(
        make_single_column_df(spark, "url", EXPECTED_VERDICTS),
        make_single_column_df(spark, "entry", []),
    )
    assert {row.verdict for row in verdicts_df.collect()} == {ALLOW}
    verdicts_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_stored_strings_resolve_hash_collisions_in_every_shard(spark):
    def make_colliding_digest(number):
        return (number % 8 - 4) << 61

    entries = [
        (f"é\n{number}", make_colliding_digest(number)) for number in range(0, 600, 3)
    ]
    index = DigestIndex.build(
        make_df(spark, {"entry": "string", "digest": "bigint"}, entries), shard_bits=2
    )
    match_mask = index.contains(
        make_colliding_digest(np.arange(600)),
        pa.array(f"é\n{number}" for number in range(600)),
    )
    assert len(index.file_names) == 4 and np.flatnonzero(match_mask).tolist() == list(
        range(0, 600, 3)
    )


def test_unknown_verdict_raises_value_error(spark):
    with pytest.raises(ValueError, match="maybe"):
        evaluate_urls(
            make_single_column_df(spark, "url", []),
            make_single_column_df(spark, "entry", []),
            [Rule("maybe", "com")],
        )
