"""Tests for benchmark matches, their offsets in the original text, and benchmarks too large for one automaton."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.texts import (
    documents,
    collect_sorted,
    preserves_conflicting_columns,
    generate_sentence,
    with_conflicting_columns,
)
from tests.rows import make_df
from wardclock.llm.decontamination import find_contamination

BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}


@pytest.mark.parametrize("automaton_bytes", [120, 1 << 20])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    rng = random.Random(8)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "A", "ab", "é", "É", "7"]) + rng.choice(" ,_\n")
            for _ in range(n_words)
        )

    items = [
        (rng.choice([None, 2, 10, i]), generate_text(rng.randint(3, 8)))
        for i in range(20)
    ]
    items += [(30, None), (31, "?!"), items[0]]
    texts = [generate_text(rng.randrange(60)) for _ in range(150)] + [
        None,
        "",
        items[0][1],
        items[0][1],
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    actual = collect_sorted(
        find_contamination(
            docs, benchmark_df, window_words=4, automaton_bytes=automaton_bytes
        )
    )
    summaries = [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated) for row in actual
    ]
    assert summaries == brute_force.measure_contamination(
        texts, items, 4
    ) and preserves_conflicting_columns(actual)


def test_question_and_answer_hits_use_original_text_offsets(spark):
    schema = {"item_id": "string", "question": "string", "answer": "string"}
    benchmark_df = make_df(
        spark, schema, [("q1", "Où est le café?", "Behind the station")]
    )
    text = "😀😀 «x»\n\n  OÙ? Où...EST -- le\tcafé! Not behind the stations; BEHIND, the station."
    (row,) = find_contamination(
        documents(spark, [text]), benchmark_df, ["question", "answer"]
    ).collect()
    assert [text[start:end] for start, end in row.hit_spans] == [
        "Où...EST -- le\tcafé",
        "BEHIND, the station",
    ]
    assert (row.item_ids, row.hit_words) == (["q1"], [(3, 7), (11, 14)])


def test_flags_five_percent_overlap_and_finds_hits_at_end_of_long_text(spark):
    item = generate_sentence(0, 13)
    texts = [
        f"{generate_sentence(1, n_filler)} {item}" for n_filler in (247, 248, 300_000)
    ] + [generate_sentence(0, 12)]
    actual = collect_sorted(
        find_contamination(
            documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, [(1, item)])
        )
    )
    assert [(row.n_hit, row.contaminated) for row in actual] == [
        (13, True),
        (13, False),
        (13, False),
        (0, False),
    ]


def test_empty_benchmark_produces_no_hits(spark):
    (row,) = find_contamination(
        documents(spark, ["two words"]), make_df(spark, BENCHMARK_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.hit_spans, row.contaminated) == (
        2,
        0,
        [],
        False,
    )
