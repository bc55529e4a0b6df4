"""Tests for conversation snapshot deduplication and chat template rendering. All chat turns are synthetic."""

import random
from itertools import cycle

import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import with_conflicting_columns
from tests.rows import make_df
from wardclock.llm.chat import ChatTemplate, format_conversations

TURNS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
MINIMAL_TEMPLATE = ChatTemplate(
    before_role="<",
    before_text=">",
    after_text=";",
    trained_role="bot",
    missing_role="?",
)


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_keeps_only_maximal_conversations_for_any_turn_numbering_and_part_size(
    spark, turns_per_part
):
    rng, turns = random.Random(5), []
    for conv_id in range(150):
        turn_numbers = sorted(rng.sample(range(-4, 16), rng.randint(1, 5)))
        turns += [
            (conv_id, *turn, rng.choice("aab"))
            for turn in zip(turn_numbers, cycle(["user", "assistant"]))
        ]
    rng.shuffle(turns)
    parts = format_conversations(
        make_df(spark, TURNS_SCHEMA, turns), turns_per_part=turns_per_part
    ).collect()
    merged = {}
    for row in sorted(parts):
        n_turns, _, text = merged.get(row.conv_id, (0, 0, ""))
        merged[row.conv_id] = (n_turns + row.n_turns, row.n_copies, text + row.text)
    assert_same_rows(
        [(conv_id, *conv) for conv_id, conv in merged.items()],
        brute_force.maximal_conversations(turns),
    )


def test_renders_edge_case_turns_with_training_spans(spark, capsys):
    long_text = "x" * 2_000_000
    turns = [
        *[
            (1, 0, "me", "é😀"),
            (1, 1, "bot", "yes"),
            (1, 1, "bot", "yes"),
            (1, None, "bot", None),
            (1, 2, None, "so"),
        ],
        *[(2, 7, "me", "é😀"), (None, 0, "me", "lost")],
        *[(3, 0, "me", "tie"), (3, 0, "bot", "tie")],
        *[(4, 0, "ab", "c"), (5, 0, "a", "bc"), (6, 0, "bot", long_text)],
    ]
    rendered_df = format_conversations(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, turns)), MINIMAL_TEMPLATE
    )
    actual = [
        (*row[:5], [row.text[start:end] for start, end in row.trained_spans])
        for row in rendered_df.collect()
    ]
    assert sorted(actual) == [
        (1, 0, 4, 1, "<me>é😀;<bot>yes;<?>so;<bot>;", ["yes;", ";"]),
        (3, 0, 2, 1, "<bot>tie;<me>tie;", ["tie;"]),
        (4, 0, 1, 1, "<ab>c;", []),
        (5, 0, 1, 1, "<a>bc;", []),
        (6, 0, 1, 1, f"<bot>{long_text};", [f"{long_text};"]),
    ]
    rendered_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_tied_and_null_turn_numbers_respect_part_size_limit(spark):
    turns = [
        (1, turn_number, "me", f"{turn_number} {index}")
        for turn_number in (0, None)
        for index in range(25)
    ]
    snapshot = [(2, *turn) for _, *turn in turns[:25]]
    df = make_df(
        spark, TURNS_SCHEMA, [*turns, *turns, *snapshot, *[(3, 0, "me", "again")] * 40]
    )
    *parts, deduplicated_row = sorted(
        format_conversations(df, MINIMAL_TEMPLATE, turns_per_part=8).collect()
    )
    assert [row[:3] for row in parts] == [
        (1, part, size) for part, size in enumerate([8] * 6 + [2])
    ]
    assert (
        "".join(row.text for row in parts)
        == min(format_conversations(df, MINIMAL_TEMPLATE).collect()).text
    )
    assert deduplicated_row[:5] == (3, 0, 1, 1, "<me>again;")
