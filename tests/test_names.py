"""Test the alias utilities against brute force, and the name matcher on unseen names. All names are synthetic."""

import random
from collections import Counter
from itertools import product

import pytest

from tests import brute_force
from tests.compare import assert_same_rows
from tests.rows import make_df, raw
from wardclock import schema
from wardclock.names import aliases, matcher

ALIASES = {
    **{
        "ash gen": "ash general",
        "old ash": "ash gen",
        "asp general": "asp general",
        "élan": "élan clinic",
    },
    **{
        "loop a": "loop b",
        "loop b": "loop a",
        "into loop": "loop a",
        "x": "word " * 300 + "end",
    },
}
NAMES = [
    *(
        "Ash General",
        "ASH  genral",
        "ash genral",
        "ash genra",
        "ash egneral",
        "asx general",
        "sh genera",
        "elan",
    ),
    *(
        "loop c",
        "xy",
        "far from all",
        "far from al",
        "word " * 300 + "and",
        " ",
        "",
        None,
    ),
]
REPORTED_NAME_COUNTS = Counter(
    " ".join(name.lower().split()) for name in NAMES if name and name.strip()
)
LISTED = {*ALIASES, *ALIASES.values()}
UNLISTED = set(REPORTED_NAME_COUNTS) - LISTED


@pytest.fixture
def inputs(spark):
    return make_df(spark, schema.RAW, map(raw, NAMES)), make_df(
        spark, schema.ALIASES, ALIASES.items()
    )


def test_alias_chains_are_resolved_or_flagged_as_cycles(inputs):
    chains = {alias: brute_force.walk(ALIASES, alias) for alias in ALIASES}
    expected = [
        (alias, target, hops, "resolved" if target else "cycle")
        for alias, (target, hops) in chains.items()
    ]
    assert_same_rows(aliases.resolve_chains(inputs[1]).collect(), expected)


def test_suggests_nearest_listed_spelling(inputs):
    expected = []
    for name in UNLISTED:
        candidates = [
            (edits, listed)
            for _, listed, edits in brute_force.pairs_within_edit_distance(
                [name], LISTED, 2
            )
        ]
        edits, nearest = min(candidates, default=(None, None))
        expected.append(
            (
                name,
                REPORTED_NAME_COUNTS[name],
                nearest,
                edits,
                ALIASES.get(nearest, nearest),
            )
        )
    assert_same_rows(aliases.suggest_aliases(*inputs).collect(), expected)


def test_clusters_link_aliases_and_typos_transitively(inputs):
    typos = [
        pair[:2]
        for pair in brute_force.pairs_within_edit_distance(
            UNLISTED, LISTED | UNLISTED, 1
        )
    ]
    cluster_by_name = {
        name: name for name in LISTED | UNLISTED
    } | brute_force.components([*ALIASES.items(), *typos])
    sizes = Counter(cluster_by_name.values())
    expected = [
        (name, name in LISTED, key, sizes[key]) for name, key in cluster_by_name.items()
    ]
    assert_same_rows(aliases.cluster_spellings(*inputs).collect(), expected)


def test_matcher_links_unlisted_variants_and_leaves_unknown_hospitals_unmatched(spark):
    rng, rows, alias_rows, expected = random.Random(9), [], [], {}
    for i in range(300):
        place = " ".join(
            "".join(rng.choices("abcdefghiklmnoprstuvwy", k=6)) for _ in range(2)
        )
        name = f"{place} {rng.choice(['general hospital', 'medical centre', 'and district infirmary'])}"
        acronym = "".join(word[0] for word in name.split())
        variants = [f"{place} hosp", f"{acronym}-{i}x", name[:-5]]
        is_unknown, held_out = i % 10 == 0, variants[i % 3]
        alias_rows += [
            (variant, name)
            for variant in variants
            if variant != held_out and not is_unknown
        ]
        expected |= dict.fromkeys([name, *variants]) if is_unknown else {held_out: name}
        attributes = {"oh_region": f"Region {i % 6}", "peer_group": f"Kind {i % 5}"}
        rows += [raw(variant, **attributes) for variant in [name, *variants]]

    result = matcher.match_names(
        make_df(spark, schema.RAW, rows), make_df(spark, schema.ALIASES, alias_rows)
    ).collect()
    assert {row.unlisted_name for row in result} == set(expected)
    assert sum(
        row.suggested_key == expected[row.unlisted_name] for row in result
    ) >= 0.95 * len(result)
    assert (
        min(result[0].trial_precision, result[0].trial_recall) >= 0.9
        and result[0].learnt
    )


def test_matcher_handles_too_few_aliases_for_training(spark):
    raw_df = make_df(spark, schema.RAW, [raw("Ash Vale Gen"), raw("Elm"), raw(None)])
    result_df = matcher.match_names(
        raw_df, make_df(spark, schema.ALIASES, [("avg", "ash vale general")])
    )
    suggestions = result_df.select("unlisted_name", "suggested_key", "learnt").collect()
    assert_same_rows(
        suggestions, [("ash vale gen", "ash vale general", False), ("elm", None, False)]
    )


def test_matcher_finds_candidates_for_typos_and_names_without_unique_tokens(spark):
    names = list(
        product(
            ["north", "south", "east"],
            ["ash", "elm", "oak"],
            ["vale", "hill"],
            ["general", "clinic"],
        )
    )
    alias_rows = [(" ".join(tokens), " ".join(tokens)) for tokens in names] + [
        ("loop", "pool"),
        ("pool", "loop"),
    ]
    expected = {" ".join(reversed(tokens)): " ".join(tokens) for tokens in names} | {
        "looop": "pool"
    }
    df = matcher.match_names(
        make_df(spark, schema.RAW, map(raw, expected)),
        make_df(spark, schema.ALIASES, alias_rows),
    )
    assert dict(df.select("unlisted_name", "candidate").collect()) == expected
