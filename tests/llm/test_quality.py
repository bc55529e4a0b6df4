"""Tests for quality metrics, boilerplate line removal and document filtering."""

from tests.llm import brute_force
from tests.llm.texts import (
    collect_sorted,
    preserves_conflicting_columns,
    generate_sentence,
    with_conflicting_columns,
)
from tests.rows import make_df
from wardclock.llm.quality import MEASURES, QualityRules, evaluate_quality

DOCUMENTS_WITH_SOURCE_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "source": "string",
}


def run_quality_rules(spark, rows, **thresholds):
    df = make_df(
        spark,
        DOCUMENTS_WITH_SOURCE_SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    return collect_sorted(
        evaluate_quality(df, QualityRules(max_line_documents=2, **thresholds))
    )


def test_removes_line_only_when_per_source_document_frequency_exceeds_threshold(
    spark, as_if_large
):
    bodies = [generate_sentence(seed, 60) for seed in range(9)]
    footers = ["© 2024 Élan  Press", "© 1999 élan press\r", " © 2024 ÉLAN\tPRESS"]
    rows = [
        (f"{footer}\n\n{body}\n{footer}", "three")
        for body, footer in zip(bodies[:3], footers)
    ]
    rows += [
        (f"{body}\n{footer}\n{footer}", "two")
        for body, footer in zip(bodies[3:5], footers)
    ]
    rows += [(f"{bodies[5]}\n{footers[0]}", "copies")] * 4
    rows += [(f"{body}\n{footers[0]}", None) for body in bodies[6:]]
    actual = run_quality_rules(spark, rows)
    assert [row.n_lines_removed for row in actual] == [
        2,
        2,
        2,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    expected_texts = (
        [f"\n{body}" for body in bodies[:3]]
        + [text for text, _ in rows[3:9]]
        + bodies[6:]
    )
    assert [row.clean_text for row in actual] == expected_texts
    assert all(
        row.kept and row.n_words_left == len(row.clean_text.split()) for row in actual
    )


def test_boilerplate_line_must_also_exceed_max_share_of_source_documents(spark):
    rows = [
        (
            generate_sentence(seed, 60) + "\nhalf" * (seed < 5) + "\nmost" * (seed < 6),
            "a",
        )
        for seed in range(10)
    ]
    first_row = run_quality_rules(spark, rows, max_line_share=0.5)[0]
    assert first_row.clean_text == f"{generate_sentence(0, 60)}\nhalf"


def test_flags_documents_with_too_few_words_after_boilerplate_removal(spark):
    word_counts = [(70, 30), (70, 29), (70, 0), (40, 25), (40, 24), (40, 5)]
    rows = [
        (
            f"{generate_sentence(n_header, n_header)}\n{generate_sentence(n_body, n_body)}",
            "a",
        )
        for n_header, n_body in word_counts
    ]
    actual = [
        (row.base_failed, row.depleted, row.kept)
        for row in run_quality_rules(spark, rows)
    ]
    kept_flags = (False, False, True)
    depleted_flags = (False, True, False)
    assert actual == [
        kept_flags,
        depleted_flags,
        depleted_flags,
        kept_flags,
        depleted_flags,
        (True, True, False),
    ]


def test_edge_case_rows_match_reference_metrics_and_preserve_columns(spark):
    passage = generate_sentence(1, 25)
    texts = [
        None,
        "",
        generate_sentence(2, 49),
        generate_sentence(2, 50),
        "a " * 60,
        "#*$%&|<>é😀\n\n\na\na\na ",
        generate_sentence(3, 300_000),
    ]
    texts += [
        f"{passage} {generate_sentence(4, 50)} {passage}",
        f"{passage} {generate_sentence(4, 49)} {passage}",
    ]
    df = with_conflicting_columns(
        make_df(
            spark,
            DOCUMENTS_WITH_SOURCE_SCHEMA,
            [(None, text, None) for text in texts] * 2,
        )
    )
    actual = evaluate_quality(df.selectExpr("*", "'replaced' AS kept")).collect()
    assert len(actual) == 2 * len(texts) and preserves_conflicting_columns(actual)
    for row in actual:
        assert (
            *(row[name] for name in MEASURES),
            row.base_failed,
        ) == brute_force.quality_measures(row.text)
        assert (row.kept, row.clean_text) == (not row.base_failed, row.text)
