"""Integration tests for the corpus pipeline stages. The texts and the credential are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.brute_force import library_encoding
from tests.llm.texts import (
    preserves_conflicting_columns,
    generate_sentence,
    with_conflicting_columns,
)
from tests.rows import make_arrow_table
from wardclock.sources.scratch import materialize

CORPUS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
QUESTION = generate_sentence("question", 20)
TEXTS = {
    **{
        doc_id: f"{generate_sentence(doc_id, 80)}\nAll rights reserved"
        for doc_id in range(6)
    },
    10: "too short",
    11: None,
    20: generate_sentence(20, 200),
    21: generate_sentence(20, 199),
    30: f"{generate_sentence(30, 80)} {QUESTION}",
    31: f"{generate_sentence(31, 100_000)} {QUESTION}",
    40: f"{generate_sentence(40, 80)} password=hunter22",
    None: generate_sentence("no id", 80),
}
EXPECTED_TEXTS = {
    **{doc_id: generate_sentence(doc_id, 80) for doc_id in range(6)},
    **{doc_id: TEXTS[doc_id] for doc_id in (20, 31, None)},
    40: f"{generate_sentence(40, 80)} [SECRET]",
}


def write_tables(input_dir, texts):
    rows = [
        (doc_id, text, None, "site" if doc_id in range(6) else None, text and len(text))
        for doc_id, text in texts
    ]
    pq.write_table(
        make_arrow_table(CORPUS_SCHEMA, rows), input_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table({"item_id": "bigint", "text": "string"}, [(1, QUESTION)]),
        input_dir / "benchmark.parquet",
    )
    return str(input_dir)


def test_stages_filter_and_clean_documents_and_preserve_columns(spark, tmp_path):
    input_dir = write_tables(tmp_path, [*TEXTS.items(), (20, TEXTS[20])])
    docs = with_conflicting_columns(
        spark.read.parquet(f"{input_dir}/documents.parquet")
    )
    docs = docs.selectExpr(
        "*",
        *(
            f"7 AS {name}"
            for name in ("kept", "document", "contaminated", "redacted_text")
        ),
    )
    expected_dtypes = docs.dtypes
    expected_ids = [*TEXTS, 20]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [(10, 11), (20, 21), (30,), ()]
    ):
        docs = materialize(stage(spark, docs, input_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        rows = docs.collect()
        assert docs.dtypes == expected_dtypes and preserves_conflicting_columns(rows)
        assert sorted(str(row.doc_id) for row in rows) == sorted(map(str, expected_ids))
        assert all(
            row.n_chars == len(row.text) and row.kept == row.document == 7
            for row in rows
        )

    tokenized_rows = corpus_pipeline.tokenize(spark, docs, input_dir).collect()
    assert {
        row.doc_id: library_encoding().decode(row.token_ids) for row in tokenized_rows
    } == EXPECTED_TEXTS
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in tokenized_rows
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_keep_null_and_blank_texts(spark, tmp_path, stage):
    input_dir = write_tables(tmp_path, [(1, None), (2, None), (3, " ")])
    assert (
        stage(spark, spark.read.parquet(f"{input_dir}/documents.parquet"), input_dir)
        .toArrow()
        .num_rows
        == 3
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens", "round_trips"]
        and result_df.isEmpty()
    )


def test_cli_saves_every_stage_and_rejects_existing_output_dir(spark, tmp_path, capsys):
    arguments = [
        write_tables(
            tmp_path, [(doc_id, TEXTS[doc_id]) for doc_id in (10, 20, 21, 30)]
        ),
        f"{tmp_path}/out",
    ]
    corpus_pipeline.main(arguments)
    row_counts = {
        name: pq.read_table(tmp_path / "out" / name).num_rows
        for name, _ in corpus_pipeline.STAGES
    }
    assert list(row_counts.values()) == [3, 2, 1, 1, 1]
    assert capsys.readouterr().out.splitlines() == [
        f"{name}: {count} documents" for name, count in row_counts.items()
    ]
    with pytest.raises(FileExistsError):
        corpus_pipeline.main(arguments)
