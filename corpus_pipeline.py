"""Corpus preprocessing: quality filtering, near-duplicate removal, decontamination, secret redaction, tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
tokenization preserve the input schema and update `n_chars` when they modify the text. Extra columns pass through
regardless of their names, and empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    struct,
    when,
)

from wardclock.llm import bpe
from wardclock.llm.batches import store, store_at
from wardclock.llm.decontamination import find_contamination
from wardclock.llm.near_duplicates import drop_near_duplicates
from wardclock.llm.quality import evaluate_quality
from wardclock.llm.queries import default_tokenizer, read_table
from wardclock.llm.secret_scan import find_secrets
from wardclock.session import create_session
from wardclock.sources.files import require_not_exists


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines per source and drop documents that are short, repetitive or mostly boilerplate.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together, and rows with a null source are
    grouped as one source.
    """
    return _unpack_documents(
        evaluate_quality(_pack_documents(docs, "text", "source")).filter("kept"),
        col("clean_text"),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each cluster connected by Jaccard similarity >= 0.8 on five-word shingles.

    Rows with no words or a null doc_id are retained. Rows sharing a doc_id are deduplicated to one row.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark 13-grams cover at least 5% of the words.

    Null and empty texts are retained, and each row is evaluated independently.
    """
    flagged_df = find_contamination(
        _pack_documents(docs, "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    return flagged_df.filter("NOT contaminated").select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a placeholder. No rows are dropped, and null texts remain null."""
    return _unpack_documents(
        find_secrets(_pack_documents(docs, "text")), col("redacted_text")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning doc_id, token_ids, n_tokens and whether decoding reproduces the text.

    Null and empty texts produce no tokens.
    """
    encoded_df = bpe.encode(
        docs.select("doc_id", "text"), default_tokenizer(), round_trip=True
    )
    round_trips = col("decoded") == coalesce(col("text").cast("binary"), lit(b""))
    return encoded_df.select(
        "doc_id", "token_ids", "n_tokens", round_trips.alias("round_trips")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scans", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def run_and_save_stages(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like `run`, but save and return every stage's output by stage name. `output_dir` must not already exist."""
    require_not_exists(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        docs = results[name] = store_at(
            stage(spark, docs, sf_dir), f"{output_dir}/{name}"
        )
    return results


def main(arguments: Sequence[str] | None = None) -> None:
    """Prepare a corpus, and print how many documents each stage kept."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "input", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    options = parser.parse_args(arguments)
    for name, stage_df in run_and_save_stages(
        create_session(), options.input, options.output
    ).items():
        print(f"{name}: {stage_df.count()} documents")


def _pack_documents(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select the required columns and pack the full row into a `document` struct to avoid column name collisions."""
    return docs.select(*required_columns, struct("*").alias("document"))


def _unpack_documents(packed_df: DataFrame, new_text: Column) -> DataFrame:
    document = col("document").withField("text", new_text)
    if "n_chars" in (schema := packed_df.schema["document"].dataType).names:
        document = document.withField(
            "n_chars", length(new_text).cast(schema["n_chars"].dataType)
        )
    is_unchanged = new_text.eqNullSafe(col("text"))
    return packed_df.select(
        inline(array(when(is_unchanged, col("document")).otherwise(document)))
    )


if __name__ == "__main__":
    main()
