"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random
import string

from tests.rows import make_df

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string"}
# Column names that collide with the operators' internal columns or need special handling in Spark.
CONFLICTING_COLUMNS = (
    "count",
    "key",
    "_key",
    "_salt",
    "_fields",
    "_version",
    "_findings",
    "_owner",
    "_spans",
    "_earlier",
    "a.b",
)


def documents(spark, texts):
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def generate_words(seed, count):
    """Generate a reproducible list of random words that differs for each seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def generate_sentence(seed, count):
    return " ".join(generate_words(seed, count))


def with_conflicting_columns(df):
    """Add each column in `CONFLICTING_COLUMNS`, using its name as a literal value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def preserves_conflicting_columns(rows):
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def collect_sorted(df, key="doc_id"):
    """Collect the DataFrame and return its rows sorted by `key`."""
    return sorted(df.collect(), key=lambda row: row[key])
