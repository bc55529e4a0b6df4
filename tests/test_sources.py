"""Test reading and writing the extract formats. All records, including malformed ones, are synthetic."""

import csv
import io
import random
import subprocess
import sys

import pytest

from tests.compare import assert_same_rows
from tests.rows import raw
from wardclock import schema
from wardclock.sources import scratch
from wardclock.sources.tables import read_table

HEADER = ",".join(schema.RAW_HEADER)
RECORD = ",".join(raw().values())


@pytest.fixture(scope="module")
def awkward_records():
    rng = random.Random(6)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "#",
        "é🏥",
        "NA",
        "null",
        "\t",
        "\0",
        "\x1a",
        "\ufeff",
    ]
    return [
        tuple("".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(9))
        for _ in range(500)
    ]


def test_reads_lookup_table_from_csv(spark, tmp_path):
    (tmp_path / "aliases.csv").write_text('alias_key,canonical_key\nelm,"elm, east"\n')
    assert_same_rows(
        read_table(spark, f"{tmp_path}/aliases.csv", schema.ALIASES).collect(),
        [("elm", "elm, east")],
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
