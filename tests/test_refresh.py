"""Test refreshes end to end, through the CLI and the Python API."""

import csv
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows
from tests.rows import fixed_width_line, month, raw
from wardclock import schema, starter_lists
from wardclock.cli import main
from wardclock.jobs import legacy
from wardclock.sources.warehouse import Update, Warehouse
from wardclock.streaming.drop_folder import LOAD_LOG


def write_export(path, *rows, header=schema.RAW_HEADER):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([header, *map(dict.values, rows)])
    return str(path)


def read_table_from_path(path):
    """Read a Parquet table directly from its path, as an external tool would."""
    return list(map(dict.values, pq.read_table(path, partitioning=None).to_pylist()))


def read_export_from_path(path):
    """Read a CSV export directly from its path, as an external tool would."""
    part_files = sorted(Path(path).rglob("*.csv"))
    return [
        record
        for part_file in part_files
        for record in csv.DictReader(part_file.read_text().splitlines())
    ]


@pytest.fixture(scope="module")
def demo(spark, tmp_path_factory):
    """CSV and fixed-width inputs (20 hospitals, 25 months, 3 resubmissions), with the refresh output in `out`."""
    folder = tmp_path_factory.mktemp("demo")
    names = {key: name for name, key in starter_lists.HOSPITAL_ALIASES.items()}
    row_keys = list(
        product(
            names.values(),
            (f"{month(6 + i, 2024):%Y-%m}" for i in range(25)),
            schema.INDICATORS,
        )
    )
    rows = [raw(*row_key) for row_key in row_keys] + [
        raw(*row_key, hours="2.6") for row_key in row_keys[:3]
    ]
    write_export(folder / "csv" / "export.csv", *rows)
    (folder / "fixed-width").write_text("\n".join(map(fixed_width_line, rows)))
    assert main(["refresh", f"{folder}/csv", f"{folder}/out"]) == 0
    return folder


def test_export_is_sorted_and_readable_by_external_tools(spark, demo):
    records = read_export_from_path(demo / "out" / schema.MART_EXPORT)
    sort_keys = [(record["period_date"], record["hospital_name"]) for record in records]
    assert list(records[0]) == list(schema.MART)
    assert (
        sort_keys == sorted(sort_keys)
        and ("2024-07-01", "St. Michael's Hospital") in sort_keys
    )


def test_csv_and_fixed_width_produce_same_fact_table(spark, demo):
    assert (
        main(
            [
                "refresh",
                f"{demo}/fixed-width",
                f"{demo}/from-dump",
                "--source",
                "fixed-width",
            ]
        )
        == 0
    )
    csv_df, dump_df = (
        Warehouse(spark, f"{demo}/{name}").read(schema.FACT_TABLE)
        for name in ("out", "from-dump")
    )
    assert_same_rows(dump_df.collect(), csv_df.collect())


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (
            ["dashboard", "--region", "North", "--month", "Jan 2025"],
            "|North |2025-01-01 |Jan 2025",
        ),
        (["dashboard", "--month", "Jan 1999"], "Nothing was reported"),
        (["summary"], "|2026-07-01 |Jul 2026"),
        (
            [
                "sql",
                "SELECT count(*) FROM fact_ed_wait JOIN dim_hospital USING (hospital_key)",
            ],
            "|2000 ",
        ),
        (["status"], "OVERALL: PASS"),
    ],
)
def test_reporting_commands_print_expected_output(demo, capsys, command, shown):
    assert main([command[0], f"{demo}/out", *command[1:]]) == 0
    assert shown in capsys.readouterr().out


def test_convert_and_legacy_commands_process_fixed_width_dump(spark, demo, capsys):
    assert main(["convert", f"{demo}/fixed-width", f"{demo}/converted"]) == 0
    assert "Converted 2003 rows" in capsys.readouterr().out
    assert main(["convert", f"{demo}/fixed-width", f"{demo}/converted"]) == 2
    assert main(["legacy", f"{demo}/fixed-width", f"{demo}/old"]) == 0
    row_counts = Warehouse(spark, f"{demo}/old").current().row_counts
    assert row_counts == {
        legacy.TYPED: 2003,
        legacy.DEDUPLICATED: 2000,
        legacy.FLAGGED: 2000,
    }


def test_watch_loads_each_file_exactly_once_despite_special_filenames_and_crash(
    spark, tmp_path, monkeypatch
):
    command = ["watch", f"{tmp_path}/drop", f"{tmp_path}/out"]
    first_path = write_export(
        tmp_path / "drop" / "first one.csv", raw(), raw(period="soon"), raw("")
    )
    assert main(command) == 0
    Path(first_path).write_text("A file that has been loaded is not opened again.")
    write_export(tmp_path / "drop" / "_b.csv", raw())
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Update, "publish", lambda self: 1 / 0)
        main(command)
    for name in (".c.csv", "h 10:30.csv"):
        write_export(tmp_path / "drop" / name, raw())
    for name in ("empty one.csv", "_SUCCESS"):
        (tmp_path / "drop" / name).touch()
    assert main(command) == main(command) == 0
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    assert_same_rows(
        warehouse.read(LOAD_LOG).drop("missing_columns").collect(),
        [
            *[
                ("first one.csv", "loaded", 3, 2, 1),
                ("empty one.csv", "refused", 0, 0, 0),
            ],
            *(
                (name, "loaded", 1, 1, 1)
                for name in ("_b.csv", ".c.csv", "h 10:30.csv")
            ),
        ],
    )
    assert warehouse.read(schema.STAGING_TABLE).count() == 5
