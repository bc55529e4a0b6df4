"""Tests for atomic multi-table publishing, incremental updates and file cleanup."""

import random
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.rows import make_df
from wardclock.jobs.change_log import ChangeLog
from wardclock.sources.files import HadoopFileSystem
from wardclock.sources.warehouse import Update, Warehouse

MONTHLY_SCHEMA = {"id": "int", "reporting_period": "string", "value": "int"}


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def read_ids_from_path(path):
    """Read sorted IDs directly from Parquet, bypassing the warehouse as an external tool would."""
    return sorted(pq.read_table(path)["id"].to_pylist())


def data_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def test_failed_update_rolls_back_and_cleans_up(spark, warehouse):
    warehouse.replace("first", spark.range(1))
    with pytest.raises(ZeroDivisionError), warehouse.update() as update:
        update.replace("first", spark.range(5))
        update.replace("second", spark.range(5))
        raise ZeroDivisionError
    assert (
        collect_ids(warehouse.read("first"))
        == read_ids_from_path(warehouse.path("first"))
        == [0]
    )
    assert not warehouse.current().has("second")
    assert warehouse.unused_folders() == []


@pytest.mark.parametrize("renames_made", range(5))
def test_next_reader_completes_update_interrupted_between_renames(
    spark, warehouse, monkeypatch, renames_made
):
    def publish(row_count):
        with warehouse.update() as update:
            update.replace("first", spark.range(row_count, numPartitions=1))
            update.replace("second", spark.range(row_count, numPartitions=1))

    publish(1)
    original_rename = HadoopFileSystem.rename_once
    attempts = count()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            HadoopFileSystem,
            "rename_once",
            lambda *args: (
                original_rename(*args) if next(attempts) < renames_made else 1 / 0
            ),
        )
        publish(2)
    assert Warehouse(spark, warehouse.root).version() == 2
    assert (
        read_ids_from_path(warehouse.path("first"))
        == read_ids_from_path(warehouse.path("second"))
        == [0, 1]
    )


def test_stale_writer_fails_after_concurrent_commit(spark, warehouse):
    stale_update = Update(warehouse)
    warehouse.replace("table", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_update.publish()


def test_checkpoint_resumes_only_for_unfinished_run_with_same_id(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.update("july") as update:
        update.replace("saved", spark.range(2))
        update.save()
        update.replace("unsaved", spark.range(2))
        raise ZeroDivisionError
    assert not Update(warehouse, "august").resumed and not Update(warehouse).resumed
    with warehouse.update("july") as update:
        assert update.resumed and not update.has("unsaved")
    assert collect_ids(warehouse.read("saved")) == [0, 1]
    assert not Update(warehouse, "july").resumed


def test_appended_rows_are_visible_within_update_and_after_commit(spark, warehouse):
    for start in (0, 4):
        with warehouse.update() as update:
            update.append("table", spark.range(start, start + 2))
            update.append("table", spark.range(start + 2, start + 4))
            assert collect_ids(update.read("table")) == list(range(start + 4))
    assert read_ids_from_path(warehouse.path("table")) == list(range(8))
    assert warehouse.current().row_counts == {"table": 8}


def test_files_from_another_run_are_archived_not_deleted(spark, warehouse):
    Warehouse(spark, warehouse.root).replace("table", spark.range(1))
    with warehouse.update() as update:
        update.append("table", spark.range(7, 8))
    for row_count in (2, 3, 4):
        warehouse.replace("table", spark.range(row_count))
    (archive_dir,) = warehouse.unused_folders()
    assert read_ids_from_path(f"{archive_dir}/table") == [0, 7]
    assert read_ids_from_path(warehouse.path("table")) == [0, 1, 2, 3]


@pytest.mark.parametrize("by_month", [True, False])
def test_replace_months_overwrites_months_and_preserves_partitioning(
    spark, warehouse, by_month
):
    initial_rows = [(1, "202401", 0), (2, "202402", 0), (3, "202403", 0)]
    warehouse.replace("table", make_df(spark, MONTHLY_SCHEMA), by_month)
    assert pq.read_table(
        warehouse.path("table"), partitioning=None
    ).column_names == list(MONTHLY_SCHEMA)
    with warehouse.update() as update:
        update.replace_months("table", make_df(spark, MONTHLY_SCHEMA, initial_rows), [])
    mtimes_before = data_file_mtimes(warehouse.path("table/month=202401"))
    with warehouse.update() as update:
        updates_df = make_df(
            spark, MONTHLY_SCHEMA, [(4, "202403", 1), (5, "202404", 1)]
        )
        update.replace_months("table", updates_df, ["202402", "202403"])
        assert (
            collect_ids(update.read("table", ["202402", "202403"])) == [4]
            and collect_ids(update.read("table", [])) == []
        )
    assert_same_rows(
        warehouse.read("table").collect(),
        [(1, "202401", 0), (4, "202403", 1), (5, "202404", 1)],
    )
    assert read_ids_from_path(warehouse.path("table")) == [1, 4, 5]
    assert warehouse.current().months("table") == ["202401", "202403", "202404"]
    assert (
        bool(mtimes_before) == by_month
        and data_file_mtimes(warehouse.path("table/month=202401")) == mtimes_before
    )


def test_change_log_matches_dict_upserts_before_and_after_compaction(spark, warehouse):
    log, rng, expected = (
        ChangeLog("log", ["id", "reporting_period"]),
        random.Random(8),
        {},
    )
    for value in range(4):
        keys = [(i, f"20240{i % 2 + 1}") for i in rng.sample(range(15), 6)]
        expected |= dict.fromkeys(keys, value)
        with warehouse.update() as update:
            log.record(
                update, make_df(spark, MONTHLY_SCHEMA, [(*key, value) for key in keys])
            )
    expected_rows = [(*key, value) for key, value in expected.items()]
    assert_same_rows(log.current(warehouse.current()).collect(), expected_rows)
    with warehouse.update() as update:
        log.compact(update)
    assert_same_rows(warehouse.read("log").drop("version").collect(), expected_rows)
