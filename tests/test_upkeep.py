"""Tests for merges and streaming updates: duplicates, late-arriving rows, restarts and crash recovery."""

from datetime import datetime
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows
from tests.rows import make_arrow_table, make_df, raw
from wardclock import schema
from wardclock.jobs import incremental
from wardclock.plans import staging, star
from wardclock.sources.files import HadoopFileSystem
from wardclock.sources.warehouse import Update, Warehouse
from wardclock.streaming import feed


def make_submission(submission_id, row, month=8):
    return row | {
        "submission_id": submission_id,
        "submitted_at": datetime(2024, month, 1),
    }


@pytest.fixture
def aliases(spark):
    return make_df(spark, schema.ALIASES, [("ash", "ash general")])


@pytest.fixture
def labels(spark):
    return make_df(spark, schema.LABELS, [("WT_PHYS_ASSESS", "Wait")])


@pytest.fixture
def live(warehouse, aliases):
    return feed.LiveTables(warehouse, aliases)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes submissions to a new input file and runs a streaming job until it catches up."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def run(job, *submissions):
        pq.write_table(
            make_arrow_table(schema.FEED, submissions),
            input_dir / f"{next(file_ids)}.parquet",
        )
        job(feed.read_feed(spark, str(input_dir))).awaitTermination()

    return run


def initialize_fact_log(spark, warehouse, aliases, labels, rows):
    staged_df = staging.submissions(make_df(spark, schema.RAW, rows), aliases)
    with warehouse.update() as update:
        incremental.FACT_LOG.record(
            update, star.fact(star.select_best_submissions(staged_df), labels)
        )


def row_counts_by_file(warehouse):
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(warehouse.root).glob("*_log/*.parquet")
    }


def rows_written_since(counts_before, warehouse):
    counts_after = row_counts_by_file(warehouse)
    assert counts_before.items() <= counts_after.items()
    return sum(counts_after.values()) - sum(counts_before.values())


def test_merge_writes_only_affected_keys(spark, warehouse, aliases, labels):
    initialize_fact_log(
        spark, warehouse, aliases, labels, [raw(f"h{i}") for i in range(500)]
    )
    for start in (0, 495):
        late_rows = [
            make_submission(i, raw(f"h{i}", volume="200"))
            for i in range(start, start + 10)
        ]
        counts_before = row_counts_by_file(warehouse)
        incremental.merge_feed_into_fact(
            warehouse, make_df(spark, schema.FEED, late_rows), aliases, labels
        )
        assert rows_written_since(counts_before, warehouse) == 10


@pytest.mark.parametrize("table", ["fact", "mart", "month_completion"])
def test_micro_batch_writes_only_affected_keys(live, labels, deliver, table):
    job = partial(live.fact, labels=labels) if table == "fact" else getattr(live, table)
    deliver(job, *(make_submission(i, raw(f"h{i}")) for i in range(500)))
    counts_before = row_counts_by_file(live.warehouse)
    deliver(
        job, *(make_submission(-i, raw(f"h{i}", volume="200")) for i in range(495, 505))
    )
    assert rows_written_since(counts_before, live.warehouse) == 10


def test_feed_merge_is_idempotent(spark, warehouse, aliases, labels):
    initialize_fact_log(spark, warehouse, aliases, labels, [raw(), raw("Elm")])
    late_rows = [
        make_submission(1, raw("ASH", volume="200")),
        make_submission(2, raw("Elm", volume="5"), 9),
        make_submission(3, raw("Oak"), 9),
    ]
    for _ in range(2):
        incremental.merge_feed_into_fact(
            warehouse, make_df(spark, schema.FEED, late_rows), aliases, labels
        )
        changes_df = incremental.FACT_LOG.changes_since(warehouse.current(), version=1)
        assert_same_rows(
            changes_df.select(
                "hospital_key", "patient_volume", "change_type"
            ).collect(),
            [
                ("ash general", 200, "updated"),
                ("elm", 100, "unchanged"),
                ("oak", 100, "inserted"),
            ],
        )
        assert warehouse.version() == 3


def test_closed_months_ignore_late_rows(spark, warehouse, aliases):
    def make_raw_df(months, volume):
        return make_df(
            spark,
            schema.RAW,
            [raw(period=f"2024-{month}", volume=volume) for month in months],
        )

    mart_df = star.mart(
        star.select_best_submissions(
            staging.submissions(make_raw_df([1, 2, 4, 5, 6], "1"), aliases)
        )
    )
    warehouse.replace(schema.MART_TABLE, mart_df, by_month=True)
    rebuilt_months = incremental.rebuild_open_months(
        warehouse, make_raw_df([1, 2, 3, 5, 7], "2"), aliases
    )
    assert rebuilt_months == ["202403", "202405", "202407"]
    volumes = dict(
        warehouse.read(schema.MART_TABLE)
        .select("reporting_period", "volume_physician_assess")
        .collect()
    )
    assert volumes == {"202401": 1, "202402": 1} | dict.fromkeys(rebuilt_months, 2)


@pytest.mark.parametrize(
    ("owner", "step"),
    [(Update, "publish"), (HadoopFileSystem, "rename_once"), (Warehouse, "tidy")],
)
def test_restart_after_publish_failure_does_not_double_count(
    live, labels, deliver, monkeypatch, owner, step
):
    def start_fact_stream(stream_df):
        return live.fact(stream_df, labels)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(owner, step, lambda *args: 1 / 0)
        deliver(
            start_fact_stream,
            make_submission(1, raw(volume="300")),
            make_submission(2, raw()),
        )
    deliver(
        start_fact_stream,
        make_submission(1, raw(volume="300")),
        make_submission(3, raw(volume="200"), month=9),
    )
    fact_df = feed.LIVE_FACT.current(live.warehouse.current()).select(
        "patient_volume", "submissions", "last_submitted_at"
    )
    assert fact_df.collect() == [(300, 3, datetime(2024, 9, 1))]


def test_superseding_submission_moves_measures_to_new_region_row(live, deliver):
    deliver(
        live.mart,
        make_submission(1, raw()),
        make_submission(2, raw("Elm")),
        make_submission(3, raw("Elm", code="LOS_ADMITTED", hours="9")),
    )
    deliver(
        live.mart, make_submission(4, raw(volume="200", hours="", oh_region="South"))
    )
    deliver(
        live.mart,
        make_submission(5, raw("Elm", volume="200", oh_region="South")),
        make_submission(1, raw()),
    )
    mart_df = feed.read_live_mart(live.warehouse.current())
    assert_same_rows(
        mart_df.select(
            "hospital_key",
            "oh_region",
            "avg_wait_physician_hrs",
            "avg_los_admitted_hrs",
        ).collect(),
        [
            ("ash general", "South", None, None),
            ("elm", "South", 2.5, None),
            ("elm", "North", None, 9.0),
        ],
    )


def test_trend_drops_region_month_when_all_submissions_are_superseded(
    spark, live, deliver
):
    deliver(
        live.wait_trend,
        make_submission(1, raw()),
        make_submission(2, raw(period="201901")),
    )
    deliver(live.wait_trend, make_submission(3, raw("")))
    deliver(
        live.wait_trend,
        make_submission(4, raw(volume="200", hours="4", oh_region="South")),
    )
    trend_df = live.warehouse.read(feed.WAIT_TREND)
    assert_same_rows(
        trend_df.collect(),
        [("North", "201901", 1, 100.0, 2.5), ("South", "202407", 1, 200.0, 4.0)],
    )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/held-*"))


def test_trend_does_not_store_per_hospital_rows(live, deliver):
    deliver(live.wait_trend, *(make_submission(i, raw(f"h{i}")) for i in range(500)))
    deliver(
        live.wait_trend,
        *(make_submission(-i, raw(f"h{i}", volume="200")) for i in range(495, 505)),
    )
    assert live.warehouse.read(feed.WAIT_TREND).collect() == [
        ("North", "202407", 505, 51_500.0, 2.5)
    ]
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in Path(live.warehouse.root).rglob("*.parquet")
        )
        < 10
    )


def test_retracting_extreme_volume_leaves_no_rounding_error(live, deliver):
    volumes = {"Ash": "-1e308", "Elm": "-1e17", "Oak": "3", "Yew": "5e-324"}
    deliver(
        live.wait_trend,
        *(
            make_submission(0, raw(name, volume=volume))
            for name, volume in volumes.items()
        ),
    )
    deliver(
        live.wait_trend,
        make_submission(1, raw("Ash", volume="")),
        make_submission(2, raw("Elm", volume="1", hours="6.5")),
    )
    assert live.warehouse.read(feed.WAIT_TREND).collect() == [
        ("North", "202407", 4, 4.0, 3.5)
    ]
