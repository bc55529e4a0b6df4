"""Tests for the built-in queries against hand-computed results on small inputs, mostly covering boundary cases."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.rows import make_arrow_table, fixed_width_line, mart_row, month, raw
from tests.test_queries import TABLE_SCHEMAS, QUERIES
from wardclock import schema
from wardclock.schema import (
    ADMITTED_STAY,
    HIGH_URGENCY_STAY,
    LOW_URGENCY_STAY,
    PHYSICIAN_WAIT,
)

ASH, JULY = "ash general", "202407"
LONG_NAME = "x" * 45


def feed(*submissions):
    """Build feed rows from (submission ID, submission time, raw row) tuples."""
    return [
        row | {"submission_id": submission_id, "submitted_at": submitted_at}
        for submission_id, submitted_at, row in submissions
    ]


def dump(*rows):
    return list(enumerate(map(fixed_width_line, rows)))


def make_export_file(name, *lines):
    records = (
        line if isinstance(line, str) else ",".join(line.values()) for line in lines
    )
    return name, "\n".join([",".join(schema.RAW_HEADER), *records])


# Query name -> (input tables, columns to compare, expected rows).
CASES = {
    # Exactly four hours meets the target and ends a streak, and a missing month also ends one.
    "over_target_streaks": (
        {
            "hospital_months": [
                mart_row(day=month(offset), stay=stay)
                for offset, stay in {
                    0: 5,
                    1: 5,
                    2: 4,
                    3: 6,
                    4: 7,
                    5: 4.1,
                    7: 5,
                    8: 5,
                    10: 5,
                    11: 5,
                    12: 9,
                }.items()
            ]
        },
        "first_month last_month months peak_hrs ongoing",
        [(month(3), month(5), 3, 7.0, False), (month(10), month(12), 3, 9.0, True)],
    ),
    "wait_year_over_year": (
        {
            "hospital_months": [
                mart_row(day=month(offset), wait=wait)
                for offset, wait in {0: 2, 1: 0, 12: 3, 13: 6}.items()
            ]
        },
        "month_start prev_month_hrs prev_year_hrs month_ratio year_ratio",
        [
            (month(0), None, None, None, None),
            (month(1), 2.0, None, 0.0, None),
            (month(12), None, 2.0, None, 1.5),
            (month(13), 3.0, 0.0, 2.0, None),
        ],
    ),
    "rolling_wait_12_months": (
        {
            "hospital_months": [
                mart_row("ash", month(offset), wait, volume)
                for offset, wait, volume in [
                    (0, 1, 10),
                    (11, 3, 30),
                    (12, 9, 0),
                    (23, None, 5),
                ]
            ]
        },
        "month_start months_used total_volume rolling_wait_hrs",
        [
            (month(0), 1, 10.0, 1.0),
            (month(11), 2, 40.0, 2.5),
            (month(12), 1, 30.0, 3.0),
            (month(23), 0, 0.0, None),
        ],
    ),
    # The median of Ash's twelve waits is (2 + 3) / 2; Elm is one month short of the required history.
    "wait_outliers": (
        {
            "hospital_months": [
                mart_row(key, month(offset), wait)
                for key, two_hour_months in (("ash", 6), ("elm", 5))
                for offset, wait in enumerate(
                    [2] * two_hour_months + [3] * 4 + [5, 7.5]
                )
            ]
        },
        "hospital_key wait_hrs median_hrs mad_hrs score",
        [("ash", 7.5, 2.5, 0.5, 6.745)],
    ),
    "seasonal_index": (
        {
            "hospital_months": [
                mart_row("ash", month(offset), wait, volume)
                for offset, wait, volume in [
                    (0, 1, 10),
                    (12, 5, 30),
                    (6, 1, 20),
                    (7, 9, -1),
                ]
            ]
        },
        "month_of_year hospital_rows avg_wait_hrs wait_index volume_index",
        [(1, 2, 4.0, 4 / 3, 1.0), (7, 1, 1.0, 1 / 3, 1.0)],
    ),
    # Ash's wait rises by an hour while its volume share falls from 50% to 25%, and Oak replaces Elm.
    "wait_change_decomposition": (
        {
            "hospital_months": [
                mart_row(key, month(offset), wait, volume)
                for key, offset, wait, volume in [
                    ("ash", 0, 2, 5),
                    ("elm", 0, 4, 5),
                    ("ash", 12, 3, 5),
                    ("oak", 12, 7, 15),
                ]
            ]
        },
        "report_year wait_hrs prev_wait_hrs rate_effect_hrs mix_effect_hrs",
        [(2021, 6.0, 3.0, 0.375, 2.625)],
    ),
    # The cut-off is exclusive: a submission at exactly midnight first appears in the next month's snapshot.
    "wait_as_of_month_end": (
        {
            "ed_export": [raw(hours="2")],
            "submission_feed": feed(
                (1, datetime(2024, 8, 31, 23, 59, 59), raw("Elm", hours="4")),
                (2, datetime(2024, 9, 1), raw(hours="8", volume="300")),
            ),
        },
        "as_of hospitals avg_wait_hrs",
        [(date(2024, 9, 1), 2, 3.0), (date(2024, 10, 1), 2, 7.0)],
    ),
    "peer_benchmark": (
        {
            "hospital_months": [
                *(
                    mart_row(key, wait=wait)
                    for key, wait in {"a": 1, "b": 1, "c": 4, "d": 9, "e": None}.items()
                ),
                mart_row("f", wait=2, peer_group=""),
            ]
        },
        "hospital_key peers peer_median_hrs peer_rank share_shorter",
        [
            ("a", 4, 2.5, 1, 0.0),
            ("b", 4, 2.5, 1, 0.0),
            ("c", 4, 2.5, 3, 0.5),
            ("d", 4, 2.5, 4, 0.75),
        ],
    ),
    # Cumulative patient volume falls exactly on the 50% and 90% thresholds.
    "volume_weighted_wait_quantiles": (
        {
            "hospital_months": [
                mart_row(f"h{wait}", wait=wait, volume=volume)
                for wait, volume in {0: 0, 1: 50, 2: 40, 3: 10}.items()
            ]
        },
        "total_volume p50_wait_hrs p90_wait_hrs",
        [(100.0, 1.0, 2.0)],
    ),
    "missing_submissions": (
        {
            "indicator_labels": [(PHYSICIAN_WAIT, "Wait"), (ADMITTED_STAY, "Stay")],
            "ed_export": [
                *(
                    raw(period="202411", hours=""),
                    raw(period="2024-11-20", code=ADMITTED_STAY),
                ),
                *(raw(period="202412", code="OTHER"), raw(period="202501")),
            ],
        },
        "reporting_period indicator_code whole_month",
        [
            ("202412", PHYSICIAN_WAIT, True),
            ("202412", ADMITTED_STAY, True),
            ("202501", ADMITTED_STAY, False),
        ],
    ),
    # February's incomplete attributes do not start a new version; April's tie goes to the region that sorts first.
    "hospital_attribute_history": (
        {
            "ed_export": [
                *(
                    raw(
                        period=f"20240{month_num}",
                        oh_region="" if month_num == 2 else "North",
                    )
                    for month_num in range(1, 6)
                ),
                raw(period="202404", code=ADMITTED_STAY, oh_region="East"),
            ]
        },
        "valid_from valid_to oh_region months_reported",
        [
            (date(2024, 1, 1), date(2024, 4, 1), "North", 2),
            (date(2024, 4, 1), date(2024, 5, 1), "East", 1),
            (date(2024, 5, 1), None, "North", 1),
        ],
    ),
    "duplicate_submissions": (
        {
            "ed_export": [
                raw(),
                raw(period="7/2024"),
                raw(hours="3"),
                raw(hours="99", volume="101"),
                raw("Elm"),
            ]
        },
        "hospital_key submissions versions min_avg_hours max_avg_hours kept_volume kept_avg_hours",
        [(ASH, 4, 3, 2.5, 3.0, 101.0, None)],
    ),
    # A submission with equal volume overwrites the stored values, even with null hours; a lower volume does not.
    "published_mart_merge": (
        {
            "hospital_months": [
                mart_row(key, wait=2.5, volume=100, stay=5)
                for key in ("equal", "smaller", "same")
            ],
            "submission_feed": feed(
                (1, datetime(2024, 8, 1), raw("Equal", hours="")),
                (2, datetime(2024, 8, 1), raw("Smaller", hours="9", volume="99")),
                (3, datetime(2024, 8, 1), raw("Same")),
                (4, datetime(2024, 8, 1), raw("New", volume="-1")),
            ),
        },
        "hospital_key avg_wait_physician_hrs avg_los_low_urgency_hrs change_type",
        [
            ("equal", None, 5.0, "updated"),
            ("smaller", 2.5, 5.0, "unchanged"),
            ("same", 2.5, 5.0, "unchanged"),
            ("new", 2.5, None, "inserted"),
        ],
    ),
    "source_reconciliation": (
        {
            "ed_export": [
                raw(hours=""),
                raw(period="202401"),
                raw(period="202402"),
                raw("Not In The Dump"),
            ],
            "legacy_lines": dump(
                raw(hours="", oh_region="East"),
                raw(period="202402", hours=""),
                raw(period="202403"),
            ),
        },
        "reporting_period finding csv_avg_hours dump_avg_hours",
        [
            ("202401", "only_csv", 2.5, None),
            ("202402", "differs", 2.5, None),
            ("202403", "only_dump", None, 2.5),
        ],
    ),
    # The legacy job keeps both spellings of Ash and flags rows with a missing target as over target.
    "legacy_migration_diff": (
        {
            "legacy_lines": dump(
                raw(),
                raw("ASH GENERAL", hours="1"),
                raw("Elm", target_hours=""),
                raw("Oak"),
            )
        },
        "hospital_key legacy_rows legacy_flagged new_flag",
        [(ASH, 2, 1, 1), ("elm", 1, 1, 0)],
    ),
    "unusual_targets": (
        {
            "ed_export": [
                raw(name, target_hours=target)
                for name, target in zip("abcde", ["2", "2", "1", "2.5", ""])
            ]
        },
        "hospital_key usual_target_hours over_target_flag usual_flag",
        [("d", 2.0, 0, 1), ("e", 2.0, 0, 1)],
    ),
    "fixed_width_name_losses": (
        {
            "ed_export": [
                raw(f"{LONG_NAME} East"),
                raw(f"{LONG_NAME} east"),
                raw(LONG_NAME),
                raw(),
            ]
        },
        "hospital_key dump_key row_count hospitals_merged",
        [(f"{LONG_NAME} east", LONG_NAME, 2, 2)],
    ),
    # The window end is exclusive: it closes just before midnight at the start of the eighth day.
    "stream_quality_windows": (
        {
            "submission_feed": feed(
                *[(1, datetime(2024, 8, 7, 23, 59, 59), raw())] * 2,
                (2, datetime(2024, 8, 8), raw(hours="")),
            )
        },
        "window_start submissions null_avg_pct status",
        [
            (date(2024, 8, 1), 1, 0.0, "PASS"),
            *((date(2024, 8, day), 2, 50.0, "FAIL") for day in range(2, 8)),
            (date(2024, 8, 8), 1, 100.0, "FAIL"),
        ],
    ),
    "stream_month_completion": (
        {
            "submission_feed": feed(
                (1, datetime(2024, 7, 30), raw()),
                (2, datetime(2024, 8, 1), raw(code=LOW_URGENCY_STAY)),
                (3, datetime(2024, 8, 1), raw(code=HIGH_URGENCY_STAY, hours="")),
                (4, datetime(2024, 8, 2, 23), raw(code=ADMITTED_STAY)),
                (5, datetime(2024, 9, 9), raw(volume="999")),
                (6, datetime(2024, 8, 5), raw("Elm")),
                (7, datetime(2024, 8, 4), raw("Elm", code="OTHER")),
            )
        },
        "hospital_key indicators first_submitted_at completed_at days_after_month",
        [
            (ASH, 4, datetime(2024, 7, 30), datetime(2024, 8, 2, 23), 2),
            ("elm", 1, datetime(2024, 8, 5), None, None),
        ],
    ),
    # No alert fires when the wait equals the historical maximum or the target, or when the hospital has no history.
    "stream_wait_alerts": (
        {
            "hospital_months": [
                mart_row(ASH, month(0), 2.5),
                mart_row(ASH, month(1), 1),
            ],
            "submission_feed": feed(
                (1, datetime(2024, 8, 1), raw()),
                *[(2, datetime(2024, 8, 1), raw(hours="2.6"))] * 5,
                (3, datetime(2024, 8, 1), raw(hours="3", target_hours="3")),
                (4, datetime(2024, 8, 1), raw("Elm", hours="9")),
            ),
        },
        "submission_id avg_hours record_hrs",
        [(2, 2.6, 2.5)],
    ),
    "delivery_lineage": (
        {
            "export_files": [
                make_export_file(
                    "b.csv", raw(), raw(volume="99"), raw(""), raw(period="soon")
                ),
                make_export_file(
                    "_a.csv",
                    " ",
                    raw('"Two\nLines"'),
                    "",
                    raw(period="2024-07", hours="2.50"),
                ),
                ("refused.csv", "Hospital_Name\nAsh General"),
            ]
        },
        "file_name record_no outcome kept_file kept_record_no",
        [
            ("_a.csv", 1, "kept", "_a.csv", 1),
            ("_a.csv", 2, "kept", "_a.csv", 2),
            ("b.csv", 1, "repeat", "_a.csv", 2),
            ("b.csv", 2, "superseded", "_a.csv", 2),
            ("b.csv", 3, "no_hospital", None, None),
            ("b.csv", 4, "bad_period", None, None),
        ],
    ),
    # The misspelled row has the highest volume, so it is kept even though another row already has the canonical key.
    "hospital_rekey": (
        {
            "hospital_aliases": [
                ("first name", "second name"),
                ("second name", "st michaels"),
            ],
            "ed_export": [
                *(
                    raw("Firt Name", volume="300"),
                    raw("First Name"),
                    raw("St Michaels", volume="200"),
                ),
                *(raw("First Name", period="202408"), raw("Elm")),
            ],
        },
        "hospital_name reporting_period patient_volume merged_rows moved_rows",
        [
            ("St. Michael's", JULY, 300.0, 3, 2),
            ("St. Michael's", "202408", 100.0, 1, 1),
            ("Elm", JULY, 100.0, 1, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a result future per selected case. Planning dominates these small queries, so four run concurrently."""

    def run_query(name, data_dir):
        tables, columns, _ = CASES[name]
        for table, table_schema in TABLE_SCHEMAS.items():
            pq.write_table(
                make_arrow_table(table_schema, tables.get(table, [])),
                data_dir / f"{table}.parquet",
            )
        return QUERIES[name](spark, str(data_dir)).select(*columns.split()).collect()

    selected = (item for item in request.session.items if item.module is request.module)
    names = [item.callspec.params["name"] for item in selected]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][2])
