"""A change stream of best submissions, so totals can be updated incrementally without rereading them all.

A streaming aggregation emits a key's new best submission, but not the one it supersedes. This module keeps each
hospital's best submission per month in Spark's state store, so each batch can emit both.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wardclock.functions.columns import alias_columns
from wardclock.plans import star
from wardclock.schema import HOSPITAL_MONTH, to_ddl
from wardclock.sources.scratch import ship_package

# The month and the leading fields of `star.precedence`. Submissions that tie on these contribute equally to any total.
_CANDIDATE_FIELDS = {
    "reporting_period": "string",
    "fewer_patients": "double",
    "fewer_hours": "double",
    "oh_region": "string",
}
_CHANGE_FIELDS = _CANDIDATE_FIELDS | {"sign": "int"}


def track_best_submission_changes(submissions_df: DataFrame) -> DataFrame:
    """From a stream of one indicator's dated submissions, emit new best rows with `sign` 1 and superseded ones with -1.

    The other columns are oh_region, reporting_period, avg_hours and patient_volume, which is 0 where unknown.
    """
    ship_package(submissions_df.sparkSession)
    candidates_df = submissions_df.select(
        *HOSPITAL_MONTH, inline(array(star.precedence()))
    ).select("hospital_key", *_CANDIDATE_FIELDS)
    grouped_by_hospital = candidates_df.mapInPandas(
        _select_best_candidates, candidates_df.schema
    ).groupBy("hospital_key")
    changes_df = grouped_by_hospital.applyInPandasWithState(
        _update_best_submission_state,
        to_ddl(_CHANGE_FIELDS),
        f"winners array<struct<{to_ddl(_CANDIDATE_FIELDS)}>>",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    value_columns = alias_columns(
        avg_hours=star.winning_values()["avg_hours"],
        patient_volume=-col("fewer_patients"),
    )
    return changes_df.withColumn("best", struct("fewer_hours")).select(
        "oh_region", "reporting_period", "sign", *value_columns
    )


def _select_best_candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the best candidate per hospital-month in each batch, to reduce the shuffle volume from resubmissions."""
    return (
        batch.sort_values(list(_CANDIDATE_FIELDS)).drop_duplicates(list(HOSPITAL_MONTH))
        for batch in batches
    )


def _update_best_submission_state(
    hospital: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous_best = set(map(tuple, state.get[0])) if state.exists else set()
    best_by_month = {row[0]: row for row in previous_best}
    for batch in batches:
        for candidate in zip(*(batch[name].tolist() for name in _CANDIDATE_FIELDS)):
            best_by_month[candidate[0]] = min(
                candidate, best_by_month.get(candidate[0], candidate)
            )
    if (current_best := set(best_by_month.values())) != previous_best:
        state.update((sorted(current_best),))
        yield pd.DataFrame(
            [
                (*row, 1 if row in current_best else -1)
                for row in current_best ^ previous_best
            ],
            columns=list(_CHANGE_FIELDS),
        )
