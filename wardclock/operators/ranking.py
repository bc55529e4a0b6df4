"""Row numbers and running totals for groups too large for a single task.

A standard window sends an entire group to one task, and a month or a peer group is a fixed fraction of
the table. Instead, rows are range-partitioned into evenly sized slices, and windows run within each slice.
Each slice starts with one offset row per group, which holds the sum of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, lit, spark_partition_id

from wardclock.functions.numbers import null_to_zero
from wardclock.sources.scratch import materialize


def asc_nulls_last(*names: str) -> list[Column]:
    """Return ascending sort expressions for the columns, with nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def with_row_numbers(
    rows: DataFrame, order_by: Sequence[Column], **groupings: Sequence[str]
) -> DataFrame:
    """Add one column per keyword with the 1-based row number, partitioned by that keyword's columns.

    `order_by` must have no ties within a group. Nested groupings, passed coarsest first, share one sort.
    """
    return with_running_totals(rows, order_by, lit(1), **groupings).drop(
        *(f"{name}_total" for name in groupings)
    )


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[Column],
    weight: Column,
    **groupings: Sequence[str],
) -> DataFrame:
    """Add two columns per keyword: the group's inclusive running sum of `weight`, and its total as `<keyword>_total`.

    `order_by` must have no ties within a group.
    """
    first_grouping, *other_groupings = groupings.values()
    common_cols = [
        column
        for column in first_grouping
        if all(column in group_cols for group_cols in other_groupings)
    ]
    # Range boundaries are sampled, so materialize the slices to give every consumer the same partitioning.
    sliced = materialize(
        rows.repartitionByRange(*common_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )

    result = sliced.withColumns(
        {"_is_row": lit(True), **dict.fromkeys(groupings, weight)}
    )
    for name, group_cols in groupings.items():
        result = result.unionByName(
            _compute_slice_offsets(sliced, group_cols, weight, name),
            allowMissingColumns=True,
        )
    for name, group_cols in groupings.items():
        slice_window = Window.partitionBy("_slice", *group_cols).orderBy(
            asc_nulls_first("_is_row"), *order_by
        )
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        result = result.withColumns(
            {
                column: F.sum(column).over(running_window)
                for column in (name, f"{name}_total")
            }
        )
    return result.filter("_is_row").drop("_is_row", "_slice")


def _compute_slice_offsets(
    sliced: DataFrame, group_cols: Sequence[str], weight: Column, name: str
) -> DataFrame:
    """Sum `weight` over preceding slices and over all slices, per slice and group. The window has one row per slice."""
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        sliced.groupBy("_slice", *group_cols)
        .agg(F.sum(weight).alias("_weight"))
        .withColumns(
            {
                name: null_to_zero(F.sum("_weight").over(preceding_slices)),
                f"{name}_total": F.sum("_weight").over(all_slices),
            }
        )
        .drop("_weight")
    )
