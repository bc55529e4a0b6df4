"""Helpers for running NumPy and Python code on bounded Arrow batches and materializing intermediate results."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from wardclock.functions.columns import unique_column_name
from wardclock.operators.tuning import prevent_inlining
from wardclock.session import default_settings
from wardclock.sources.scratch import (
    MaterializedResult,
    materialize_with_metrics,
    ship_package,
)

SLICE_BYTES = 1 << 20
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

# Per-row overhead for the results, which bounds the slice size even when every text is empty.
_ROW_BYTES = 64
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Buffers of this size are reused, whereas default-sized buffers are remapped for every batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
}


def batch_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text or list array into row slices of roughly `size` bytes or elements."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64) // size
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def sliced_udf(
    spark: SparkSession, func: Callable[..., Any], return_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap `func` in a UDF that passes it Arrow arrays, split by the `batch_slices` of the first argument.

    `func` must return one value per row, as a list or an Arrow array.
    """
    ship_package(spark)

    @arrow_udf(from_arrow_type(return_type))
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch.flatten()
            for row_slice in batch_slices(arguments[0]):
                yield pa.array(
                    func(*(argument[row_slice] for argument in arguments)), return_type
                )

    return lambda *columns: apply_to_slices(struct(*columns))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Ship this package to the executors and apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of an expensive struct as a column, evaluating it once regardless of downstream filters."""
    name = unique_column_name("fields", df)
    return flatten_struct(prevent_inlining(df.withColumn(name, struct_col), name), name)


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting existing columns of the same name."""
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame by writing it to the shared scratch directory and reading it back."""
    return store_with_metrics(df).rows


def store_at(df: DataFrame, path: str) -> DataFrame:
    """Like `store`, but write to a new `path` that persists after the application exits."""
    with default_settings(df.sparkSession, _STEP_SPARK_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_with_metrics(df: DataFrame, **aggregates: Column) -> MaterializedResult:
    """Like `store`, but also compute metrics. Shuffle files may contain the corpus, so they are cleaned up eagerly."""
    with default_settings(df.sparkSession, _STEP_SPARK_CONF):
        return materialize_with_metrics(df, **aggregates)
