"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any, NamedTuple

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wardclock.functions.columns import alias_columns
from wardclock.operators.tuning import estimate_input_bytes
from wardclock.session import is_local
from wardclock.sources.files import HadoopFileSystem

WORTH_STORING = 128 << 20


class MaterializedResult(NamedTuple):
    """A DataFrame read back from scratch storage (`rows`) and the metrics observed while writing it (`seen`)."""

    rows: DataFrame
    seen: dict[str, Any]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that all executors can access and that is deleted when the application exits."""
    return f"{_run_folder(spark.sparkContext, _shared_folder(spark))}/{label}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_path(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a `scratch_path` and delete it when the context exits."""
    path = scratch_path(spark, label)
    try:
        yield path
    finally:
        HadoopFileSystem(spark.sparkContext, path).remove(path)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to shared storage and read it back so that it is computed only once.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics.
    `compression` defaults to the session's Parquet codec.
    """
    return _write_and_read_back(
        rows, scratch_path(rows.sparkSession, "step"), {}, compression
    ).rows


def materialize_if_large(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize an aggregate reused by several jobs, unless its input is small enough that recomputing is faster."""
    return (
        materialize(rows, compression)
        if estimate_input_bytes(rows) >= WORTH_STORING
        else rows
    )


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> MaterializedResult:
    """Materialize the DataFrame and collect aggregate metrics over all rows in the same pass."""
    return _write_and_read_back(
        rows, scratch_path(rows.sparkSession, "step"), aggregates
    )


@contextmanager
def held(rows: DataFrame, **aggregates: Column) -> Iterator[MaterializedResult]:
    """Like `materialize_with_metrics`, but delete the data when the context exits. Intended for long-running jobs."""
    with short_lived_path(rows.sparkSession, "held") as path:
        yield _write_and_read_back(rows, path, aggregates)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without having it installed."""
    _ship_once(
        spark.sparkContext, _run_folder(spark.sparkContext, _shared_folder(spark))
    )


@cache
def _ship_once(context: SparkContext, run_folder: str) -> None:
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if not package_dir.is_dir():
        return  # Running from an archive that spark-submit has already distributed.
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    fs = HadoopFileSystem(context, run_folder)
    path = f"{run_folder}/package-{uuid.uuid4().hex}.zip"
    fs.create(path, zip_buffer.getvalue())
    context.addPyFile(fs.uri(path))


def _write_and_read_back(
    rows: DataFrame,
    path: str,
    aggregates: dict[str, Column],
    compression: str | None = None,
) -> MaterializedResult:
    observation = Observation()
    writer = (
        rows.observe(observation, *alias_columns(**aggregates)) if aggregates else rows
    ).write
    (writer.option("compression", compression) if compression else writer).parquet(path)
    return MaterializedResult(
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        observation.get if aggregates else {},
    )


@cache
def _run_folder(context: SparkContext, shared_folder: str) -> str:
    folder = f"{shared_folder.rstrip('/')}/wardclock-{uuid.uuid4().hex}"
    HadoopFileSystem(context, folder).create_temporary_folder(folder)
    return folder


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )
