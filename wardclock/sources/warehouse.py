"""An output folder of plain tables and exports at fixed paths, updated with all-or-nothing commits.

    <root>/fact_ed_wait/part-....parquet
    <root>/mart_hospital_month/month=202407/part-....parquet    (a table partitioned by month)
    <root>/mart_csv/part-....csv

Any tool can read these paths directly and sees only the current rows. Writing in place would leave a mix of
old, new and missing tables if a job failed. Instead, a job writes under `_pending`, records the renames that
publish its output in `_journal`, and then applies them. If it is interrupted during the renames, the next job
to open the warehouse completes them. Only one writer is supported at a time.

Output from earlier runs is never deleted: when replaced, it is archived under `_retired`.
"""

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from wardclock.schema import to_ddl
from wardclock.sources.files import HadoopFileSystem
from wardclock.sources.scratch import scratch_path

log = logging.getLogger(__name__)

MONTH_COLUMN = "reporting_period"

# Partition by a copy of the month column, since partition type inference would turn the original into a number.
_PARTITION_COLUMN = "month"
_PENDING = "_pending"
_JOURNAL = "_journal"
_RETIRED = "_retired"


class Outputs:
    """A warehouse's published outputs as of `version`. Reads always return the current data at the fixed paths.

    `layouts` holds each table's schema (empty for other outputs), `by_month` the names of the tables partitioned
    by month, `row_counts` each output's row count where known, and `batches` the id of the last batch that
    each stream committed.
    """

    def __init__(self, warehouse: "Warehouse", version: int, entry: dict):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version = version
        self.layouts: dict[str, dict[str, str]] = entry.get("layouts", {})
        self.by_month: set[str] = set(entry.get("by_month", ()))
        self.row_counts: dict[str, int] = entry.get("row_counts", {})
        self.batches: dict[str, int] = entry.get("batches", {})

    def has(self, name: str) -> bool:
        return name in self.layouts

    def location(self, name: str) -> str:
        """Return the folder path of a table, export or report."""
        if not self.has(name):
            raise FileNotFoundError(
                f"{name} has not been published in {self.warehouse.root}"
            )
        return self.warehouse.path(self._home(name))

    def months(self, name: str) -> list[str]:
        """Return the sorted months for which a table has rows."""
        if name in self.by_month:
            return sorted(
                filter(None, map(_parse_partition_month, self._contents(name)))
            )
        return sorted(
            row[MONTH_COLUMN]
            for row in self.read(name).select(MONTH_COLUMN).distinct().collect()
        )

    def read(self, name: str, months: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally filtered to `months`. The result is valid only until the table is replaced."""
        paths = self._paths(name)
        if months is not None and name in self.by_month:
            paths = [
                path
                for entry, path in self._contents(name).items()
                if _parse_partition_month(entry) in months
            ]
        df = self.spark.read.schema(to_ddl(self.layouts[name])).parquet(
            *paths, recursiveFileLookup=True
        )
        return df if months is None else df.filter(col(MONTH_COLUMN).isin(*months))

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name in (name for name, schema in self.layouts.items() if schema):
            self.read(name).createOrReplaceTempView(name)

    def _home(self, name: str) -> str:
        return name

    def _paths(self, name: str) -> list[str]:
        return [self.location(name)]

    def _contents(self, name: str) -> dict[str, str]:
        """Map the name of each data file or partition folder in a table to its path."""
        return {
            entry: f"{self.location(name)}/{entry}"
            for entry in self.warehouse.data_in(self._home(name))
        }


class Update(Outputs):
    """A transaction that builds the next version. Its writes are visible only to itself until published.

    An update with a `run_id` resumes from the point where an unfinished update with the same id called `save`.
    """

    def __init__(self, warehouse: "Warehouse", run_id: str | None = None):
        version = warehouse.version() + 1
        run_hash = run_id and hashlib.sha256(run_id.encode()).hexdigest()
        self._draft = run_hash and warehouse.path(
            f"{_PENDING}/{version:08d}-{run_hash}.json"
        )
        self.resumed = bool(self._draft) and warehouse.files.exists(self._draft)
        entry = warehouse.read_entry(
            self._draft if self.resumed else warehouse.journal(version - 1)
        )
        super().__init__(warehouse, version, entry)
        # Maps each target path to its replacement, or to None for a removal. Paths are relative to the warehouse root.
        self._changes: dict[str, str | None] = entry.get("changes", {})
        self._folder = _new_pending_folder()

    def withdraw(self, *names: str) -> None:
        """Unpublish the given outputs, if they exist."""
        for name in filter(self.has, names):
            self._start_over(name, None)
            del self.layouts[name]

    def new_folder(self, name: str) -> str:
        """Return a new pending path for the files that will replace an export or report."""
        self._start_over(name, self._unused_path(name))
        self.layouts[name] = {}
        return self.location(name)

    def replace(self, name: str, df: DataFrame, by_month: bool = False) -> DataFrame:
        """Overwrite a table and return it for use in this update. `by_month` partitions it for per-month overwrites."""
        pending_path, row_count = self._write(name, df, by_month)
        self._start_over(name, pending_path)
        self.layouts[name], self.row_counts[name] = dict(df.dtypes), row_count
        if by_month:
            self.by_month.add(name)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an unpartitioned table, creating it if needed. Existing files are not modified."""
        if not self.has(name):
            self.replace(name, df)
        elif name in self._changes or name in self.by_month:
            self.replace(name, self.read(name).unionByName(df), name in self.by_month)
        else:
            pending_path, row_count = self._write(
                name, df.select(*self.layouts[name]), by_month=False
            )
            self.row_counts[name] += row_count
            for file in self.warehouse.data_in(pending_path) if row_count else ():
                self._changes[f"{name}/{file}"] = f"{pending_path}/{file}"

    def replace_months(
        self, name: str, df: DataFrame, months: Collection[str], gathered: bool = False
    ) -> None:
        """Overwrite the given months with `df`, which may also contain months that are new to the table.

        Other months' files are left untouched only if the table is partitioned by month. Set `gathered` to skip
        the shuffle when `df` is already clustered by month, with few months in each Spark partition.
        """
        if name in self._changes or name not in self.by_month:
            other_months_df = self.read(name).filter(~col(MONTH_COLUMN).isin(*months))
            self.replace(name, other_months_df.unionByName(df), name in self.by_month)
        else:
            pending_path, _ = self._write(
                name, df.select(*self.layouts[name]), by_month=True, gathered=gathered
            )
            self.row_counts.pop(name, None)
            self._changes.update(
                {f"{name}/{_PARTITION_COLUMN}={month}": None for month in months}
            )
            self._changes.update(
                {
                    f"{name}/{part}": f"{pending_path}/{part}"
                    for part in self.warehouse.data_in(pending_path)
                }
            )

    def save(self) -> None:
        """Checkpoint the writes so far for a restart, if this update has a run id. Can only be called once."""
        if self._draft:
            self.warehouse.write_entry(
                self._draft, self._entry() | {"changes": self._changes}
            )
            self._folder = _new_pending_folder()

    def publish(self) -> None:
        """Commit all pending changes. Fails without changing anything if another job has published concurrently."""
        self.warehouse.commit(
            self.version, self._entry(), self._changes, written_here=not self.resumed
        )
        self.discard()

    def discard(self) -> None:
        """Delete the files that this update has written but neither saved nor published."""
        self.warehouse.files.remove(self.warehouse.path(self._folder))

    def _write(
        self, name: str, df: DataFrame, by_month: bool, gathered: bool = False
    ) -> tuple[str, int]:
        pending_path = self._unused_path(name)
        observation = Observation()
        partition_columns = [_PARTITION_COLUMN] if by_month else []
        path = self.warehouse.path(pending_path)
        output_df = (
            df.withColumn(_PARTITION_COLUMN, col(MONTH_COLUMN)) if by_month else df
        )
        if by_month and not gathered:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.observe(observation, count("*").alias("rows")).write.partitionBy(
            *partition_columns
        ).parquet(path)
        if by_month and not observation.get["rows"]:
            # Write an empty file so that other tools can still infer the table's schema.
            self.spark.createDataFrame([], df.schema).limit(0).write.parquet(
                f"{path}/{_PARTITION_COLUMN}=0"
            )
        log.info("%s: wrote %d rows", name, observation.get["rows"])
        return pending_path, observation.get["rows"]

    def _unused_path(self, name: str) -> str:
        return f"{self._folder}/{name}-{uuid.uuid4().hex}"

    def _start_over(self, name: str, pending_path: str | None) -> None:
        for part in self._changed_parts(name):
            del self._changes[f"{name}/{part}"]
        self._changes[name] = pending_path
        self.by_month.discard(name)
        self.row_counts.pop(name, None)

    def _changed_parts(self, name: str) -> dict[str, str | None]:
        changes = self._changes.copy().items()
        return {
            path.removeprefix(f"{name}/"): source
            for path, source in changes
            if path.startswith(f"{name}/")
        }

    def _home(self, name: str) -> str:
        return self._changes.get(name, name)

    def _paths(self, name: str) -> list[str]:
        return (
            list(self._contents(name).values())
            if self._changed_parts(name)
            else super()._paths(name)
        )

    def _contents(self, name: str) -> dict[str, str]:
        overrides = {
            part: source and self.warehouse.path(source)
            for part, source in self._changed_parts(name).items()
        }
        return {
            part: path
            for part, path in (super()._contents(name) | overrides).items()
            if path
        }

    def _entry(self) -> dict:
        metadata = {
            "layouts": self.layouts,
            "row_counts": self.row_counts,
            "batches": self.batches,
        }
        return metadata | {"by_month": sorted(self.by_month)}


class Warehouse:
    """A journaled store of tables and exports under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.files = HadoopFileSystem(spark.sparkContext, root)
        # The last version this instance published, the folders it wrote, and the paths awaiting cleanup.
        self._own_version = 0
        self._own_paths = set()
        self._leftovers = []

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder, for results that need not outlive the application."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def current(self) -> Outputs:
        """Return the currently published outputs."""
        version = self.version()
        return Outputs(self, version, self.read_entry(self.journal(version)))

    def read(self, name: str) -> DataFrame:
        """Read the currently published version of a table."""
        return self.current().read(name)

    def replace(self, name: str, df: DataFrame, by_month: bool = False) -> DataFrame:
        """Overwrite and publish a single table, then read it back."""
        with self.update() as update:
            update.replace(name, df, by_month)
        return self.read(name)

    @contextmanager
    def update(self, run_id: str | None = None) -> Iterator[Update]:
        """Open a transaction that is published when the block exits, or discarded if it raises."""
        update = Update(self, run_id)
        try:
            yield update
        except Exception:
            update.discard()
            raise
        update.publish()
        self.tidy()

    def tidy(self) -> None:
        """Delete files that this instance wrote and later replaced, as happens with every streaming batch."""
        while self._leftovers:
            self.files.remove(self._leftovers.pop())

    def unused_folders(self) -> list[str]:
        """List the retired outputs of earlier runs and the pending output of interrupted ones, for a retention job."""
        return [
            self.path(f"{parent}/{name}")
            for parent in (_RETIRED, _PENDING)
            for name in self.data_in(parent)
        ]

    def version(self) -> int:
        """Return the latest version, or 0 if there is none. Completes an interrupted commit first."""
        matches = (
            re.fullmatch(r"(\d+)\.(json|todo)", name) for name in self.data_in(_JOURNAL)
        )
        version = max((int(match[1]) for match in matches if match), default=0)
        if version and not self.files.exists(self.journal(version)):
            self._finish(version)
        return version

    def commit(
        self,
        version: int,
        entry: dict,
        changes: dict[str, str | None],
        written_here: bool,
    ) -> None:
        """Commit an update's changes as `version`. Writing the journal entry is the commit point."""
        if self.version() >= version:
            raise FileExistsError(
                f"Another job has published to {self.root} in the meantime."
            )
        owned_paths = self._own_paths if self._own_version == version - 1 else set()
        retired_folder = f"{_RETIRED}/{version:08d}"
        retired_paths = {
            path: f"{retired_folder}/{path}"
            for path in changes
            if self.files.exists(self.path(path))
        }
        renames = [
            *retired_paths.items(),
            *((source, path) for path, source in changes.items() if source),
        ]
        self.write_entry(self.journal(version, "todo"), entry | {"renames": renames})
        self._finish(version)

        if retired_paths and all(
            path in owned_paths or path.partition("/")[0] in owned_paths
            for path in retired_paths
        ):
            self._leftovers.append(self.path(retired_folder))
        if self._own_version:
            self._leftovers.append(self.journal(self._own_version))
        folders = {path for path in changes if not path.endswith(".parquet")}
        self._own_version, self._own_paths = version, (
            owned_paths | folders if written_here else set()
        )

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def journal(self, version: int, state: str = "json") -> str:
        return self.path(f"{_JOURNAL}/{version:08d}.{state}")

    def data_in(self, folder: str) -> list[str]:
        """List the names in a warehouse folder, excluding hidden files and Spark's marker files."""
        return [
            name
            for name in self.files.names(self.path(folder))
            if not name.startswith(("_", "."))
        ]

    def read_entry(self, path: str) -> dict:
        return json.loads(self.files.read_text(path)) if self.files.exists(path) else {}

    def write_entry(self, path: str, entry: dict) -> None:
        temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
        self.files.create_text(temp_path, json.dumps(entry))
        self.files.rename(temp_path, path)

    def _finish(self, version: int) -> None:
        """Apply a journal entry's renames in order. An existing target means that rename was already applied."""
        for source, target in self.read_entry(self.journal(version, "todo")).get(
            "renames", ()
        ):
            self.files.rename_once(self.path(source), self.path(target))
        self.files.rename_once(self.journal(version, "todo"), self.journal(version))


def _new_pending_folder() -> str:
    return f"{_PENDING}/{uuid.uuid4().hex}"


def _parse_partition_month(folder: str) -> str | None:
    match = re.fullmatch(rf"{_PARTITION_COLUMN}=(\d{{6}})", folder)
    return match and match[1]
