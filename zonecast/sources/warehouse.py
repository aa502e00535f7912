"""Versioned storage for the tables that jobs modify.

Plain Parquet has no transactions, but forecasts, log and notifications must stay consistent if a job is interrupted.
Each job therefore stages all of its outputs in a pending folder and commits them with a single rename::

    00000002/forecasts/forecast_date=.../   data written by this run
    00000002/notifications/
    00000002/_contents.json                 manifest of each table's current folders, from this run and earlier ones

Commits use optimistic concurrency control: a run can only commit as the direct successor of the version it read.
The file system must support atomic folder renames, as HDFS and stores with a hierarchical namespace do.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from copy import deepcopy
from dataclasses import dataclass, field
from itertools import chain, takewhile
from threading import Lock
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.files import Folder, escape_glob
from zonecast.relational.keyed import semi_join, union_all, upsert
from zonecast.relational.partitions import Partitions, in_partitions, collect_partitions
from zonecast.scratch import scratch_scope
from zonecast.sizes import coalesce_if_tiny
from zonecast.sources.tables import STORED_TABLES, InputFolder, Table, stream_files

_MANIFEST_FILE = "_contents.json"
# Spark's partition name for null values. Also used as the only partition of an unpartitioned table.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentRunError(RuntimeError):
    """Raised when another process commits first. The failed run changed nothing and can be retried."""


@dataclass
class _Manifest:
    """Warehouse state at a version: folders per table and partition (oldest first), plus integer job metadata."""

    version: int = 0
    tables: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)


def _run_folder(version: int) -> str:
    return f"{version:08d}"


class Snapshot:
    """A read-only view of the tables as of `version`, isolated from later runs."""

    def __init__(
        self, folder: Folder, inputs: InputFolder | None, manifest: _Manifest
    ) -> None:
        self.spark = folder.spark
        self.version = manifest.version
        self._folder = folder
        self._inputs = inputs
        self._contents = manifest

    def has(self, table: Table) -> bool:
        """Return whether any run has written to the table as of this snapshot."""
        return table.name in self._contents.tables

    def noted(self, name: str) -> int:
        """Return the latest metadata value stored under `name`, or 0 if unset."""
        return self._contents.notes.get(name, 0)

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read a table or selected partitions. `STORED_TABLES` fall back to the inputs until a run modifies them."""
        if self._is_borrowed(table):
            rows = self._inputs.read(table)
            return (
                rows
                if partitions is None
                else rows.filter(in_partitions(table, partitions))
            )
        partition_map = self._contents.tables.get(table.name, {})
        selected = (
            partition_map
            if partitions is None
            else {value or _NULL_PARTITION for value in partitions}
        )
        return self._scan(
            table,
            chain.from_iterable(
                partition_map.get(value, []) for value in sorted(selected)
            ),
        )

    def written_since(self, table: Table, version: int) -> DataFrame | None:
        """Return the table's rows written after `version`, or None if there were no such writes."""
        folders = [
            folder
            for partition_folders in self._contents.tables.get(table.name, {}).values()
            for folder in takewhile(
                lambda name: name > _run_folder(version + 1),
                reversed(partition_folders),
            )
        ]
        return self._scan(table, folders) if folders else None

    def partitions(self, table: Table) -> DataFrame:
        """Return the committed partition values, derived from folder names without scanning data."""
        return self._partition_values(table, self._contents.tables.get(table.name, {}))

    def _partition_values(self, table: Table, names: Iterable[str]) -> DataFrame:
        values = F.lit([None if name == _NULL_PARTITION else name for name in names])
        typed_values = values.cast(f"array<{table.types[table.partition_by]}>")
        return self.spark.range(1, numPartitions=1).select(
            F.explode(typed_values).alias(table.partition_by)
        )

    def _is_borrowed(self, table: Table) -> bool:
        is_stored = any(
            table.name == stored_table.name for stored_table in STORED_TABLES
        )
        return (
            is_stored
            and not self.has(table)
            and self._inputs is not None
            and self._inputs.has(table)
        )

    def _scan(self, table: Table, folders: Iterable[str]) -> DataFrame:
        paths = [escape_glob(f"{self._folder.path}/{folder}") for folder in folders]
        if not paths:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.schema)
        if table.partition_by:
            # Partitions span several run folders, which Spark would otherwise treat as separate tables.
            reader = reader.options(
                basePath=self._folder.path, ignoreInvalidPartitionPaths=True
            )
        return coalesce_if_tiny(reader.parquet(*paths).select(table.columns))


class Run(Snapshot):
    """A job's transaction, with at most one write per table. Reads see the snapshot taken when the run started."""

    def __init__(
        self, folder: Folder, inputs: InputFolder | None, manifest: _Manifest
    ) -> None:
        super().__init__(folder, inputs, manifest)
        self.pending = f"pending-{uuid4().hex}"
        self.outcome = _Manifest(
            manifest.version + 1, deepcopy(manifest.tables), dict(manifest.notes)
        )

    def note(self, name: str, value: int) -> None:
        """Set a metadata value, such as job progress, to be committed with this run's writes."""
        self.outcome.notes[name] = value

    def replace(
        self, table: Table, rows: DataFrame, partitions: Partitions | None = None
    ) -> DataFrame:
        """Overwrite the table or the given partitions with `rows`, and return the written rows."""
        partition_map = self.outcome.tables.get(table.name, {})
        for value in list(partition_map) if partitions is None else partitions:
            partition_map.pop(value or _NULL_PARTITION, None)
        return self.record(table, rows)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table. The first write to an input table also copies it into the warehouse."""
        self.record(
            table,
            union_all([self.read(table), rows]) if self._is_borrowed(table) else rows,
        )

    def record(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append to a warehouse-managed table and return the newly written rows."""
        rows = rows.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in table.types.items()
            )
        )
        staging_dir = f"{self.pending}/{table.name}"
        if table.partition_by:
            # Rebalance so that small partitions get one file and large ones are spread over many tasks.
            writer = rows.hint("rebalance", table.partition_by).write.partitionBy(
                table.partition_by
            )
            writer.parquet(f"{self._folder.path}/{staging_dir}")
            written = {
                name.partition("=")[2]: f"/{name}"
                for name in self._folder.names_in(staging_dir)
                if "=" in name
            }
        else:
            rows.write.parquet(f"{self._folder.path}/{staging_dir}")
            written = {_NULL_PARTITION: ""}
        partition_map = self.outcome.tables.setdefault(table.name, {})
        for value, subfolder in written.items():
            partition_map.setdefault(value, []).append(
                f"{_run_folder(self.outcome.version)}/{table.name}{subfolder}"
            )
        return self._scan(
            table, (staging_dir + subfolder for subfolder in written.values())
        )

    def new_partitions(self, table: Table) -> DataFrame:
        """Return the partition values this run has written so far, without scanning data."""
        partition_map = self.outcome.tables.get(table.name, {})
        run_dir = _run_folder(self.outcome.version)
        return self._partition_values(
            table,
            (
                name
                for name, dirs in partition_map.items()
                if dirs[-1].startswith(run_dir)
            ),
        )

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        deleted: Column | None = None,
        may_move: bool = False,
    ) -> None:
        """Upsert rows by key, deleting the keys for which `deleted` is true. Keys must be unique.

        Only the partitions in `rows` are rewritten. Set `may_move` if keys can change partition, to also rewrite
        their current partitions. `rows` is evaluated several times, so it should be cheap to compute.
        """
        partitions = None
        if table.partition_by and self.has(table):
            affected_rows = (
                union_all([rows, semi_join(self.read(table), rows, table.key)])
                if may_move
                else rows
            )
            partitions = collect_partitions(affected_rows, table.partition_by)
        self.replace(
            table,
            upsert(self.read(table, partitions), rows, table.key, deleted),
            partitions,
        )

    def last_id(self, table: Table) -> int:
        """Return the id high-water mark. It is saved in the manifest so that the next run scans only newer writes."""
        last_id = self.noted(f"last_id/{table.name}")
        since_version = self.noted(f"last_id_version/{table.name}")
        rows = (
            self.written_since(table, since_version)
            if self.has(table)
            else self.read(table)
        )
        if rows is not None:
            (last_id,) = rows.selectExpr(
                f"greatest(max({table.id_column}), {last_id})"
            ).first()
        self.note(f"last_id/{table.name}", last_id)
        self.note(f"last_id_version/{table.name}", self.version)
        return last_id


class Warehouse:
    """Versioned tables under `path`, initialized from the stored tables in `inputs` if given, and empty otherwise."""

    def __init__(
        self, spark: SparkSession, path: str, inputs: str | None = None
    ) -> None:
        self.spark = spark
        self._inputs = InputFolder(spark, inputs) if inputs else None
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._writing = Lock()
        run_dirs = filter(
            str.isdigit, self._folder.names_in(".") if self._folder.exists(".") else []
        )
        self._contents = self._contents_after(max(map(int, run_dirs), default=0))

    @property
    def inputs(self) -> InputFolder:
        """The folder containing the incoming feeds and the warehouse's initial tables."""
        if self._inputs is None:
            raise ValueError("this job needs an input folder")
        return self._inputs

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Costs one folder existence check if nothing was committed since the last call."""
        return Snapshot(self._folder, self._inputs, self._current())

    def read(self, table: Table) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(table)

    def stream(self, table: Table) -> DataFrame:
        """Stream a warehouse-managed table, which must be append-only."""
        return stream_files(
            self.spark, f"{escape_glob(self.path)}/[0-9]*/{table.name}", table
        )

    def checkpoint_path(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, stored alongside the tables it writes."""
        return f"{self.path}/checkpoints/{quote(job_name, safe='')}"

    @contextmanager
    def run(self, name: str) -> Iterator[Run]:
        """Commit the block's writes atomically if it exits normally, and commit nothing otherwise.

        Runs within a process are serialized. Raises `ConcurrentRunError` if another process commits first.
        """
        with self._writing, scratch_scope(self.spark):
            run = Run(self._folder, self._inputs, self._current())
            yield run
            if not self._publish(run):
                raise ConcurrentRunError(f"the tables changed during {name}")

    def run_until_committed(self, name: str, job: Callable[[Run], object]) -> None:
        """Execute a job in a run, retrying against the latest snapshot after each commit conflict."""
        while True:
            with suppress(ConcurrentRunError):
                with self.run(name) as run:
                    job(run)
                return

    def _publish(self, run: Run) -> bool:
        self._folder.write_text(
            f"{run.pending}/{_MANIFEST_FILE}", json.dumps(vars(run.outcome))
        )
        return self._folder.rename_if_absent(
            run.pending, _run_folder(run.outcome.version)
        )

    def _current(self) -> _Manifest:
        manifest = self._contents
        version = manifest.version
        while self._folder.exists(_run_folder(version + 1)):
            version += 1
        if version > manifest.version:
            manifest = self._contents = self._contents_after(version)
        return manifest

    def _contents_after(self, version: int) -> _Manifest:
        if not version:
            return _Manifest()
        return _Manifest(
            **json.loads(
                self._folder.read_text(f"{_run_folder(version)}/{_MANIFEST_FILE}")
            )
        )
