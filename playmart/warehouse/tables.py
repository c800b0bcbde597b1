"""Create, read and load warehouse tables.

Loads follow the write-audit-publish pattern. Each load is written to a new directory and audited during the
write. It is published, as a single commit record in the table's ledger, only if the audit passes::

    <location>/<table>/_loads/000000001.json
    <location>/<table>/load-<random>/verdict=accepted/[part=<value>/]*.parquet
    <location>/<table>/load-<random>/verdict=rejected/*.parquet

This makes loads atomic, and rerunning a job with the same load id is idempotent.
Each table must have only one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.filesystem import FileSystem, ScratchFolder
from playmart.operators.constraints import VIOLATION_COLUMNS
from playmart.operators.joins import skew_aware_join, broadcast_if_small
from playmart.operators.literals import create_literal_df
from playmart.schema import DAILY_FOLDER_BUCKETS, DATE_FOLDERS, Layout, Table
from playmart.session import scratch_folder
from playmart.warehouse.catalog import PART, Database
from playmart.warehouse.ledger import WHOLE, Ledger, Load
from playmart.warehouse.writing import (
    ACCEPTED_FOLDER,
    DAY_INDEX,
    REJECTED_FOLDER,
    SOURCE_COLUMNS,
    partition_expr,
    write_load,
)

MIN_BUCKETS = 8
INPUT_BYTES_PER_BUCKET = 512 * 1024 * 1024
MAX_BUCKETS = 100_000

# A bucket above this size is too large for a single task.
LARGE_BUCKET_BYTES = 1024 * 1024 * 1024

# A table with a revision key is compacted once it has this many live loads.
MAX_REVISIONS = 32

_LOAD_PREFIX = "load-"

# Load directories created by this process. No others are ever deleted.
_OWNED_FOLDERS: dict[str, ScratchFolder] = {}


def bucket_count(input_bytes: int) -> int:
    """Return the bucket count for a star schema built from ``input_bytes`` of log data."""
    return min(
        max(MIN_BUCKETS, math.ceil(input_bytes / INPUT_BYTES_PER_BUCKET)), MAX_BUCKETS
    )


class LoadFailed(Exception):
    """Raised when an entire load is rejected because rows violate the table's constraints."""

    def __init__(
        self,
        table_name: str,
        violating_rows: int,
        reason: str,
        column_name: str | None,
        file_path: str | None = None,
    ) -> None:
        self.table_name = table_name
        self.violating_rows = violating_rows
        self.reason = reason
        self.column_name = column_name
        target = f"{table_name}.{column_name}" if column_name else table_name
        source = f" from {file_path}" if file_path else ""
        super().__init__(
            f"{violating_rows} rows refused, for example {reason} in {target}{source}"
        )


@dataclass(frozen=True)
class PendingLoad:
    """A load that has been written and audited, but not yet committed."""

    table: Table
    receipt: Load
    folder: ScratchFolder
    failure: LoadFailed | None


class Warehouse:
    """Manages the tables stored under one location.

    Only files written by this process are deleted. Dropped, superseded or incomplete files from earlier runs
    are never read again, and :meth:`unused_folders` lists them for external cleanup.

    Args:
        location: A directory on any file system that Spark can write to.
        database: The database name in the Spark catalog; derived from the location by default.
        buckets: The bucket count of every table with a distribution key. It is fixed when the location is first
            used, and derived from ``input_bytes`` by default.
        input_bytes: How much log data the warehouse is expected to hold.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        buckets: int | None = None,
        input_bytes: int = 0,
    ) -> None:
        self.spark = spark
        self._files = FileSystem(spark, location)
        self._ledgers: dict[str, Ledger] = {}
        self._declared_up_to: dict[str, int] = {}
        self._last_superseded: dict[str, list[tuple[Load, str]]] = {}
        self.location = self._files.qualify(location)
        self.buckets = self._settle_buckets(buckets, input_bytes)
        name = (
            database
            or f"playmart_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        self.database = Database(spark, name, self.location, self.buckets)
        catalog_location = self.database.location()
        if self.location not in (
            self._files.qualify(catalog_location),
            self._files.qualify(unquote(catalog_location)),
        ):
            raise ValueError(
                f"database {name} lies at {catalog_location}, not at {self.location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, input_bytes: int = 0) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, scratch_folder(spark, "warehouse"), input_bytes=input_bytes)

    def definition(self, table: Table) -> Table:
        """Return the table with the latest schema and layout stored by :meth:`redefine`, if any."""
        stored = next(
            (
                load.definition
                for load in reversed(self.loads(table))
                if load.definition
            ),
            None,
        )
        return (
            replace(table, columns=stored["columns"], layout=Layout(**stored["layout"]))
            if stored
            else table
        )

    def create(self, table: Table) -> None:
        """Create the table if it does not exist, and sync its catalog partitions with the committed loads."""
        live_parts = self._ledger(table).live_parts()
        partitions = {
            (load.number, part): self._data_folder(table, load, part)
            for load, part in live_parts
        }
        self._files.make_folder(self._folder(table))
        self.database.declare(self.definition(table), self._folder(table), partitions)
        self._declared_up_to[table.name] = self._ledger(table).next_number()

    def drop(self, table: Table) -> None:
        """Drop the table if it exists, including its data and quarantined rows."""
        self._ledger(table).record_drop()
        self.database.drop(table)
        self._declared_up_to.pop(table.name, None)
        self.vacuum(table)

    def vacuum(self, table: Table) -> dict[str, bool]:
        """Delete the table's unused directories. Unsafe with concurrent writers or readers of older snapshots.

        Returns:
            Each unused directory mapped to whether it was deleted. Those written by another process are kept.
        """
        deleted_by_path = {}
        for folder in self.unused_folders(table):
            deleted_by_path[folder] = folder in _OWNED_FOLDERS
            if owned_folder := _OWNED_FOLDERS.pop(folder, None):
                owned_folder.discard()
        live_parts = {
            (load.number, part) for load, part in self._ledger(table).live_parts()
        }
        for load in self.loads(table):
            owned_folder = _OWNED_FOLDERS.get(f"{self._folder(table)}/{load.folder}")
            for part in load.parts:
                folder = self._data_folder(table, load, part)
                if (load.number, part) not in live_parts and self._files.exists(folder):
                    deleted_by_path[folder] = owned_folder is not None
                    if owned_folder:
                        owned_folder.discard(_part_folder(part))
        return deleted_by_path

    def loads(self, table: Table) -> list[Load]:
        return self._ledger(table).loads()

    def find_load(self, table: Table, load_id: str | None) -> Load | None:
        return next(
            (load for load in self.loads(table) if load.load_id == load_id), None
        )

    def parts(self, table: Table) -> list[str]:
        """Return the table's non-empty partitions."""
        return sorted({part for _, part in self._ledger(table).live_parts()})

    def parts_of(self, table: Table, df: DataFrame) -> list[str]:
        """Return the existing partitions that at least one row of ``df`` maps to."""
        stored_parts = self.parts(table)
        if not stored_parts:
            return []
        input_parts = {
            part
            for (part,) in df.select(partition_expr(table, self.buckets))
            .distinct()
            .collect()
        }
        return [part for part in stored_parts if part in input_parts]

    def read(
        self,
        table: Table,
        *,
        parts: Collection[str] | None = None,
        days: Collection[int] | None = None,
        load: Load | None = None,
        before: Load | None = None,
    ) -> DataFrame:
        """Read committed rows, optionally limited to given partitions, day indexes, one load, or loads before one.

        The result is a snapshot and does not include later appends.
        """
        table = self.definition(table)
        if days is not None and parts is None and table.layout.part == DATE_FOLDERS:
            parts = {
                str(int(day / max(1, DAILY_FOLDER_BUCKETS // self.buckets)))
                for day in days
            }
        loads_by_path = {
            self._data_folder(table, live_load, part): live_load
            for live_load, part in self._ledger(table).live_parts()
            if (parts is None or part in parts)
            and (days is None or not set(days).isdisjoint(live_load.days))
            and (load is None or live_load.number == load.number)
            and (before is None or live_load.number < before.number)
        }
        folders = list(loads_by_path)
        if table.revision_key and len(loads_by_path) > 1:
            return self._latest_revisions(table, loads_by_path)
        if days is None:
            return self._scan(folders, table.ddl)
        return (
            self._scan(folders, f"{table.ddl}, {DAY_INDEX} int")
            .filter(_day_filter(days))
            .drop(DAY_INDEX)
        )

    def read_colocated(
        self, table: Table, large_bucket_bytes: int = LARGE_BUCKET_BYTES
    ) -> DataFrame:
        """Read with a bucketed scan, so joins and aggregations on the distribution key avoid a shuffle.

        A bucketed scan assigns each bucket to one task. Falls back to a regular scan if any bucket is too large
        for that, or if the table is not bucketed.
        """
        table = self.definition(table)
        folders = [
            self._data_folder(table, load, part)
            for load, part in self._ledger(table).live_parts()
        ]
        if not folders or not table.layout.distribution_key:
            return self.read(table)
        if self._files.size(self._folder(table)) > large_bucket_bytes:
            files_df = self.spark.read.format("binaryFile").load(folders)
            bucket_id = F.regexp_extract("path", r"_(\d+)\.[^/]*$", 1)
            bucket_sizes_df = files_df.groupBy(bucket_id).agg(
                F.sum("length").alias("size")
            )
            if bucket_sizes_df.agg(F.max("size")).first()[0] > large_bucket_bytes:
                return self.read(table)
        self.create(table)
        return self.database.read(table)

    def read_for_joins(
        self, table: Table, days: Collection[int] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but add a broadcast hint if the table is replicated and small enough."""
        df = self.read(table, days=days)
        return (
            broadcast_if_small(df) if self.definition(table).layout.replicated else df
        )

    def read_in_layout(self, table: Table) -> DataFrame:
        """Read the table with a bucketed scan or a broadcast hint, depending on its layout."""
        distribution_key = self.definition(table).layout.distribution_key
        return (
            self.read_colocated(table)
            if distribution_key
            else self.read_for_joins(table)
        )

    def read_all_files(self, table: Table) -> DataFrame:
        """Read all of the table's data files, live or not, excluding the quarantine."""
        pattern = f"{self._folder(table)}/{_LOAD_PREFIX}*/{ACCEPTED_FOLDER}"
        return self._scan(
            [pattern] if self._files.count_matches(pattern) else [],
            self.definition(table).ddl,
        )

    def rejects(self, table: Table, days: Collection[int] | None = None) -> DataFrame:
        """Return each quarantined row with its violation and, if available, its source file and line.

        ``days`` excludes rows known to fall on other days; rows without a timestamp are kept.
        """
        diagnostic_columns = [
            name
            for name in (*VIOLATION_COLUMNS, *SOURCE_COLUMNS)
            if name not in table.columns
        ]
        ddl = ", ".join(
            [
                table.ddl,
                f"{DAY_INDEX} int",
                *(f"{name} string" for name in diagnostic_columns),
            ]
        )
        loads = self._quarantines(table)
        df = self._scan(
            [
                f"{self._folder(table)}/{load.folder}/{REJECTED_FOLDER}"
                for load in loads
            ],
            ddl,
        )
        if days is not None:
            df = df.filter(F.isnull(DAY_INDEX) | _day_filter(days))
        return df.select(*table.loaded_columns, *diagnostic_columns)

    def unused_folders(self, table: Table) -> list[str]:
        """List unreferenced load directories: dropped, superseded, interrupted, or still being written."""
        referenced = {load.folder for load, _ in self._ledger(table).live_parts()}
        referenced |= {load.folder for load in self._quarantines(table)}
        names = [
            name
            for name in self._files.names(self._folder(table))
            if name.startswith(_LOAD_PREFIX)
        ]
        return [
            f"{self._folder(table)}/{name}" for name in names if name not in referenced
        ]

    def append(
        self,
        table: Table,
        df: DataFrame,
        *,
        load_id: str | None = None,
        quarantine: bool = False,
        files: int | None = None,
        distinct: bool = False,
    ) -> Load:
        """Atomically append rows to the table. See :meth:`prepare` for the arguments.

        If this ``load_id`` is already committed, nothing is written and the existing commit record is returned.
        """
        return self._committed(table, load_id) or self.commit(
            self.prepare(
                table,
                df,
                load_id=load_id,
                quarantine=quarantine,
                files=files,
                distinct=distinct,
            )
        )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        *,
        parts: Sequence[str] | None = None,
        load_id: str | None = None,
        quarantine: bool = False,
    ) -> Load:
        """Like :meth:`append`, but overwrite the given partitions, or the whole table by default.

        ``df`` may be derived from the table itself.
        """
        parts = self.parts(table) if parts is None else parts
        return self._committed(table, load_id) or self.commit(
            self.prepare(
                table, df, load_id=load_id, quarantine=quarantine, replaced_parts=parts
            )
        )

    def revise(
        self, table: Table, df: DataFrame, *, load_id: str | None = None
    ) -> Load:
        """Upsert by the table's revision key, appending rows only for the keys in ``df`` (merge-on-read)."""
        if len(
            self._ledger(table).live_parts()
        ) >= MAX_REVISIONS and not self.find_load(table, load_id):
            self.compact(table)
        return self.append(table, df, load_id=load_id)

    def redefine(self, table: Table, df: DataFrame) -> Load:
        """Overwrite all rows and persist the table's new schema and layout in a single commit."""
        return self.commit(
            self.prepare(table, df, replaced_parts=self.parts(table), redefining=True)
        )

    def prepare_removal(
        self, table: Table, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> PendingLoad:
        """Stage a rewrite of the table and its quarantine with only the rows ``filter_fn`` returns, preserving ids."""
        combined_df = self.read(table).unionByName(
            self.rejects(table), allowMissingColumns=True
        )
        pending = self.prepare(
            table,
            filter_fn(combined_df),
            quarantine=True,
            replaced_parts=self.parts(table),
        )
        return replace(
            pending, receipt=replace(pending.receipt, replaces_quarantine=True)
        )

    def compact(self, table: Table) -> Load:
        """Rewrite the table as a single load to merge the small files left by frequent appends."""
        return self.replace(table.unconstrained(), self.read(table))

    def prepare(
        self,
        table: Table,
        df: DataFrame,
        *,
        load_id: str | None = None,
        quarantine: bool = False,
        files: int | None = None,
        distinct: bool = False,
        replaced_parts: Sequence[str] = (),
        attempt: int = 1,
        redefining: bool = False,
    ) -> PendingLoad:
        """Write and audit a load in a single pass, without publishing it.

        Args:
            df: Matched to the table's columns by name. A missing identity column is generated above all stored
                values. Existing validation results are kept; otherwise rows are checked against the constraints.
            quarantine: Quarantine invalid rows. By default, a single invalid row fails the load.
            files: The number of output files for a table that is neither bucketed nor partitioned.
            distinct: Deduplicate rows within this load. For a bucketed table this needs no extra shuffle.
            redefining: Use the given table definition instead of the stored one. Otherwise, columns that were
                added to the stored schema later and are missing from ``df`` are filled with nulls.
        """
        if not redefining:
            input_columns, table = [*table.columns, *df.columns], self.definition(table)
            if added_columns := [
                name for name in table.columns if name not in input_columns
            ]:
                df = df.withColumns(dict.fromkeys(added_columns, F.lit(None)))
        load_number = self._ledger(table).next_number()
        first_id = max((load.next_id for load in self.loads(table)), default=0)
        folder = self._files.fresh_folder(f"{self._folder(table)}/{_LOAD_PREFIX}")
        _OWNED_FOLDERS[folder.path] = folder
        try:
            audit = write_load(
                self.database,
                table,
                df,
                folder.path,
                first_id,
                quarantine,
                files,
                distinct,
            )
        except Exception:
            folder.discard()
            raise
        commit_record = Load(
            number=load_number,
            load_id=load_id or uuid.uuid4().hex,
            attempt=attempt,
            folder=folder.name,
            rows=audit.accepted,
            rejected=audit.rejected,
            next_id=(
                first_id if audit.last_id is None else max(first_id, audit.last_id + 1)
            ),
            days=sorted(audit.days),
            parts=sorted(audit.parts or [WHOLE]) if audit.accepted else [],
            replaced_parts=list(replaced_parts),
            definition=(
                {"columns": dict(table.columns), "layout": asdict(table.layout)}
                if redefining
                else None
            ),
        )
        failed = audit.rejected and not quarantine
        failure = (
            LoadFailed(table.name, audit.rejected, **audit.example.asDict())
            if failed
            else None
        )
        return PendingLoad(table, commit_record, folder, failure)

    def commit(self, pending: PendingLoad) -> Load:
        """Publish a prepared load, or discard it and raise :class:`LoadFailed` if its audit failed."""
        if pending.failure:
            pending.folder.discard()
            raise pending.failure
        ledger = self._ledger(pending.table)
        replaced_parts = set(pending.receipt.replaced_parts)
        superseded = [
            (load, part) for load, part in ledger.live_parts() if part in replaced_parts
        ]
        ledger.record(pending.receipt)
        self._announce(pending.table, pending.receipt, superseded)
        self._retire(pending.table, superseded)
        return pending.receipt

    def _announce(
        self, table: Table, load: Load, superseded: list[tuple[Load, str]]
    ) -> None:
        """Sync a commit to the catalog. If the catalog was up to date, only the affected partitions are updated."""
        if load.definition:
            self.database.drop(table)
        if (
            load.definition
            or self._declared_up_to.get(table.name) != load.number
            or not self.database.has(table)
        ):
            self.create(table)
            return
        added_parts = {
            (load.number, part): self._data_folder(table, load, part)
            for part in load.parts
        }
        self.database.amend(
            table,
            added_parts,
            [(old_load.number, part) for old_load, part in superseded],
        )
        self._declared_up_to[table.name] = load.number + 1

    def _quarantines(self, table: Table) -> list[Load]:
        loads = self.loads(table)
        min_load_number = max(
            (load.number for load in loads if load.replaces_quarantine), default=0
        )
        return [
            load for load in loads if load.rejected and load.number >= min_load_number
        ]

    def _latest_revisions(
        self, table: Table, loads_by_path: Mapping[str, Load]
    ) -> DataFrame:
        """Return each key's rows from the latest load containing it. The large base load is never aggregated."""
        load_numbers = {load.folder: load.number for load in loads_by_path.values()}
        revision_by_folder = F.create_map(
            *(F.lit(value) for entry in load_numbers.items() for value in entry)
        )
        revision = revision_by_folder[
            F.regexp_extract(
                "_metadata.file_path", rf"/({_LOAD_PREFIX}\w+)/verdict=", 1
            )
        ]
        delta_folders = [
            folder
            for folder, load in loads_by_path.items()
            if load.number > min(load_numbers.values())
        ]
        latest_df = (
            self._scan(delta_folders, table.ddl)
            .groupBy(table.revision_key)
            .agg(F.max(revision).alias("_latest"))
        )
        df = self._scan(list(loads_by_path), table.ddl).withColumn(
            "_revision", revision
        )
        current_df = skew_aware_join(df, latest_df, table.revision_key, "left").filter(
            "_latest IS NULL OR _latest = _revision"
        )
        return current_df.select(*table.columns)

    def _retire(self, table: Table, superseded: list[tuple[Load, str]]) -> None:
        """Delete this run's superseded files one commit later, so in-flight queries can finish reading them."""
        for load, part in self._last_superseded.get(table.name, []):
            if owned_folder := _OWNED_FOLDERS.get(
                f"{self._folder(table)}/{load.folder}"
            ):
                owned_folder.discard(_part_folder(part))
        self._last_superseded[table.name] = superseded

    def _committed(self, table: Table, load_id: str | None) -> Load | None:
        """Return the load if already committed, resyncing the catalog in case the first run stopped before that."""
        load = self.find_load(table, load_id)
        if load:
            self.create(table)
        return load

    def _scan(self, folders: list[str], ddl: str) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], ddl).limit(0)
        return (
            self.spark.read.schema(ddl)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    def _settle_buckets(self, requested_buckets: int | None, input_bytes: int) -> int:
        path = f"{self.location}/_settings.json"
        if not self._files.exists(path):
            buckets = requested_buckets or bucket_count(input_bytes)
            self._files.publish_text(path, json.dumps({"buckets": buckets}))
            return buckets
        buckets = json.loads(self._files.read_text(path))["buckets"]
        if requested_buckets not in (None, buckets):
            raise ValueError(
                f"{self.location} was created with {buckets} buckets, not {requested_buckets}"
            )
        return buckets

    def _ledger(self, table: Table) -> Ledger:
        return self._ledgers.setdefault(
            table.name, Ledger(self._files, f"{self._folder(table)}/_loads")
        )

    def _folder(self, table: Table) -> str:
        return f"{self.location}/{table.name}"

    def _data_folder(self, table: Table, load: Load, part: str) -> str:
        return f"{self._folder(table)}/{load.folder}/{_part_folder(part)}"


def _part_folder(part: str) -> str:
    return ACCEPTED_FOLDER if part == WHOLE else f"{ACCEPTED_FOLDER}/{PART}={part}"


def _day_filter(days: Collection[int]) -> Column:
    return F.expr(
        f"{DAY_INDEX} IN ({', '.join(map(str, sorted(days)))})" if days else "false"
    )
