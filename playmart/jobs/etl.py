"""The main ETL job: load raw JSON into the staging tables, then load the star schema from staging."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import charts, star
from playmart.schema import (
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    WAREHOUSE_TABLES,
    Table,
)
from playmart.session import run_concurrently
from playmart.sources.archive import with_archived_paths
from playmart.sources.inspection import read_prefix
from playmart.sources.json_lines import Folders, parse_records, read_lines
from playmart.warehouse import Load, LoadFailed, PendingLoad, Warehouse

logger = logging.getLogger(__name__)

# The JSON path of each log column, as written by the source service.
DEFAULT_LOG_PATHS = {name: f"$.{name}" for name in STAGING_EVENTS.loaded_columns} | {
    key.lower(): f"$.{key}"
    for key in (
        "firstName",
        "itemInSession",
        "lastName",
        "sessionId",
        "userAgent",
        "userId",
    )
}

LOG_TIMES = Table(
    "log_times",
    {
        "userid": "bigint",
        "page": "string",
        "ts": "timestamp_ntz",
        "registration": "timestamp_ntz",
    },
)
SOURCED_SONGS = Table(
    "sourced_songs",
    {"source_path": "string", **STAGING_SONGS.columns},
    max_lengths=STAGING_SONGS.max_lengths,
)


@dataclass(frozen=True)
class InputSource:
    """Raw file locations and the JSON path of each log column. Song fields are mapped by key name.

    If the folders were ``restored`` from an archive, invalid lines are reported under their paths in that archive.
    """

    log_folders: Folders
    song_folders: Folders
    log_paths: Mapping[str, str]
    restored: bool = False

    def records(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read, parse and validate the input lines for a staging table."""
        folders, paths = (
            (self.song_folders, None)
            if table is STAGING_SONGS
            else (self.log_folders, self.log_paths)
        )
        records = parse_records(read_lines(spark, folders), table, paths)
        return with_archived_paths(records, folders) if self.restored else records


@dataclass(frozen=True)
class StepResult:
    """The result of loading one table."""

    table: Table
    load: Load | None = None
    failure: LoadFailed | None = None

    @property
    def status(self) -> str:
        return "loaded" if self.load else "failed" if self.failure else "skipped"


def reset(warehouse: Warehouse) -> None:
    """Drop and recreate the staging and star schema tables. Other tables are unaffected."""
    for table in WAREHOUSE_TABLES:
        warehouse.drop(table)
    create_tables(warehouse)


def create_tables(warehouse: Warehouse) -> None:
    """Create the staging and star schema tables if they do not exist."""
    for table in WAREHOUSE_TABLES:
        warehouse.create(table)


def load_json(
    warehouse: Warehouse,
    table: Table,
    folders: Folders,
    paths: Mapping[str, str] | None = None,
) -> StepResult:
    """Append every JSON line under the folders to one table. Any invalid line fails the load, and nothing is stored."""
    run = _PipelineRun(warehouse, [table])
    run.load(
        [table],
        lambda _: parse_records(read_lines(warehouse.spark, folders), table, paths),
    )
    return run.steps()[0]


def load_song_prefix(warehouse: Warehouse, root: str, prefix: str) -> StepResult:
    """Atomically append to ``sourced_songs`` the song files whose path relative to ``root`` starts with ``prefix``."""
    records = parse_records(read_prefix(warehouse.spark, root, prefix), STAGING_SONGS)
    run = _PipelineRun(warehouse, [SOURCED_SONGS])
    run.load(
        [SOURCED_SONGS], lambda _: records.selectExpr("*", "file_path AS source_path")
    )
    return run.steps()[0]


def load_staging(
    warehouse: Warehouse,
    source: InputSource,
    *,
    run_id: str | None = None,
    quarantine: bool = False,
) -> list[StepResult]:
    """Append the source data to the two staging tables. See :func:`run_etl` for the options."""
    run = _PipelineRun(warehouse, STAGING_TABLES, run_id, quarantine)
    run.load(STAGING_TABLES, lambda table: source.records(warehouse.spark, table))
    return run.steps()


def load_star(
    warehouse: Warehouse,
    events: DataFrame | None = None,
    catalog: DataFrame | None = None,
    *,
    run_id: str | None = None,
    quarantine: bool = False,
) -> list[StepResult]:
    """Append to the five star schema tables from ``events`` and ``catalog``, which default to the staging tables."""
    events = warehouse.read(STAGING_EVENTS) if events is None else events
    catalog = warehouse.read(STAGING_SONGS) if catalog is None else catalog
    run = _PipelineRun(warehouse, STAR_TABLES, run_id, quarantine)
    run.load(
        STAR_TABLES,
        star.build_star_tables_for_load(events, catalog).get,
        star.DISTINCT_ON_LOAD,
    )
    return run.steps()


def run_etl(
    warehouse: Warehouse,
    source: InputSource,
    *,
    run_id: str | None = None,
    quarantine: bool = False,
    stop_after: Table | None = None,
) -> list[StepResult]:
    """Stage the source data, load all of staging into the star schema, and return results for all seven tables.

    Each load appends and commits independently. The first failure stops the run; earlier loads are not rolled back.

    Args:
        run_id: Identifies the run. Rerunning with the same id resumes it: committed loads are kept and
            skipped, and uncommitted output is vacuumed. With a new id, or none, everything is appended again.
        quarantine: Quarantine invalid lines and rows instead of failing.
        stop_after: Stop the run once this table is committed, for example to inspect staging first.
    """
    create_tables(warehouse)
    last_index = WAREHOUSE_TABLES.index(stop_after or WAREHOUSE_TABLES[-1])
    target_tables = WAREHOUSE_TABLES[: last_index + 1]
    run = _PipelineRun(warehouse, WAREHOUSE_TABLES, run_id, quarantine)
    run.load(
        target_tables[: len(STAGING_TABLES)],
        lambda table: source.records(warehouse.spark, table),
    )
    star_dfs = star.build_star_tables_for_load(
        warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS)
    )
    run.load(target_tables[len(STAGING_TABLES) :], star_dfs.get, star.DISTINCT_ON_LOAD)
    return run.steps()


def refresh_weekend_report(
    warehouse: Warehouse, source: InputSource
) -> tuple[list[StepResult], DataFrame]:
    """Run a full refresh and build the report. If a load fails the report is empty, because ``time`` is loaded last."""
    reset(warehouse)
    return run_etl(warehouse, source), build_weekend_report(warehouse)


def build_weekend_report(warehouse: Warehouse) -> DataFrame:
    """Return the ten most played titles on weekends from the stored star schema."""
    return charts.top_titles(*map(warehouse.read_for_joins, (SONGPLAYS, SONGS, TIME)))


class _PipelineRun:
    """A sequence of loads that commit in order and stop at the first failure."""

    def __init__(
        self,
        warehouse: Warehouse,
        tables: Sequence[Table],
        run_id: str | None = None,
        quarantine: bool = False,
    ) -> None:
        self._warehouse = warehouse
        self._run_id = run_id or uuid.uuid4().hex
        self._named = run_id is not None
        self._quarantine = quarantine
        self._steps = {
            table: StepResult(table, warehouse.find_load(table, self._run_id))
            for table in tables
        }
        self._attempt = 1 + max(
            (step.load.attempt for step in self.steps() if step.load), default=0
        )

    def steps(self) -> list[StepResult]:
        return list(self._steps.values())

    def load(
        self,
        tables: Sequence[Table],
        get_df: Callable[[Table], DataFrame],
        dedup_tables: Collection[str] = (),
    ) -> None:
        """Load independent tables, writing them concurrently and committing them in order.

        Duplicate rows are dropped for the tables named in ``dedup_tables``.
        """

        def prepare_load(table: Table) -> PendingLoad:
            if self._named:
                self._warehouse.vacuum(table)
            return self._warehouse.prepare(
                table,
                get_df(table),
                load_id=self._run_id,
                quarantine=self._quarantine,
                distinct=table.name in dedup_tables,
                attempt=self._attempt,
            )

        tables_to_load = (
            []
            if self._has_failed()
            else [table for table in tables if not self._steps[table].load]
        )
        for pending in run_concurrently(
            self._warehouse.spark, prepare_load, tables_to_load
        ):
            if self._has_failed():
                pending.folder.discard()
            else:
                self._steps[pending.table] = self._commit(pending)

    def _has_failed(self) -> bool:
        return any(step.failure for step in self.steps())

    def _commit(self, pending: PendingLoad) -> StepResult:
        try:
            load = self._warehouse.commit(pending)
        except LoadFailed as failure:
            logger.error("load of %s failed: %s", pending.table.name, failure)
            return StepResult(pending.table, failure=failure)
        logger.info(
            "loaded %d rows into %s, %d set aside",
            load.rows,
            pending.table.name,
            load.rejected,
        )
        return StepResult(pending.table, load)
