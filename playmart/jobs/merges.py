"""Insert-only merges of new batches into the star schema.

These jobs are idempotent, so they are safe to rerun after an interruption. Rows missing a required value are
quarantined. String length limits are enforced by the staging loads, not here.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.constraints import satisfies_constraints
from playmart.operators.joins import (
    MAX_BROADCAST_HASHES,
    null_safe_anti_join,
    prefilter_by_hash,
)
from playmart.plans import star
from playmart.schema import DIMENSIONS, SONGPLAYS, TIME, Table
from playmart.session import run_concurrently, temporarily_materialized
from playmart.warehouse import Load, Warehouse
from playmart.warehouse.writing import day_index_expr


class MergeResult(NamedTuple):
    """The load that inserted a batch's new rows, and the total number of valid rows in the batch."""

    load: Load
    batch_rows: int


def insert_missing(
    warehouse: Warehouse, table: Table, df: DataFrame, load_id: str | None = None
) -> MergeResult:
    """Append rows that are not already in the table or its quarantine. ``df`` must already be deduplicated.

    If the table has a time column, only the days present in the batch are scanned, so cost scales with batch size
    rather than table size.
    """
    table = table.without_limits()
    if not warehouse.loads(table):
        load = warehouse.append(table, df, load_id=load_id, quarantine=True)
        return MergeResult(load, load.rows)

    metric_exprs = {
        "rows": F.count("*"),
        "sound": F.count_if(satisfies_constraints(table)),
        "days": F.collect_set(day_index_expr(table)),
    }
    with temporarily_materialized(df, metric_exprs) as (batch, metrics):
        days = metrics["days"] if table.layout.time_column else None
        existing_df = warehouse.read(table, days=days).unionByName(
            warehouse.rejects(table, days), allowMissingColumns=True
        )
        if metrics["rows"] > MAX_BROADCAST_HASHES:
            existing_df = prefilter_by_hash(existing_df, batch, table.loaded_columns)
        missing_df = null_safe_anti_join(
            batch, existing_df, table.loaded_columns, max_rows=metrics["rows"]
        )
        return MergeResult(
            warehouse.append(table, missing_df, load_id=load_id, quarantine=True),
            metrics["sound"],
        )


def merge_plays(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    load_id: str | None = None,
) -> Load:
    """Match events to the catalog and insert the new fact rows, including late-arriving plays.

    Existing facts keep their IDs, and new facts are assigned higher ones.
    """
    return insert_missing(
        warehouse, SONGPLAYS, star.build_facts(events, catalog), load_id
    ).load


def backfill_plays(
    warehouse: Warehouse,
    events: DataFrame,
    old_catalog: DataFrame,
    new_catalog: DataFrame,
    load_id: str | None = None,
) -> Load:
    """Backfill facts for historical plays that match newly added catalog records.

    Catalog batches repeat many existing records, often the most played ones. These are filtered out first so that
    the join returns only the few plays that gain a match.
    """
    columns = ["artist_name", "title", "duration", "song_id", "artist_id"]
    added_records = null_safe_anti_join(
        new_catalog.select(*columns).distinct(),
        old_catalog.select(*columns).distinct(),
        columns,
    )
    with temporarily_materialized(added_records, {"rows": F.count("*")}) as (
        records,
        _,
    ):
        return merge_plays(warehouse, events, records, load_id)


def merge_time(
    warehouse: Warehouse, events: DataFrame, load_id: str | None = None
) -> Load:
    """Insert missing play timestamps into the time dimension, at one-second granularity."""
    return insert_missing(
        warehouse, TIME, star.time(star.drop_nulls(events, "ts")), load_id
    ).load


def merge_dimensions(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    load_id: str | None = None,
) -> dict[Table, MergeResult]:
    """Insert missing rows into all four dimensions. A changed user, song or artist gets a new row, not an update."""
    star_dfs = star.build_star_tables(events, catalog)

    def merge_dimension(table: Table) -> MergeResult:
        return insert_missing(warehouse, table, star_dfs[table], load_id)

    return dict(
        zip(
            DIMENSIONS,
            run_concurrently(warehouse.spark, merge_dimension, DIMENSIONS),
            strict=True,
        )
    )
