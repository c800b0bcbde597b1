"""Incremental loads. Each query loads a table from the staged history and applies the next batch to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.jobs import (
    daily_totals,
    etl,
    level_history,
    maintenance,
    merges,
    updates,
    upserts,
)
from playmart.operators.joins import skew_aware_join
from playmart.plans import star
from playmart.queries.support import (
    sql_literal,
    loaded_warehouse,
    restore_source_files,
    scratch_warehouse,
    append_tables,
    table_summary,
)
from playmart.schema import (
    DIMENSIONS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    Table,
)
from playmart.sources.dataset import Dataset
from playmart.warehouse import Load, Warehouse


def append_events_with_new_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log batch to the stored log, assigning event ids above the current maximum."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    table = STAGING_EVENTS.unconstrained()
    initial_load = warehouse.append(table, data.log)
    batch_load = warehouse.append(table, data.log_batch.select(*table.loaded_columns))
    return _compare_loads(warehouse, table, initial_load, batch_load)


def merge_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log batch into the fact table without duplicating redelivered plays."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    initial_load = merges.merge_plays(warehouse, data.log, data.catalog)
    batch_load = merges.merge_plays(warehouse, data.log_batch, data.catalog)
    return _compare_loads(warehouse, SONGPLAYS, initial_load, batch_load)


def backfill_late_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the facts for earlier plays that only match records in the catalog batch."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    merges.merge_plays(warehouse, data.log, data.catalog)
    backfill_load = merges.backfill_plays(
        warehouse, data.log, data.catalog, data.catalog_batch
    )
    return warehouse.read(SONGPLAYS, load=backfill_load).drop(SONGPLAYS.identity)


def merge_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log and catalog batches into the four dimensions, and count the rows added to each."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    initial_results = merges.merge_dimensions(warehouse, data.log, data.catalog)
    batch_results = merges.merge_dimensions(
        warehouse, data.log_batch, data.catalog_batch
    )

    def build_summary_exprs(table: Table) -> list[str]:
        return [
            sql_literal(initial_results[table].load.rows, "bigint", "rows_before"),
            sql_literal(batch_results[table].batch_rows, "bigint", "batch_rows"),
            sql_literal(batch_results[table].load.rows, "bigint", "rows_added"),
            "count(*) AS rows_after",
        ]

    return table_summary(
        warehouse, {table: build_summary_exprs(table) for table in DIMENSIONS}
    )


def upsert_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from the log batch and return each user's current row with the action applied."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    upserts.upsert_users(warehouse, data.log)
    upserts.upsert_users(warehouse, data.log_batch)
    return upserts.current_users(warehouse)


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the catalog batch into the song dimension and return each row with the action applied."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    merges.insert_missing(warehouse, SONGS, star.songs(data.catalog))
    changes = upserts.upsert_songs(warehouse, data.catalog_batch)
    return skew_aware_join(warehouse.read(SONGS), changes, "song_id", "left").fillna(
        {"action": "kept"}
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's free and paid periods, corrected for late-arriving events in the log batch."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    level_history.merge_level_history(warehouse, data.log)
    level_history.merge_level_history(warehouse, data.log_batch)
    return warehouse.read(level_history.LEVEL_HISTORY)


def refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily play and listener counts after recomputing the days affected by the log batch."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    initial_load = daily_totals.rebuild_daily_totals(warehouse, data.log)
    batch_load = daily_totals.refresh_daily_totals(warehouse, data.log, data.log_batch)
    return _compare_loads(
        warehouse, daily_totals.DAILY_TOTALS, initial_load, batch_load, flag="refreshed"
    )


def update_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job: append the raw files to the staged history and merge new rows into the star schema."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    history = {
        STAGING_EVENTS: data.log,
        STAGING_SONGS: data.catalog,
        **star.build_star_tables_for_load(data.log, data.catalog),
    }
    tables_without_limits = {
        table.without_limits(): df for table, df in history.items()
    }
    append_tables(
        warehouse,
        tables_without_limits,
        quarantine=True,
        distinct=star.DISTINCT_ON_LOAD,
    )
    updates.update_warehouse(warehouse, restore_source_files(data), run_id="delivery")

    def build_summary_exprs(table: Table) -> list[str]:
        rejected_count = sum(load.rejected for load in warehouse.loads(table))
        return [
            "count(*) AS row_count",
            sql_literal(rejected_count, "bigint", "rejected"),
        ]

    return table_summary(
        warehouse, {table: build_summary_exprs(table) for table in WAREHOUSE_TABLES}
    )


def compact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the fact table into a single load with fewer files after a merge, and return its unchanged rows."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    merges.merge_plays(warehouse, data.log, data.catalog)
    merges.merge_plays(warehouse, data.log_batch, data.catalog)
    warehouse.compact(SONGPLAYS)
    return warehouse.read(SONGPLAYS)


def vacuum_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and reload the star schema, leave a load uncommitted, vacuum, and compare table and on-disk row counts."""
    location = loaded_warehouse(spark, data_dir).location
    writer = Warehouse(spark, location)
    for table in STAR_TABLES:
        writer.drop(table)
    etl.load_star(writer, quarantine=True)
    writer.prepare(STAGING_EVENTS.unconstrained(), Dataset(spark, data_dir).log_batch)
    warehouse = Warehouse(spark, location)
    maintenance.vacuum(warehouse)

    def build_summary_exprs(table: Table) -> list[str]:
        return [
            "count(*) AS row_count",
            sql_literal(
                warehouse.read_all_files(table).count(), "bigint", "rows_on_disk"
            ),
        ]

    return table_summary(
        warehouse, {table: build_summary_exprs(table) for table in WAREHOUSE_TABLES}
    )


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the log batch's unsubscribed users from staging and the star schema, and count removed rows per table."""
    warehouse = Warehouse(spark, loaded_warehouse(spark, data_dir).location)
    counts_before = {
        table: sum(load.rows for load in warehouse.loads(table))
        for table in WAREHOUSE_TABLES
    }
    unsubscribed_users = (
        Dataset(spark, data_dir)
        .log_batch.filter("page = 'Unsubscribe'")
        .selectExpr("userid AS user_id")
    )
    maintenance.erase_users(warehouse, unsubscribed_users)
    summary_exprs = {
        table: [
            f"{row_count}L AS rows_before",
            f"{row_count} - count(*) AS rows_removed",
            "count(*) AS rows_after",
        ]
        for table, row_count in counts_before.items()
    }
    return table_summary(warehouse, summary_exprs)


def evolve_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add play length and session position columns to the fact table, backfilled from staging, and return it."""
    warehouse = loaded_warehouse(
        spark, data_dir, [STAGING_EVENTS, STAGING_SONGS, SONGPLAYS]
    )
    maintenance.add_play_details(warehouse)
    return Warehouse(spark, warehouse.location).read(SONGPLAYS)


def _compare_loads(
    warehouse: Warehouse,
    table: Table,
    old_load: Load,
    new_load: Load,
    flag: str = "is_new",
) -> DataFrame:
    """Union the stored rows of two loads, adding a ``flag`` column that is true for rows from the new load."""
    old_df = warehouse.read(table, load=old_load).withColumn(flag, F.lit(False))
    return old_df.unionByName(
        warehouse.read(table, load=new_load).withColumn(flag, F.lit(True))
    )
