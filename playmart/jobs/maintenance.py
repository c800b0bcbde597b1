"""Warehouse maintenance jobs: vacuuming, user erasure, and schema and layout migrations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import skew_aware_join
from playmart.plans import star
from playmart.schema import (
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
    Table,
)
from playmart.session import run_concurrently
from playmart.warehouse import Load, Warehouse

DETAILED_SONGPLAYS = replace(
    SONGPLAYS,
    columns={**SONGPLAYS.columns, "length": "decimal(18,5)", "item_in_session": "int"},
)


def vacuum(warehouse: Warehouse) -> dict[str, bool]:
    """Vacuum the staging and star tables, returning each unreferenced folder and whether it was removed."""
    return {
        folder: removed
        for table in WAREHOUSE_TABLES
        for folder, removed in warehouse.vacuum(table).items()
    }


def erase_users(warehouse: Warehouse, users: DataFrame) -> list[str]:
    """Delete each ``user_id`` from tables and quarantine, along with time dimension rows no other user references.

    All four tables are written before any is committed, and the job is safe to rerun after an interruption.

    Returns:
        Folders written by another process that may still contain erased rows. Those rows are not visible to
        readers, but the erasure is not complete until the caller deletes these folders.
    """
    erased_ids = users.selectExpr("bigint(user_id) AS user_id").dropna().distinct()

    def exclude_erased_users(df: DataFrame) -> DataFrame:
        join_key = "userid" if "userid" in df.columns else "user_id"
        return skew_aware_join(df, erased_ids.toDF(join_key), join_key, "left_anti")

    def exclude_orphaned_times(df: DataFrame) -> DataFrame:
        referenced_times = star.time(
            exclude_erased_users(warehouse.read(STAGING_EVENTS))
        ).selectExpr("start_time AS played")
        return df.join(referenced_times, F.expr("start_time <=> played"), "left_semi")

    filters = {
        SONGPLAYS: exclude_erased_users,
        USERS: exclude_erased_users,
        TIME: exclude_orphaned_times,
        STAGING_EVENTS: exclude_erased_users,
    }
    pending_commits = list(
        run_concurrently(
            warehouse.spark,
            lambda table: warehouse.prepare_removal(table, filters[table]),
            filters,
        )
    )
    for pending in pending_commits:
        warehouse.commit(pending)
    return [
        folder
        for table in filters
        for folder, removed in warehouse.vacuum(table).items()
        if not removed
    ]


def add_play_details(warehouse: Warehouse) -> Load:
    """Backfill ``length`` and ``item_in_session`` on each fact row from its earliest matching play in staging.

    IDs and other values are preserved. Subsequent loads leave both columns null until this job is rerun.
    """
    key_columns = SONGPLAYS.loaded_columns
    order_columns = ["ts", "event_id", "length", "iteminsession"]
    events = warehouse.read(STAGING_EVENTS)
    catalog = warehouse.read(STAGING_SONGS)
    plays = star.match_plays_with_fact_columns(
        star.prefilter_plays(events, catalog), star.distinct_recordings(catalog)
    )
    facts = warehouse.read(SONGPLAYS).selectExpr(*SONGPLAYS.columns, "true AS stored")
    # Sort each fact after its plays for a null-safe match in a single shuffle.
    # Each window partition covers one session, second and song.
    window = (
        Window.partitionBy(*key_columns)
        .orderBy("stored", *order_columns)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    detail_columns = {
        "length": F.first("length").over(window),
        "item_in_session": F.first("iteminsession").over(window),
    }
    combined_df = facts.unionByName(
        plays.select(*key_columns, *order_columns), allowMissingColumns=True
    )
    enriched_facts = (
        combined_df.withColumns(detail_columns)
        .filter("stored")
        .select(*DETAILED_SONGPLAYS.columns)
    )
    table = replace(
        DETAILED_SONGPLAYS.unconstrained(),
        layout=warehouse.definition(SONGPLAYS).layout,
    )
    return warehouse.redefine(table, enriched_facts)


def apply_layouts(
    warehouse: Warehouse, tables: Sequence[Table] = STAR_TABLES
) -> list[Load]:
    """Rewrite each table in its declared layout, which then applies to subsequent loads and queries."""

    def rewrite_table(table: Table) -> Load:
        target_table = replace(
            warehouse.definition(table).unconstrained(), layout=table.layout
        )
        return warehouse.redefine(target_table, warehouse.read(table))

    return list(run_concurrently(warehouse.spark, rewrite_table, tables))
