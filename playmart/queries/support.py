"""Shared helpers for named queries."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from playmart.filesystem import FileSystem
from playmart.jobs.etl import InputSource
from playmart.jobs.file_loads import filter_lines_for_table
from playmart.plans import star
from playmart.schema import (
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    WAREHOUSE_TABLES,
    Table,
)
from playmart.session import run_concurrently
from playmart.sources.archive import restore_files
from playmart.sources.dataset import Dataset
from playmart.warehouse import Load, Warehouse


def staged_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from the staged log and catalog."""
    dataset = Dataset(spark, data_dir)
    return star.build_facts(dataset.log, dataset.catalog)


def scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with a bucket count based on the size of the log data in ``data_dir``."""
    return Warehouse.scratch(
        spark, FileSystem(spark, data_dir).size_of_matches(f"{data_dir}/*log*.parquet")
    )


def loaded_warehouse(
    spark: SparkSession, data_dir: str, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> Warehouse:
    """Create a scratch warehouse and populate the given staging and star tables from staged data."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    table_dfs = {
        STAGING_EVENTS: dataset.log,
        STAGING_SONGS: dataset.catalog,
        **star.build_star_tables_for_load(dataset.log, dataset.catalog),
    }
    selected_dfs = {
        table.unconstrained() if table in STAGING_TABLES else table: table_dfs[table]
        for table in tables
    }
    append_tables(
        warehouse, selected_dfs, quarantine=True, distinct=star.DISTINCT_ON_LOAD
    )
    return warehouse


def restore_source_files(dataset: Dataset, with_salvaged: bool = False) -> InputSource:
    """Restore the archived log and song files. Salvaged files, if included, go to separate directories."""
    archives = [dataset.table("log_lines"), dataset.table("song_lines")]
    if with_salvaged:
        archives += [salvaged_lines(dataset, table) for table in STAGING_TABLES]
    restored_dirs = list(run_concurrently(dataset.spark, restore_files, archives))
    return InputSource(
        restored_dirs[0::2], restored_dirs[1::2], dataset.log_paths(), restored=True
    )


def salvaged_lines(dataset: Dataset, table: Table) -> DataFrame:
    """Return the salvaged lines for the given staging table."""
    return filter_lines_for_table(table, dataset.table("salvaged_lines"))


def append_tables(
    warehouse: Warehouse,
    table_dfs: Mapping[Table, DataFrame],
    quarantine: bool = False,
    distinct: Collection[str] = (),
) -> dict[Table, Load]:
    """Append to several tables concurrently, deduplicating rows for the tables named in ``distinct``."""

    def append_table(table: Table) -> Load:
        return warehouse.append(
            table,
            table_dfs[table],
            quarantine=quarantine,
            distinct=table.name in distinct,
        )

    return dict(
        zip(
            table_dfs,
            run_concurrently(warehouse.spark, append_table, table_dfs),
            strict=True,
        )
    )


def table_summary(
    warehouse: Warehouse, exprs: Mapping[Table, Sequence[str]]
) -> DataFrame:
    """Return one row per table with its ``table_name`` and the results of its SQL aggregates and literals."""
    summary_dfs = [
        warehouse.read(table).selectExpr(f"'{table.name}' AS table_name", *exprs[table])
        for table in exprs
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


def sql_literal(value: int | None, data_type: str, alias: str) -> str:
    """Return an aliased SQL expression that casts an integer or NULL to ``data_type``."""
    return f"CAST({'NULL' if value is None else value} AS {data_type}) AS {alias}"
