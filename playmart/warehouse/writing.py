"""Write a load's files in the table's layout and audit its rows in the same pass."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from playmart.operators.constraints import (
    VIOLATION_COLUMNS,
    build_table_checks,
    with_first_violation,
)
from playmart.operators.identity import with_unique_ids
from playmart.operators.joins import estimate_size_in_memory
from playmart.schema import Table
from playmart.warehouse.catalog import PART, Database

ACCEPTED_FOLDER = "verdict=accepted"
REJECTED_FOLDER = "verdict=rejected"

# Spark can skip Parquet row groups on integers but not on TIMESTAMP_NTZ, so the day index is stored as well.
DAY_INDEX = "day_index"

# Row lineage columns. Only quarantined rows keep these.
SOURCE_COLUMNS = ("file_path", "line_text")

# Target in-memory size of one file's rows, all of which the writing task has to fetch.
TARGET_FILE_BYTES = 256 * 1024 * 1024
MIN_FILES = 8


@dataclass(frozen=True)
class WriteAudit:
    """Write metrics: row counts, a sample violation, the maximum id, and the days and partitions of valid rows."""

    accepted: int
    rejected: int
    example: Row | None
    last_id: int | None
    days: list[int]
    parts: list[str]


def file_count(df: DataFrame) -> int:
    """Return an output file count that keeps each file small enough for one task and allows parallel reads."""
    return max(MIN_FILES, math.ceil(estimate_size_in_memory(df) / TARGET_FILE_BYTES))


def partition_expr(table: Table, buckets: int) -> Column:
    return F.expr(f"string({table.layout.part.format(buckets=buckets)})")


def day_index_expr(table: Table) -> Column:
    """Return the table's time column as days since the Unix epoch, or null if it has no time column."""
    return F.expr(f"unix_date(CAST({table.layout.time_column or 'NULL'} AS DATE))")


def write_load(
    database: Database,
    table: Table,
    df: DataFrame,
    folder: str,
    first_id: int,
    quarantine: bool,
    num_files: int | None,
    distinct: bool = False,
) -> WriteAudit:
    """Write ``df`` under ``folder``. Without ``quarantine``, invalid rows are only counted, as they fail the load."""
    layout = table.layout
    source_columns = [
        name
        for name in SOURCE_COLUMNS
        if name in df.columns and name not in table.columns
    ]
    output_df = _distribute_rows(
        _validate_rows(df, table, source_columns),
        table,
        database.buckets,
        num_files,
        distinct,
    )

    # Assign ids and collect metrics after the last shuffle, where a retried task is still counted only once.
    if table.identity and table.identity not in df.columns:
        output_df = with_unique_ids(
            output_df,
            table.identity,
            first_id,
            [layout.time_column] if layout.time_column else [],
        )
    observation = Observation()
    output_df = output_df.observe(observation, *_audit_metrics(table, source_columns))

    partition_columns = [PART] if layout.part else []
    if quarantine:
        output_df = output_df.withColumn(
            "verdict", F.expr("if(reason IS NULL, 'accepted', 'rejected')")
        )
        partition_columns.insert(0, "verdict")
    else:
        output_df = output_df.drop(*VIOLATION_COLUMNS, *source_columns)
        folder = f"{folder}/{ACCEPTED_FOLDER}"
    if not layout.distribution_key and (
        sort_column := layout.sort_key or layout.time_column
    ):
        output_df = output_df.sortWithinPartitions(*partition_columns, sort_column)
    database.write_files(table, output_df.write.partitionBy(*partition_columns), folder)
    return WriteAudit(**observation.get)


def _validate_rows(df: DataFrame, table: Table, source_columns: list[str]) -> DataFrame:
    """Cast to the table's schema, including the violation columns and, for invalid rows, their lineage."""
    columns = table.columns if table.identity in df.columns else table.loaded_columns
    if not set(VIOLATION_COLUMNS) <= set(df.columns):
        df = with_first_violation(df, build_table_checks(table))
    cast_exprs = [
        f"CAST(`{name}` AS {table.columns[name]}) AS `{name}`" for name in columns
    ]
    return df.selectExpr(
        *cast_exprs,
        *VIOLATION_COLUMNS,
        *(f"nvl2(reason, {name}, NULL) AS {name}" for name in source_columns),
    )


def _distribute_rows(
    df: DataFrame, table: Table, buckets: int, num_files: int | None, distinct: bool
) -> DataFrame:
    """Colocate the rows that belong in the same output file.

    Buckets and partitions are rebalanced rather than repartitioned, so AQE can split a skewed bucket (such as a
    hit song's) across tasks. A table without a layout is repartitioned evenly only if ``num_files`` is given.
    """
    layout = table.layout
    if layout.distribution_key:
        df = _partition_by_bucket(df, table, buckets, distinct)
    elif distinct:
        df = df.distinct()
    if layout.time_column:
        df = df.withColumn(DAY_INDEX, day_index_expr(table))
    if layout.part:
        df = df.withColumn(PART, partition_expr(table, buckets))

    if layout.distribution_key:
        return df
    if layout.part:
        return df.hint("rebalance", PART)
    if layout.sort_key in df.columns:
        # The hash lets rows with the same sort key be split across range partitions.
        range_keys = [layout.sort_key, F.xxhash64(*table.loaded_columns)]
        return (
            df.repartitionByRange(num_files, *range_keys)
            if num_files
            else df.repartitionByRange(*range_keys)
        )
    return df.repartition(num_files) if num_files else df


def _partition_by_bucket(
    df: DataFrame, table: Table, buckets: int, distinct: bool
) -> DataFrame:
    """Shuffle the rows so that each task writes only a few buckets.

    Range partitioning on whole rows also splits hot keys, and it colocates duplicates, so deduplication needs
    no extra shuffle.
    """
    key = table.layout.distribution_key
    df = df.withColumn("_bucket", F.expr(f"pmod(hash({key}), {buckets})"))
    if not distinct:
        return df.hint("rebalance", "_bucket").drop("_bucket")
    non_key_columns = [name for name in table.loaded_columns if name != key]
    return (
        df.repartitionByRange("_bucket", key, *non_key_columns)
        .distinct()
        .drop("_bucket")
    )


def _audit_metrics(table: Table, source_columns: list[str]) -> list[Column]:
    violation_fields = ", ".join(
        [*VIOLATION_COLUMNS, *(name for name in source_columns if name == "file_path")]
    )
    day_expr = DAY_INDEX if table.layout.time_column else "int(NULL)"
    part_expr = PART if table.layout.part else "string(NULL)"
    return [
        F.expr("count_if(reason IS NULL) AS accepted"),
        F.expr("count(reason) AS rejected"),
        F.expr(f"min(if(reason IS NULL, NULL, struct({violation_fields}))) AS example"),
        F.expr(f"max({table.identity or 'bigint(NULL)'}) AS last_id"),
        F.expr(f"collect_set(if(reason IS NULL, {day_expr}, NULL)) AS days"),
        F.expr(f"collect_set(if(reason IS NULL, {part_expr}, NULL)) AS parts"),
    ]
