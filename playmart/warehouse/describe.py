"""Warehouse metadata reports: table schemas, data files, storage layouts and load history."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.literals import create_literal_df
from playmart.schema import Table
from playmart.warehouse.tables import Warehouse


def describe_columns(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return each table's columns as registered in the Spark catalog, along with the table's ``row_count``."""

    def describe_table(table: Table) -> DataFrame:
        table_df = warehouse.database.read(table)
        columns_sql = ", ".join(
            f"({column_no}, '{name}', '{data_type}')"
            for column_no, (name, data_type) in enumerate(table_df.dtypes, 1)
        )
        return table_df.selectExpr("count(*) AS row_count").selectExpr(
            f"'{table.name}' AS table_name",
            f"inline(array({columns_sql})) AS (column_no, column_name, data_type)",
            "row_count",
        )

    return reduce(DataFrame.unionByName, map(describe_table, tables))


def describe_files(warehouse: Warehouse, table: Table, *agg_exprs: Column) -> DataFrame:
    """Compute aggregates for each non-empty data file, with a 1-based ``file_no`` ordered by the aggregate values.

    The unpartitioned window processes only one row per file.
    """
    file_stats_df = (
        warehouse.read(table).groupBy(F.input_file_name().alias("file")).agg(*agg_exprs)
    )
    agg_cols = file_stats_df.columns[1:]
    return file_stats_df.select(
        F.row_number().over(Window.orderBy(*agg_cols, "file")).alias("file_no"),
        *agg_cols,
    )


def describe_layouts(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return each table's stored layout, row count, file count and number of files not ordered by the sort key."""

    def describe_table(table: Table) -> DataFrame:
        layout = warehouse.definition(table).layout
        keys_df = warehouse.read(table).selectExpr(
            f"{layout.sort_key or 0} AS key", "input_file_name() AS file"
        )
        row_order = (
            F.col("_metadata.row_index") if warehouse.parts(table) else F.col("key")
        )
        is_out_of_order = F.col("key") < F.lag("key").over(
            Window.partitionBy("file").orderBy("place")
        )
        return (
            keys_df.withColumn("place", row_order)
            .withColumn("falls", is_out_of_order)
            .select(
                F.lit(table.name).alias("table_name"),
                F.lit(layout.style).alias("dist_style"),
                F.lit(layout.distribution_key).cast("string").alias("dist_key"),
                F.lit(layout.sort_key).cast("string").alias("sort_key"),
                F.expr("count(*) AS row_count"),
                F.expr("count(DISTINCT file) AS data_files"),
                F.expr("count(DISTINCT if(falls, file, NULL)) AS unsorted_files"),
            )
        )

    return reduce(DataFrame.unionByName, map(describe_table, tables))


def describe_loads(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return the committed loads of each table, oldest first."""
    load_rows = [
        (table.name, load.number, load.load_id, load.attempt, load.rows, load.rejected)
        for table in tables
        for load in warehouse.loads(table)
    ]
    ddl = "table_name string, load_no int, load_id string, attempt int, row_count bigint, rejected bigint"
    return create_literal_df(warehouse.spark, load_rows, ddl)
