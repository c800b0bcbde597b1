"""Data exports for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.plans import dashboard
from playmart.schema import Layout, Table
from playmart.warehouse import Load, Warehouse

DASHBOARD = Table(
    "dashboard",
    {
        "panel": "string",
        "item": "string",
        "label": "string",
        "plays": "bigint",
        "paid_plays": "bigint",
        "listeners": "bigint",
    },
    required=("panel",),
    layout=Layout(sort_key="item", part="panel"),
)


def publish_dashboard(
    warehouse: Warehouse, facts: DataFrame, songs: DataFrame, artists: DataFrame
) -> Load:
    """Overwrite the data for all dashboard panels in a single commit to keep them consistent."""
    return warehouse.replace(DASHBOARD, dashboard.panels(facts, songs, artists))


def export_by_month(df: DataFrame, folder: str) -> DataFrame:
    """Write Parquet to a new folder, partitioned by month of ``start_time`` (``month=YYYY-MM``), and read it back."""
    with_month = df.withColumn(
        "month",
        F.expr("coalesce(left(string(CAST(start_time AS DATE)), 7), 'unknown')"),
    )
    with_month.hint("rebalance", "month").write.partitionBy("month").parquet(folder)
    return df.sparkSession.read.schema(with_month.schema).parquet(folder).drop("month")
