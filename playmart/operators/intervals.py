"""Merge overlapping and nearby intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(intervals: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Merge each key's intervals (``first``, ``last``, ``weight``) that are less than ``gap`` apart.

    Intervals that start in the same ``gap``-wide bucket always merge, so they are pre-aggregated before the shuffle.
    The window then processes at most one row per bucket, regardless of how many rows a key has.
    """
    aggregates = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("weight").alias("weight"),
    ]
    buckets = intervals.groupBy(
        *keys, F.expr(f"first - pmod(first, {gap}) AS cell")
    ).agg(*aggregates)
    window = Window.partitionBy(*keys).orderBy("first")
    previous_max_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = buckets.withColumn(
        "opens", F.col("first") - previous_max_end >= gap
    )
    with_run_ids = with_start_flags.withColumn("run", F.count_if("opens").over(window))
    return with_run_ids.groupBy(*keys, "run").agg(*aggregates).drop("run")
