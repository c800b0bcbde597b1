"""DataFrame utilities shared across operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import configured, materialize

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage with zstd compression and eager shuffle file cleanup."""
    with configured(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(col_name, F.lit(""))).alias(col_name)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str] = ("doc_id",), order_by: str = "text"
) -> DataFrame:
    """Keep one row per key, choosing the highest ``order_by`` value. Rows with a null in any key are dropped."""
    rank_col = "_" * (1 + max(map(len, df.columns)))
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(order_by))),
    )
    return (
        ranked.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals within each group."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_starts = spans.withColumn(
        "opening",
        F.when(F.coalesce(F.col("start") > prev_max_end, F.lit(True)), F.col("start")),
    )
    merged_start = F.max("opening").over(
        window_spec.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_starts.withColumn("start", merged_start)
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
    )
