"""Top-k row selection for a whole table or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``rank_col``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit before the
    shuffle, so even a very large group shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(f"{rank_col} <= {k}")


def last_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row of each group by ``order``, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    last_rows = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_last")
    )
    return last_rows.select(*keys, "_last.*")
