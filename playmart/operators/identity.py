"""Unique id generation without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_unique_ids(
    df: DataFrame, id_col: str, min_id: int = 0, order: Sequence[str] = ()
) -> DataFrame:
    """Prepend a column of unique ids greater than or equal to ``min_id``.

    Each partition uses its own id range, so there are gaps; use ``ordered.with_row_number`` for consecutive ids.
    A retried task must not assign different ids once some of them are in use, so either write the result without
    a further shuffle, or pass an ``order`` that uniquely identifies each row.
    """
    sorted_df = df.sortWithinPartitions(*order) if order else df
    return sorted_df.select(
        F.expr(f"monotonically_increasing_id() + {min_id}").alias(id_col), "*"
    )
