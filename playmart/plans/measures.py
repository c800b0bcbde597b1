"""Measures and lookups shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.plans.star import drop_nulls


def play_count() -> Column:
    return F.expr("count(*) AS plays")


def paid_play_count() -> Column:
    return F.expr("count_if(level = 'paid') AS paid_plays")


def listener_count(user_col: str = "user_id") -> Column:
    """Count distinct users exactly. Spark first adds the user to the grouping key, spreading hot keys across tasks."""
    return F.expr(f"count(DISTINCT {user_col}) AS listeners")


def min_value_per_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return one row per key with its minimum non-null value, so duplicate keys cannot fan out a join."""
    return (
        drop_nulls(df, key_col, value_col)
        .groupBy(key_col)
        .agg(F.min(value_col).alias(value_col))
    )
