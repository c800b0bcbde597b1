"""Running aggregates, lag and row numbers that scale to groups of any size.

A standard window sends a whole group to one task. These operators range-partition each group into slices. Each
slice is aggregated to one summary row, the summaries provide each slice's carry-in value from the preceding slices,
and the window then runs within slices. A window partition holds at most one slice of a group, or one row per slice.

``slices`` can be any column that is non-decreasing in the sort order: see :func:`hour_slices` and :func:`minute_slices`.
Use such fixed-width slices for tables that grow with the event log, and :func:`sampled_slices` for catalog-sized ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playmart.functions.times import HOUR_MS, MINUTE_MS

ROWS_PER_SLICE = 50_000
MAX_SAMPLED_SLICES = 4_096

_SAMPLES_PER_SLICE = 8
_SLICES_PER_SECTION = 1 << 22

Aggregate = Callable[[Column | str], Column]


def hour_slices(millis_expr: str) -> Column:
    """Return hourly slice ids. With one row per group and millisecond, a slice has at most 3.6 million rows."""
    return F.expr(f"({millis_expr}) div {HOUR_MS}")


def minute_slices(millis_expr: str) -> Column:
    """Return per-minute slice ids, for groups that can have many rows per millisecond."""
    return F.expr(f"({millis_expr}) div {MINUTE_MS}")


def sampled_slices(
    df: DataFrame, order: Sequence[str], rows_per_slice: int = ROWS_PER_SLICE
) -> Column:
    """Return ids of roughly equal-sized slices for any distribution of the ``order`` columns, which are read eagerly.

    Boundaries come from a bounded sample and are embedded in the query plan, so a retried task assigns every row
    to the same slice. They affect only load balancing, never the result.
    """
    sort_keys = df.select(F.struct(*order).alias("position"))
    row_count = sort_keys.count()
    num_slices = min(math.ceil(row_count / rows_per_slice), MAX_SAMPLED_SLICES)
    if num_slices <= 1:
        return F.lit(0)
    sample_df = sort_keys.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0
    )
    boundaries_expr = F.filter(
        F.sort_array(F.collect_list("position")),
        lambda _, index: index % _SAMPLES_PER_SLICE == 0,
    )
    boundaries_df = sample_df.select(boundaries_expr.alias("borders"))
    boundaries = F.from_json(
        F.lit(boundaries_df.select(F.to_json("borders")).first()[0]),
        boundaries_df.schema["borders"].dataType,
    )

    def bisect(offset: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, offset + step - 1) <= F.struct(*order), offset + step
        ).otherwise(offset)

    steps = [2**power for power in range(num_slices.bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), bisect)


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    aggregate: Aggregate,
    value: Column,
    *,
    order: Sequence[str],
    slices: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the running ``F.sum``, ``F.min`` or ``F.max`` of ``value`` within each group, including the current row."""
    window = (
        _within_slice_window(keys)
        .orderBy("_own", *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _scan(df, output_col, aggregate, value, window, keys, slices)


def with_running_aggregate_by_id(
    df: DataFrame, output_col: str, aggregate: Aggregate, value: Column, *, order: str
) -> DataFrame:
    """Like :func:`with_running_aggregate`, but over a whole table ordered by unique, possibly sparse 64-bit ids.

    Slices are id ranges, and their summaries are sliced again, so no window partition exceeds 8.4 million rows.
    """
    sliced_df = _with_slice_columns(df, value, F.expr(f"{order} div {1 << 20}"))
    slice_totals = sliced_df.groupBy(F.col("_slice").alias("slice")).agg(
        aggregate("_value").alias("total")
    )
    sections = F.expr(f"slice div {_SLICES_PER_SECTION}")
    preceding_totals = with_preceding_aggregate(
        slice_totals,
        "before",
        aggregate,
        F.col("total"),
        order="slice",
        slices=sections,
    )
    window = (
        _within_slice_window(())
        .orderBy("_own", order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carry_df = preceding_totals.selectExpr("slice AS _slice", "before AS _value")
    return _apply_window_with_carry(
        sliced_df, carry_df, output_col, aggregate("_value").over(window)
    )


def with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    aggregate: Aggregate,
    value: Column,
    *,
    order: str,
    slices: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`with_running_aggregate`, but only over rows whose non-null integer ``order`` is strictly smaller."""
    window = (
        _within_slice_window(keys)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return _scan(df, output_col, aggregate, value, window, keys, slices)


def with_lag(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    order: Sequence[str],
    slices: Column,
    keys: Sequence[str] = (),
    unsliced_rows: int = 0,
) -> DataFrame:
    """Add the previous row's value, or null for a group's first row. ``order`` must have no ties within a group.

    When most slices hold a single row, their summaries triple the shuffle volume. If the input is cheap to re-read,
    pass ``unsliced_rows``: groups are then counted first, and those up to that size use a standard window.
    """
    if keys and unsliced_rows:
        group_sizes = df.groupBy(
            *(F.col(key).alias(f"_large_{key}") for key in keys)
        ).count()
        large_groups = F.broadcast(
            group_sizes.filter(f"count > {unsliced_rows}").drop("count")
        )
        join_condition = F.expr(
            " AND ".join(f"`{key}` <=> `_large_{key}`" for key in keys)
        )
        previous_value = F.lag(value).over(Window.partitionBy(*keys).orderBy(*order))
        large_groups_with_lag = with_lag(
            df.join(large_groups, join_condition, "left_semi"),
            output_col,
            value,
            order=order,
            slices=slices,
            keys=keys,
        )
        return (
            df.join(large_groups, join_condition, "left_anti")
            .withColumn(output_col, previous_value)
            .unionByName(large_groups_with_lag)
        )
    sliced_df = _with_slice_columns(df, value, slices)
    last_values = sliced_df.groupBy(*keys, "_slice").agg(
        F.max_by("_value", F.struct(*order)).alias("_value")
    )
    carry_df = last_values.withColumn(
        "_value", F.lag("_value").over(_across_slices_window(keys))
    )
    return _apply_window_with_carry(
        sliced_df,
        carry_df,
        output_col,
        F.lag("_value").over(_within_slice_window(keys).orderBy("_own", *order)),
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order: Sequence[str],
    start: int = 0,
    step: int = 1,
    rows_per_slice: int = ROWS_PER_SLICE,
    slices: Column | None = None,
) -> DataFrame:
    """Add deterministic, gapless row numbers ``start``, ``start + step``, ... in the given order."""
    slices = sampled_slices(df, order, rows_per_slice) if slices is None else slices
    numbered_df = with_running_aggregate(
        df, output_col, F.sum, F.lit(1).cast("bigint"), order=order, slices=slices
    )
    return numbered_df.withColumn(output_col, (F.col(output_col) - 1) * step + start)


def _within_slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "_slice")


def _across_slices_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_slice")


def _with_slice_columns(df: DataFrame, value: Column, slices: Column) -> DataFrame:
    return df.withColumns({"_slice": slices, "_value": value, "_own": F.lit(True)})


def _scan(
    df: DataFrame,
    output_col: str,
    aggregate: Aggregate,
    value: Column,
    window: WindowSpec,
    keys: Sequence[str],
    slices: Column,
) -> DataFrame:
    sliced_df = _with_slice_columns(df, value, slices)
    slice_totals = sliced_df.groupBy(*keys, "_slice").agg(
        aggregate("_value").alias("_value")
    )
    preceding_slices_window = _across_slices_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_df = slice_totals.withColumn(
        "_value", aggregate("_value").over(preceding_slices_window)
    )
    return _apply_window_with_carry(
        sliced_df, carry_df, output_col, aggregate("_value").over(window)
    )


def _apply_window_with_carry(
    sliced_df: DataFrame, carry_df: DataFrame, output_col: str, window_expr: Column
) -> DataFrame:
    """Apply the window with each slice's carry-in as an extra row, which sorts first as its other columns are null."""
    seeded_df = sliced_df.unionByName(
        carry_df.filter("_value IS NOT NULL"), allowMissingColumns=True
    )
    return (
        seeded_df.withColumn(output_col, window_expr)
        .filter("_own")
        .drop("_slice", "_value", "_own")
    )
