"""Daily play and listener aggregates, refreshed by overwriting only the date partitions that a batch affects."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.functions import times
from playmart.plans import audience, star
from playmart.schema import Layout, Table
from playmart.warehouse import Load, Warehouse

DAILY_TOTALS = Table(
    "daily_totals",
    {"play_date": "date", "plays": "bigint", "listeners": "bigint"},
    required=("play_date",),
    layout=Layout(part="play_date"),
)


def rebuild_daily_totals(warehouse: Warehouse, events: DataFrame) -> Load:
    return warehouse.replace(DAILY_TOTALS, audience.daily_totals(events))


def refresh_daily_totals(
    warehouse: Warehouse, events: DataFrame, batch: DataFrame
) -> Load:
    """Recompute the totals for each day with a play in the batch, including late-arriving data.

    Distinct counts are not additive, so the events for those days are read again; the scan skips all other days.
    The result is the same whether or not ``events`` already contains the batch.
    """
    affected_days = (
        star.plays(batch, "ts").select(times.to_epoch_day("ts").alias("day")).distinct()
    )
    date_by_day = dict(
        affected_days.selectExpr("day", "string(date_from_unix_date(day))").collect()
    )
    affected_events = events.unionByName(batch).filter(
        times.build_day_filter("ts", date_by_day)
    )
    return warehouse.replace(
        DAILY_TOTALS,
        audience.daily_totals(affected_events),
        parts=list(date_by_day.values()),
    )
