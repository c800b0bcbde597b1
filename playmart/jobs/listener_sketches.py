"""Estimate distinct listeners per artist from stored, mergeable weekly HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import times
from playmart.plans import star
from playmart.schema import Table
from playmart.warehouse import Load, Warehouse

# 2**13 registers give a standard error of about 1%. Low-cardinality sketches are exact and take only a few bytes.
SKETCH_PRECISION = 13

LISTENER_SKETCHES = Table(
    "listener_sketches", {"artist": "string", "week_start": "date", "sketch": "binary"}
)


def add_listener_sketches(
    warehouse: Warehouse, events: DataFrame, load_id: str | None = None
) -> Load:
    """Append one sketch per artist and week in the batch. Late or duplicate plays never double-count a listener."""
    plays = star.plays(events, "artist", "userid", "ts")
    weekly_plays = plays.groupBy(
        "artist", times.truncate_to_week("ts").alias("week_start")
    )
    sketches = weekly_plays.agg(
        F.hll_sketch_agg("userid", SKETCH_PRECISION).alias("sketch")
    )
    return warehouse.append(LISTENER_SKETCHES, sketches, load_id=load_id)


def estimate_listeners(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct ``listeners`` per artist and week. Rows with a null ``week_start`` cover all weeks."""
    sketches = warehouse.read(LISTENER_SKETCHES)
    rollup_sketches = sketches.selectExpr(
        "artist", "explode(array(week_start, NULL)) AS week_start", "sketch"
    )
    listeners = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners")
    return rollup_sketches.groupBy("artist", "week_start").agg(listeners)
