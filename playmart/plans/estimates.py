"""Approximate aggregates from fixed-size sketches, which avoid a large shuffle or sort at a bounded error."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import times
from playmart.plans import star
from playmart.plans.sessions import SESSION

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_SKETCHES_PER_MERGE = 256


def session_quantiles(events: DataFrame) -> DataFrame:
    """Return the exact session count and approximate p50, p90 and p99 duration per session start week."""
    valid_events = star.drop_nulls(events, *SESSION, "ts")
    sessions = valid_events.groupBy(*SESSION).agg(
        F.expr("min(ts) AS first_ts"), F.expr("max(ts) - min(ts) AS duration")
    )
    weekly_stats = sessions.groupBy(
        times.truncate_to_week("first_ts").alias("week_start")
    ).agg(
        F.expr("count(*) AS sessions"),
        F.percentile_approx("duration", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return weekly_stats.selectExpr(
        "week_start",
        "sessions",
        "quantiles[0] AS p50_ms",
        "quantiles[1] AS p90_ms",
        "quantiles[2] AS p99_ms",
    )


def heavy_songs(events: DataFrame, share: float = 0.001) -> DataFrame:
    """Return heavy-hitter songs with their estimated ``plays``.

    Includes every song with at least ``share`` of all plays and none with less than half that. Each task builds
    one frequent-items sketch, and the sketches are merged in two levels. A sketch that tracks ``m`` items has an
    error below ``2.7 / m`` of all plays, which here is less than a quarter of ``share``.
    """
    max_items_tracked = math.ceil(12 / share)
    # The sketch counts strings, so prefix the artist's length to allow splitting artist and song afterwards.
    items = star.plays(events, "artist", "song").selectExpr(
        "concat(lpad(string(length(artist)), 10, '0'), artist, song) AS item",
        f"spark_partition_id() div {_SKETCHES_PER_MERGE} AS branch",
    )
    partial_sketches = items.groupBy("branch").agg(
        F.expr(f"approx_top_k_accumulate(item, {max_items_tracked}) AS sketch"),
        F.expr("count(*) AS plays"),
    )
    # Group by a constant so that empty input yields no row; Spark cannot combine zero sketches.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.expr("sum(plays) AS total"),
    )
    top_items = merged_sketch.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)}))"
    )
    heavy_hitters = top_items.filter(f"count >= {0.75 * share} * total").withColumn(
        "split", F.expr("int(left(item, 10))")
    )
    return heavy_hitters.selectExpr(
        "substring(item, 11, split) AS artist",
        "substring(item, 11 + split) AS song",
        "count AS plays",
    )
