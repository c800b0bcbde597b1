"""Listener activity, retention and profiles from all logged plays, whether or not they match the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import times
from playmart.operators import ordered
from playmart.plans import star
from playmart.plans.measures import listener_count, play_count


def daily_totals(events: DataFrame) -> DataFrame:
    """Count deduplicated plays and distinct listeners per UTC date."""
    plays = (
        star.plays(events, "ts")
        .select("userid", "sessionid", "ts", "artist", "song")
        .distinct()
    )
    return plays.groupBy(times.millis_to_date("ts").alias("play_date")).agg(
        play_count(), listener_count("userid")
    )


def rolling_listeners(
    events: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct listeners over trailing windows of ``spans`` days, for each date with a play.

    Each user is counted only from their most recent active day, so sums can replace distinct counts. The window
    function processes one row per user and calendar day.
    """
    max_span = max(spans)
    active_days = (
        star.plays(events, "userid", "ts")
        .select("userid", times.millis_to_date("ts").alias("day"))
        .distinct()
    )
    days_until_next = F.datediff(
        F.lead("day").over(Window.partitionBy("userid").orderBy("day")), "day"
    )
    intervals = (
        active_days.withColumn("days", F.least(days_until_next, F.lit(max_span)))
        .groupBy("day", "days")
        .count()
    )
    covered_days = intervals.selectExpr(
        "day", "count", "explode(sequence(0, days - 1)) AS age"
    )
    counts = covered_days.groupBy(F.expr("date_add(day, age) AS play_date")).agg(
        F.expr("min(age) = 0 AS has_play"),
        *(
            F.expr(f"sum(if(age < {span}, count, 0)) AS listeners_{span}d")
            for span in spans
        ),
    )
    return counts.filter("has_play").drop("has_play")


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute the share of each weekly cohort of new listeners that is active in each later week.

    Both windows have at most one row per calendar week in each partition.
    """
    active_weeks = (
        star.plays(events, "userid", "ts")
        .select("userid", times.truncate_to_week("ts").alias("week"))
        .distinct()
    )
    cohorts = active_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("userid"))
    )
    weeks_later = F.expr("int(datediff(week, cohort_week) div 7) AS weeks_later")
    counts = cohorts.groupBy("cohort_week", weeks_later).agg(
        F.expr("count(*) AS listeners")
    )
    with_cohort_size = counts.withColumn(
        "cohort_size", F.max("listeners").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.selectExpr(
        "cohort_week",
        "weeks_later",
        "cohort_size",
        "listeners",
        "listeners / cohort_size AS retention",
    )


def listening_profiles(events: DataFrame) -> DataFrame:
    """Summarize each user's plays, listening time, active days, distinct artists and top artist."""
    plays = (
        star.plays(events, "userid", "ts")
        .select("userid", "sessionid", "ts", *star.MATCH_KEY)
        .distinct()
    )
    with_day = plays.withColumn("day", times.millis_to_date("ts"))
    # Grouping sets produce a row per user and artist (with a null day) and a row per user and day in one pass.
    subtotals = with_day.groupingSets(
        [["userid", "artist"], ["userid", "day"]], "userid", "artist", "day"
    ).agg(play_count(), F.sum("length").alias("length"))
    return subtotals.groupBy(F.col("userid").alias("user_id")).agg(
        F.expr("sum(plays) FILTER (WHERE day IS NULL) AS plays"),
        F.expr("count(day) AS active_days"),
        F.expr("count(artist) AS artists"),
        F.expr(
            "CAST(coalesce(sum(length) FILTER (WHERE day IS NULL), 0) AS decimal(28,5)) AS total_length"
        ),
        F.expr("min(day) AS first_date"),
        F.expr("max(day) AS last_date"),
        F.expr(
            "min_by(artist, struct(-plays, artist)) FILTER (WHERE artist IS NOT NULL) AS top_artist"
        ),
    )


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent plays and the earliest play start at which it was reached."""
    plays = (
        star.plays(events, "ts")
        .filter("length > 0")
        .select("userid", "sessionid", "ts", "length")
        .distinct()
    )
    # Concurrency is measured at whole milliseconds, so end times are rounded up.
    deltas = plays.selectExpr(
        "stack(2, ts, 1, ts + bigint(ceil(length * 1000)), -1) AS (instant, change)"
    )
    net_deltas = deltas.groupBy("instant").agg(
        F.expr("sum(change) AS net"), F.expr("max(change) = 1 AS is_start")
    )
    concurrency = ordered.with_running_aggregate(
        net_deltas,
        "playing",
        F.sum,
        F.col("net"),
        order=["instant"],
        slices=ordered.hour_slices("instant"),
    )
    by_day = concurrency.filter("is_start").groupBy(
        times.millis_to_date("instant").alias("play_date")
    )
    peaks = by_day.agg(
        F.max("playing").alias("peak"),
        F.expr("max_by(instant, struct(playing, -instant)) AS instant"),
    )
    return peaks.select(
        "play_date", "peak", times.from_millis("instant").alias("peak_time")
    )
