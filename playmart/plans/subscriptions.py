"""Free and paid membership over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import times
from playmart.operators import ordered
from playmart.plans import star

IS_FREE_OR_PAID = "level IN ('free', 'paid')"


def level_sightings(events: DataFrame) -> DataFrame:
    """Return the logged subscription ``level`` for each ``user_id`` and ``ts``."""
    return deduplicate_levels(
        star.drop_nulls(events, "userid", "ts", "level").withColumnRenamed(
            "userid", "user_id"
        )
    )


def deduplicate_levels(level_events: DataFrame) -> DataFrame:
    """Keep the maximum level per user and millisecond, so 'paid' takes precedence over 'free'."""
    return level_events.groupBy("user_id", "ts").agg(F.max("level").alias("level"))


def find_level_changes(level_events: DataFrame) -> DataFrame:
    """Return the events where a user's level differs from ``level_before``, which is null for their first event."""
    with_previous = ordered.with_lag(
        level_events,
        "level_before",
        F.col("level"),
        keys=["user_id"],
        order=["ts"],
        slices=ordered.hour_slices("ts"),
    )
    return with_previous.filter("level IS DISTINCT FROM level_before")


def build_level_periods(level_changes: DataFrame) -> DataFrame:
    """Build each user's numbered validity periods (SCD Type 2) from their level changes."""
    numbered = ordered.with_running_aggregate(
        level_changes,
        "number",
        F.sum,
        F.lit(1),
        keys=["user_id"],
        order=["ts"],
        slices=ordered.hour_slices("ts"),
    )
    period_ends = numbered.selectExpr("user_id", "number - 1 AS number", "ts AS end_ts")
    return numbered.join(period_ends, ["user_id", "number"], "left").select(
        "user_id",
        F.expr("int(number) AS period_no"),
        "level",
        times.from_millis("ts").alias("valid_from"),
        times.from_millis("end_ts").alias("valid_to"),
    )


def daily_members(events: DataFrame) -> DataFrame:
    """Count the free and paid members at the end of each date, and that date's upgrades and downgrades.

    A user's level is carried forward until the log shows a change. Running totals are computed over one row per day.
    """
    level_events = star.drop_nulls(events, "userid", "ts").filter(IS_FREE_OR_PAID)
    level_flags = level_events.groupBy("userid", "ts").agg(
        F.expr("any(level = 'paid') AS paid")
    )
    with_previous = ordered.with_lag(
        level_flags,
        "was_paid",
        F.col("paid"),
        keys=["userid"],
        order=["ts"],
        slices=ordered.hour_slices("ts"),
    )
    daily_changes = with_previous.groupBy(
        times.millis_to_date("ts").alias("event_date")
    ).agg(
        F.expr("count_if(was_paid IS NULL AND NOT paid) AS new_free"),
        F.expr("count_if(was_paid IS NULL AND paid) AS new_paid"),
        F.expr("count_if(paid AND NOT was_paid) AS upgrades"),
        F.expr("count_if(was_paid AND NOT paid) AS downgrades"),
    )
    running_window = Window.orderBy("event_date")
    return daily_changes.select(
        "event_date",
        F.expr("sum(new_free + downgrades - upgrades)")
        .over(running_window)
        .alias("free_members"),
        F.expr("sum(new_paid + upgrades - downgrades)")
        .over(running_window)
        .alias("paid_members"),
        "upgrades",
        "downgrades",
    )


def time_to_upgrade(events: DataFrame) -> DataFrame:
    """Return the upgrade status, time to upgrade and prior listening activity of users who started on the free level.

    Plays are pre-aggregated per user and hour, up to that hour's first paid event. Hours after the user's first paid
    event are then excluded. This limits each window partition to one hour of a user's events, or one row per hour.
    """
    level_events = star.drop_nulls(events, "userid", "ts").filter(IS_FREE_OR_PAID)
    level_flags = level_events.groupBy("userid", "ts").agg(
        F.expr("any(level = 'free') AS free"),
        F.expr("any(level = 'paid') AS paid"),
        F.expr(f"any(level = 'free' AND {star.IS_PLAY}) AS free_play"),
    )
    with_time_slices = level_flags.withColumns(
        {"hour": ordered.hour_slices("ts"), "day": times.to_epoch_day("ts")}
    )
    hour_keys = ["userid", "day", "hour"]
    with_first_paid = with_time_slices.withColumn(
        "paid_in_hour",
        F.expr("min(if(paid, ts, NULL))").over(Window.partitionBy(*hour_keys)),
    )
    hourly_stats = with_first_paid.groupBy(*hour_keys, "paid_in_hour").agg(
        F.expr("min(ts) AS first_ts"),
        F.expr("min(if(free, ts, NULL)) AS first_free"),
        F.expr(
            "count_if(free_play AND (paid_in_hour IS NULL OR ts < paid_in_hour)) AS free_plays"
        ),
    )
    hourly_stats = hourly_stats.withColumn(
        "paid_start", F.min("paid_in_hour").over(Window.partitionBy("userid"))
    )
    has_pre_upgrade_plays = (
        "free_plays > 0 AND (paid_start IS NULL OR first_ts < paid_start)"
    )
    user_stats = hourly_stats.groupBy("userid", "paid_start").agg(
        F.expr("min(first_free) AS free_start"),
        F.expr(f"sum(if({has_pre_upgrade_plays}, free_plays, 0)) AS plays_before"),
        F.expr(f"count(DISTINCT if({has_pre_upgrade_plays}, day, NULL)) AS free_days"),
    )
    return user_stats.filter(
        "free_start IS NOT NULL AND (paid_start IS NULL OR paid_start > free_start)"
    ).selectExpr(
        "userid AS user_id",
        "paid_start IS NOT NULL AS upgraded",
        "paid_start - free_start AS wait_ms",
        "plays_before AS free_plays",
        "free_days",
    )
