"""Breakdowns of listening by time, location, platform and listener, for dashboards and reporting tools."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import text, times
from playmart.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    skew_aware_join,
    broadcast_if_small,
)
from playmart.operators.literals import create_literal_df
from playmart.plans import star
from playmart.plans.measures import (
    min_value_per_key,
    listener_count,
    paid_play_count,
    play_count,
)
from playmart.schema import SONGPLAYS
from playmart.session import run_concurrently


def weekday_hours(facts: DataFrame) -> DataFrame:
    """Count plays, paid plays and listeners for each of the 168 hours of the week."""
    group_cols = [
        times.weekday_name("start_time").alias("weekday"),
        F.hour("start_time").alias("hour"),
    ]
    counts = (
        star.drop_nulls(facts, "start_time")
        .groupBy(*group_cols)
        .agg(play_count(), paid_play_count(), listener_count())
    )
    all_hours = create_literal_df(
        facts.sparkSession,
        product(times.WEEKDAYS, range(24)),
        "weekday string, hour int",
    )
    return all_hours.join(counts, ["weekday", "hour"], "left").fillna(0)


def platforms(facts: DataFrame) -> DataFrame:
    """Count plays and listeners by user agent platform and subscription level."""
    return facts.groupBy(text.platform("user_agent").alias("platform"), "level").agg(
        play_count(), listener_count()
    )


def cube(events: DataFrame) -> DataFrame:
    """Count plays and exact distinct listeners by month, level, gender and location, with all subtotals.

    ``rolled_up`` is a bitmask of the dimensions a row aggregates over: 8, 4, 2 and 1 in that order. Plays are
    pre-aggregated to one row per cell and user before the cube expands each row into sixteen.
    """
    dimensions = ["month_start", "level", "gender", "location"]
    plays = star.plays(events).withColumn(
        "month_start", F.trunc(times.millis_to_date("ts"), "month")
    )
    user_counts = plays.groupBy(*dimensions, "userid").count()
    totals = user_counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("count").alias("plays"),
        listener_count("userid"),
    )
    return totals.select("rolled_up", *dimensions, "plays", "listeners")


def star_counts(
    facts: DataFrame,
    users: DataFrame,
    artists: DataFrame,
    time: DataFrame,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Count the rows of the star join by user gender, artist location and weekday.

    ``joined_rows`` is the row count of a plain join, including fan-out from duplicate dimension keys, while
    ``facts`` counts each fact once per group. The fan-out is never materialized: dimensions are reduced to row
    counts, and facts are pre-aggregated before the join to artists, which may have any number of locations. Each
    dimension is broadcast if it fits within ``limit_bytes``.
    """
    dimension_counts = [
        users.groupBy("user_id", "gender").agg(F.expr("count(*) AS user_rows")),
        artists.groupBy("artist_id", F.expr("location AS artist_location")).agg(
            F.expr("count(*) AS artist_rows")
        ),
        time.groupBy("start_time", "weekday").agg(F.expr("count(*) AS time_rows")),
    ]
    users, artists, time = run_concurrently(
        facts.sparkSession,
        lambda df: broadcast_if_small(df, limit_bytes),
        dimension_counts,
    )
    enriched_facts = skew_aware_join(
        skew_aware_join(facts, users, "user_id"), time, "start_time"
    )
    artist_counts = enriched_facts.groupBy("gender", "weekday", "artist_id").agg(
        F.expr("sum(user_rows * time_rows) AS rows"), F.expr("count(*) AS facts")
    )
    groups = skew_aware_join(artist_counts, artists, "artist_id").groupBy(
        "gender", "artist_location", "weekday"
    )
    return groups.agg(
        F.expr("sum(rows * artist_rows) AS joined_rows"), F.expr("sum(facts) AS facts")
    )


def wide_plays(
    facts: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Denormalize facts with title, artist name, gender and weekday, keeping exactly one row per fact.

    If a dimension key has several values, the minimum is used.
    """
    lookups = {
        "song_id": min_value_per_key(songs, "song_id", "title"),
        "artist_id": min_value_per_key(artists, "artist_id", "name").withColumnRenamed(
            "name", "artist_name"
        ),
        "user_id": min_value_per_key(users, "user_id", "gender"),
    }
    denormalized = facts
    for join_key, lookup in lookups.items():
        denormalized = skew_aware_join(denormalized, lookup, join_key, "left")
    weekday = times.weekday_name("start_time").alias("weekday")
    return denormalized.select(
        *SONGPLAYS.loaded_columns, "title", "artist_name", "gender", weekday
    )


def panels(facts: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Count plays, paid plays and listeners for each ``item`` of each dashboard ``panel`` in one pass.

    The panels are the total and the breakdowns by date, weekday, hour, level, platform, location, song and artist.
    Each panel covers all facts, with a null item for unknown values. ``label`` is the item's display text.
    """
    panel_items = {
        "total": F.lit("all"),
        "date": F.expr("string(CAST(start_time AS DATE))"),
        "weekday": times.weekday_name("start_time"),
        "hour": F.expr("lpad(string(hour(start_time)), 2, '0')"),
        "level": F.col("level"),
        "platform": text.platform("user_agent"),
        "location": F.col("location"),
        "song": F.col("song_id"),
        "artist": F.col("artist_id"),
    }
    stack_args = [
        column for panel, item in panel_items.items() for column in (F.lit(panel), item)
    ]
    unpivoted = facts.select(
        "user_id",
        "level",
        F.stack(F.lit(len(panel_items)), *stack_args).alias("panel", "item"),
    )
    counts = unpivoted.groupBy("panel", "item").agg(
        play_count(), paid_play_count(), listener_count()
    )

    titles = min_value_per_key(songs, "song_id", "title").selectExpr(
        "'song' AS panel", "song_id AS item", "title AS name"
    )
    names = min_value_per_key(artists, "artist_id", "name").selectExpr(
        "'artist' AS panel", "artist_id AS item", "name"
    )
    return counts.join(titles.unionByName(names), ["panel", "item"], "left").selectExpr(
        "panel",
        "item",
        "coalesce(name, item) AS label",
        "plays",
        "paid_plays",
        "listeners",
    )
