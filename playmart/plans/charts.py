"""Song and artist charts and spot checks over the fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import times
from playmart.operators.joins import skew_aware_join
from playmart.operators.ranking import top_per_group
from playmart.plans.measures import min_value_per_key, listener_count, play_count
from playmart.plans.star import drop_nulls
from playmart.session import materialize


def count_plays_by_title(
    facts: DataFrame,
    songs: DataFrame,
    time: DataFrame | None = None,
    days: Sequence[str] = times.WEEKEND,
) -> DataFrame:
    """Return the ``count`` of plays per ``title`` on the given days of the week.

    Songs that share a title are combined, and a song with two dimension rows counts twice. Facts are pre-aggregated
    per song, so popular songs do not skew the join to ``songs``. Without ``time``, the weekday is derived from
    ``start_time``, which avoids a join and lets the filter be pushed down to the scan.
    """
    if time is None:
        filtered_facts = facts.filter(times.weekday_name("start_time").isin(*days))
    else:
        start_times = time.filter(F.col("weekday").isin(*days)).select("start_time")
        # Broadcast the small set of matching dates to filter facts before the shuffle.
        date = F.col("start_time").cast("date")
        dates = F.broadcast(start_times.select(date.alias("_date")).distinct())
        filtered_facts = skew_aware_join(
            facts.join(dates, date == F.col("_date"), "left_semi"),
            start_times,
            "start_time",
        )
    song_counts = filtered_facts.groupBy("song_id").count()
    return (
        skew_aware_join(songs, song_counts, "song_id")
        .groupBy("title")
        .agg(F.sum("count").alias("count"))
    )


def best_titles(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` titles by count, breaking ties by ascending title."""
    return counts.orderBy(F.desc("count"), F.asc_nulls_last("title")).limit(k)


def top_titles(
    facts: DataFrame,
    songs: DataFrame,
    time: DataFrame | None = None,
    days: Sequence[str] = times.WEEKEND,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` most played titles on the given days of the week, by default the weekend's top ten."""
    return best_titles(count_plays_by_title(facts, songs, time, days), k)


def sample_song_ids(facts: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``song_id`` of up to ``count`` arbitrary fact rows."""
    return facts.select("song_id").limit(count)


def sample_matched_plays(songplays: DataFrame, count: int = 5) -> DataFrame:
    """Return up to ``count`` arbitrary fact rows with a non-null ``song_id``."""
    return drop_nulls(songplays, "song_id").limit(count)


def plays_per_song(facts: DataFrame, songs: DataFrame) -> DataFrame:
    """Return each played song's rows with ``plays`` and ``listeners``. Co-located tables need no shuffle."""
    return songs.join(
        facts.groupBy("song_id").agg(play_count(), listener_count()), "song_id"
    )


def weekly_chart(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's ``k`` most played songs with their previous week's rank, even if outside the top ``k``.

    The previous rank is computed by counting higher-ranked songs, which avoids a full sort of each week.
    """
    week = F.expr("trunc(CAST(start_time AS DATE), 'week') AS week_start")
    by_week_and_song = drop_nulls(facts, "start_time", "song_id").groupBy(
        week, "song_id"
    )
    weekly_counts = materialize(by_week_and_song.agg(play_count(), listener_count()))
    chart = top_per_group(
        weekly_counts, ["week_start"], [F.desc("plays"), "song_id"], k, "chart_rank"
    )

    # ``chart`` and ``charted_previous`` have at most k rows per calendar week, so they are safe to broadcast.
    previous_week = weekly_counts.selectExpr(
        "date_add(week_start, 7) AS week_start", "song_id", "plays"
    )
    charted_previous = previous_week.join(
        F.broadcast(chart), ["week_start", "song_id"], "left_semi"
    )
    comparison_songs = previous_week.selectExpr(
        "week_start", "song_id AS rival", "plays AS rival_plays"
    )
    ranked_at_or_above = comparison_songs.join(
        F.broadcast(charted_previous), "week_start"
    ).filter("rival_plays > plays OR rival_plays = plays AND rival <= song_id")
    previous_ranks = ranked_at_or_above.groupBy("week_start", "song_id").agg(
        F.expr("int(count(*)) AS previous_rank")
    )
    return chart.join(previous_ranks, ["week_start", "song_id"], "left").select(
        "week_start", "chart_rank", "song_id", "plays", "listeners", "previous_rank"
    )


def top_artists_by_location(
    facts: DataFrame, artists: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most played artists in each listener location, with their ``share`` of its plays."""
    counts = (
        drop_nulls(facts, "location", "artist_id")
        .groupBy("location", "artist_id")
        .agg(play_count())
    )
    totals = counts.groupBy("location").agg(F.sum("plays").alias("total"))
    top = top_per_group(
        counts, ["location"], [F.desc("plays"), "artist_id"], k, "artist_rank"
    ).join(totals, "location")
    return skew_aware_join(
        top, min_value_per_key(artists, "artist_id", "name"), "artist_id", "left"
    ).selectExpr(
        "location",
        "artist_rank",
        "artist_id",
        "name",
        "plays",
        "plays / total AS share",
    )
