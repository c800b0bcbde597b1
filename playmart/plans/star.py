"""The star schema, derived from the staged log (``events``) and the staged song catalog (``catalog``).

Tables are deduplicated on all columns, so a dimension key repeats when its source rows have differing attributes.
No rows are cleaned or rejected here; constraints are enforced at load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.functions import times
from playmart.operators.identity import with_unique_ids
from playmart.operators.joins import prefilter_by_hash
from playmart.schema import ARTISTS, PLAY_PAGE, SONGPLAYS, SONGS, TIME, USERS, Table

IS_PLAY = f"page = '{PLAY_PAGE}'"

# Join key that identifies a recording, using the log's column names.
MATCH_KEY = ["artist", "song", "length"]

# Names of the tables from :func:`build_star_tables_for_load` that must be deduplicated at load time.
DISTINCT_ON_LOAD = (SONGPLAYS.name,)


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return (
        df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        if columns
        else df
    )


def plays(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return the song play events that have no nulls in the required columns."""
    return drop_nulls(events.filter(IS_PLAY), *required_columns)


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """Select each catalog row's ids and join key, renaming the key columns to match the log."""
    return catalog.selectExpr(
        "artist_name AS artist",
        "title AS song",
        "duration AS length",
        "song_id",
        "artist_id",
    )


def distinct_recordings(catalog: DataFrame) -> DataFrame:
    """Return the catalog's non-null join keys and their ids, deduplicated so that repeated records do not fan out."""
    return drop_nulls(catalog_keys(catalog), *MATCH_KEY).distinct()


def match_plays(events: DataFrame, recordings: DataFrame) -> DataFrame:
    """Join each play to every ``song_id`` and ``artist_id`` with exactly the same artist, title and length.

    The join uses three separate equalities because a struct comparison would let nulls match each other. It shares
    its partitioning with no upstream or downstream operator, so AQE can split a popular song's skewed partition.
    """
    return plays(events).join(recordings, MATCH_KEY)


def prefilter_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter out most plays with no catalog match, so that the join does not have to shuffle them."""
    return prefilter_by_hash(
        plays(events, *MATCH_KEY),
        drop_nulls(catalog_keys(catalog), *MATCH_KEY),
        MATCH_KEY,
    )


def build_facts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build fact rows without surrogate keys. Otherwise identical plays in the same second are deduplicated."""
    return build_facts_from_recordings(
        prefilter_plays(events, catalog), distinct_recordings(catalog)
    )


def build_facts_from_recordings(events: DataFrame, recordings: DataFrame) -> DataFrame:
    """Like :func:`build_facts`, for callers that reuse one :func:`distinct_recordings` result across batches."""
    return (
        match_plays_with_fact_columns(events, recordings)
        .select(*SONGPLAYS.loaded_columns)
        .distinct()
    )


def match_plays_with_fact_columns(
    events: DataFrame, recordings: DataFrame
) -> DataFrame:
    """Return the matched plays with the fact table's columns alongside the remaining event columns."""
    matches = match_plays(events, recordings).withColumn(
        "start_time", times.truncate_to_second("ts")
    )
    return matches.withColumnsRenamed(
        {"userid": "user_id", "sessionid": "session_id", "useragent": "user_agent"}
    )


def songplays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build fact rows with a unique ``songplay_id``, for use without a warehouse."""
    return with_unique_ids(
        build_facts(events, catalog), SONGPLAYS.identity, order=SONGPLAYS.loaded_columns
    )


def users(events: DataFrame) -> DataFrame:
    """Build the user dimension from plays. A user has multiple rows if attributes such as name or level vary."""
    renames = {"userid": "user_id", "firstname": "first_name", "lastname": "last_name"}
    return (
        plays(events, "userid")
        .withColumnsRenamed(renames)
        .select(*USERS.columns)
        .distinct()
    )


def songs(catalog: DataFrame) -> DataFrame:
    return drop_nulls(catalog, "song_id").select(*SONGS.columns).distinct()


def artists(catalog: DataFrame) -> DataFrame:
    return artist_records(catalog).select(*ARTISTS.columns).distinct()


def artist_records(catalog: DataFrame) -> DataFrame:
    """Return the catalog rows that have an artist id, with the artist columns renamed to match the dimension."""
    renames = {
        f"artist_{name}": name for name in ARTISTS.columns if name != "artist_id"
    }
    return drop_nulls(catalog, "artist_id").withColumnsRenamed(renames)


def time(events: DataFrame) -> DataFrame:
    """Build the time dimension, with one row for each second that has a play, matched or not.

    Calendar fields are computed once per distinct second, after the shuffle.
    """
    seconds = (
        plays(events).select(times.to_epoch_seconds("ts").alias("second")).distinct()
    )
    timestamps = seconds.select(times.from_seconds("`second`").alias("start_time"))
    return timestamps.withColumns(
        {
            **times.calendar_fields("start_time"),
            "weekday": times.weekday_name("start_time"),
        }
    )


def build_star_tables(events: DataFrame, catalog: DataFrame) -> dict[Table, DataFrame]:
    """Build a DataFrame for each of the five star schema tables, in load order."""
    return {
        SONGPLAYS: build_facts(events, catalog),
        USERS: users(events),
        SONGS: songs(catalog),
        ARTISTS: artists(catalog),
        TIME: time(events),
    }


def build_star_tables_for_load(
    events: DataFrame, catalog: DataFrame
) -> dict[Table, DataFrame]:
    """Like :func:`build_star_tables`, but without deduplicating the facts.

    Load them with ``distinct``: deduplicating at load time saves a full shuffle of the facts.
    """
    matches = match_plays_with_fact_columns(
        prefilter_plays(events, catalog), distinct_recordings(catalog)
    )
    return {
        **build_star_tables(events, catalog),
        SONGPLAYS: matches.select(*SONGPLAYS.loaded_columns),
    }
