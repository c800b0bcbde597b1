"""Song, artist, listener and session reports built from staged data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs import exports, listener_sketches
from playmart.plans import (
    affinity,
    audience,
    catalog,
    charts,
    dashboard,
    estimates,
    sessions,
    star,
    subscriptions,
)
from playmart.queries.support import staged_facts
from playmart.session import scratch_folder
from playmart.sources.dataset import Dataset
from playmart.warehouse import Warehouse


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs per week, with their rank in the previous week."""
    return charts.weekly_chart(staged_facts(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played artists in each listener location."""
    artists_df = star.artist_records(Dataset(spark, data_dir).catalog)
    return charts.top_artists_by_location(staged_facts(spark, data_dir), artists_df)


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by weekday and hour."""
    return dashboard.weekday_hours(staged_facts(spark, data_dir))


def plays_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by user agent platform and subscription level."""
    return dashboard.platforms(staged_facts(spark, data_dir))


def plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by month, level, gender and location, with all subtotals."""
    return dashboard.cube(Dataset(spark, data_dir).log)


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the data for all dashboard panels."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    facts_df = star.build_facts(dataset.log, dataset.catalog)
    exports.publish_dashboard(
        warehouse, facts_df, star.songs(dataset.catalog), star.artists(dataset.catalog)
    )
    return warehouse.read(exports.DASHBOARD)


def export_wide_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize facts with song, artist, user and time attributes, export them by month and return the export."""
    dataset = Dataset(spark, data_dir)
    log_df, songs_df = dataset.log, dataset.catalog
    wide_df = dashboard.wide_plays(
        star.build_facts(log_df, songs_df),
        star.users(log_df),
        star.songs(songs_df),
        star.artists(songs_df),
    )
    return exports.export_by_month(wide_df, scratch_folder(spark, "export"))


def catalog_use_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the catalog has been played, by release decade."""
    return catalog.use_by_decade(
        staged_facts(spark, data_dir), Dataset(spark, data_dir).catalog
    )


def artist_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count artists, plays and listeners per one-degree grid cell of artist coordinates."""
    return catalog.map_grid(
        staged_facts(spark, data_dir),
        star.artist_records(Dataset(spark, data_dir).catalog),
    )


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each song is skipped before its midpoint."""
    return sessions.skip_rates(Dataset(spark, data_dir).log)


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three songs most often played immediately after each song."""
    return sessions.next_songs(Dataset(spark, data_dir).log)


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over artist-to-artist transitions within sessions."""
    return sessions.artist_flow(Dataset(spark, data_dir).log)


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's five most similar artists by session co-occurrence."""
    return affinity.similar_artists(staged_facts(spark, data_dir))


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who have played at least five songs each and share at least half of their songs."""
    return affinity.similar_listeners(staged_facts(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start time, duration and play count, and how it ended."""
    return sessions.summaries(Dataset(spark, data_dir).log)


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's listening volume, listening diversity and top artist."""
    return audience.listening_profiles(Dataset(spark, data_dir).log)


def rolling_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active listeners for each day over rolling 1-, 7- and 28-day windows."""
    return audience.rolling_listeners(Dataset(spark, data_dir).log)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates for each weekly cohort of new listeners."""
    return audience.cohort_retention(Dataset(spark, data_dir).log)


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays per day."""
    return audience.peak_concurrency(Dataset(spark, data_dir).log)


def daily_members_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day free and paid member counts, with daily upgrades and downgrades."""
    return subscriptions.daily_members(Dataset(spark, data_dir).log)


def time_to_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return elapsed time and listening activity before the first upgrade for users who started on the free level."""
    return subscriptions.time_to_upgrade(Dataset(spark, data_dir).log)


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's weekly and overall listener counts from stored weekly sketches."""
    warehouse = Warehouse.scratch(spark)
    listener_sketches.add_listener_sketches(warehouse, Dataset(spark, data_dir).log)
    return listener_sketches.estimate_listeners(warehouse)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of session length per week."""
    return estimates.session_quantiles(Dataset(spark, data_dir).log)


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter songs (at least 0.1% of all plays) with estimated play counts."""
    return estimates.heavy_songs(Dataset(spark, data_dir).log)
