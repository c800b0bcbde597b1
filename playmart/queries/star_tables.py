"""Queries that build the five star schema tables, the main report and spot checks from staged data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.identity import with_unique_ids
from playmart.plans import charts, star
from playmart.queries.support import staged_facts
from playmart.schema import SONGPLAYS
from playmart.sources.dataset import Dataset


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from deduplicated plays that match the catalog, assigning surrogate keys."""
    dataset = Dataset(spark, data_dir)
    return star.songplays(dataset.log, dataset.catalog)


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension, including every subscription level seen in each user's plays."""
    return star.users(Dataset(spark, data_dir).log)


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the song dimension."""
    return star.songs(Dataset(spark, data_dir).catalog)


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension."""
    return star.artists(Dataset(spark, data_dir).catalog)


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension, with calendar fields for each second in which a play started."""
    return star.time(Dataset(spark, data_dir).log)


def top_weekend_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played titles on Saturdays and Sundays."""
    return charts.top_titles(
        staged_facts(spark, data_dir), build_songs(spark, data_dir)
    )


def sample_song_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song IDs of ten arbitrary fact rows."""
    return charts.sample_song_ids(staged_facts(spark, data_dir))


def sample_matched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of five arbitrary fact rows with a non-null song ID."""
    return with_unique_ids(
        charts.sample_matched_plays(staged_facts(spark, data_dir)), SONGPLAYS.identity
    )
