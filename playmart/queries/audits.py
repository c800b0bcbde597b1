"""Queries that detect and fix data quality issues in the staged log and catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs import cleaning
from playmart.operators.constraints import satisfies_constraints
from playmart.plans import catalog, quality, sessions, star
from playmart.schema import ARTISTS, DIMENSIONS, SONGPLAYS, SONGS, USERS
from playmart.sources.dataset import Dataset
from playmart.warehouse import Warehouse


def drop_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store the log, keeping each event's first occurrence and its total number of occurrences."""
    warehouse = Warehouse.scratch(spark)
    cleaning.deduplicate_events(warehouse, Dataset(spark, data_dir).log)
    return warehouse.read(cleaning.CLEAN_EVENTS)


def audit_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the star schema tables before loading."""
    data = Dataset(spark, data_dir)
    return quality.count_required_nulls(star.build_star_tables(data.log, data.catalog))


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user, song and artist ids that have multiple dimension rows, and the columns that differ."""
    data = Dataset(spark, data_dir)
    star_tables = star.build_star_tables(data.log, data.catalog)
    return quality.find_key_conflicts(
        {table: star_tables[table] for table in (USERS, SONGS, ARTISTS)}
    )


def check_fact_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts with zero, one or multiple matches per dimension, using only rows that satisfy constraints."""
    data = Dataset(spark, data_dir)
    valid_dfs = {
        table: df.filter(satisfies_constraints(table))
        for table, df in star.build_star_tables(data.log, data.catalog).items()
    }
    return quality.count_foreign_key_matches(
        valid_dfs[SONGPLAYS], {table: valid_dfs[table] for table in DIMENSIONS}
    )


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts, distinct counts, lengths and ranges for every staged column."""
    data = Dataset(spark, data_dir)
    return quality.profile_columns(
        {name: data.table(name) for name in ("activity_log", "song_catalog")}
    )


def reconcile_plays_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily play counts with fact row counts."""
    data = Dataset(spark, data_dir)
    return quality.reconciliation(data.log, data.catalog)


def unmatched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the played songs missing from the fact table, with the reason the catalog match failed."""
    data = Dataset(spark, data_dir)
    return quality.unmatched_songs(data.log, data.catalog)


def ambiguous_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recordings with multiple catalog ids, and their play counts."""
    data = Dataset(spark, data_dir)
    return quality.ambiguous_recordings(data.log, data.catalog)


def match_plays_tolerantly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each play to its best catalog song.

    Matching ignores case, surrounding spaces and Unicode normalization form, and allows a one-second length difference.
    """
    data = Dataset(spark, data_dir)
    return catalog.tolerant_matches(data.log, data.catalog)


def canonical_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one canonical record per artist id, so that joins on the id do not fan out."""
    return catalog.canonical_artists(Dataset(spark, data_dir).catalog)


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate artist ids into connected components linked by shared names."""
    return catalog.identity_clusters(Dataset(spark, data_dir).catalog)


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving events per day."""
    return quality.arrival_lateness(Dataset(spark, data_dir).log)


def session_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions with missing or duplicate events."""
    return sessions.item_gaps(Dataset(spark, data_dir).log)
