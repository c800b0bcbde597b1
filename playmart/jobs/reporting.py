"""Run reports and SQL queries against a loaded warehouse."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping

from py4j.java_gateway import JavaObject
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from playmart.functions import times
from playmart.operators.literals import create_literal_df
from playmart.plans import (
    affinity,
    audience,
    catalog,
    charts,
    dashboard,
    estimates,
    quality,
    sessions,
    subscriptions,
)
from playmart.schema import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
    Table,
)
from playmart.warehouse import Warehouse

# Temp views are session-scoped, so only one query at a time may use the unqualified table names.
_TEMP_VIEW_LOCK = threading.Lock()

# Maps each report name to its plan function and input tables.
REPORTS: Mapping[str, tuple[Callable[..., DataFrame], list[Table]]] = {
    "top_weekend_songs": (charts.top_titles, [SONGPLAYS, SONGS, TIME]),
    "sample_song_ids": (charts.sample_song_ids, [SONGPLAYS]),
    "sample_matched_plays": (charts.sample_matched_plays, [SONGPLAYS]),
    "weekly_song_chart": (charts.weekly_chart, [SONGPLAYS]),
    "top_artists_by_location": (charts.top_artists_by_location, [SONGPLAYS, ARTISTS]),
    "plays_by_weekday_hour": (dashboard.weekday_hours, [SONGPLAYS]),
    "plays_by_platform": (dashboard.platforms, [SONGPLAYS]),
    "plays_cube": (dashboard.cube, [STAGING_EVENTS]),
    "star_join_counts": (dashboard.star_counts, [SONGPLAYS, USERS, ARTISTS, TIME]),
    "dashboard_extracts": (dashboard.panels, [SONGPLAYS, SONGS, ARTISTS]),
    "export_wide_plays": (dashboard.wide_plays, [SONGPLAYS, USERS, SONGS, ARTISTS]),
    "catalog_use_by_decade": (catalog.use_by_decade, [SONGPLAYS, STAGING_SONGS]),
    "artist_map_grid": (catalog.map_grid, [SONGPLAYS, ARTISTS]),
    "canonical_artists": (catalog.canonical_artists, [STAGING_SONGS]),
    "artist_identity_clusters": (catalog.identity_clusters, [STAGING_SONGS]),
    "match_plays_tolerantly": (
        catalog.tolerant_matches,
        [STAGING_EVENTS, STAGING_SONGS],
    ),
    "similar_artists": (affinity.similar_artists, [SONGPLAYS]),
    "approx_similar_listeners": (affinity.similar_listeners, [SONGPLAYS]),
    "artist_communities": (affinity.artist_communities, [SONGPLAYS, ARTISTS]),
    "session_summary": (sessions.summaries, [STAGING_EVENTS]),
    "session_item_gaps": (sessions.item_gaps, [STAGING_EVENTS]),
    "song_skip_rates": (sessions.skip_rates, [STAGING_EVENTS]),
    "next_song_transitions": (sessions.next_songs, [STAGING_EVENTS]),
    "artist_flow_rank": (sessions.artist_flow, [STAGING_EVENTS]),
    "user_listening_profile": (audience.listening_profiles, [STAGING_EVENTS]),
    "rolling_active_listeners": (audience.rolling_listeners, [STAGING_EVENTS]),
    "cohort_retention": (audience.cohort_retention, [STAGING_EVENTS]),
    "peak_concurrent_plays": (audience.peak_concurrency, [STAGING_EVENTS]),
    "daily_members_by_level": (subscriptions.daily_members, [STAGING_EVENTS]),
    "time_to_upgrade": (subscriptions.time_to_upgrade, [STAGING_EVENTS]),
    "approx_session_quantiles": (estimates.session_quantiles, [STAGING_EVENTS]),
    "approx_heavy_songs": (estimates.heavy_songs, [STAGING_EVENTS]),
    "profile_distribution_keys": (quality.key_skew, [SONGPLAYS]),
    "reconcile_plays_to_facts": (
        quality.reconciliation,
        [STAGING_EVENTS, STAGING_SONGS],
    ),
    "unmatched_songs": (quality.unmatched_songs, [STAGING_EVENTS, STAGING_SONGS]),
    "ambiguous_match_keys": (
        quality.ambiguous_recordings,
        [STAGING_EVENTS, STAGING_SONGS],
    ),
    "arrival_lateness": (quality.arrival_lateness, [STAGING_EVENTS]),
}


def report(warehouse: Warehouse, name: str) -> DataFrame:
    """Build the named report in :data:`REPORTS` from the warehouse tables."""
    plan, tables = REPORTS[name]
    return plan(*map(warehouse.read_for_joins, tables))


def register_views(warehouse: Warehouse) -> None:
    """Register the current snapshot of each staging and star table as a temp view with the same name."""
    for table in WAREHOUSE_TABLES:
        warehouse.read_in_layout(table).createOrReplaceTempView(table.name)


def run_sql(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL query against the warehouse, using its ``start_time`` predicates to prune data by day.

    Spark cannot push ``timestamp_ntz`` predicates down to Parquet. Instead, the query is planned once to extract
    the filters on each table's scans, and each table is then restricted to the stored days that can match them.
    """
    with _TEMP_VIEW_LOCK:
        try:
            return _run_with_day_pruning(warehouse, statement, parameters)
        finally:
            for table in WAREHOUSE_TABLES:
                warehouse.spark.catalog.dropTempView(table.name)


def _run_with_day_pruning(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, object] | None
) -> DataFrame:
    spark = warehouse.spark
    for table in WAREHOUSE_TABLES:
        warehouse.read(table).createOrReplaceTempView(table.name)
    query_df = spark.sql(
        f"SELECT * FROM (\n{statement.rstrip().removesuffix(';')}\n)", parameters
    )
    for table in WAREHOUSE_TABLES:
        predicates = _extract_time_predicates(
            query_df, warehouse, warehouse.definition(table)
        )
        if predicates and all(predicates):
            days = _find_matching_days(
                warehouse,
                table,
                " OR ".join(f"({predicate})" for predicate in predicates),
            )
            warehouse.read_for_joins(table, days).createOrReplaceTempView(table.name)
        elif predicates:
            warehouse.read_in_layout(table).createOrReplaceTempView(table.name)
    return spark.sql(statement, parameters)


def _extract_time_predicates(
    query_df: DataFrame, warehouse: Warehouse, table: Table
) -> list[str]:
    """Return the SQL of each table scan's filters that reference only the time column, or "" if it has none."""
    plan = query_df._jdf.queryExecution().sparkPlan()
    if plan.subqueriesAll().nonEmpty():
        return [""]
    scans = [
        leaf
        for leaf in _scala_seq_to_list(plan.collectLeaves())
        if leaf.getClass().getSimpleName() == "FileSourceScanExec"
    ]
    return [
        " AND ".join(
            predicate.sql().replace(
                predicate.references().head().sql(), table.layout.time_column
            )
            for predicate in _scala_seq_to_list(scan.dataFilters())
            if [
                column.name()
                for column in _scala_seq_to_list(predicate.references().toSeq())
            ]
            == [table.layout.time_column]
        )
        for scan in scans
        if scan.relation()
        .location()
        .rootPaths()
        .head()
        .toString()
        .startswith(f"{warehouse.location}/{table.name}/")
    ]


def _find_matching_days(
    warehouse: Warehouse, table: Table, predicate: str
) -> list[int] | None:
    """Return stored days where any whole second matches the predicate, or None if it cannot be evaluated alone."""
    stored_days = {(day,) for load in warehouse.loads(table) for day in load.days}
    seconds = create_literal_df(warehouse.spark, stored_days, "day long").selectExpr(
        "day", "explode(sequence(0, 86399)) AS tick"
    )
    timestamps = seconds.withColumn(
        table.layout.time_column, times.from_seconds("day * 86400 + tick")
    )
    try:
        return [
            row.day
            for row in timestamps.filter(predicate).select("day").distinct().collect()
        ]
    except PySparkException:
        return None


def _scala_seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]
