"""Queries that build and compare co-located, sorted, evenly distributed and replicated table layouts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.jobs import maintenance, reporting
from playmart.jobs.layout_trial import compare_layouts
from playmart.plans import charts, dashboard, quality, star
from playmart.queries.support import (
    loaded_warehouse,
    scratch_warehouse,
    staged_facts,
    append_tables,
)
from playmart.schema import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAR_TABLES,
    TIME,
    USERS,
    Layout,
)
from playmart.sources.dataset import Dataset
from playmart.warehouse import Warehouse
from playmart.warehouse.describe import describe_files, describe_layouts
from playmart.warehouse.writing import MIN_FILES, file_count

HOURLY_PLAYS_SQL = """
SELECT year, month, day, hour, weekday,
       count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
FROM songplays JOIN time USING (start_time)
WHERE start_time >= :since AND start_time < :until
GROUP BY ALL
"""


def colocate_songs_and_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the song and fact tables by song ID, then count plays per song with a co-located join."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    facts_df = star.build_facts(dataset.log, dataset.catalog)
    songs_df = star.songs(dataset.catalog)
    append_tables(
        warehouse,
        {SONGPLAYS.unconstrained(): facts_df, SONGS.unconstrained(): songs_df},
    )
    return charts.plays_per_song(
        warehouse.read_colocated(SONGPLAYS), warehouse.read_colocated(SONGS)
    )


def star_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and join the fact table and three dimensions, then count by gender, artist location and weekday."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    table_dfs = star.build_star_tables(dataset.log, dataset.catalog)
    tables = (SONGPLAYS, USERS, ARTISTS, TIME)
    append_tables(
        warehouse, {table.unconstrained(): table_dfs[table] for table in tables}
    )
    return dashboard.star_counts(*map(warehouse.read, tables))


def store_time_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension in sorted order and return each file's time range and row count."""
    warehouse = scratch_warehouse(spark, data_dir)
    warehouse.append(
        TIME,
        star.time(star.drop_nulls(Dataset(spark, data_dir).log, "ts")),
        files=MIN_FILES,
    )
    agg_exprs = [
        "min(start_time) AS first_time",
        "max(start_time) AS last_time",
        "count(*) AS row_count",
    ]
    return describe_files(warehouse, TIME, *map(F.expr, agg_exprs))


def spread_staging_evenly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged log to evenly sized files regardless of skew and return row and play counts per file."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    warehouse.append(
        STAGING_EVENTS.unconstrained(), dataset.log, files=file_count(dataset.log)
    )
    agg_exprs = ["count(*) AS row_count", f"count_if({star.IS_PLAY}) AS plays"]
    return describe_files(warehouse, STAGING_EVENTS, *map(F.expr, agg_exprs))


def profile_distribution_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew of each candidate distribution key for the fact table."""
    return quality.key_skew(staged_facts(spark, data_dir))


def compare_table_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the analytical queries on four star schema layouts and keep the fastest."""
    dataset = Dataset(spark, data_dir)
    return compare_layouts(
        scratch_warehouse(spark, data_dir),
        star.build_star_tables(dataset.log, dataset.catalog),
    )


def apply_table_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write evenly distributed star tables, persist their distribution styles and sort keys, and describe them."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    table_dfs = star.build_star_tables(dataset.log, dataset.catalog)
    append_tables(
        warehouse,
        {replace(table, layout=Layout()): table_dfs[table] for table in STAR_TABLES},
        quarantine=True,
    )
    maintenance.apply_layouts(warehouse)
    return describe_layouts(Warehouse(spark, warehouse.location), STAR_TABLES)


def query_star_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly plays, listeners and songs for one week, using SQL that prunes data outside the date range."""
    warehouse = Warehouse(
        spark, loaded_warehouse(spark, data_dir, [SONGPLAYS, TIME]).location
    )
    return reporting.run_sql(
        warehouse, HOURLY_PLAYS_SQL, {"since": "2024-12-28", "until": "2025-01-04"}
    )
