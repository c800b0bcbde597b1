"""The individual operations behind the loads and reports, each run in isolation on the full dataset.

Use them to inspect intermediate results, or as short examples of the library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import times
from playmart.jobs.etl import DEFAULT_LOG_PATHS, LOG_TIMES
from playmart.operators.constraints import VIOLATION_COLUMNS
from playmart.operators.joins import skew_aware_join, broadcast_if_small
from playmart.operators.ordered import minute_slices, with_row_number
from playmart.plans import star
from playmart.plans.charts import best_titles
from playmart.queries.support import (
    salvaged_lines,
    scratch_warehouse,
    staged_facts,
    append_tables,
    table_summary,
)
from playmart.schema import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
)
from playmart.session import materialize
from playmart.sources import inspection
from playmart.sources.archive import archived_path, restore_files
from playmart.sources.dataset import Dataset
from playmart.sources.json_lines import parse_records, read_lines, require_valid_records
from playmart.warehouse.describe import describe_columns, describe_files
from playmart.warehouse.writing import file_count


def scan_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the song directory recursively and return every line with its file's relative path."""
    song_dir = restore_files(Dataset(spark, data_dir).table("song_lines"))
    return inspection.read_relative_lines(spark, song_dir).withColumn(
        "file_path", archived_path("file_path")
    )


def preview_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields, values and inferred types of five raw log records."""
    records = inspection.preview_records(
        spark, restore_files(Dataset(spark, data_dir).table("log_lines"))
    )
    fields = inspection.field_values(records.withColumnRenamed("record", "line_text"))
    return fields.selectExpr("line_text AS record", "field", "type", "value")


def load_json_by_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log files into columns by JSON path, without storing them. An invalid line raises an error."""
    data = Dataset(spark, data_dir)
    records = parse_records(
        read_lines(spark, restore_files(data.table("log_lines"))),
        STAGING_EVENTS,
        data.log_paths(),
    )
    return require_valid_records(records).select(*STAGING_EVENTS.loaded_columns)


def load_json_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the song files into columns by key name, without storing them. An invalid line raises an error."""
    lines = read_lines(
        spark, restore_files(Dataset(spark, data_dir).table("song_lines"))
    )
    return require_valid_records(parse_records(lines, STAGING_SONGS)).select(
        *STAGING_SONGS.loaded_columns
    )


def coerce_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each recovered song line to the schema, with its validation result. Incompatible values become null."""
    return parse_records(
        salvaged_lines(Dataset(spark, data_dir), STAGING_SONGS), STAGING_SONGS
    ).drop("line_text")


def load_epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw log line's event and registration times from epoch milliseconds, with its validation result."""
    records = parse_records(
        Dataset(spark, data_dir).table("log_lines"), LOG_TIMES, DEFAULT_LOG_PATHS
    )
    return records.select(
        "file_path", "line_no", "ts", "registration", *VIOLATION_COLUMNS
    )


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate ``staging_songs``, create it again (a no-op), and list its columns."""
    warehouse = scratch_warehouse(spark, data_dir)
    warehouse.create(STAGING_SONGS)
    warehouse.append(STAGING_SONGS.unconstrained(), Dataset(spark, data_dir).catalog)
    warehouse.create(STAGING_SONGS)
    return describe_columns(warehouse, [STAGING_SONGS])


def drop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the song and artist dimensions, drop the song table, and report each table's existence and row count."""
    catalog = Dataset(spark, data_dir).catalog
    warehouse = scratch_warehouse(spark, data_dir)
    append_tables(
        warehouse,
        {
            SONGS.unconstrained(): star.songs(catalog),
            ARTISTS.unconstrained(): star.artists(catalog),
        },
    )
    warehouse.drop(SONGS)
    summary_exprs = {
        table: [
            f"{warehouse.database.has(table)} AS table_exists",
            "count(*) AS row_count",
        ]
        for table in (SONGS, ARTISTS)
    }
    return table_summary(warehouse, summary_exprs)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user dimension and read it back through the Spark catalog."""
    warehouse = scratch_warehouse(spark, data_dir)
    warehouse.append(USERS.unconstrained(), star.users(Dataset(spark, data_dir).log))
    return warehouse.database.read(USERS)


def insert_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the catalog and then its next batch to ``staging_songs``, and return the table."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    warehouse.append(STAGING_SONGS.unconstrained(), data.catalog)
    warehouse.append(STAGING_SONGS.unconstrained(), data.catalog_batch)
    return warehouse.read(STAGING_SONGS)


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the song dimension and return the rows quarantined for a missing value or a title over the length limit."""
    warehouse = scratch_warehouse(spark, data_dir)
    warehouse.append(
        SONGS, star.songs(Dataset(spark, data_dir).catalog), quarantine=True
    )
    return warehouse.rejects(SONGS).select(*SONGS.columns, *VIOLATION_COLUMNS)


def assign_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive surrogate keys to the facts in time order, starting at 0."""
    facts = materialize(staged_facts(spark, data_dir))
    with_ts = facts.withColumn("ts", times.to_millis("start_time"))
    numbered = with_row_number(
        with_ts,
        SONGPLAYS.identity,
        SONGPLAYS.loaded_columns,
        slices=minute_slices("ts"),
    )
    return numbered.select(*SONGPLAYS.columns)


def distribute_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the song dimension bucketed by song id, and count the rows and distinct song ids per file."""
    warehouse = scratch_warehouse(spark, data_dir)
    warehouse.append(
        SONGS.unconstrained(), star.songs(Dataset(spark, data_dir).catalog)
    )
    measures = ["count(*) AS row_count", "count(DISTINCT song_id) AS song_ids"]
    return describe_files(warehouse, SONGS, *map(F.expr, measures))


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artist dimension sorted by key, and return each file's key range."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    num_files = file_count(data.catalog)
    warehouse.append(
        ARTISTS.unconstrained(), star.artists(data.catalog), files=num_files
    )
    measures = [
        "min(artist_id) AS first_key",
        "max(artist_id) AS last_key",
        "count(*) AS row_count",
    ]
    return describe_files(warehouse, ARTISTS, *map(F.expr, measures))


def distribute_evenly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged catalog to evenly sized files, and count the rows per file."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    warehouse.append(
        STAGING_SONGS.unconstrained(), data.catalog, files=file_count(data.catalog)
    )
    return describe_files(warehouse, STAGING_SONGS, F.expr("count(*) AS row_count"))


def replicate_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts by artist name, broadcasting the artist dimension if it is small enough."""
    artists = broadcast_if_small(
        star.artists(Dataset(spark, data_dir).catalog).select("artist_id", "name")
    )
    counts_by_artist = staged_facts(spark, data_dir).groupBy("artist_id").count()
    return (
        skew_aware_join(counts_by_artist, artists, "artist_id")
        .groupBy("name")
        .agg(F.sum("count").alias("count"))
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the artist columns of catalog rows that have an artist id, renamed to match the dimension."""
    return star.artist_records(Dataset(spark, data_dir).catalog).select(
        *ARTISTS.columns
    )


def reuse_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``start_time`` and the hour and weekday derived from it, for each event with a timestamp."""
    event_times = Dataset(spark, data_dir).log.select(
        "event_id", times.truncate_to_second("ts").alias("start_time")
    )
    derived_columns = {
        "hour": F.hour("start_time"),
        "weekday": times.weekday_name("start_time"),
    }
    return star.drop_nulls(event_times, "start_time").withColumns(derived_columns)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song play events."""
    return star.plays(Dataset(spark, data_dir).log)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows with a non-null song id."""
    return star.drop_nulls(Dataset(spark, data_dir).catalog, "song_id")


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension rows that fall on a Saturday or Sunday."""
    return star.time(Dataset(spark, data_dir).log).filter(
        F.col("weekday").isin(*times.WEEKEND)
    )


def filter_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song play events with a non-null user id."""
    return star.plays(Dataset(spark, data_dir).log, "userid")


def join_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to the catalog on artist, title and length, returning every matching song and artist id."""
    data = Dataset(spark, data_dir)
    return star.match_plays(data.log, star.distinct_recordings(data.catalog)).select(
        "event_id", "song_id", "artist_id"
    )


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the facts to the song and time dimensions."""
    data = Dataset(spark, data_dir)
    song_dim = star.songs(data.catalog).selectExpr(
        "song_id", "title", "year AS release_year"
    )
    time_dim = star.time(data.log).selectExpr(
        "start_time", "year AS play_year", "weekday"
    )
    joined = skew_aware_join(
        skew_aware_join(star.build_facts(data.log, data.catalog), song_dim, "song_id"),
        time_dim,
        "start_time",
    )
    return joined.select(
        "start_time",
        "user_id",
        "song_id",
        "title",
        "release_year",
        "play_year",
        "weekday",
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog on all columns."""
    return Dataset(spark, data_dir).catalog.distinct()


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by page and subscription level."""
    return Dataset(spark, data_dir).log.groupBy("page", "level").count()


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played titles in the log, whether or not they are in the catalog."""
    return best_titles(
        star.plays(Dataset(spark, data_dir).log)
        .groupBy(F.col("song").alias("title"))
        .count()
    )


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary events as a preview."""
    return Dataset(spark, data_dir).log.limit(10)


def integer_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each event time to whole epoch seconds."""
    return Dataset(spark, data_dir).log.select(
        "event_id", times.to_epoch_seconds("ts").alias("epoch_seconds")
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each event time to a UTC timestamp truncated to the second."""
    return Dataset(spark, data_dir).log.select(
        "event_id", times.truncate_to_second("ts").alias("start_time")
    )


def extract_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's hour, day, ISO week, month and year."""
    return (
        epoch_to_timestamp(spark, data_dir)
        .withColumns(times.calendar_fields("start_time"))
        .drop("start_time")
    )


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English name of each event's UTC weekday."""
    return epoch_to_timestamp(spark, data_dir).select(
        "event_id", times.weekday_name("start_time").alias("weekday")
    )
