"""Streaming jobs. Each query replays stored rows or files in micro-batches and returns the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs import upserts
from playmart.queries.support import salvaged_lines, scratch_warehouse
from playmart.schema import SONGPLAYS, STAGING_EVENTS, TIME
from playmart.session import scratch_folder
from playmart.sources.archive import restore_files, with_archived_paths
from playmart.sources.dataset import Dataset
from playmart.sources.json_lines import stream_lines
from playmart.streaming import loads, monitors
from playmart.streaming.runner import Schedule, batch_bytes, replay


def stream_load_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid and salvaged log files into staging as they arrive, quarantining invalid lines."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    landing_dir = scratch_folder(spark, "landing")
    archives = {
        "sound": dataset.table("log_lines"),
        "salvaged": salvaged_lines(dataset, STAGING_EVENTS),
    }
    restored_dirs = [
        restore_files(df, f"{landing_dir}/{name}", for_stream=True)
        for name, df in archives.items()
    ]
    lines_df = with_archived_paths(
        stream_lines(spark, landing_dir, batch_bytes(spark, landing_dir)), restored_dirs
    )
    loads.stage_events(
        warehouse, lines_df, dataset.log_paths(), _run_once_schedule(spark)
    ).awaitTermination()
    return warehouse.read(STAGING_EVENTS)


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the fact table from the log stream."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    events_df = _log_stream(spark, data_dir)
    loads.maintain_songplays(
        warehouse, events_df, dataset.catalog, _run_once_schedule(spark)
    ).awaitTermination()
    return warehouse.read(SONGPLAYS)


def stream_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the time dimension from the log stream, deduplicating to one row per second."""
    warehouse = scratch_warehouse(spark, data_dir)
    events_df = _log_stream(spark, data_dir)
    loads.maintain_time(
        warehouse, events_df, _run_once_schedule(spark)
    ).awaitTermination()
    return warehouse.read(TIME)


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's latest name and subscription level from the log stream."""
    warehouse = scratch_warehouse(spark, data_dir)
    events_df = _log_stream(spark, data_dir)
    loads.maintain_current_users(
        warehouse, events_df, _run_once_schedule(spark)
    ).awaitTermination()
    return upserts.current_users(warehouse).drop("action")


def stream_weekend_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top ten weekend songs after each micro-batch of the log stream."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    events_df = _log_stream(spark, data_dir)
    monitors.monitor_weekend_chart(
        warehouse, events_df, dataset.catalog, _run_once_schedule(spark)
    ).awaitTermination()
    return warehouse.read(monitors.WEEKEND_CHART)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update request, play, failure and listener counts by hour and level from the log stream."""
    warehouse = scratch_warehouse(spark, data_dir)
    events_df = _log_stream(spark, data_dir)
    monitors.monitor_hourly_activity(
        warehouse, events_df, _run_once_schedule(spark)
    ).awaitTermination()
    return warehouse.read(monitors.HOURLY_ACTIVITY)


def stream_listening_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's stream of plays into periods of continuous listening."""
    warehouse = scratch_warehouse(spark, data_dir)
    events_df = _log_stream(spark, data_dir)
    monitors.monitor_listening_sessions(
        warehouse, events_df, _run_once_schedule(spark)
    ).awaitTermination()
    return warehouse.read(monitors.LISTENING_SESSIONS)


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return replay(dataset.log, dataset.path("activity_log"))


def _run_once_schedule(spark: SparkSession) -> Schedule:
    return Schedule(checkpoint=scratch_folder(spark, "checkpoint"))
