"""Streaming loads for the staging and star schema tables, using the same logic as the batch jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.jobs import merges, upserts
from playmart.plans import star
from playmart.schema import SONGPLAYS, STAGING_EVENTS
from playmart.session import materialize
from playmart.sources.json_lines import parse_records
from playmart.streaming.runner import Schedule, start
from playmart.warehouse import Load, Warehouse


def stage_events(
    warehouse: Warehouse,
    lines_df: DataFrame,
    log_paths: Mapping[str, str],
    schedule: Schedule,
) -> StreamingQuery:
    """Append a stream of JSON lines to ``staging_events``. Invalid lines are quarantined in the same commit."""

    def process_batch(batch_df: DataFrame, load_id: str) -> Load:
        records_df = parse_records(batch_df, STAGING_EVENTS, log_paths)
        return warehouse.append(
            STAGING_EVENTS, records_df, load_id=load_id, quarantine=True
        )

    return start(lines_df, schedule, process_batch)


def maintain_songplays(
    warehouse: Warehouse,
    events_df: DataFrame,
    catalog_df: DataFrame,
    schedule: Schedule,
) -> StreamingQuery:
    """Join streaming log events to a catalog snapshot taken at startup, and insert the new fact rows."""
    recordings_df = materialize(star.distinct_recordings(catalog_df))

    def process_batch(batch_df: DataFrame, load_id: str) -> Load:
        return merges.insert_missing(
            warehouse,
            SONGPLAYS,
            star.build_facts_from_recordings(batch_df, recordings_df),
            load_id,
        ).load

    return start(events_df, schedule, process_batch)


def maintain_time(
    warehouse: Warehouse, events_df: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Insert missing play timestamps into the time dimension, with one row per distinct second."""
    return start(
        events_df,
        schedule,
        lambda batch_df, load_id: merges.merge_time(warehouse, batch_df, load_id),
    )


def maintain_current_users(
    warehouse: Warehouse, events_df: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Upsert each user's latest name and level into ``current_users``."""

    def process_batch(batch_df: DataFrame, load_id: str) -> Load:
        return upserts.upsert_users(
            warehouse, batch_df, ties_by_event_id=True, load_id=load_id
        )

    return start(events_df, schedule, process_batch)
