"""Deduplication of staged events that were sent or loaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.schema import STAGING_EVENTS, Table
from playmart.warehouse import Load, Warehouse

CLEAN_EVENTS = Table("clean_events", {**STAGING_EVENTS.columns, "copies": "bigint"})


def deduplicate_events(warehouse: Warehouse, events: DataFrame) -> Load:
    """Write events deduplicated on all columns but ``event_id``, with the lowest id and the number of ``copies``."""
    grouped = events.groupBy(*STAGING_EVENTS.loaded_columns)
    return warehouse.replace(
        CLEAN_EVENTS,
        grouped.agg(F.min("event_id").alias("event_id"), F.count("*").alias("copies")),
    )
