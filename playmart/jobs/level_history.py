"""Maintain a type 2 (SCD2) history of user subscription levels, with support for late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import times
from playmart.operators.joins import skew_aware_join
from playmart.plans import subscriptions
from playmart.schema import Layout, Table
from playmart.session import materialize, release
from playmart.warehouse import Load, Warehouse

# A late event can split a period, so subsequent observations are needed to find when the previous level resumed.
LEVEL_OBSERVATIONS = Table(
    "level_sightings",
    {"user_id": "bigint", "ts": "bigint", "level": "string"},
    layout=Layout(sort_key="ts"),
)

LEVEL_HISTORY = Table(
    "level_history",
    {
        "user_id": "bigint",
        "period_no": "int",
        "level": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    required=("user_id", "period_no", "level", "valid_from"),
    layout=Layout(sort_key="user_id"),
    revision_key="user_id",
)


def merge_level_history(
    warehouse: Warehouse, events: DataFrame, load_id: str | None = None
) -> Load:
    """Idempotently merge a batch of events into the level history.

    Periods that began before a user's earliest event in the batch keep their start time. From that event on, the
    user's periods are recomputed from the stored observations. Users outside the batch are not rewritten.
    """
    observations_load = warehouse.append(
        LEVEL_OBSERVATIONS, subscriptions.level_sightings(events), load_id=load_id
    )
    batch = warehouse.read(LEVEL_OBSERVATIONS, load=observations_load)
    observations = (
        _get_relevant_observations(warehouse, batch)
        if warehouse.parts(LEVEL_HISTORY)
        else batch
    )
    period_starts = materialize(
        subscriptions.find_level_changes(observations).drop("level_before")
    )
    load = warehouse.revise(
        LEVEL_HISTORY, subscriptions.build_level_periods(period_starts), load_id=load_id
    )
    release(period_starts)
    return load


def _get_relevant_observations(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Return period starts before each user's earliest event in the batch, plus all observations from then on."""
    user_cutoffs = batch.groupBy("user_id").agg(F.min("ts").alias("reopened_at"))
    min_ts = batch.agg(F.min("ts")).first()[0]
    recent_observations = warehouse.read(LEVEL_OBSERVATIONS).filter(
        F.col("ts") >= F.lit(min_ts)
    )
    affected_observations = skew_aware_join(
        recent_observations, user_cutoffs, "user_id"
    ).filter("ts >= reopened_at")

    periods = warehouse.read(LEVEL_HISTORY)
    period_starts = periods.select(
        "user_id", times.to_millis("valid_from").alias("ts"), "level"
    )
    unchanged_starts = skew_aware_join(period_starts, user_cutoffs, "user_id").filter(
        "ts < reopened_at"
    )
    return subscriptions.deduplicate_levels(
        unchanged_starts.unionByName(affected_observations)
    )
