"""Upsert jobs for current user state and redelivered songs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.constraints import satisfies_constraints
from playmart.operators.joins import skew_aware_join, null_safe_anti_join
from playmart.operators.ranking import last_per_group
from playmart.plans import star
from playmart.schema import SONGS, USERS, Layout, Table
from playmart.session import materialize_and_measure
from playmart.warehouse import Load, Warehouse

CURRENT_USERS = Table(
    "current_users",
    {
        **USERS.columns,
        "last_ts": "bigint",
        "last_event_id": "bigint",
        "last_action": "string",
        "changed_by": "string",
    },
    required=("user_id", "last_ts"),
    layout=Layout(sort_key="user_id"),
    revision_key="user_id",
)


def upsert_users(
    warehouse: Warehouse,
    events: DataFrame,
    *,
    ties_by_event_id: bool = False,
    load_id: str | None = None,
) -> Load:
    """Upsert one row per user from their latest play, writing only new or updated rows.

    An existing row is replaced only by a strictly later play, so late or duplicate events never overwrite newer data.

    Args:
        ties_by_event_id: Break ties within a millisecond in favor of the higher event ID. Use this when all
            batches share one event ID sequence, so the result is independent of batch boundaries.
    """
    load_id = load_id or uuid.uuid4().hex
    user_records = star.plays(events, "userid", "ts").selectExpr(
        "userid AS user_id",
        "firstname AS first_name",
        "lastname AS last_name",
        "gender",
        "level",
        "ts AS last_ts",
        "event_id AS last_event_id",
    )
    latest_df = last_per_group(user_records, ["user_id"], ["last_ts", "last_event_id"])
    existing_df = warehouse.read(CURRENT_USERS).selectExpr(
        "user_id", "last_ts AS old_ts", "last_event_id AS old_event_id"
    )
    update_condition = "last_ts > old_ts"
    if ties_by_event_id:
        update_condition += " OR last_ts = old_ts AND last_event_id > old_event_id"
    action = F.expr(
        f"CASE WHEN old_ts IS NULL THEN 'inserted' WHEN {update_condition} THEN 'updated' END"
    )
    classified_df = latest_df.join(existing_df, "user_id", "left").withColumns(
        {"last_action": action, "changed_by": F.lit(load_id)}
    )
    return warehouse.revise(
        CURRENT_USERS, classified_df.filter("last_action IS NOT NULL"), load_id=load_id
    )


def current_users(warehouse: Warehouse) -> DataFrame:
    """Return the current users with the ``action`` that the most recent upsert applied to each."""
    loads = warehouse.loads(CURRENT_USERS)
    changed_in_last_load = F.col("changed_by") == F.lit(
        loads[-1].load_id if loads else None
    )
    action = F.when(changed_in_last_load, F.col("last_action")).otherwise("kept")
    return warehouse.read(CURRENT_USERS).select(
        *USERS.columns, "last_ts", action.alias("action")
    )


def upsert_songs(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Upsert songs in a single commit, replacing all existing rows for each incoming ``song_id``.

    Records missing a required value are quarantined and replace nothing. The table is rewritten only if an
    existing song changes; otherwise the new songs are appended.

    Returns:
        ``song_id`` and ``action`` of each song that was 'inserted', or 'updated' to a different set of rows.
    """
    table = SONGS.without_limits()
    existing_df = warehouse.read(table)
    batch = null_safe_anti_join(
        star.songs(catalog), warehouse.rejects(table), table.loaded_columns
    )
    valid_df = batch.filter(satisfies_constraints(table))
    incoming_ids = valid_df.select("song_id").distinct()
    matched_df = skew_aware_join(existing_df, incoming_ids, "song_id", "left_semi")
    changes, counts = materialize_and_measure(
        _diff_songs(matched_df, valid_df),
        updated=F.expr("count_if(action = 'updated')"),
    )
    if counts["updated"]:
        unmatched_df = skew_aware_join(
            existing_df, incoming_ids, "song_id", "left_anti"
        )
        warehouse.replace(table, unmatched_df.unionByName(batch), quarantine=True)
    else:
        inserts_df = skew_aware_join(valid_df, changes, "song_id", "left_semi")
        warehouse.append(
            table,
            inserts_df.unionByName(batch.filter(~satisfies_constraints(table))),
            quarantine=True,
        )
    return changes


def _diff_songs(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    combined_df = old_df.withColumn("is_old", F.lit(True)).unionByName(
        new_df.withColumn("is_old", F.lit(False))
    )
    membership_df = combined_df.groupBy(*SONGS.columns).agg(
        F.expr("any(is_old) AS in_old"), F.expr("any(NOT is_old) AS in_new")
    )
    action = "CASE WHEN NOT any(in_old) THEN 'inserted' WHEN any(in_old <> in_new) THEN 'updated' END AS action"
    return (
        membership_df.groupBy("song_id")
        .agg(F.expr(action))
        .filter("action IS NOT NULL")
    )
