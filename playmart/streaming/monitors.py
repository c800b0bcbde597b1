"""Streaming reports. Each ``update_`` function processes one micro-batch and is idempotent for a given load id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions import times
from playmart.jobs.merges import insert_missing
from playmart.operators.intervals import merge_intervals
from playmart.operators.joins import skew_aware_join, null_safe_anti_join
from playmart.plans import charts, star
from playmart.schema import SONGPLAYS, STAGING_EVENTS, Layout, Table
from playmart.session import run_concurrently, materialize
from playmart.streaming.runner import Schedule, start
from playmart.warehouse import Warehouse

SESSION_GAP_MS = 30 * times.MINUTE_MS

WEEKEND_PLAYS = Table(
    "weekend_plays",
    {name: SONGPLAYS.columns[name] for name in SONGPLAYS.loaded_columns},
    layout=Layout(time_column="start_time"),
)
WEEKEND_COUNTS = Table("weekend_counts", {"title": "string", "count": "bigint"})
WEEKEND_CHART = Table("weekend_chart", WEEKEND_COUNTS.columns)

# Deduplication key: log rows that match on these columns are the same request.
_REQUEST_COLUMNS = [
    "userid",
    "sessionid",
    "iteminsession",
    "ts",
    "page",
    "level",
    "status",
]

REQUESTS = Table(
    "requests",
    {
        **{name: STAGING_EVENTS.columns[name] for name in _REQUEST_COLUMNS},
        "hour_start": "timestamp_ntz",
    },
    layout=Layout(time_column="hour_start"),
)
HOURLY_ACTIVITY = Table(
    "hourly_activity",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "events": "bigint",
        "plays": "bigint",
        "failures": "bigint",
        "listeners": "bigint",
    },
    layout=Layout(
        sort_key="hour_start", part="trunc(CAST(hour_start AS DATE), 'week')"
    ),
)

LISTENING_SESSIONS = Table(
    "listening_spells",
    {
        "user_id": "bigint",
        "started": "timestamp_ntz",
        "ended": "timestamp_ntz",
        "plays": "bigint",
    },
    layout=Layout(sort_key="user_id"),
    revision_key="user_id",
)


def update_weekend_chart(
    warehouse: Warehouse, facts_df: DataFrame, songs_df: DataFrame, load_id: str
) -> None:
    """Add the batch's new weekend plays to the running count for each title, and publish the top ten."""
    weekend_df = facts_df.filter(times.weekday_name("start_time").isin(*times.WEEKEND))
    load = insert_missing(warehouse, WEEKEND_PLAYS, weekend_df, load_id).load
    increments_df = charts.count_plays_by_title(
        warehouse.read(WEEKEND_PLAYS, load=load), songs_df
    )
    counts_df = (
        warehouse.read(WEEKEND_COUNTS)
        .unionByName(increments_df)
        .groupBy("title")
        .agg(F.sum("count").alias("count"))
    )
    warehouse.replace(WEEKEND_COUNTS, counts_df, load_id=load_id)
    warehouse.replace(
        WEEKEND_CHART,
        charts.best_titles(warehouse.read(WEEKEND_COUNTS)),
        load_id=load_id,
    )


def update_hourly_activity(
    warehouse: Warehouse, events_df: DataFrame, load_id: str
) -> None:
    """Add the batch's new requests to the hourly aggregates, counting each listener once per hour and level."""
    requests_df = (
        star.drop_nulls(events_df, "ts")
        .select(*_REQUEST_COLUMNS)
        .distinct()
        .withColumn("hour_start", times.truncate_to_hour("ts"))
    )
    load = insert_missing(warehouse, REQUESTS, requests_df, load_id).load
    inserted_df = warehouse.read(REQUESTS, load=load)
    existing_df = warehouse.read(REQUESTS, days=load.days, before=load)

    group_keys = ["hour_start", "level"]
    listeners_df, existing_listeners_df = (
        star.plays(df, "userid").select(*group_keys, "userid").distinct()
        for df in (inserted_df, existing_df)
    )
    new_listeners_df = null_safe_anti_join(
        listeners_df, existing_listeners_df, listeners_df.columns, max_rows=load.rows
    )
    count_exprs = [
        "1 AS events",
        f"int({star.IS_PLAY}) AS plays",
        "int(status >= 400) AS failures",
    ]
    partitions = warehouse.parts_of(HOURLY_ACTIVITY, inserted_df)
    partial_counts_df = (
        warehouse.read(HOURLY_ACTIVITY, parts=partitions)
        .unionByName(
            inserted_df.selectExpr(*group_keys, *count_exprs), allowMissingColumns=True
        )
        .unionByName(
            new_listeners_df.selectExpr(*group_keys, "1 AS listeners"),
            allowMissingColumns=True,
        )
    )
    agg_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in HOURLY_ACTIVITY.columns
        if name not in group_keys
    ]
    warehouse.replace(
        HOURLY_ACTIVITY,
        partial_counts_df.groupBy(*group_keys).agg(*agg_exprs),
        parts=partitions,
        load_id=load_id,
    )


def update_listening_sessions(
    warehouse: Warehouse, events_df: DataFrame, load_id: str
) -> None:
    """Sessionize the batch's plays, extending or merging existing listening sessions as needed.

    Only the sessions of users in the batch are rewritten.
    """
    plays_df = star.plays(events_df, "userid", "ts").selectExpr(
        "userid AS user_id", "ts AS first", "ts AS last"
    )
    users_df = plays_df.select("user_id").distinct()
    existing_df = skew_aware_join(
        warehouse.read(LISTENING_SESSIONS), users_df, "user_id", "left_semi"
    ).select(
        "user_id",
        times.to_millis("started").alias("first"),
        times.to_millis("ended").alias("last"),
        F.col("plays").alias("weight"),
    )
    merged_df = merge_intervals(
        existing_df.unionByName(plays_df.withColumn("weight", F.lit(1))),
        ["user_id"],
        SESSION_GAP_MS,
    )
    sessions_df = merged_df.select(
        "user_id",
        times.from_millis("first").alias("started"),
        times.from_millis("last").alias("ended"),
        F.col("weight").alias("plays"),
    )
    warehouse.revise(LISTENING_SESSIONS, sessions_df, load_id=load_id)


def monitor_weekend_chart(
    warehouse: Warehouse,
    events_df: DataFrame,
    catalog_df: DataFrame,
    schedule: Schedule,
) -> StreamingQuery:
    """Maintain the top ten titles by weekend plays in ``weekend_chart``. The catalog is materialized at startup."""
    recordings_df, songs_df = run_concurrently(
        warehouse.spark,
        materialize,
        [star.distinct_recordings(catalog_df), star.songs(catalog_df)],
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        update_weekend_chart(
            warehouse,
            star.build_facts_from_recordings(batch_df, recordings_df),
            songs_df,
            load_id,
        )

    return start(events_df, schedule, process_batch)


def monitor_hourly_activity(
    warehouse: Warehouse, events_df: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Maintain request, play, failure and distinct listener counts per hour and level in ``hourly_activity``."""
    return start(
        events_df,
        schedule,
        lambda batch_df, load_id: update_hourly_activity(warehouse, batch_df, load_id),
    )


def monitor_listening_sessions(
    warehouse: Warehouse, events_df: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Maintain each user's listening sessions in ``listening_spells``. A gap of 30 minutes or more ends a session."""
    return start(
        events_df,
        schedule,
        lambda batch_df, load_id: update_listening_sessions(
            warehouse, batch_df, load_id
        ),
    )
