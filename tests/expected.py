"""Helpers for comparing a named query's result with its reference SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from importlib.resources import files

import duckdb
from pyspark.sql import DataFrame

from playmart.queries import named_queries
from playmart.queries.statements import statement
from playmart.sources.dataset import TABLE_SCHEMAS

# Queries whose reference SQL has a different name, mostly because batch and streaming queries share it.
SQL_ALIASES = {
    "run_etl": "etl_steps",
    "load_staging": "staging_steps",
    "scan_table": "build_users",
    "approx_similar_listeners": "similar_listeners",
    "stream_songplays": "complete_facts",
    "stream_time_dimension": "play_seconds",
    "stream_current_users": "current_users",
    "stream_weekend_chart": "top_weekend_songs",
    "stream_hourly_activity": "hourly_activity",
    "stream_listening_spells": "listening_spells",
}

# Generated ids must be unique and non-negative; the reference SQL omits them.
SURROGATE_KEYS = {
    "build_songplays": "songplay_id",
    "merge_songplays": "songplay_id",
    "stream_songplays": "songplay_id",
    "compact_songplays": "songplay_id",
    "evolve_fact_table": "songplay_id",
    "load_staging_events": "event_id",
    "append_events_with_new_ids": "event_id",
    "stream_load_staging_events": "event_id",
}

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

QUERIES_WITH_SQL = [
    name
    for name in named_queries()
    if name in SQL_ALIASES
    or (files("playmart.queries") / "sql" / f"{name}.sql").is_file()
]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset, with floats rounded to a precision that Spark and DuckDB agree on."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{value:.10g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing, such as {list(missing)[:3]}"
    )


def assert_matches_reference_sql(
    name: str, result_df: DataFrame, data_dir: str
) -> None:
    """Assert that the named query's result has the same columns, types and rows as its reference SQL."""
    expected = connect(data_dir).sql(statement(SQL_ALIASES.get(name, name)))
    columns, rows = result_df.dtypes, result_df.collect()
    if name in SURROGATE_KEYS:
        assert columns[0] == (SURROGATE_KEYS[name], "bigint")
        ids = {row[0] for row in rows}
        assert len(ids) == len(rows) and all(value >= 0 for value in ids)
        columns, rows = columns[1:], [row[1:] for row in rows]
    types = [
        SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert columns == list(zip(expected.columns, types, strict=True)), (
        columns,
        expected.columns,
        types,
    )
    assert_same_rows(rows, expected.fetchall())
