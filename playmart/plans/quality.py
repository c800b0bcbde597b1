"""Data quality checks for staging and the star schema, where keys are not enforced and unmatched plays are dropped."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import times
from playmart.operators import ordered
from playmart.operators.joins import skew_aware_join
from playmart.operators.literals import create_literal_df
from playmart.plans import star
from playmart.plans.measures import listener_count, play_count
from playmart.schema import SONGPLAYS, Table, key_column
from playmart.session import materialize

DISTRIBUTION_CANDIDATES = (
    "start_time",
    "user_id",
    "song_id",
    "artist_id",
    "session_id",
)


def count_required_nulls(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the nulls in each required column of each table's input, excluding identity columns."""

    def count_nulls(table: Table, df: DataFrame) -> DataFrame:
        required_columns = [name for name in table.required if name != table.identity]
        null_counts_sql = ", ".join(
            f"'{name}', count_if({name} IS NULL)" for name in required_columns
        )
        counts = df.selectExpr(
            "count(*) AS checked_rows", f"map({null_counts_sql}) AS nulls"
        )
        return counts.selectExpr(
            f"'{table.name}' AS table_name",
            "*",
            "explode(nulls) AS (column_name, null_rows)",
        )

    null_counts = _union(count_nulls(table, df) for table, df in tables.items())
    return null_counts.select("table_name", "column_name", "checked_rows", "null_rows")


def find_key_conflicts(dimensions: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each dimension's duplicate keys and the columns in which their rows differ. Null counts as a value."""

    def find_table_conflicts(table: Table, df: DataFrame) -> DataFrame:
        key, *attributes = table.columns
        differing_sql = ", ".join(
            f"if(min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
            for name in sorted(attributes)
        )
        key_stats = df.groupBy(key).agg(
            F.expr("count(*) AS versions"),
            F.expr(f"concat_ws(',', {differing_sql}) AS differing"),
        )
        return key_stats.filter("versions > 1").selectExpr(
            f"'{table.name}' AS table_name",
            f"string({key}) AS key_value",
            "versions",
            "differing",
        )

    return _union(find_table_conflicts(table, df) for table, df in dimensions.items())


def count_foreign_key_matches(
    facts: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """For each dimension, count the facts whose foreign key is null or matches zero, one or multiple rows.

    Both sides are aggregated by key before the join, and the facts are scanned once for all dimensions.
    """
    dimension_names = {key_column(table): table.name for table in dimensions}
    fact_keys = _value_counts(facts, list(dimension_names))
    dimension_keys = _union(
        _value_counts(df, [key_column(table)]) for table, df in dimensions.items()
    )
    joined = fact_keys.join(
        dimension_keys.withColumnRenamed("count", "matches"),
        ["column_name", "value"],
        "left",
    )
    match_counts = joined.groupBy("column_name").agg(
        F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_key"),
        F.expr(
            "sum(count) FILTER (WHERE value IS NOT NULL AND matches IS NULL) AS no_match"
        ),
        F.expr("sum(count) FILTER (WHERE matches = 1) AS one_match"),
        F.expr("sum(count) FILTER (WHERE matches > 1) AS many_matches"),
    )
    all_dimensions = create_literal_df(
        facts.sparkSession,
        dimension_names.items(),
        "column_name string, dimension string",
    )
    return (
        all_dimensions.join(match_counts, "column_name", "left")
        .drop("column_name")
        .fillna(0)
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile string and numeric columns in one scan per table: nulls, exact distinct counts, and length or range."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_info = [
            (table_name, name, data_type == "string") for name, data_type in df.dtypes
        ]
        is_text = F.col("column_name").isin(
            [name for _, name, is_string in column_info if is_string]
        )
        value_counts = _value_counts(df, df.columns)
        value_counts = value_counts.withColumn(
            "number", F.when(~is_text, F.expr("CAST(value AS decimal(38,5))"))
        )
        stats = value_counts.groupBy("column_name").agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_rows"),
            F.expr("count(value) AS distinct_values"),
            F.expr("sum(count) FILTER (WHERE value = '') AS empty_rows"),
            F.expr("max(length(value)) AS max_length"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
        )
        all_columns = create_literal_df(
            df.sparkSession,
            column_info,
            "table_name string, column_name string, is_text boolean",
        )
        return all_columns.join(stats, "column_name", "left")

    profiles = _union(profile_table(name, df) for name, df in tables.items())
    return profiles.fillna(
        0, ["row_count", "null_rows", "distinct_values", "empty_rows"]
    ).selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "null_rows",
        "distinct_values",
        "if(is_text, empty_rows, NULL) AS empty_rows",
        "if(is_text, max_length, NULL) AS max_length",
        "min_value",
        "max_value",
    )


def key_skew(
    facts: DataFrame, columns: Sequence[str] = DISTRIBUTION_CANDIDATES
) -> DataFrame:
    """Return the cardinality, null count and largest non-null group size of each candidate distribution key."""
    value_counts = _value_counts(facts, columns)
    stats = value_counts.groupBy("column_name").agg(
        F.expr("count(value) AS distinct_values"),
        F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_rows"),
        F.expr("max(count) FILTER (WHERE value IS NOT NULL) AS largest_group"),
        F.expr("sum(count) AS total"),
    )
    all_columns = create_literal_df(
        facts.sparkSession, [(name,) for name in columns], "column_name string"
    )
    all_stats = all_columns.join(stats, "column_name", "left").fillna(0)
    return all_stats.withColumn(
        "largest_share", F.try_divide("largest_group", "total")
    ).drop("total")


def reconciliation(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the total, matched and ambiguously matched plays per date, along with the resulting fact rows.

    Each fact is attributed to the earliest date of its source plays.
    """
    dated_events = events.withColumn("play_date", times.millis_to_date("ts"))
    play_counts = star.plays(dated_events).groupBy("play_date", *star.MATCH_KEY).count()
    with_candidates = play_counts.join(
        _candidates(catalog), star.MATCH_KEY, "left"
    ).select("play_date", "count", "candidates")
    plays_by_fact = star.match_plays_with_fact_columns(
        dated_events, star.distinct_recordings(catalog)
    ).groupBy(*SONGPLAYS.loaded_columns)
    facts_by_date = plays_by_fact.agg(F.min("play_date").alias("play_date")).groupBy(
        "play_date"
    )
    combined = with_candidates.unionByName(
        facts_by_date.agg(F.expr("count(*) AS facts")), allowMissingColumns=True
    )
    daily_counts = combined.groupBy("play_date").agg(
        F.expr("sum(count) AS plays"),
        F.expr("sum(count) FILTER (WHERE candidates > 0) AS matched"),
        F.expr("sum(count) FILTER (WHERE candidates > 1) AS ambiguous"),
        F.expr("sum(facts) AS facts"),
    )
    return daily_counts.fillna(0).withColumn(
        "match_rate", F.try_divide("matched", "plays")
    )


def unmatched_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the played songs that match no catalog record, with the reason the match failed."""
    play_counts = (
        star.plays(events)
        .groupBy(*star.MATCH_KEY)
        .agg(play_count(), listener_count("userid"))
    )
    catalog_keys = star.catalog_keys(catalog).select(*star.MATCH_KEY)
    unmatched = play_counts.join(catalog_keys.distinct(), star.MATCH_KEY, "left_anti")
    for flag, join_key in {
        "known_artist": ["artist"],
        "known_title": ["artist", "song"],
    }.items():
        unmatched = skew_aware_join(
            unmatched,
            catalog_keys.select(*join_key).distinct().withColumn(flag, F.lit(True)),
            join_key,
            "left",
        )
    reason_sql = """CASE
        WHEN artist IS NULL OR song IS NULL OR length IS NULL THEN 'incomplete'
        WHEN known_artist IS NULL THEN 'unknown_artist'
        WHEN known_title IS NULL THEN 'unknown_title'
        ELSE 'other_length'
    END"""
    return unmatched.selectExpr(
        *star.MATCH_KEY, f"{reason_sql} AS reason", "plays", "listeners"
    )


def ambiguous_recordings(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the recordings with multiple catalog ids, whose ``plays`` each fan out into multiple facts."""
    play_counts = star.plays(events).groupBy(*star.MATCH_KEY).agg(play_count())
    return (
        _candidates(catalog)
        .filter("candidates > 1")
        .join(play_counts, star.MATCH_KEY, "left")
        .selectExpr(
            "artist AS artist_name",
            "song AS title",
            "length AS duration",
            "candidates",
            "coalesce(plays, 0) AS plays",
        )
    )


def arrival_lateness(events: DataFrame) -> DataFrame:
    """Summarize late-arriving events per event date, measured against the maximum event time seen so far."""
    event_times = materialize(star.drop_nulls(events, "ts").select("event_id", "ts"))
    with_latest_ts = ordered.with_running_aggregate_by_id(
        event_times, "latest_ts", F.max, F.col("ts"), order="event_id"
    )
    lateness = with_latest_ts.select(
        times.millis_to_date("ts").alias("event_date"),
        F.expr("latest_ts - ts AS lateness"),
    )
    return lateness.groupBy("event_date").agg(
        F.expr("count(*) AS events"),
        F.expr(f"count_if(lateness > {times.MINUTE_MS}) AS over_minute"),
        F.expr(f"count_if(lateness > {times.HOUR_MS}) AS over_hour"),
        F.expr(f"count_if(lateness > {times.DAY_MS}) AS over_day"),
        F.expr("max(lateness) AS max_lateness_ms"),
    )


def _candidates(catalog: DataFrame) -> DataFrame:
    return (
        star.distinct_recordings(catalog)
        .groupBy(*star.MATCH_KEY)
        .agg(F.expr("count(*) AS candidates"))
    )


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the columns as strings and count the rows per ``column_name`` and ``value``, including nulls."""
    stack_args = ", ".join(f"'{name}', string(`{name}`)" for name in columns)
    unpivoted = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )
    return unpivoted.groupBy("column_name", "value").count()


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
