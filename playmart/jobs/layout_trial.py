"""Benchmark candidate storage layouts for the star schema against an analytical query workload."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_aware_join
from playmart.operators.literals import create_literal_df
from playmart.plans import charts
from playmart.schema import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    Layout,
    Table,
    key_column,
)
from playmart.session import run_concurrently, materialize, release
from playmart.warehouse import Warehouse

StarSchema = Mapping[Table, DataFrame]

CANDIDATE_LAYOUTS: Mapping[str, Mapping[Table, Layout]] = {
    "even": dict.fromkeys(STAR_TABLES, Layout()),
    "by_song": {
        table: replace(table.layout, replicated=False) for table in STAR_TABLES
    },
    "by_song_replicated": {table: table.layout for table in STAR_TABLES},
    "by_time_replicated": {
        **{
            table: Layout(sort_key=key_column(table), replicated=True)
            for table in STAR_TABLES
        },
        **dict.fromkeys(
            (SONGPLAYS, TIME),
            Layout(distribution_key="start_time", sort_key="start_time"),
        ),
    },
}

WORKLOAD: Mapping[str, Callable[[StarSchema], DataFrame]] = {
    "weekend_top_ten": lambda star: charts.top_titles(
        star[SONGPLAYS], star[SONGS], star[TIME]
    ),
    "plays_per_song": lambda star: charts.plays_per_song(star[SONGPLAYS], star[SONGS]),
    "artists_by_gender": lambda star: _count_by_artist_and_gender(
        star[SONGPLAYS], star[USERS], star[ARTISTS]
    ),
}


def compare_layouts(
    warehouse: Warehouse,
    star: StarSchema,
    candidates: Mapping[str, Mapping[Table, Layout]] = CANDIDATE_LAYOUTS,
    workload: Mapping[str, Callable[[StarSchema], DataFrame]] = WORKLOAD,
    repeats: int = 2,
) -> DataFrame:
    """Benchmark each candidate layout and keep only the fastest one's tables, named ``<table>_<candidate>``.

    Runs are interleaved and each query's best time is used, so cluster warm-up does not penalize any candidate.
    All candidates must return the same results. Replication affects how a table is read but not its files, so
    candidates with the same physical layout for a table share one copy of it.

    Returns:
        ``layout``, ``query``, ``seconds``, ``result_rows``, and whether the layout was ``kept``.
    """
    spark = warehouse.spark
    candidate_tables = {
        name: {
            table: replace(table, name=f"{table.name}_{name}", layout=layout)
            for table, layout in layouts.items()
        }
        for name, layouts in candidates.items()
    }

    def resolve_backing_table(name: str, table: Table) -> Table:
        """Return the candidate's table definition, pointed at the shared physical copy."""
        target = candidate_tables[name][table]
        equivalents = [
            variant[table]
            for variant in candidate_tables.values()
            if _get_unreplicated_layout(variant[table])
            == _get_unreplicated_layout(target)
        ]
        return replace(target, name=equivalents[-1].name)

    def write_variants(table: Table) -> DataFrame:
        source_df = materialize(star[table])
        for name, variant in candidate_tables.items():
            if resolve_backing_table(name, table).name == variant[table].name:
                warehouse.replace(variant[table], source_df, quarantine=True)
        return source_df

    tables = list(next(iter(candidates.values())))
    source_dfs = dict(
        zip(tables, run_concurrently(spark, write_variants, tables), strict=True)
    )
    candidate_dfs = {
        name: {
            table: warehouse.read_in_layout(resolve_backing_table(name, table))
            for table in tables
        }
        for name in candidates
    }

    best_seconds: dict[tuple[str, str], float] = {}
    digests: dict[str, tuple] = {}
    for _ in range(repeats):
        for query, plan in workload.items():
            for name in candidates:
                elapsed, digest = _time_query(plan(candidate_dfs[name]))
                best_seconds[name, query] = min(
                    elapsed, best_seconds.get((name, query), elapsed)
                )
                if digests.setdefault(query, digest) != digest:
                    raise RuntimeError(f"layout {name} changed the result of {query}")

    fastest = min(
        candidates,
        key=lambda name: sum(best_seconds[name, query] for query in workload),
    )
    for table, variant in candidate_tables[fastest].items():
        if resolve_backing_table(fastest, table).name != variant.name:
            warehouse.replace(variant, source_dfs[table], quarantine=True)
    release(*source_dfs.values())
    for name in candidates.keys() - {fastest}:
        for table in candidate_tables[name].values():
            warehouse.drop(table)
    report = [
        (name, query, seconds, digests[query][0], name == fastest)
        for (name, query), seconds in best_seconds.items()
    ]
    return create_literal_df(
        spark,
        report,
        "layout string, query string, seconds double, result_rows bigint, kept boolean",
    )


def _get_unreplicated_layout(table: Table) -> Layout:
    return replace(table.layout, replicated=False)


def _count_by_artist_and_gender(
    facts: DataFrame, users: DataFrame, artists: DataFrame
) -> DataFrame:
    """Count joined rows by artist ``name`` and user ``gender``, aggregating before each join to limit fan-out."""
    gender_counts = users.groupBy("user_id", "gender").count()
    total = F.sum("count").alias("count")
    artist_counts = (
        skew_aware_join(facts, gender_counts, "user_id")
        .groupBy("artist_id", "gender")
        .agg(total)
    )
    return (
        skew_aware_join(artist_counts, artists, "artist_id")
        .groupBy("name", "gender")
        .agg(total)
    )


def _time_query(df: DataFrame) -> tuple[float, tuple]:
    """Evaluate every column of ``df`` and return ``(elapsed_seconds, (row_count, checksum))``."""
    digest_df = df.selectExpr("count(*)", "sum(CAST(xxhash64(*) AS decimal(28,0)))")
    start_time = time.perf_counter()
    digest = tuple(digest_df.first())
    return time.perf_counter() - start_time, digest
