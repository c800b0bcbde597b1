"""Validation and file-level staging of input batches that contain invalid lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.constraints import VIOLATION_COLUMNS
from playmart.operators.joins import skew_aware_join
from playmart.operators.ranking import last_per_group
from playmart.schema import STAGING_EVENTS, STAGING_SONGS, STAGING_TABLES, Table
from playmart.session import run_concurrently
from playmart.sources.inspection import list_files, read_relative_lines
from playmart.sources.json_lines import parse_records
from playmart.warehouse import Load, Warehouse

# In a mixed batch, files under this folder contain song catalog records and all others contain log records.
SONG_FOLDER = "song_data/"

FILE_CHECKS = Table(
    "file_checks",
    {
        "check_id": "bigint",
        "file_path": "string",
        "records": "bigint",
        "bad_lines": "bigint",
    },
    required=("file_path",),
    identity="check_id",
)


def filter_lines_for_table(table: Table, lines: DataFrame) -> DataFrame:
    """Filter a mixed batch to the lines for one staging table, based on their relative ``file_path``."""
    is_song = F.col("file_path").startswith(SONG_FOLDER)
    return lines.filter(is_song if table is STAGING_SONGS else ~is_song)


def bad_lines(lines: DataFrame, log_paths: Mapping[str, str]) -> DataFrame:
    """Return the lines of a mixed batch that would fail a load, each with ``reason`` and ``column_name``."""
    return _validate_files(lines, log_paths).filter("reason IS NOT NULL")


def load_valid_files(
    warehouse: Warehouse, folder: str, log_paths: Mapping[str, str]
) -> None:
    """Stage every file under the folder that has no invalid lines, and skip the rest.

    Validation results are committed first, and each staging load reuses the load id of the results it applies. As a
    result, an interrupted run can be resumed and no file is loaded twice. Skipped files are revalidated in case
    they have been fixed.
    """
    spark = warehouse.spark
    lines = read_relative_lines(spark, folder)
    accepted_files = _get_valid_files(warehouse)
    validated = _validate_files(
        skew_aware_join(lines, accepted_files, "file_path", "left_anti"), log_paths
    )
    counts = validated.groupBy("file_path").agg(
        F.count("*").alias("records"), F.count("reason").alias("bad_lines")
    )
    candidate_files = list_files(spark, folder).join(
        accepted_files, "file_path", "left_anti"
    )
    warehouse.append(
        FILE_CHECKS, candidate_files.join(counts, "file_path", "left").fillna(0)
    )
    files_by_load_id = {
        check.load_id: _get_valid_files(warehouse, check)
        for check in _get_pending_checks(warehouse)
    }

    def load_staging_table(table: Table) -> None:
        for load_id, files in files_by_load_id.items():
            valid_lines = skew_aware_join(lines, files, "file_path", "left_semi")
            warehouse.append(
                table,
                _parse_table_records(table, valid_lines, log_paths),
                load_id=load_id,
            )

    list(run_concurrently(spark, load_staging_table, STAGING_TABLES))


def get_file_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the latest outcome for each file processed by :func:`load_valid_files`."""
    return last_per_group(
        warehouse.read(FILE_CHECKS), ["file_path"], ["check_id"]
    ).selectExpr(
        "file_path",
        "records",
        "bad_lines",
        "if(bad_lines = 0, 'loaded', 'held') AS status",
        "if(bad_lines = 0, records, 0) AS rows_stored",
    )


def _parse_table_records(
    table: Table, lines: DataFrame, log_paths: Mapping[str, str]
) -> DataFrame:
    return parse_records(
        filter_lines_for_table(table, lines),
        table,
        log_paths if table is STAGING_EVENTS else None,
    )


def _validate_files(lines: DataFrame, log_paths: Mapping[str, str]) -> DataFrame:
    columns = [*lines.columns, *VIOLATION_COLUMNS]
    events, songs = (
        _parse_table_records(table, lines, log_paths).select(*columns)
        for table in STAGING_TABLES
    )
    return events.unionByName(songs)


def _get_valid_files(warehouse: Warehouse, check: Load | None = None) -> DataFrame:
    return (
        warehouse.read(FILE_CHECKS, load=check)
        .filter("bad_lines = 0")
        .select("file_path")
    )


def _get_pending_checks(warehouse: Warehouse) -> list[Load]:
    staged_load_ids = set.intersection(
        *({load.load_id for load in warehouse.loads(table)} for table in STAGING_TABLES)
    )
    return [
        check
        for check in warehouse.loads(FILE_CHECKS)
        if check.load_id not in staged_load_ids
    ]
