"""Queries that inspect raw files and load them into the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.jobs import etl, file_loads
from playmart.queries.support import (
    sql_literal,
    loaded_warehouse,
    restore_source_files,
    scratch_warehouse,
    table_summary,
)
from playmart.schema import (
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    WAREHOUSE_TABLES,
    key_column,
)
from playmart.sources import inspection
from playmart.sources.archive import LINES_PER_CHUNK, archived_path, restore_files
from playmart.sources.dataset import Dataset
from playmart.warehouse import Warehouse
from playmart.warehouse.describe import describe_columns


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse with populated staging tables and list the columns of its seven empty tables."""
    warehouse = Warehouse(
        spark, loaded_warehouse(spark, data_dir, STAGING_TABLES).location
    )
    etl.reset(warehouse)
    return describe_columns(warehouse, WAREHOUSE_TABLES)


def load_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically load the log files using the JSON path mapping and return ``staging_events``."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    etl.load_json(
        warehouse,
        STAGING_EVENTS,
        restore_files(dataset.table("log_lines")),
        dataset.log_paths(),
    )
    return warehouse.read(STAGING_EVENTS)


def load_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically load the song files, matching JSON keys to column names, and return ``staging_songs``."""
    warehouse = scratch_warehouse(spark, data_dir)
    etl.load_json(
        warehouse,
        STAGING_SONGS,
        restore_files(Dataset(spark, data_dir).table("song_lines")),
    )
    return warehouse.read(STAGING_SONGS)


def load_log_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log files, parsing epoch milliseconds into timestamp columns."""
    warehouse = scratch_warehouse(spark, data_dir)
    source_dir = restore_files(Dataset(spark, data_dir).table("log_lines"))
    etl.load_json(warehouse, etl.LOG_TIMES, source_dir, etl.DEFAULT_LOG_PATHS)
    return warehouse.read(etl.LOG_TIMES)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log files and then the song files into staging, and summarize both loads."""
    warehouse = scratch_warehouse(spark, data_dir)
    return _step_report(
        warehouse,
        etl.load_staging(warehouse, restore_source_files(Dataset(spark, data_dir))),
    )


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging and star tables, stopping at the first failure, and summarize the seven loads."""
    warehouse = scratch_warehouse(spark, data_dir)
    return _step_report(
        warehouse,
        etl.run_etl(warehouse, restore_source_files(Dataset(spark, data_dir))),
    )


def refresh_weekend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the warehouse, load the source files and query the star schema for the top ten weekend songs."""
    source = restore_source_files(Dataset(spark, data_dir))
    _, report_df = etl.refresh_weekend_report(
        scratch_warehouse(spark, data_dir), source
    )
    return report_df


def rerun_etl_without_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL twice on the same files to show that row counts double while surrogate keys stay unique."""
    warehouse = scratch_warehouse(spark, data_dir)
    source = restore_source_files(Dataset(spark, data_dir))
    first_run = etl.run_etl(warehouse, source)
    etl.run_etl(warehouse, source)

    def build_summary_exprs(step: etl.StepResult) -> list[str]:
        id_col = step.table.identity
        return [
            sql_literal(step.load.rows if step.load else 0, "bigint", "first_rows"),
            "count(*) AS second_rows",
            f"count(DISTINCT struct({', '.join(step.table.loaded_columns)})) AS distinct_rows",
            (
                f"count(DISTINCT {id_col}) AS distinct_ids"
                if id_col
                else sql_literal(None, "bigint", "distinct_ids")
            ),
        ]

    return table_summary(
        warehouse, {step.table: build_summary_exprs(step) for step in first_run}
    )


def resume_etl_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the ETL after the fact table, resume with the same run ID and report which attempt loaded each table."""
    source = restore_source_files(Dataset(spark, data_dir))
    interrupted_warehouse = scratch_warehouse(spark, data_dir)
    etl.run_etl(interrupted_warehouse, source, run_id="delivery", stop_after=SONGPLAYS)
    warehouse = Warehouse(spark, interrupted_warehouse.location)
    steps = etl.run_etl(warehouse, source, run_id="delivery")

    def build_summary_exprs(step: etl.StepResult) -> list[str]:
        return [
            sql_literal(
                step.load.attempt if step.load else None, "int", "loaded_in_run"
            ),
            "count(*) AS row_count",
        ]

    return table_summary(
        warehouse, {step.table: build_summary_exprs(step) for step in steps}
    )


def run_etl_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL on both valid and salvaged files, quarantining invalid lines and rows."""
    warehouse = scratch_warehouse(spark, data_dir)
    steps = etl.run_etl(
        warehouse,
        restore_source_files(Dataset(spark, data_dir), with_salvaged=True),
        quarantine=True,
    )

    def build_summary_exprs(step: etl.StepResult) -> list[str]:
        return [
            "count(*) AS row_count",
            sql_literal(step.load.rejected, "bigint", "rejected"),
        ]

    return table_summary(
        warehouse, {step.table: build_summary_exprs(step) for step in steps}
    )


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema from staged data, quarantining rows that violate a constraint."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    steps = etl.load_star(warehouse, dataset.log, dataset.catalog, quarantine=True)

    def build_summary_exprs(step: etl.StepResult) -> list[str]:
        return [
            "count(*) AS row_count",
            sql_literal(step.load.rejected, "bigint", "rejected"),
            f"count(DISTINCT {key_column(step.table)}) AS distinct_keys",
        ]

    return table_summary(
        warehouse, {step.table: build_summary_exprs(step) for step in steps}
    )


def load_star_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema from staged data. Any constraint violation fails that load and aborts the run."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    steps = etl.load_star(warehouse, dataset.log, dataset.catalog)

    def build_summary_exprs(step: etl.StepResult) -> list[str]:
        violations = (
            0 if step.load else step.failure.violating_rows if step.failure else None
        )
        return [
            f"'{step.status}' AS status",
            "count(*) AS row_count",
            sql_literal(violations, "bigint", "violating_rows"),
        ]

    return table_summary(
        warehouse, {step.table: build_summary_exprs(step) for step in steps}
    )


def report_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and error for each salvaged line that would fail a load."""
    dataset = Dataset(spark, data_dir)
    return file_loads.bad_lines(
        dataset.table("salvaged_lines"), dataset.log_paths()
    ).drop("line_text")


def load_intact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the salvaged files that have no invalid lines, skip the rest and return each file's outcome."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(spark, data_dir)
    source_dir = restore_files(dataset.table("salvaged_lines"), lines_per_piece=None)
    file_loads.load_valid_files(warehouse, source_dir, dataset.log_paths())
    return file_loads.get_file_outcomes(warehouse).withColumn(
        "file_path", archived_path("file_path")
    )


def list_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the path and size of each file in the log and song directories."""
    files_df = _inspect_datasets(
        Dataset(spark, data_dir), inspection.list_files, lines_per_piece=None
    )
    return files_df.withColumn("file_path", archived_path("file_path"))


def preview_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five raw records each from the log and song directories."""
    return _inspect_datasets(Dataset(spark, data_dir), inspection.preview_records)


def infer_source_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field names and types from all raw files to detect schema drift."""
    return _inspect_datasets(Dataset(spark, data_dir), inspection.infer_fields)


def _inspect_datasets(
    dataset: Dataset,
    inspect_fn: Callable[[SparkSession, str], DataFrame],
    lines_per_piece: int | None = LINES_PER_CHUNK,
) -> DataFrame:
    def inspect_source(name: str) -> DataFrame:
        source_dir = restore_files(
            dataset.table(f"{name}_lines"), lines_per_piece=lines_per_piece
        )
        return inspect_fn(dataset.spark, source_dir).select(
            F.lit(name).alias("dataset"), "*"
        )

    return inspect_source("log").unionByName(inspect_source("song"))


def _step_report(warehouse: Warehouse, steps: list[etl.StepResult]) -> DataFrame:
    table_exprs = {
        step.table: [
            f"{step_number} AS step",
            f"'{step.status}' AS status",
            "count(*) AS row_count",
        ]
        for step_number, step in enumerate(steps, start=1)
    }
    return table_summary(warehouse, table_exprs)
