"""Command-line interface. Exits with status 1 if a load fails or a user erasure leaves files to delete."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.filesystem import FileSystem
from playmart.jobs import etl, file_loads, maintenance, reporting
from playmart.jobs.updates import update_warehouse
from playmart.queries import named_queries
from playmart.schema import SONGPLAYS, STAGING_EVENTS, STAR_TABLES, WAREHOUSE_TABLES
from playmart.session import build_session
from playmart.sources import inspection
from playmart.sources.json_lines import read_path_mapping, stream_lines
from playmart.streaming.loads import stage_events
from playmart.streaming.runner import Schedule
from playmart.warehouse import Warehouse
from playmart.warehouse.describe import describe_layouts, describe_loads

Arguments = argparse.Namespace

TABLES = {table.name: table for table in WAREHOUSE_TABLES}


def reset(spark: SparkSession, args: Arguments) -> int:
    """Drop and recreate the staging and star schema tables."""
    warehouse = _warehouse(spark, args)
    etl.reset(warehouse)
    return _print_unused_folders(warehouse)


def run_etl(spark: SparkSession, args: Arguments) -> int:
    """Load JSON files into staging, then load all staged data into the star schema."""
    options = {
        "run_id": args.run_id,
        "quarantine": args.quarantine,
        "stop_after": TABLES.get(args.stop_after),
    }
    return _print_steps(
        etl.run_etl(
            _warehouse(spark, args), _build_input_source(spark, args), **options
        )
    )


def load_star(spark: SparkSession, args: Arguments) -> int:
    """Load the star schema from the stored staging tables."""
    return _print_steps(
        etl.load_star(
            _warehouse(spark, args), run_id=args.run_id, quarantine=args.quarantine
        )
    )


def refresh(spark: SparkSession, args: Arguments) -> int:
    """Reset the warehouse, run the ETL and show the top ten weekend titles."""
    steps, top_ten = etl.refresh_weekend_report(
        _warehouse(spark, args), _build_input_source(spark, args)
    )
    return _print_steps(steps) or _output_result(top_ten, args)


def update(spark: SparkSession, args: Arguments) -> int:
    """Stage a new batch and incrementally merge it into the star schema."""
    return _print_steps(
        update_warehouse(
            _warehouse(spark, args), _build_input_source(spark, args), args.run_id
        )
    )


def check(spark: SparkSession, args: Arguments) -> int:
    """List the input lines that would fail a load."""
    lines = inspection.read_relative_lines(spark, args.folder)
    return _output_result(
        file_loads.bad_lines(lines, _resolve_log_paths(spark, args)), args
    )


def load_intact(spark: SparkSession, args: Arguments) -> int:
    """Stage the valid input files and skip those with invalid lines."""
    warehouse = _warehouse(spark, args)
    file_loads.load_valid_files(warehouse, args.folder, _resolve_log_paths(spark, args))
    return _output_result(file_loads.get_file_outcomes(warehouse), args)


def stream(spark: SparkSession, args: Arguments) -> int:
    """Stage log files as they land in a folder."""
    schedule = Schedule(args.checkpoint, args.interval)
    lines = stream_lines(spark, args.folder)
    stage_events(
        _warehouse(spark, args), lines, _resolve_log_paths(spark, args), schedule
    ).awaitTermination()
    return 0


def compact(spark: SparkSession, args: Arguments) -> int:
    """Compact a table that has accumulated many small loads."""
    table = TABLES[args.table]
    return _print_steps([etl.StepResult(table, _warehouse(spark, args).compact(table))])


def erase(spark: SparkSession, args: Arguments) -> int:
    """Erase users from staging and the star schema, and list the stale folders that must still be deleted."""
    stale_folders = maintenance.erase_users(
        _warehouse(spark, args), spark.read.parquet(args.users)
    )
    for folder in stale_folders:
        print(f"still to delete: {folder}")
    return int(bool(stale_folders))


def apply_layouts(spark: SparkSession, args: Arguments) -> int:
    """Rewrite the star schema tables with their declared distribution styles and sort keys."""
    warehouse = _warehouse(spark, args)
    maintenance.apply_layouts(warehouse)
    return _output_result(describe_layouts(warehouse, STAR_TABLES), args)


def add_play_details(spark: SparkSession, args: Arguments) -> int:
    """Backfill the fact table with each play's length and position in its session."""
    return _print_steps(
        [
            etl.StepResult(
                SONGPLAYS, maintenance.add_play_details(_warehouse(spark, args))
            )
        ]
    )


def status(spark: SparkSession, args: Arguments) -> int:
    """Show the committed loads and the folders no longer referenced by any table."""
    warehouse = _warehouse(spark, args)
    return _output_result(
        describe_loads(warehouse, WAREHOUSE_TABLES), args
    ) or _print_unused_folders(warehouse)


def rejects(spark: SparkSession, args: Arguments) -> int:
    """Show a table's quarantined records."""
    return _output_result(_warehouse(spark, args).rejects(TABLES[args.table]), args)


def report(spark: SparkSession, args: Arguments) -> int:
    """Run a report on the stored tables."""
    return _output_result(reporting.report(_warehouse(spark, args), args.name), args)


def sql(spark: SparkSession, args: Arguments) -> int:
    """Run a Spark SQL query on the stored tables."""
    return _output_result(
        reporting.run_sql(_warehouse(spark, args), args.statement), args
    )


def look(spark: SparkSession, args: Arguments) -> int:
    """List the raw files under a folder, preview their records, or infer their fields."""
    views = {
        "files": inspection.list_files,
        "records": inspection.preview_records,
        "fields": inspection.infer_fields,
    }
    return _output_result(views[args.view](spark, args.folder), args)


def query(spark: SparkSession, args: Arguments) -> int:
    """Run a named query on a data folder."""
    return _output_result(named_queries()[args.name](spark, args.data), args)


def build_parser() -> argparse.ArgumentParser:
    warehouse, mapping, source, run, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    warehouse.add_argument("--database", help="its name in the Spark catalog")
    warehouse.add_argument(
        "--buckets",
        type=int,
        help="bucket count, fixed when the warehouse is first used",
    )
    mapping.add_argument(
        "--log-paths",
        help='file {"jsonpaths": [...]} with the JSON path of each log column',
    )
    source.add_argument(
        "--logs", required=True, nargs="+", help="folders or patterns of the log files"
    )
    source.add_argument(
        "--songs",
        required=True,
        nargs="+",
        help="folders or patterns of the song files",
    )
    run.add_argument("--run-id", help="name of the run; use it again to resume")
    run.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad lines and rows aside instead of failing",
    )
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--rows",
        type=int,
        default=20,
        help="otherwise show this many rows (default: 20)",
    )

    parser = argparse.ArgumentParser(
        prog="playmart", description="A Spark warehouse for music listening data."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        return command

    add_command("reset", reset, warehouse)
    add_command("etl", run_etl, warehouse, source, mapping, run).add_argument(
        "--stop-after", choices=TABLES
    )
    add_command("load-star", load_star, warehouse, run)
    add_command("refresh", refresh, warehouse, source, mapping, output)
    command = add_command("update", update, warehouse, source, mapping)
    command.add_argument(
        "--run-id", required=True, help="name of the delivery; use it again to resume"
    )
    folder_help = f"song files under {file_loads.SONG_FOLDER}, log files anywhere else"
    add_command("check", check, mapping, output).add_argument(
        "folder", help=folder_help
    )
    add_command("load-intact", load_intact, warehouse, mapping, output).add_argument(
        "folder", help=folder_help
    )
    command = add_command("stream", stream, warehouse, mapping)
    command.add_argument("folder")
    command.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder in which the stream keeps its progress",
    )
    command.add_argument(
        "--interval", help="keep running with a batch this often, such as '5 minutes'"
    )
    add_command("compact", compact, warehouse).add_argument("table", choices=TABLES)
    add_command("erase", erase, warehouse).add_argument(
        "users", help="Parquet table with a user_id column"
    )
    add_command("apply-layouts", apply_layouts, warehouse, output)
    add_command("add-play-details", add_play_details, warehouse)
    add_command("status", status, warehouse, output)
    add_command("rejects", rejects, warehouse, output).add_argument(
        "table", choices=TABLES
    )
    add_command("report", report, warehouse, output).add_argument(
        "name", choices=reporting.REPORTS, metavar="name"
    )
    add_command("sql", sql, warehouse, output).add_argument("statement")
    command = add_command("inspect", look, output)
    command.add_argument("view", choices=["files", "records", "fields"])
    command.add_argument("folder")
    command = add_command("query", query, output)
    command.add_argument("name", choices=named_queries(), metavar="name")
    command.add_argument("--data", required=True, help="the data folder")
    commands.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query_fn in named_queries().items():
            print(f"{name}: {inspect.getdoc(query_fn)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    return args.action(build_session(), args)


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    log_bytes = sum(
        FileSystem(spark, pattern).size_of_matches(pattern)
        for pattern in getattr(args, "logs", [])
    )
    return Warehouse(spark, args.warehouse, args.database, args.buckets, log_bytes)


def _resolve_log_paths(spark: SparkSession, args: Arguments) -> Mapping[str, str]:
    return (
        read_path_mapping(spark, args.log_paths, STAGING_EVENTS)
        if args.log_paths
        else etl.DEFAULT_LOG_PATHS
    )


def _build_input_source(spark: SparkSession, args: Arguments) -> etl.InputSource:
    return etl.InputSource(args.logs, args.songs, _resolve_log_paths(spark, args))


def _output_result(result: DataFrame, args: Arguments) -> int:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


def _print_steps(steps: Sequence[etl.StepResult]) -> int:
    for step in steps:
        detail = (
            f"{step.load.rows} rows, {step.load.rejected} set aside"
            if step.load
            else step.failure or ""
        )
        print(f"{step.table.name:<16}{step.status:<9}{detail}".rstrip())
    return int(any(step.failure for step in steps))


def _print_unused_folders(warehouse: Warehouse) -> int:
    for table in WAREHOUSE_TABLES:
        for folder in warehouse.unused_folders(table):
            print(f"not in use: {folder}")
    return 0
