import json

import pytest

from playmart import cli
from playmart.jobs import etl, reporting
from playmart.queries import named_queries
from playmart.warehouse import Warehouse
from tests import golden
from tests.samples import write_files


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that uses a temporary warehouse when needed and returns the exit code and stdout."""

    def run_command(name, *args):
        warehouse_args = (
            []
            if name in ("inspect", "check", "query", "queries")
            else ["--warehouse", f"{tmp_path}/warehouse"]
        )
        return (
            cli.main([name, *map(str, args), *warehouse_args]),
            capsys.readouterr().out,
        )

    return run_command


@pytest.mark.slow
def test_rejected_load_sets_exit_code_and_resumes_with_quarantine(run, tmp_path):
    sources = golden.delivery(tmp_path, events=['{"level": "premium"}'])
    args = [
        "--logs",
        sources.log_folders,
        "--songs",
        sources.song_folders,
        "--run-id",
        "night",
    ]
    exit_code, output = run("etl", *args)
    assert exit_code == 1 and "too_long in staging_events.level from file:" in output

    assert (
        run("etl", *args, "--quarantine", "--stop-after", "staging_songs")[1].count(
            "skipped"
        )
        == 5
    )
    assert "premium" in run("rejects", "staging_events")[1]
    assert run("load-star")[1].count("loaded") == 5
    assert run("update", *args[:-1], "next-night")[1].count("loaded   0 rows") == 6


@pytest.mark.slow
def test_raw_folders_can_be_inspected_streamed_and_loaded_by_file(run, tmp_path):
    log_folders = golden.delivery(tmp_path).log_folders
    assert "2018/11/events.json" in run("inspect", "files", log_folders)[1]
    assert "|loaded|10 " in run("load-intact", log_folders)[1]
    run("stream", log_folders, "--checkpoint", tmp_path / "checkpoint")
    assert (
        "|20 " in run("sql", "SELECT count(DISTINCT event_id) FROM staging_events")[1]
    )


@pytest.mark.slow
def test_warehouse_report_schemas_match_named_queries(spark, empty_dir):
    warehouse = Warehouse.scratch(spark)
    etl.create_tables(warehouse)
    queries = named_queries()
    for name in reporting.REPORTS:
        assert (
            reporting.report(warehouse, name).dtypes
            == queries[name](spark, empty_dir).dtypes
        ), name
