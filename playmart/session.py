"""Spark session defaults and scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playmart.filesystem import FileSystem, ScratchFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keep generated classes cached for reuse by the next ETL run or micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for each column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library works in any session; these defaults are a convenience."""
    builder = SparkSession.builder.appName("playmart").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def heap_per_task(spark: SparkSession) -> int:
    """Estimate executor heap per core in bytes, using conservative defaults for missing settings."""
    sc = spark.sparkContext
    executor_memory = sc.getConf().get("spark.executor.memory", "1g").strip().lower()
    size = executor_memory.rstrip("bkmgtp")
    unit = executor_memory[len(size) :] or "m"
    cores = int(sc.getConf().get("spark.executor.cores", str(sc.defaultParallelism)))
    return int(size) * 1024 ** "bkmgtp".index(unit[0]) // cores


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory (``spark.checkpoint.dir``). Only local mode has a temporary fallback."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="playmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return the URI of an unused path in the shared directory."""
    return _create_scratch_folder(spark, label).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back.

    This truncates lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    scratch_dir = _create_scratch_folder(rows.sparkSession, "step")
    try:
        rows.write.parquet(scratch_dir.path)
    except BaseException:
        scratch_dir.discard()
        raise
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        scratch_dir.path
    )
    _SCRATCH_FOLDERS[materialized_df] = scratch_dir
    return materialized_df


def materialize_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _SCRATCH_FOLDERS.pop(df, None):
            scratch_dir.discard()


@contextmanager
def temporarily_materialized(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> Iterator[tuple[DataFrame, dict]]:
    """Yield the result of :func:`materialize_and_measure` and delete its files on exit."""
    materialized_df, metric_values = materialize_and_measure(rows, **metrics)
    try:
        yield materialized_df, metric_values
    finally:
        release(materialized_df)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Run a few independent Spark jobs concurrently so that straggler tasks don't leave the cluster idle.

    Results are yielded in input order, each as soon as it and all earlier results are ready.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]:
            yield future.result()


def _create_scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    root = shared_folder(spark)
    fs = FileSystem(spark, root)
    return fs.fresh_folder(f"{fs.qualify(root)}/playmart-{label}-")
