"""Named queries: each runs one report or job on a data directory, as ``query(spark, data_dir) -> DataFrame``.

The data directory is described in :mod:`playmart.sources.dataset` and is never written to. A query that writes
tables does so in a new warehouse under ``spark.checkpoint.dir``, and the returned DataFrame reads from there.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "loading",
    "star_tables",
    "layouts",
    "incremental",
    "audits",
    "reports",
    "streams",
    "basics",
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
