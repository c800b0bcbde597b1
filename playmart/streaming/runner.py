"""Write streams to the warehouse with exactly-once semantics, and replay a stored log as a stream.

Rows can arrive arbitrarily late and must still be counted, which rules out watermarks. The queries therefore do not
use Spark's state store. They keep their state in warehouse tables, and each micro-batch reads only the days or
partitions it affects.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart.filesystem import FileSystem
from playmart.session import scratch_folder
from playmart.sources.json_lines import MAX_BATCH_BYTES

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Schedule:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory on shared storage, unique to this query. Reusing it resumes the query.
        interval: Processing-time trigger interval, such as '5 minutes'. By default the query processes all
            available data and stops.
    """

    checkpoint: str
    interval: str | None = None


def start(
    stream_df: DataFrame,
    schedule: Schedule,
    process_batch: Callable[[DataFrame, str], object],
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` with each micro-batch and its load id.

    After a restart, Spark retries any unfinished batch. The retry has the same load id, so tables that already
    committed it skip it. The load id includes the query id from the checkpoint, so the ids of a new query never
    collide with those of an earlier one.
    """
    fs = FileSystem(stream_df.sparkSession, schedule.checkpoint)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(fs.read_text(f"{schedule.checkpoint}/metadata"))["id"]
        process_batch(batch_df, f"stream-{query_id}-batch-{batch_id}")

    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", schedule.checkpoint
    )
    return writer.trigger(**trigger).start()


def batch_bytes(
    spark: SparkSession, path: str, num_batches: int = REPLAY_BATCHES
) -> int:
    """Return the batch size that splits the data under ``path`` into ``num_batches``, capped at ``MAX_BATCH_BYTES``."""
    return min(FileSystem(spark, path).size(path) // num_batches + 1, MAX_BATCH_BYTES)


def replay(
    df: DataFrame,
    path: str,
    num_batches: int = REPLAY_BATCHES,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Replay the Parquet table at ``path``, already read as ``df``, unchanged as a stream of micro-batches.

    A large table uses as many batches as ``max_bytes`` requires. A table with enough files is streamed in place.
    Otherwise it is first copied into smaller files, because Spark never splits a file across batches.
    """
    spark = df.sparkSession
    required_batches = max(
        num_batches, math.ceil(FileSystem(spark, path).size(path) / max_bytes)
    )
    if len(df.inputFiles()) < required_batches:
        path = scratch_folder(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", max(1, math.ceil(df.count() / required_batches))
        ).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    reader = spark.readStream.schema(df.schema)
    if required_batches > num_batches:
        return reader.option("maxBytesPerTrigger", max_bytes).parquet(path)
    return reader.option(
        "maxFilesPerTrigger", max(1, math.ceil(len(df.inputFiles()) / num_batches))
    ).parquet(path)
