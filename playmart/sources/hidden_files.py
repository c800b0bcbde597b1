"""Find and read hidden files, which Spark skips because a file or directory name starts with ``_`` or ``.``.

Source data may arrive under such names and must still be loaded.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from playmart.filesystem import FileSystem, to_arrow_uri
from playmart.operators.literals import create_literal_df

SPLIT_BYTES = 32 * 1024 * 1024

# Non-data files written by Hadoop and Spark: success markers, checksums, streaming logs and temporary output.
_METADATA_FILE_PATTERN = re.compile(
    r"/_SUCCESS\Z|/\.[^/]*\.crc\Z|\._COPYING_\Z|/_temporary/|/_spark_metadata/"
)
# Spark does read partition directories such as ``_key=value``, and Parquet summary files.
_HIDDEN_NAME_PATTERN = re.compile(r"\.|_(?!metadata|common_metadata|.*=)")
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
_LINES_PER_BATCH = 10_000


def find_hidden_files(spark: SparkSession, patterns: Iterable[str]) -> dict[str, int]:
    """Return the size, by path, of each hidden, non-empty data file under directories matching the glob patterns."""
    file_sizes = {}
    for pattern in patterns:
        fs = FileSystem(spark, pattern)
        while fs.count_matches(f"{pattern}/*"):
            depth = fs.qualify(pattern).rstrip("/").count("/") + 1
            matches = fs.files_of_matches(f"{pattern}/[_.]*")
            file_sizes |= {
                path: size
                for path, size in matches.items()
                if _HIDDEN_NAME_PATTERN.match(path.split("/")[depth])
            }
            pattern = f"{pattern}/*"
    return {
        path: size
        for path, size in file_sizes.items()
        if size and not _METADATA_FILE_PATTERN.search(path)
    }


def read_hidden_files(
    spark: SparkSession, file_sizes: Mapping[str, int], split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the files into ``file_path`` and ``line_text`` rows. Tasks read input splits through ``pyarrow.fs``."""

    # These functions are nested so that they are serialized to the executors by value.
    def read_split_lines(split: dict) -> Iterator[bytes]:
        """Yield the lines that start within a split."""
        fs, path = pyarrow.fs.FileSystem.from_uri(split["uri"])
        if split["codec"]:
            with io.BufferedReader(
                fs.open_input_stream(path, split["codec"])
            ) as stream:
                yield from stream
            return
        with io.BufferedReader(fs.open_input_file(path), 1 << 20) as stream:
            offset = split["start"] and stream.seek(split["start"] - 1) + len(
                stream.readline()
            )
            while offset < split["start"] + split_bytes and (line := stream.readline()):
                offset += len(line)
                yield line

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            lines = (
                part.decode("utf-8-sig", "replace")
                for line in read_split_lines(split)
                for part in line.splitlines()
            )
            while chunk := list(islice(lines, _LINES_PER_BATCH)):
                yield pa.record_batch(
                    {"file_path": [split["file_path"]] * len(chunk), "line_text": chunk}
                )

    file_rows = [
        (path, to_arrow_uri(path), size, _CODECS.get(path.rpartition(".")[2]))
        for path, size in file_sizes.items()
    ]
    splits_df = create_literal_df(
        spark, file_rows, "file_path string, uri string, size long, codec string"
    ).selectExpr(
        "*",
        f"explode(sequence(0, if(codec IS NULL, size - 1, 0), {split_bytes})) AS start",
    )
    num_partitions = max(
        sum(file_sizes.values()) // split_bytes,
        min(len(file_sizes), spark.sparkContext.defaultParallelism),
    )
    return splits_df.repartition(num_partitions).mapInArrow(
        read_splits, "file_path string, line_text string"
    )
