"""Restore raw source files from an archive table with one row per line of each file."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.filesystem import FileSystem, to_arrow_uri
from playmart.session import scratch_folder

LINES_PER_CHUNK = 100_000

# Separates a file path from its chunk number. It cannot occur in an escaped path.
_CHUNK_MARKER = "%piece-"

# Escapes for characters that would change a file's location or make it unreadable. In order: the escape character,
# a colon, the leading underscore of a metadata name, and the dot in ".", ".." or a compression or marker suffix.
_ESCAPES = {
    "%": "%25",
    ":": "%3A",
    r"(?<![^/])_(?=SUCCESS|temporary|spark_metadata|metadata|common_metadata|[^/]*=)": "%5F",
    r"(?<![^/])\.(?=\.?(?:/|\z))|\.(?=(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|crc|_COPYING_)(?:/|\z))": "%2E",
}
_STREAM_ESCAPES = {r"(?<![^/])_": "%5F", r"(?<![^/])\.": "%2E"}


def restore_files(
    lines: DataFrame,
    folder: str | None = None,
    lines_per_piece: int | None = LINES_PER_CHUNK,
    for_stream: bool = False,
) -> str:
    """Write the archived lines unchanged to their file paths under a new directory, and return that directory.

    By default it is created in the shared directory. Executors access it through ``pyarrow.fs``.
    Each file is streamed by a single task. To keep large files from causing stragglers, lines after the first
    ``lines_per_piece`` go to numbered chunk files in the same directory. Pass None when files must be processed whole.
    ``for_stream`` also escapes hidden file names, which a streaming file source would skip.
    """
    spark = lines.sparkSession
    folder = folder or scratch_folder(spark, "delivery")
    fs = FileSystem(spark, folder)
    folder = fs.qualify(folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    fs.make_folder(folder)
    uri = to_arrow_uri(folder)

    path_col = _stored_path(F.col("file_path"), for_stream)
    if lines_per_piece:
        chunk_index = F.expr(f"nullif((line_no - 1) div {lines_per_piece}, 0)")
        path_col = F.concat_ws(_CHUNK_MARKER, path_col, chunk_index)

    # Nested functions are serialized by value, so executors don't need this package installed.
    def iter_file_buffers(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
        """Yield each file path in the batch with its lines from that batch concatenated into one buffer."""
        paths = pc.run_end_encode(batch["path"])
        for path, (start, end) in zip(
            paths.values.to_pylist(), pairwise([0, *paths.run_ends.to_pylist()])
        ):
            yield path, pc.binary_join(
                pa.ListArray.from_arrays([start, end], batch["line"]), b""
            )[0].as_buffer()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for path, group in groupby(
            (item for batch in batches for item in iter_file_buffers(batch)),
            key=itemgetter(0),
        ):
            target_path = f"{root}/{path}"
            parent_dir = posixpath.dirname(target_path)
            arrow_fs.create_dir(parent_dir)
            # Write to a temporary name that readers ignore, then rename, so that tasks can safely be rerun.
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}._COPYING_"
            with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
                for _, buffer in group:
                    stream.write(buffer)
            arrow_fs.move(temp_path, target_path)
        yield from ()

    output_df = lines.select(
        path_col.alias("path"),
        "line_no",
        F.expr(r"binary(concat(line_text, '\n')) AS line"),
    )
    sorted_df = (
        output_df.repartition("path")
        .sortWithinPartitions("path", "line_no")
        .select("path", "line")
    )
    sorted_df.mapInArrow(write_files, "path string").write.format("noop").mode(
        "append"
    ).save()
    return folder


def with_archived_paths(lines: DataFrame, restored_dirs: Sequence[str]) -> DataFrame:
    """Replace ``file_path`` with the original archive path for lines read from restored directories."""
    path = F.col("file_path")
    relative_paths = [
        F.when(path.startswith(f"{root}/"), F.substr(path, F.lit(len(root) + 2)))
        for root in restored_dirs
    ]
    return lines.withColumn("file_path", F.coalesce(*relative_paths)).withColumn(
        "file_path", archived_path("file_path")
    )


def archived_path(path_col: str) -> Column:
    """Recover the archive path from a restored file's relative path by removing its chunk suffix and unescaping it."""
    return F.expr(
        f"url_decode(replace(substring_index({path_col}, '{_CHUNK_MARKER}', 1), '+', '%2B'))"
    )


def _stored_path(path_col: Column, for_stream: bool) -> Column:
    for pattern, replacement in (
        _ESCAPES | _STREAM_ESCAPES if for_stream else _ESCAPES
    ).items():
        path_col = F.regexp_replace(path_col, pattern, replacement)
    return path_col
