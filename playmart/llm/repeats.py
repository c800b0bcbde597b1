"""Find repeated windows in a corpus without shuffling a copy of every window.

A window is a fixed number of consecutive bytes or words. Its *anchor* is its minimizer, the shorter substring with
the smallest hash, so equal windows have equal anchors and adjacent windows usually share one. A *segment* is the
text covered by a run of windows that share an anchor. :func:`find_repeated_spans` works in three steps:

1. Count. Keys are counted per block of documents and aggregated per shard of the key space, and the totals above 1
   are sent back to the blocks. Counts may be overestimated but are never underestimated.
2. Shuffle. Segments that may contain a duplicate are extracted from each block and partitioned by anchor.
3. Compare. Each task groups the windows it receives by their actual text.

An anchor with very many segments, such as one in a line shared by a third of all documents, is a hot key
(``crowded``) and is never used as a shuffle key. Its windows are compared within each block, then across identical
segments, and those that still have no earlier occurrence are shuffled individually. Hashes determine only
partitioning, never equality.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.arrays import (
    expand_ranges,
    mix64,
    lengths_to_offsets,
    get_range_indices,
    pack,
    rebatch,
    runs,
    unpack,
    rolling_hash,
    rolling_min,
)
from playmart.llm.frames import merge_spans, deduplicate_by_key, settle
from playmart.llm.units import Bytes, Words, get_text_indices

_CHUNK_WINDOWS = 1 << 15
_POSITION_BITS = 32

_COUNTS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
# Hot-key segments have a null anchor. Null content marks windows that are confirmed duplicates.
# A row with shifts represents identical segments at those offsets from its start.
_SEGMENTS_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "windows": pa.int64(),
        "content": pa.binary(),
        "shifts": pa.list_(pa.int64()),
    }
)

CountLookup = Callable[[np.ndarray], np.ndarray]


class BatchSizes(NamedTuple):
    """Size limits that bound per-task memory and never affect results. ``crowd`` is the hot-key threshold."""

    block_bytes: int = 2 << 20
    shard_keys: int = 1 << 20
    comparison_bytes: int = 1 << 19
    crowd: int = 2048


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    firsts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


class WindowChunk:
    """A chunk of consecutive windows from a block, small enough to fit in the CPU cache."""

    def __init__(self, units: Bytes | Words, start: int, width: int) -> None:
        self._first, self._width = start, width
        self.values = units.values(start, start + _CHUNK_WINDOWS + width - 1)
        n_windows = len(self.values) - width + 1
        first_text, last_text = get_text_indices(
            units, np.array([start, start + n_windows - 1])
        )
        offsets = units.offsets[first_text : last_text + 2] - start
        text_ends = np.repeat(offsets[1:], np.diff(offsets.clip(0, n_windows)))
        self.inside_one_text = np.arange(width, n_windows + width) <= text_ends

    def runs(self, mask: np.ndarray) -> AnchorRuns:
        """Group the windows selected by ``mask`` into runs by anchor. An anchor is a third of the window width."""
        anchor_width = math.ceil(self._width / 3)
        hashes = rolling_hash(self.values, anchor_width)
        sort_keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = rolling_min(sort_keys, self._width - anchor_width + 1)
        starts, lengths = runs(minimizers, mask)
        starts, lengths = starts[mask[starts]], lengths[mask[starts]]
        return AnchorRuns(
            starts + self._first,
            lengths,
            mix64(hashes[minimizers[starts].astype(np.uint32)]),
        )


class DedupMethod(ABC):
    """Deduplication strategy that defines which keys are counted and how windows are compared."""

    units: type[Bytes] | type[Words]
    within_documents: bool
    keys_per_byte: float

    def __init__(self, width: int) -> None:
        if width < 1:
            raise ValueError("a window must hold at least one unit")
        self.width = width

    @abstractmethod
    def census_keys(self, chunk: WindowChunk) -> np.ndarray:
        """Return the 64-bit keys to count, including the anchor of every run."""

    @abstractmethod
    def tally(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return an upper bound on the key's total count for each partial count in a shard."""

    @abstractmethod
    def candidates(self, chunk: WindowChunk, get_counts: CountLookup) -> AnchorRuns:
        """Return candidate runs that include every window occurring more than once."""

    @abstractmethod
    def group(self, units: Bytes | Words, starts: np.ndarray) -> np.ndarray:
        """Return a group id below ``len(starts)`` for each window. Ids match if and only if the windows are equal."""


def find_repeated_spans(
    docs: DataFrame, method: DedupMethod, sizes: BatchSizes
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, the sorted, merged unit ranges covered by windows that also occur earlier."""
    total_bytes = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = total_bytes // sizes.block_bytes + 1
    tasks = _SearchTasks(
        method,
        sizes,
        n_shards=int(total_bytes * method.keys_per_byte) // sizes.shard_keys + 1,
    )

    docs_with_block = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).alias("block"), "doc_id", "text"
    )
    blocks = deduplicate_by_key(
        docs_with_block.repartition("block"), ["block", "doc_id"]
    ).groupBy("block")
    counts = blocks.applyInArrow(
        lambda block: tasks.count_block(block), from_arrow_schema(_COUNTS_SCHEMA)
    )
    totals = counts.groupBy("shard").applyInArrow(
        lambda shard: tasks.tally_shard(shard), counts.schema
    )
    cogrouped = blocks.cogroup(totals.groupBy("block"))
    segments = cogrouped.applyInArrow(
        lambda block, key_totals: tasks.cut_block(block, key_totals),
        from_arrow_schema(_SEGMENTS_SCHEMA),
    )

    bucket = F.expr("coalesce(anchor, if(content IS NULL, doc_id, xxhash64(content)))")
    for compare in (tasks.compare_segments, tasks.compare_single_windows):
        buckets = segments.withColumn("bucket", bucket).repartition("bucket")
        # Spark is very slow at transferring long runs of null arrays to Python.
        buckets = buckets.withColumn("shifts", F.expr("coalesce(shifts, array(0L))"))
        segments = buckets.sortWithinPartitions("bucket", "doc_id", "start").mapInArrow(
            compare, segments.schema
        )

    duplicates = segments.selectExpr("*", "explode(shifts) AS shift")
    spans = duplicates.selectExpr(
        "doc_id",
        "start + shift AS start",
        f"start + shift + windows + {method.width - 1} AS end",
    )
    merged = merge_spans(spans, ["doc_id"])
    return settle(
        merged.groupBy("doc_id").agg(
            F.expr("sort_array(collect_list(struct(start, end))) AS spans")
        )
    )


def with_repeated_spans(
    docs: DataFrame, method: DedupMethod, sizes: BatchSizes
) -> DataFrame:
    """Return one row per document, with its repeated ``spans`` and their total length in units, ``n_removed``."""
    joined = deduplicate_by_key(docs.drop("spans")).join(
        find_repeated_spans(docs, method, sizes), "doc_id", "left"
    )
    filled = joined.withColumn("spans", F.expr("coalesce(spans, array())"))
    return filled.withColumn(
        "n_removed",
        F.aggregate(
            "spans", F.expr("0L"), lambda acc, span: acc + span.end - span.start
        ),
    )


def map_span_gaps(length: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Return an array of ``func(position, count)`` for each range not covered by ``spans``. Positions are 1-based."""
    starts = F.array_prepend(F.col("spans.end"), F.expr("0L"))
    ends = F.array_append(F.col("spans.start"), length)
    return F.zip_with(
        starts,
        ends,
        lambda start, end: func((start + 1).cast("int"), (end - start).cast("int")),
    )


class _SearchTasks:
    """The executor-side steps of :func:`find_repeated_spans`."""

    def __init__(self, method: DedupMethod, sizes: BatchSizes, n_shards: int) -> None:
        self._method = method
        self._sizes = sizes
        self._n_shards = n_shards

    def count_block(self, docs: pa.Table) -> pa.Table:
        """Pre-aggregate a block's key counts by shard, so each key is shuffled once however often it occurs."""
        chunk_keys = [
            self._method.census_keys(chunk)
            for chunk in self._stretches(self._method.units(docs["text"]))
        ]
        if not chunk_keys:
            return _COUNTS_SCHEMA.empty_table()
        sharded_keys, counts = np.unique(
            self._addresses(np.concatenate(chunk_keys)), return_counts=True
        )
        blocks = np.full(len(sharded_keys), docs["block"][0].as_py())
        return self._count_rows(
            sharded_keys >> 32, blocks, sharded_keys.astype(np.uint32), counts
        )

    def tally_shard(self, partial_counts: pa.Table) -> pa.Table:
        """Aggregate a shard's partial counts and return the totals above 1 for each block that contains the key."""
        keys, offsets = unpack(partial_counts["keys"], np.uint32)
        totals = self._method.tally(
            keys, unpack(partial_counts["counts"], self._count_type)[0]
        )
        repeated = np.flatnonzero(totals > 1)
        rows = np.searchsorted(offsets, repeated, "right") - 1
        shards, blocks = (
            partial_counts[name].to_numpy()[rows] for name in ("shard", "block")
        )
        return self._count_rows(shards, blocks, keys[repeated], totals[repeated])

    def cut_block(self, docs: pa.Table, totals: pa.Table) -> pa.Table:
        """Extract a block's candidate segments. Hot-key segments are compared locally before the shuffle."""
        batches = []
        for segments in rebatch(
            self._candidates(docs, totals), "content", self._sizes.comparison_bytes
        ):
            hot_windows = _WindowComparison(
                self._method, segments.filter(segments["anchor"].is_null())
            )
            unresolved = _deduplicate_document_segments(
                hot_windows.segments(~hot_windows.repeated)
            )
            batches += [
                segments.filter(segments["anchor"].is_valid()),
                hot_windows.repeats(),
                unresolved,
            ]
        return pa.Table.from_batches(batches, _SEGMENTS_SCHEMA).combine_chunks()

    def compare_segments(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for known_duplicates, comparison in self._comparisons(batches):
            unresolved = comparison.segments(
                comparison.crowded & ~comparison.repeated, singly=True
            )
            yield pa.concat_batches(
                [known_duplicates, comparison.repeats(), unresolved]
            )

    def compare_single_windows(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for known_duplicates, comparison in self._comparisons(batches):
            yield pa.concat_batches([known_duplicates, comparison.repeats()])

    def _comparisons(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, _WindowComparison]]:
        """Compare sorted buckets of any size in batches, carrying over the last bucket's distinct windows."""
        carryover = []
        for batch in rebatch(batches, "content", self._sizes.comparison_bytes):
            segments = pa.concat_batches(
                [*carryover, batch.filter(batch["content"].is_valid())]
            )
            comparison = _WindowComparison(self._method, segments)
            yield batch.filter(batch["content"].is_null()).select(
                _SEGMENTS_SCHEMA.names
            ).cast(_SEGMENTS_SCHEMA), comparison
            last_bucket = batch["bucket"][-1]
            distinct = comparison.segments(
                comparison.first
                & (comparison.per_window("bucket") == last_bucket.as_py())
            )
            buckets = pa.repeat(last_bucket, len(distinct))
            carryover = [
                pa.record_batch(
                    [buckets, *distinct.columns[1:], buckets], schema=batch.schema
                )
            ]

    def _candidates(self, docs: pa.Table, totals: pa.Table) -> Iterator[pa.RecordBatch]:
        units = self._method.units(docs["text"])
        doc_ids = docs["doc_id"].to_numpy()
        get_counts = self._lookup(totals)
        for chunk in self._stretches(units):
            run_starts, lengths, anchors = self._method.candidates(chunk, get_counts)
            rows = get_text_indices(units, run_starts)
            keys = pa.array(
                anchors.view(np.int64), mask=get_counts(anchors) >= self._sizes.crowd
            )
            starts = run_starts - units.offsets[rows]
            content = units.cut(run_starts, lengths + self._method.width - 1)
            columns = [
                keys,
                doc_ids[rows],
                starts,
                lengths,
                content,
                pa.nulls(len(rows)),
            ]
            yield pa.record_batch(columns, schema=_SEGMENTS_SCHEMA)

    def _lookup(self, totals: pa.Table) -> CountLookup:
        totals = totals.sort_by("shard")
        keys, offsets = unpack(totals["keys"], np.uint32)
        sorted_keys = (
            np.repeat(totals["shard"].to_numpy(), np.diff(offsets)) << 32 | keys
        )
        sorted_keys = np.append(sorted_keys, self._n_shards << 32)
        counts = np.append(unpack(totals["counts"], self._count_type)[0], 1)

        def get_counts(keys: np.ndarray) -> np.ndarray:
            sharded_keys = self._addresses(keys)
            indices = np.searchsorted(sorted_keys, sharded_keys)
            return np.where(sorted_keys[indices] == sharded_keys, counts[indices], 1)

        return get_counts

    def _stretches(self, units: Bytes | Words) -> Iterator[WindowChunk]:
        for start in range(
            0, units.offsets[-1] - self._method.width + 1, _CHUNK_WINDOWS
        ):
            yield WindowChunk(units, start, self._method.width)

    def _addresses(self, keys: np.ndarray) -> np.ndarray:
        """Map keys to a shard id (high bits) and shard-local key (low 32 bits). Colliding keys are counted together."""
        return (keys % (self._n_shards << 32)).view(np.int64)

    @property
    def _count_type(self) -> np.dtype:
        return np.min_scalar_type(self._sizes.crowd)

    def _count_rows(
        self,
        shards: np.ndarray,
        blocks: np.ndarray,
        keys: np.ndarray,
        counts: np.ndarray,
    ) -> pa.Table:
        starts, lengths = runs(shards, blocks)
        saturated = counts.clip(max=max(self._sizes.crowd, 2)).astype(self._count_type)
        packed_columns = [
            pack(values, lengths_to_offsets(lengths)) for values in (keys, saturated)
        ]
        return pa.table(
            [shards[starts], blocks[starts], *packed_columns], schema=_COUNTS_SCHEMA
        )


class _WindowComparison:
    """Compares segment windows in corpus order. ``first`` marks first occurrences and ``repeated`` marks duplicates."""

    def __init__(self, method: DedupMethod, segments: pa.RecordBatch) -> None:
        self._width = method.width
        self._segments = segments.sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        )
        self._units = method.units(self._segments["content"])
        self._lengths = self._segments["windows"].to_numpy()
        self._rows, self._places = get_range_indices(self._lengths), expand_ranges(
            self._units.offsets[:-1], self._lengths
        )

        groups = method.group(self._units, self._places)
        indices = np.arange(len(self._places))
        first_indices = np.full(len(indices), len(indices))
        np.minimum.at(first_indices, groups, indices)
        first_indices = first_indices[groups]
        self.first = first_indices == indices
        if method.within_documents:
            self.repeated = ~self.first
        else:
            doc_ids = self.per_window("doc_id")
            self.repeated = doc_ids[first_indices] != doc_ids

    @property
    def crowded(self) -> np.ndarray:
        return np.repeat(
            self._segments["anchor"].is_null().to_numpy(zero_copy_only=False),
            self._lengths,
        )

    def per_window(self, column: str) -> np.ndarray:
        return np.repeat(self._segments[column].to_numpy(), self._lengths)

    def repeats(self) -> pa.RecordBatch:
        return self.segments(self.repeated, with_content=False)

    def segments(
        self, mask: np.ndarray, singly: bool = False, with_content: bool = True
    ) -> pa.RecordBatch:
        """Return the windows selected by ``mask`` as segment rows with a null anchor."""
        selected = np.flatnonzero(mask)
        run_starts, lengths = (
            runs(selected)
            if singly
            else runs(self._rows[selected], selected - np.arange(len(selected)))
        )
        rows = self._rows[selected[run_starts]]
        positions = self._places[selected[run_starts]]
        doc_ids = self._segments["doc_id"].to_numpy()[rows]
        starts = (
            self._segments["start"].to_numpy()[rows]
            + positions
            - self._units.offsets[rows]
        )
        content = (
            self._units.cut(positions, lengths + self._width - 1)
            if with_content
            else pa.nulls(len(rows))
        )
        shifts = self._segments["shifts"].take(rows)
        return pa.record_batch(
            [pa.nulls(len(rows)), doc_ids, starts, lengths, content, shifts],
            schema=_SEGMENTS_SCHEMA,
        )


def _deduplicate_document_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Collapse a document's identical unresolved segments into one row. Periodic text produces very many of them."""
    content_ids = segments["content"].dictionary_encode().indices.to_numpy()
    order = np.argsort(content_ids, kind="stable")
    doc_ids, starts = (segments[name].to_numpy()[order] for name in ("doc_id", "start"))
    run_starts, counts = runs(content_ids[order], doc_ids)
    distances = starts - np.repeat(starts[run_starts], counts)
    shifts = pa.ListArray.from_arrays(
        lengths_to_offsets(counts), distances, mask=pa.array(counts == 1)
    )
    return pa.record_batch(
        [*segments.take(order[run_starts]).columns[:-1], shifts],
        schema=_SEGMENTS_SCHEMA,
    )
