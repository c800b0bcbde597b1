"""Remove repeated byte strings using a depth-limited suffix array.

Suffixes are sorted by their first ``min_length`` bytes only, with a most-significant-digit (MSD) radix sort. Those
still tied after the last pass are exactly the repeated strings of that length.

The array is built in buckets, one per anchor (see :mod:`playmart.llm.repeats`). A bucket with a single run of
suffixes cannot contain a tie, so, as in any radix sort, it needs no further work and its text is never shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    ByteBuffer,
    mark_group_starts,
    expand_ranges,
    get_range_indices,
)
from playmart.llm.repeats import (
    CountLookup,
    DedupMethod,
    AnchorRuns,
    BatchSizes,
    WindowChunk,
    map_span_gaps,
    with_repeated_spans,
)
from playmart.llm.units import Bytes

_DIGIT_BYTES = 8


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 100, sizes: BatchSizes = BatchSizes()
) -> DataFrame:
    """Remove from ``text`` every substring of ``min_length`` bytes that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one. Substrings may
    overlap, never cross documents, and are matched against the original input, so the first occurrence is kept.

    A null text is treated as empty and stays null. Long texts are never truncated. Rows with a null ``doc_id`` are
    dropped, and rows that share one are deduplicated by keeping the greatest text. Empty input gives empty output.
    Other columns are preserved unless an output column has the same name.

    Returns:
        One row per document, with the input size ``n_bytes``, the merged ``spans`` of removed bytes, their total
        length ``n_removed``, and the ``kept_bytes``. ``text`` is replaced by the remaining text, excluding any
        character split by a span boundary.
    """
    annotated = with_repeated_spans(docs, _SuffixSortMethod(min_length), sizes)
    annotated = annotated.withColumn(
        "kept_bytes", F.coalesce("text", F.lit("")).cast("binary")
    )
    annotated = annotated.withColumn("n_bytes", F.length("kept_bytes").cast("long"))
    parts = map_span_gaps(
        F.col("n_bytes"),
        lambda start, length: F.substring("kept_bytes", start, length).cast("string"),
    )
    utf8_parts = F.transform(
        parts,
        lambda part: F.btrim(
            F.make_valid_utf8(part), F.lit("\N{REPLACEMENT CHARACTER}")
        ),
    )
    return annotated.withColumns(
        {
            "kept_bytes": F.array_join(parts, "").cast("binary"),
            "text": F.when(
                F.col("n_removed") > 0, F.array_join(utf8_parts, "")
            ).otherwise(F.col("text")),
        }
    )


def sort_suffixes(
    text: ByteBuffer, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes. Every suffix must be at least that long.

    Each pass reads the next eight-byte digit and sorts only the groups whose members differ on it.

    Returns:
        The start offsets in suffix order, and a mask marking the start of each group of equal prefixes.
    """
    suffixes = starts.copy()
    is_group_start = np.arange(len(starts)) == 0
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = text.octets[offset:][suffixes]
        if depth - offset < _DIGIT_BYTES:
            digits &= (1 << 8 * (depth - offset)) - 1
        mismatches = np.flatnonzero(mark_group_starts(digits) > is_group_start)
        if not len(mismatches):
            continue
        boundaries = np.append(np.flatnonzero(is_group_start), len(is_group_start))
        groups = np.searchsorted(boundaries, mismatches, "right") - 1
        groups = groups[mark_group_starts(groups)]
        group_sizes = boundaries[groups + 1] - boundaries[groups]
        indices = expand_ranges(boundaries[groups], group_sizes)
        sorted_indices = indices[
            _argsort_within_groups(
                get_range_indices(group_sizes), digits[indices].byteswap()
            )
        ]
        suffixes[indices] = suffixes[sorted_indices]
        is_group_start[indices] |= mark_group_starts(digits[sorted_indices])
    return suffixes, is_group_start


def _argsort_within_groups(groups: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Argsort by group, then by digit. Two integer sorts are several times faster than ``numpy.lexsort``."""
    by_digit = np.argsort(digits)
    return by_digit[
        np.sort(groups[by_digit] << 32 | np.arange(len(digits))) & 0xFFFFFFFF
    ]


class _SuffixSortMethod(DedupMethod):
    units = Bytes
    within_documents = True

    @property
    def keys_per_byte(self) -> float:
        return min(1.0, 3 / self.width)

    def census_keys(self, chunk: WindowChunk) -> np.ndarray:
        return chunk.runs(chunk.inside_one_text).anchors

    def tally(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        buckets = np.unique(keys, return_inverse=True)[1]
        return np.bincount(buckets, counts)[buckets]

    def candidates(self, chunk: WindowChunk, get_counts: CountLookup) -> AnchorRuns:
        anchor_runs = chunk.runs(chunk.inside_one_text)
        is_repeated = get_counts(anchor_runs.anchors) > 1
        return AnchorRuns(*(column[is_repeated] for column in anchor_runs))

    def group(self, units: Bytes, starts: np.ndarray) -> np.ndarray:
        suffixes, is_group_start = sort_suffixes(units.buffer, starts, self.width)
        ranks = np.empty(len(units.buffer.bytes), np.int32)
        ranks[suffixes] = np.cumsum(is_group_start, dtype=np.int32) - 1
        return ranks[starts]
