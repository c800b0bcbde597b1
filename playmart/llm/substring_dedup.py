"""Remove word sequences that also occur in an earlier document, using a count-min sketch as a prefilter.

The first pass estimates the frequency of each word window. The sketch is sharded, and the shard count grows with
the corpus, so it never saturates and no machine holds all of it. Each partition updates few counters, so it sends
its partial sketch in sparse form, as keys and their counts. Each shard merges the partial sketches by summing them.

A count-min sketch never underestimates (Cormode and Muthukrishnan, 2005), so the second pass can group only the
windows with an estimated count above 1 without missing duplicates. It groups them by their actual words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import mix64, rolling_hash
from playmart.llm.repeats import (
    CountLookup,
    DedupMethod,
    AnchorRuns,
    BatchSizes,
    WindowChunk,
    map_span_gaps,
    with_repeated_spans,
)
from playmart.llm.units import Words

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def remove_repeated_words(
    docs: DataFrame, window: int = 50, sizes: BatchSizes = BatchSizes()
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, and duplicates within a single document are not removed.

    A null text has no words, and long texts are never truncated. Rows with a null ``doc_id`` are dropped, and rows
    that share one are deduplicated by keeping the greatest text. Empty input gives empty output. Other columns are
    preserved unless an output column has the same name.

    Returns:
        One row per document, with the input word count ``n_words``, the merged ``spans`` of removed words and
        their total length ``n_removed``. ``text`` is replaced by the remaining words, joined by single spaces.
    """
    annotated = with_repeated_spans(docs, _SketchMethod(window), sizes)
    annotated = annotated.withColumn(
        "text",
        F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0),
    )
    annotated = annotated.withColumn("n_words", F.size("text").cast("long"))
    slices = map_span_gaps(
        F.col("n_words"), lambda start, length: F.slice("text", start, length)
    )
    return annotated.withColumn("text", F.array_join(F.flatten(slices), " "))


class CountMinSketch:
    """A count-min sketch sized for about ``capacity`` keys, roughly one in a thousand of which is overestimated.

    The counters are floats so that very large counts saturate instead of overflowing.
    """

    def __init__(
        self, capacity: int, depth: int = 4, counters_per_key: int = 5
    ) -> None:
        self._width = max(1, capacity * counters_per_key)
        self._multipliers = mix64(np.arange(1, depth + 1, dtype=np.uint64)) | 1
        self.counters = np.zeros((depth, self._width), np.float32)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge in sparse sketches, given as keys and their counts."""
        increments = counts.astype(np.float32)
        for row, counters in enumerate(self.counters):
            np.add.at(counters, self._cells(keys, row), increments)

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        return np.min(
            [
                counters[self._cells(keys, row)]
                for row, counters in enumerate(self.counters)
            ],
            axis=0,
        )

    def _cells(self, keys: np.ndarray, row: int) -> np.ndarray:
        return ((keys * self._multipliers[row] >> 32) * self._width >> 32).view(
            np.int64
        )


class _SketchMethod(DedupMethod):
    units = Words
    within_documents = False
    keys_per_byte = 1 / 4

    def census_keys(self, chunk: WindowChunk) -> np.ndarray:
        valid_mask = chunk.inside_one_text
        return np.concatenate(
            [self._fingerprints(chunk)[valid_mask], chunk.runs(valid_mask).anchors]
        )

    def tally(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        sketch = CountMinSketch(len(keys))
        sketch.merge(keys, counts)
        return sketch.estimate(keys)

    def candidates(self, chunk: WindowChunk, get_counts: CountLookup) -> AnchorRuns:
        return chunk.runs(
            chunk.inside_one_text & (get_counts(self._fingerprints(chunk)) > 1)
        )

    def group(self, units: Words, starts: np.ndarray) -> np.ndarray:
        return units.cut(starts, self.width).dictionary_encode().indices.to_numpy()

    def _fingerprints(self, chunk: WindowChunk) -> np.ndarray:
        return mix64(rolling_hash(chunk.values, self.width))
