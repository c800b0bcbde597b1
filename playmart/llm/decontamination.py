"""Detect benchmark contamination in training text using spaced seeds.

An overlap is a sequence of ``window`` consecutive words that matches between a document and a benchmark item,
allowing a limited number of substitutions. A spaced seed hashes only the words at the 1 positions of a fixed mask,
so it tolerates substitutions at the 0 positions. The masks are validated to produce a hit for every placement of
substitutions (Burkhardt and Kärkkäinen, 2003), so the search is exact.

Document and benchmark seeds are joined, and each hit is verified against the surrounding words. Document seeds are
prefiltered with a size-capped Bloom filter, which removes most non-matching seeds before the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.arrays import GOLDEN_RATIO_64, rebatch
from playmart.llm.frames import merge_spans, settle, sanitize_text
from playmart.llm.units import Words, get_text_indices
from playmart.operators.joins import skew_aware_join, broadcast_if_small

_BATCH_BYTES = 1 << 20
_CHUNK_WORDS = 1 << 15
_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 28
_FILTER_PROBE_SHIFTS = (36, 8)

_SEEDS_SCHEMA = pa.schema(
    {
        "seed": pa.int64(),
        "id": pa.int64(),
        "start": pa.int64(),
        "words": pa.list_(pa.string()),
    }
)

SeedFilter = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks guaranteed to detect every overlap."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11101011", "110100111")

    def __post_init__(self) -> None:
        if not all(
            mask.startswith("1") and mask.endswith("1") and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError(
                "a mask must begin and end with 1, and fit into the window"
            )
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {mismatch_positions}"
                )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find maximal overlaps between documents (``doc_id``, ``text``) and benchmark items (``item_id``, ``text``).

    Words are lowercased alphanumeric sequences. Text is never truncated; null texts and texts shorter than the
    window have no overlaps. Items are deduplicated by text, keeping the minimum ID. Null IDs are treated as regular
    IDs, and duplicate rows do not affect the result. Empty input returns no rows, and other columns are ignored.

    Returns:
        ``doc_id``, ``item_id``, the zero-based word offsets ``doc_start`` and ``item_start``, and ``n_words``.
    """
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    benchmark_seeds = settle(
        _extract_seeds(items, "item", seeds, lambda hashes: np.arange(len(hashes)))
    )
    hits = skew_aware_join(
        _extract_seeds(docs, "doc", seeds, _build_bloom_filter(benchmark_seeds)),
        benchmark_seeds,
        "seed",
    )

    # Positions outside either text are null, so any window that includes one sums to null and is filtered out.
    compared = hits.withColumn(
        "differs", F.expr("zip_with(doc_words, item_words, (a, b) -> int(a <> b))")
    )
    mismatch_count_expr = f"aggregate(slice(differs, shift + 1, {seeds.window}), 0, (sum, one) -> sum + one)"
    shifts_expr = f"filter(sequence(0, size(differs) - {seeds.window}), shift -> {mismatch_count_expr} <= {seeds.substitutions})"
    verified = compared.selectExpr(
        "*", "doc_start - item_start AS diagonal", f"explode({shifts_expr}) AS shift"
    )
    keys = ["doc_id", "item_id", "diagonal"]
    windows = verified.selectExpr(
        *keys,
        "doc_start + shift AS start",
        f"doc_start + shift + {seeds.window} AS end",
    )
    return merge_spans(windows.distinct(), keys).selectExpr(
        "doc_id",
        "item_id",
        "start AS doc_start",
        "start - diagonal AS item_start",
        "end - start AS n_words",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (matched item count) and ``longest_overlap`` (in words) to every row.

    Rows with the same ``doc_id``, including null, get the same result. Existing columns with these names are
    overwritten.
    """
    contaminated_docs = _find_contaminated_docs(docs, benchmark, seeds)
    base_docs = docs.drop("n_items", "longest_overlap")
    joined = base_docs.join(
        contaminated_docs,
        base_docs["doc_id"].eqNullSafe(contaminated_docs["doc_id"]),
        "left",
    ).drop(contaminated_docs["doc_id"])
    counts = {
        name: F.coalesce(name, F.lit(0)) for name in ("n_items", "longest_overlap")
    }
    return joined.withColumns({"contaminated": F.col("n_items").isNotNull(), **counts})


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag and return the rest unchanged."""
    contaminated_docs = _find_contaminated_docs(docs, benchmark, seeds)
    return docs.join(
        contaminated_docs,
        docs["doc_id"].eqNullSafe(contaminated_docs["doc_id"]),
        "left_anti",
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    by_item = (
        find_overlaps(docs, benchmark, seeds)
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_words").alias("longest"))
    )
    by_doc = by_item.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max("longest").alias("longest_overlap")
    )
    return broadcast_if_small(settle(by_doc))


def _extract_seeds(
    texts: DataFrame, prefix: str, seeds: SpacedSeeds, seed_filter: SeedFilter
) -> DataFrame:
    """Extract the seeds that pass ``seed_filter``, with their context words and the context's ``start`` offset.

    The context covers every window that contains the seed.
    """

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text", _BATCH_BYTES):
            words = Words.alphanumeric(batch["text"])
            for chunk_start in range(0, words.offsets[-1], _CHUNK_WORDS):
                word_hashes = words.values(
                    chunk_start, chunk_start + _CHUNK_WORDS + seeds.window
                )
                for mask in seeds.masks:
                    hashes = _compute_masked_hashes(word_hashes, mask)[:_CHUNK_WORDS]
                    if len(hits := seed_filter(hashes)):
                        yield _build_seed_batch(
                            batch["id"],
                            words,
                            hashes[hits],
                            chunk_start + hits,
                            len(mask),
                            seeds.window,
                        )

    sanitized = texts.select(
        F.col(f"{prefix}_id").cast("long").alias("id"), sanitize_text()
    )
    return sanitized.mapInArrow(scan_batches, from_arrow_schema(_SEEDS_SCHEMA)).toDF(
        "seed", f"{prefix}_id", f"{prefix}_start", f"{prefix}_words"
    )


def _compute_masked_hashes(word_hashes: np.ndarray, mask: str) -> np.ndarray:
    hashes = np.full(
        max(len(word_hashes) - len(mask) + 1, 0), int(mask, 2) % (1 << 64), np.uint64
    )
    for offset, bit in enumerate(mask):
        if bit == "1":
            hashes = (
                hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + len(hashes)]
            )
    return hashes


def _build_seed_batch(
    ids: pa.Array,
    words: Words,
    hashes: np.ndarray,
    positions: np.ndarray,
    mask_length: int,
    window_size: int,
) -> pa.RecordBatch:
    row_indices = get_text_indices(words, positions)
    seed_in_bounds = positions + mask_length <= words.offsets[row_indices + 1]
    hashes = hashes[seed_in_bounds]
    positions = positions[seed_in_bounds]
    row_indices = row_indices[seed_in_bounds]
    context_positions = positions[:, None] + np.arange(
        mask_length - window_size, window_size
    )
    in_bounds = (
        (context_positions >= words.offsets[row_indices, None])
        & (context_positions < words.offsets[row_indices + 1, None])
    ).ravel()
    context_words = words.cut(context_positions.ravel()[in_bounds], 1).cast(pa.string())
    context = pa.FixedSizeListArray.from_arrays(
        context_words.take(pa.array(np.cumsum(in_bounds) - 1, mask=~in_bounds)),
        context_positions.shape[1],
    )
    starts = context_positions[:, 0] - words.offsets[row_indices]
    return pa.record_batch(
        [hashes.view(np.int64), ids.take(row_indices), starts, context],
        schema=_SEEDS_SCHEMA,
    )


def _build_bloom_filter(benchmark_seeds: DataFrame) -> SeedFilter:
    """Build a Bloom filter that returns the indices of hashes that may be benchmark seeds.

    The filter is capped at 32 MiB; past the cap, additional seeds only raise the false positive rate.
    """
    n_bits = min(
        1 << (benchmark_seeds.count() * _FILTER_BITS_PER_SEED + 63).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {n_bits - 1}"
        for shift in _FILTER_PROBE_SHIFTS
    )
    set_bits = benchmark_seeds.selectExpr(f"explode(array({probes})) AS bit")
    blocks = set_bits.groupBy(F.expr("bit div 64 AS cell")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    )
    block_indices, block_values = (
        column.to_numpy() for column in blocks.toArrow().columns
    )
    bitset = np.zeros(n_bits // 64, np.uint64)
    bitset[block_indices] = block_values.view(np.uint64)

    def probe_filter(hashes: np.ndarray) -> np.ndarray:
        hits = np.arange(len(hashes))
        for shift in _FILTER_PROBE_SHIFTS:
            bit_indices = (hashes[hits] >> shift) & (n_bits - 1)
            hits = hits[
                (bitset[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)
            ]
        return hits

    return probe_filter
