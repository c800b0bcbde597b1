"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

This follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012):

1. Exact duplicates are reduced to one representative with a MinHash signature.
2. Texts whose signatures match in any LSH band become candidate pairs.
3. Each pair's MinHash values are compared incrementally. The pair is pruned as soon as the posterior probability
   that it meets the threshold falls below the tolerance.
4. The remaining pairs are verified by computing their exact Jaccard similarity.

Each LSH bucket is split into slices of bounded size, and each pair of slices forms a *tile*. Candidate pairs are
generated only within the task that processes a tile, so shuffles carry one row per text and tile.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.arrays import (
    mark_group_starts,
    split_by_weight,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    get_range_indices,
    rebatch,
    runs,
    rebatch_by_group,
    rolling_hash,
)
from playmart.llm.frames import deduplicate_by_key, settle, sanitize_text
from playmart.llm.units import Words
from playmart.operators.graph import connected_components
from playmart.operators.joins import skew_aware_join
from playmart.session import release

# Each band packs four 16-bit MinHash values into one 64-bit integer.
_VALUES_PER_BAND = 4
_BANDS_PER_STEP = 8
_BATCH_BYTES = 1 << 19
_PAIRS_PER_BATCH = 1 << 13
_SHINGLES_PER_BATCH = 1 << 12

_SIGNATURES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "n_words": pa.int64(),
        "bands": pa.list_(pa.int64()),
    }
)
_CANDIDATES_SCHEMA = pa.schema(
    {
        "tile": pa.int64(),
        "doc_id": pa.int64(),
        "copies": pa.int64(),
        "partners": pa.list_(pa.int64()),
    }
)
_VERIFIED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "root": pa.int64(),
        "n_links": pa.int64(),
        "partners": pa.list_(pa.int64()),
        "similarities": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search parameters for the similarity join.

    Attributes:
        threshold: Minimum Jaccard similarity for two texts to match.
        shingle_words: Words per shingle. Text is lowercased and split on ASCII whitespace.
        bands: Number of LSH bands. With the defaults, candidate generation misses a pair exactly at the threshold
            with a probability of about 1 in 20 million.
        tolerance: Candidates are pruned when their posterior probability of meeting the threshold is below this.
        slice_texts, slice_words: Bucket slice size in texts and words. Bounds task memory without affecting results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    tolerance: float = 1e-7
    slice_texts: int = 512
    slice_words: int = 1 << 19

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the probability that a pair meets the threshold, given its MinHash matches and a uniform prior.

        This is the tail of a beta distribution, which equals a binomial sum for integer parameters.
        """
        trials, p = n_compared + 1, self.threshold
        return sum(
            math.comb(trials, n) * p**n * (1 - p) ** (trials - n)
            for n in range(n_matches + 1)
        )

    def least_matches(self, n_compared: int) -> int:
        """Return the minimum number of matches among ``n_compared`` MinHash values needed to avoid pruning."""
        return next(
            (
                n
                for n in range(n_compared)
                if self.posterior(n, n_compared) >= self.tolerance
            ),
            n_compared,
        )


class SimilarPairs(NamedTuple):
    """Result of a similarity join.

    Attributes:
        pairs: Matching pairs of representatives (``doc_a``, ``doc_b``, ``jaccard``).
        membership: Mapping from each ``doc_id`` to its ``representative``.
    """

    pairs: DataFrame
    membership: DataFrame


def cluster_similar_documents(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Documents match if they are exact duplicates or their similarity is at least the threshold. A text shorter than
    the shingle size counts as one shingle; null texts and texts without words match nothing. Text is never
    truncated. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the text
    that sorts last. Empty input returns no rows, and other columns are ignored.

    Returns:
        One row per ``doc_id``, with ``class_id`` (the minimum ID in its cluster) and ``n_links`` (the number of
        other documents it matches).
    """
    members, verified = _run_similarity_join(docs, config)
    verified = settle(verified.select("doc_id", "root", "n_links"))
    components = connected_components(
        verified.selectExpr("doc_id AS source", "root AS target")
    )
    node_attributes = verified.selectExpr("doc_id AS node", "n_links").unionByName(
        components, allowMissingColumns=True
    )
    assignments = node_attributes.groupBy(F.expr("node AS representative")).agg(
        F.min("component").alias("class_id"), F.sum("n_links").alias("n_links")
    )
    result = settle(
        skew_aware_join(
            members.select("doc_id", "representative", "copies"),
            assignments,
            "representative",
            "left",
        ).selectExpr(
            "doc_id",
            "coalesce(class_id, representative) AS class_id",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
    )
    release(members, verified)
    return result


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Find the matching pairs used by :func:`cluster_similar_documents`.

    Each distinct text is represented by its minimum ``doc_id``.
    """
    members, verified = _run_similarity_join(docs, config)
    pairs = verified.selectExpr(
        "doc_id", "inline(arrays_zip(partners, similarities)) AS (partner, jaccard)"
    )
    return SimilarPairs(
        pairs.selectExpr(
            "least(doc_id, partner) AS doc_a",
            "greatest(doc_id, partner) AS doc_b",
            "jaccard",
        ),
        members.select("doc_id", "representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-ID document in each cluster from :func:`cluster_similar_documents`, preserving all columns."""
    duplicates = (
        cluster_similar_documents(docs, config)
        .where("doc_id <> class_id")
        .select("doc_id")
    )
    return deduplicate_by_key(docs).join(duplicates, "doc_id", "left_anti")


def _run_similarity_join(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    tasks = _JoinTasks(config)
    texts = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), sanitize_text())
    )
    signatures = settle(
        texts.mapInArrow(tasks.sign, from_arrow_schema(_SIGNATURES_SCHEMA))
    )
    digest_groups = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("representative"), F.count("*").alias("copies")
    )
    members = settle(
        skew_aware_join(signatures, digest_groups, "digest").drop("digest")
    )
    release(signatures)

    tiles = _assign_tiles(members.where("doc_id = representative"), config).repartition(
        "tile"
    )
    candidates = tiles.sortWithinPartitions("tile", "side").mapInArrow(
        tasks.prune, from_arrow_schema(_CANDIDATES_SCHEMA)
    )
    texts_by_tile = candidates.join(texts, "doc_id").groupBy("tile")
    return members, texts_by_tile.applyInArrow(
        lambda tile: tasks.verify(tile), from_arrow_schema(_VERIFIED_SCHEMA)
    )


def _assign_tiles(representatives: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replicate each text to every tile that includes its slice, skipping singleton buckets.

    ``side`` is 0 when a slice is paired with itself, and -1 or 1 otherwise.
    """
    band_entries = representatives.selectExpr(
        "doc_id", "n_words", "posexplode(bands) AS (band, key)"
    )
    n_slices_expr = f"ceil(greatest(count(*) / {config.slice_texts}, sum(n_words) / {config.slice_words}))"
    buckets = band_entries.groupBy("band", "key").agg(
        F.count("*").alias("size"), F.expr(f"{n_slices_expr} AS slices")
    )
    collisions = skew_aware_join(
        band_entries.drop("n_words"),
        buckets.where("size > 1").drop("size"),
        ["band", "key"],
    )
    replicated = collisions.join(
        representatives.select("doc_id", "copies", "bands"), "doc_id"
    ).selectExpr(
        "*",
        "pmod(xxhash64(doc_id), slices) AS own",
        "explode(sequence(0, slices - 1)) AS other",
    )
    tile_expr = "xxhash64(band, key, least(own, other), greatest(own, other)) AS tile"
    return replicated.selectExpr(
        tile_expr, "int(sign(own - other)) AS side", "band", "doc_id", "copies", "bands"
    )


class _JoinTasks:
    """Executor-side steps of the similarity join."""

    def __init__(self, config: SimilarityConfig) -> None:
        self._threshold = config.threshold
        self._width = config.shingle_words
        n_hashes = config.bands * _VALUES_PER_BAND
        self._multipliers = (
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        band_slices = [
            slice(band, band + _BANDS_PER_STEP)
            for band in range(0, config.bands, _BANDS_PER_STEP)
        ]
        self._schedule = [
            (
                band_slice,
                config.least_matches(min(n_hashes, band_slice.stop * _VALUES_PER_BAND)),
            )
            for band_slice in band_slices
        ]

    def sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each text's digest and MinHash signature. Blank texts get a unique digest and a null signature."""
        for batch in rebatch(batches, "text", _BATCH_BYTES):
            words, doc_ids = (
                Words(pc.utf8_lower(batch["text"])),
                batch["doc_id"].to_numpy(),
            )
            lengths = np.diff(words.offsets)
            blank_rows, nonblank_rows = np.flatnonzero(lengths == 0), np.flatnonzero(
                lengths
            )
            unique_digests = [doc_id.tobytes() for doc_id in doc_ids[blank_rows]]
            yield pa.record_batch(
                [
                    doc_ids[blank_rows],
                    unique_digests,
                    lengths[blank_rows],
                    pa.nulls(len(blank_rows)),
                ],
                schema=_SIGNATURES_SCHEMA,
            )
            if len(nonblank_rows):
                texts = words.cut(
                    words.offsets[nonblank_rows], lengths[nonblank_rows]
                ).to_pylist()
                digests = [hashlib.sha256(text).digest() for text in texts]
                bands = self._signatures(
                    words.values(0, words.offsets[-1]), lengths[nonblank_rows]
                ).view(np.int64)
                band_lists = pa.FixedSizeListArray.from_arrays(
                    bands.ravel(), bands.shape[1]
                )
                yield pa.record_batch(
                    [
                        doc_ids[nonblank_rows],
                        digests,
                        lengths[nonblank_rows],
                        band_lists,
                    ],
                    schema=_SIGNATURES_SCHEMA,
                )

    def prune(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Prune each tile's candidate pairs and yield the documents in the remaining pairs.

        Each pair is recorded once, in the ``partners`` list of one of its two documents.
        """
        for batch in rebatch_by_group(batches, "tile"):
            tile, side, band, doc_id = (
                batch[name].to_numpy() for name in ("tile", "side", "band", "doc_id")
            )
            bands = batch["bands"].flatten().to_numpy().reshape(len(batch), -1)
            first_partner = np.where(
                side == 0, np.arange(len(batch)) + 1, _find_run_ends(tile, side)
            )
            n_partners = _find_run_ends(tile) - first_partner
            is_candidate = np.zeros(len(batch), bool)
            for chunk in split_by_weight(n_partners, _PAIRS_PER_BATCH):
                left = chunk.start + get_range_indices(n_partners[chunk])
                right = expand_ranges(first_partner[chunk], n_partners[chunk])
                left, right = self._plausible(
                    bands, *_filter_first_band_matches(bands, band, left, right)
                )
                is_candidate[left] = is_candidate[right] = True
                candidate_rows = chunk.start + np.flatnonzero(is_candidate[chunk])
                partners = pa.ListArray.from_arrays(
                    np.append(np.searchsorted(left, candidate_rows), len(left)),
                    doc_id[right],
                )
                columns = [
                    tile[candidate_rows],
                    doc_id[candidate_rows],
                    batch["copies"].take(candidate_rows),
                    partners,
                ]
                yield pa.record_batch(columns, schema=_CANDIDATES_SCHEMA)

    def verify(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs using exact Jaccard similarity.

        Returns:
            Each document's matches and its ``root``, the minimum ID in its connected component within the tile.
        """
        tile = tile.sort_by("doc_id")
        doc_ids = tile["doc_id"].to_numpy()
        n_copies = tile["copies"].to_numpy()
        partners = tile["partners"].combine_chunks()
        left, right = partners.value_parent_indices().to_numpy(), np.searchsorted(
            doc_ids, partners.flatten()
        )
        set_sizes, intersection_sizes = self._shared_shingles(tile["text"])
        jaccard = intersection_sizes[left, right] / (
            set_sizes[left] + set_sizes[right] - intersection_sizes[left, right]
        )
        left, right, jaccard = (
            column[jaccard >= self._threshold] for column in (left, right, jaccard)
        )

        n_links = np.bincount(left, n_copies[right], len(tile)) + np.bincount(
            right, n_copies[left], len(tile)
        )
        offsets = np.searchsorted(left, np.arange(len(tile) + 1))
        list_columns = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (doc_ids[right], jaccard)
        ]
        return pa.table(
            [
                doc_ids,
                doc_ids[_find_component_roots(len(tile), left, right)],
                n_links,
                *list_columns,
            ],
            schema=_VERIFIED_SCHEMA,
        )

    def _signatures(self, word_hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute 16-bit MinHash values per text from concatenated word hashes, padding short texts to one shingle."""
        padded_offsets = lengths_to_offsets(np.maximum(lengths, self._width))
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[expand_ranges(padded_offsets[:-1], lengths)] = word_hashes
        shingle_counts = np.diff(padded_offsets) - self._width + 1
        shingles = mix64(
            rolling_hash(padded_hashes, self._width)[
                expand_ranges(padded_offsets[:-1], shingle_counts)
            ]
        ).astype(np.uint32)
        shingle_offsets = lengths_to_offsets(shingle_counts)[:-1]
        minhashes = np.stack(
            [
                np.minimum.reduceat(shingles * factor, shingle_offsets)
                for factor in self._multipliers
            ],
            axis=1,
        )
        return (minhashes ^ minhashes >> 16).astype(np.uint16)

    def _plausible(
        self, bands: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_matches = np.zeros(len(left), np.int64)
        for band_slice, min_matches in self._schedule:
            n_matches += (
                bands[left, band_slice].view(np.uint16)
                == bands[right, band_slice].view(np.uint16)
            ).sum(axis=1)
            left, right, n_matches = (
                column[n_matches >= min_matches] for column in (left, right, n_matches)
            )
        return left, right

    def _shared_shingles(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and a matrix of pairwise intersection sizes."""
        words = Words(pc.utf8_lower(texts))
        lengths = np.diff(words.offsets)
        shingle_counts = np.maximum(lengths - self._width + 1, 1)
        shingles = words.cut(
            expand_ranges(words.offsets[:-1], shingle_counts),
            np.repeat(lengths.clip(max=self._width), shingle_counts),
        )
        packed_keys = np.sort(
            shingles.dictionary_encode().indices.to_numpy() * np.int64(len(texts))
            + get_range_indices(shingle_counts)
        )
        shingle_ids, text_indices = np.divmod(
            packed_keys[mark_group_starts(packed_keys)], len(texts)
        )

        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        row_indices = text_indices[is_shared]
        col_indices = np.cumsum(mark_group_starts(shingle_ids[is_shared])) - 1
        intersection_sizes = np.zeros((len(texts), len(texts)))
        for start, length in zip(
            *runs(col_indices // _SHINGLES_PER_BATCH), strict=True
        ):
            batch_col_indices = (
                col_indices[start : start + length] % _SHINGLES_PER_BATCH
            )
            incidence = np.zeros((len(texts), batch_col_indices[-1] + 1), np.float32)
            incidence[row_indices[start : start + length], batch_col_indices] = 1
            intersection_sizes += incidence @ incidence.T
        return np.bincount(text_indices), intersection_sizes


def _find_run_ends(*columns: np.ndarray) -> np.ndarray:
    starts, lengths = runs(*columns)
    return np.repeat(starts + lengths, lengths)


def _filter_first_band_matches(
    bands: np.ndarray, tile_band: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs whose first matching band is the tile's band, so each pair is evaluated in only one tile."""
    is_first_match = (bands[left] == bands[right]).argmax(axis=1) == tile_band[left]
    return left[is_first_match], right[is_first_match]


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's connected component, given the edges ``(left, right)``."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
