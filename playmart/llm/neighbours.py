"""Approximate maximum inner product search using collision counting, based on QALSH (Huang et al., 2015).

Each hash function is a single random projection, stored as a sorted array. A vector collides with a query if its
projection falls in a window centred on the query's. Vectors with enough collisions become candidates and are scored
exactly. If the top candidates are not yet within the search radius, the windows are widened over the same arrays
(virtual rehashing).

Vectors are hash-partitioned into shards by id, so duplicate vectors do not cause skew. Each query block is searched
against every shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.frames import deduplicate_by_key
from playmart.operators.ranking import top_per_group
from playmart.session import materialize_and_measure

_MAX_VALUES = 1 << 21
_QUERIES_PER_BATCH = 16
_INITIAL_RADIUS = 0.25
_RADIUS_GROWTH_FACTOR = 2.0

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class LshConfig:
    """Configuration for the LSH index.

    Attributes:
        projections: Number of random projections. More projections make candidate selection more precise.
        miss_rate: Approximate false negative rate for a vector at the search radius. It is lower for closer vectors.
        shard_rows, block_rows: Target number of vectors and queries per task; reduced for high-dimensional vectors.
    """

    projections: int = 128
    miss_rate: float = 0.1
    shard_rows: int = 8192
    block_rows: int = 1024
    seed: int = 0

    @property
    def threshold(self) -> int:
        """Minimum collision count for a vector to become a candidate.

        A window's half-width is one standard deviation of the projected distance to a vector at the search radius.
        """
        p = 2 * NormalDist().cdf(1) - 1
        n = self.projections
        return math.floor(
            NormalDist(n * p, math.sqrt(n * p * (1 - p))).inv_cdf(self.miss_rate)
        )

    def directions(self, dimension: int) -> np.ndarray:
        """Sample Gaussian projection vectors, orthogonalized in groups to reduce the variance of collision counts."""
        rng = np.random.default_rng(self.seed)
        group_size = min(dimension, self.projections)
        bases = [
            np.linalg.qr(rng.normal(size=(dimension, group_size)))[0].T
            for _ in range(0, self.projections, group_size)
        ]
        return np.vstack(bases)[: self.projections] * np.sqrt(
            rng.chisquare(dimension, (self.projections, 1))
        )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, config: LshConfig = LshConfig()
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each query, or all vectors if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id or
    a vector of a different dimension. Rows are dropped if the id is null, or if the embedding is null, empty, all
    zeros, or contains a null or non-finite value. Rows are deduplicated by id, keeping the greatest embedding.
    If either input is empty, so is the result.

    Returns:
        ``query_id``, a 1-based ``rank`` with ties broken by ascending id, ``vec_id``, and ``score``, the
        double-precision inner product of the original vectors.
    """
    vectors, n_shards = _prepare_vectors(vectors, config.shard_rows)
    queries, n_blocks = _prepare_vectors(queries, config.block_rows)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            _IndexShard(shard, config).search(block, k)
            if len(shard) and len(block)
            else _NEIGHBOURS_SCHEMA.empty_table()
        )

    group_keys = ["dimension", "shard", "block"]
    shards = _shard_and_replicate(
        vectors, "shard", n_shards, "block", n_blocks
    ).groupBy(*group_keys)
    blocks = _shard_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy(*group_keys)
    candidates = shards.cogroup(blocks).applyInArrow(
        search, from_arrow_schema(_NEIGHBOURS_SCHEMA)
    )
    top_k = top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(rows: DataFrame, rows_per_shard: int) -> tuple[DataFrame, int]:
    """Materialize the valid, deduplicated vectors and return them with the required number of shards."""
    typed = rows.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    valid = typed.where(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    )
    materialized, metrics = materialize_and_measure(
        deduplicate_by_key(valid, ["vec_id"], "embedding"),
        vectors=F.count("*"),
        values=F.sum(F.size("embedding")),
    )
    return (
        materialized,
        max(
            metrics["vectors"] // rows_per_shard,
            (metrics["values"] or 0) // _MAX_VALUES,
        )
        + 1,
    )


def _shard_and_replicate(
    rows: DataFrame, shard_col: str, n_shards: int, replica_col: str, n_replicas: int
) -> DataFrame:
    return rows.selectExpr(
        "*",
        "size(embedding) AS dimension",
        f"pmod(xxhash64(vec_id), {n_shards}) AS {shard_col}",
        f"explode(sequence(0L, {n_replicas - 1}L)) AS {replica_col}",
    )


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )


class _IndexShard:
    """An in-memory index of sorted projections for one shard of vectors.

    Vectors are scaled into the unit ball and mapped onto the unit sphere by appending one coordinate (Neyshabur and
    Srebro, 2015). This reduces maximum inner product search to nearest neighbour search for a normalized query.
    """

    def __init__(self, rows: pa.Table, config: LshConfig) -> None:
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_embedding_matrix(rows)
        self._threshold = config.threshold
        scaled = self._vectors / np.abs(self._vectors).max()
        self._points = scaled / np.linalg.norm(scaled, axis=1).max()
        extra_coord = np.sqrt((1 - np.square(self._points).sum(axis=1)).clip(min=0))
        self._directions = config.directions(scaled.shape[1] + 1)
        projected = self._directions @ np.column_stack([self._points, extra_coord]).T
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._places = np.empty(order.shape, np.min_scalar_type(len(rows)))
        np.put_along_axis(self._places, order, np.arange(len(rows)), axis=1)

    def search(self, block: pa.Table, k: int) -> pa.Table:
        query_ids = block["vec_id"].to_numpy()
        queries = _to_embedding_matrix(block)
        unit_queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        unit_queries /= np.linalg.norm(unit_queries, axis=1, keepdims=True)
        centres = self._directions[:, :-1] @ unit_queries.T

        seen = query_ids[:, None] == self._ids
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(block)
        radii = np.full(len(block), _INITIAL_RADIUS)
        is_active = np.ones(len(block), bool)
        while len(active := np.flatnonzero(is_active)):
            for i, collisions in zip(
                active, self._collisions(centres[:, active], radii[active]), strict=True
            ):
                candidates = np.flatnonzero((collisions >= self._threshold) > seen[i])
                seen[i, candidates] = True
                rows, _ = top_k[i] = self._verify(queries[i], candidates, *top_k[i], k)
                kth_distance = (
                    math.sqrt(abs(2 - 2 * self._points[rows[-1]] @ unit_queries[i]))
                    if len(rows) == k
                    else math.inf
                )
                is_active[i] = kth_distance > radii[i] and not seen[i].all()
                radii[i] = min(_RADIUS_GROWTH_FACTOR * radii[i], kth_distance)

        rows, scores = (np.concatenate(parts) for parts in zip(*top_k, strict=True))
        result_query_ids = np.repeat(
            query_ids, [len(neighbours) for neighbours, _ in top_k]
        )
        return pa.table(
            [result_query_ids, self._ids[rows], scores], schema=_NEIGHBOURS_SCHEMA
        )

    def _collisions(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each query's collision counts: the number of its windows that contain each vector."""
        starts, widths = np.empty((2, *centres.shape, 1), self._places.dtype)
        for values, centre, start, width in zip(
            self._sorted, centres, starts, widths, strict=True
        ):
            start[:, 0] = np.searchsorted(values, centre - radii, "left")
            width[:, 0] = np.searchsorted(values, centre + radii, "right") - start[:, 0]
        for batch_start in range(0, len(radii), _QUERIES_PER_BATCH):
            batch = slice(batch_start, batch_start + _QUERIES_PER_BATCH)
            counts = np.zeros(
                (len(radii[batch]), len(self._ids)),
                np.min_scalar_type(len(self._places)),
            )
            for ranks, start, width in zip(
                self._places, starts[:, batch], widths[:, batch], strict=True
            ):
                # Ranks are unsigned, so those below the window start wrap around and also fail the comparison.
                counts += (ranks - start < width).view(np.uint8)
            yield from counts

    def _verify(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the new candidates exactly and return the updated top ``k`` row indices and scores."""
        rows = np.append(rows, candidates)
        scores = np.append(scores, (self._vectors[candidates] * query).sum(axis=1))
        top_k = np.lexsort((self._ids[rows], -scores))[:k]
        return rows[top_k], scores[top_k]
