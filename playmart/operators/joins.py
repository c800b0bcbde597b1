"""Join helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
MAX_BROADCAST_HASHES = 2_000_000
FILTER_WORDS = 1 << 20

_ROW_OVERHEAD_BYTES = 48
_FIELD_BYTES = 16


def skew_aware_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can split a hot key across tasks.

    Spark splits a skewed join only if both inputs come directly from a shuffle and nothing downstream relies on
    the join's partitioning. An aggregation on the join key, before or after, silently disables this. Adding a hash
    of the key to the join keys gives the join its own partitioning. Spark still broadcasts a side that turns out
    to be small.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    left_types = dict(left_df.dtypes)
    right_types = dict(right_df.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"the keys {keys} must have the same types on both sides to hash alike"
        )
    # Hashes do not compress, so keep only two bytes per row to limit shuffle size.
    key_hash = F.xxhash64(*keys).bitwiseAND(0xFFFF)
    joined_df = left_df.withColumn("_spread", key_hash).join(
        right_df.withColumn("_spread", key_hash), ["_spread", *keys], how
    )
    return joined_df.drop("_spread")


def prefilter_by_hash(
    df: DataFrame,
    lookup_df: DataFrame,
    columns: Sequence[str],
    num_words: int = FILTER_WORDS,
) -> DataFrame:
    """Keep rows that match ``lookup_df`` on ``columns`` (null-safe), plus false positives, without shuffling ``df``.

    Use this to shrink one side before an exact join. It broadcasts a Bloom filter of at most ``num_words`` 64-bit
    words, so the false positive rate rises with the size of ``lookup_df``. Columns whose types differ between the
    two sides hash differently, so they are left to the exact join.
    """
    types = dict(df.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    hash_cols = [
        f"`{name}`"
        for name in columns
        if name in types and types[name] == lookup_types.get(name)
    ]
    if not hash_cols:
        return df
    digest = F.xxhash64(*hash_cols).alias("_digest")
    word_index = F.expr(f"pmod(shiftright(_digest, 24), {num_words})")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    bloom_filter = (
        lookup_df.select(digest)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    probed_df = df.select("*", digest).join(
        F.broadcast(bloom_filter), word_index == F.col("_word")
    )
    return probed_df.filter(bit_mask.bitwiseAND(F.bitwise_not("_bits")) == 0).drop(
        "_digest", "_word", "_bits"
    )


def null_safe_anti_join(
    left_df: DataFrame,
    right_df: DataFrame,
    columns: Sequence[str],
    max_rows: int | None = None,
) -> DataFrame:
    """Return the rows of ``left_df`` with no match in ``right_df`` on ``columns``, treating nulls as equal.

    An anti-join shuffles its right side no matter how small the left is. If ``max_rows`` indicates a small left side,
    its hashes are broadcast first to filter out non-matching right rows before the shuffle.
    """
    if max_rows is not None and max_rows <= MAX_BROADCAST_HASHES:
        right_types = dict(right_df.dtypes)
        digest = F.expr(
            f"xxhash64({', '.join(f'CAST(`{name}` AS {right_types[name]})' for name in columns)})"
        )
        left_hashes = F.broadcast(left_df.select(digest.alias("_digest")))
        right_df = right_df.join(left_hashes, digest == F.col("_digest"), "left_semi")
    right_keys = right_df.selectExpr(
        *(f"`{name}` AS `_stored_{name}`" for name in columns)
    )
    join_condition = " AND ".join(f"`{name}` <=> `_stored_{name}`" for name in columns)
    return left_df.join(right_keys, F.expr(join_condition), "left_anti")


def broadcast_if_small(
    dimension: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to a flat dimension table if its estimated in-memory size is within the limit.

    A larger dimension is returned without the hint and falls back to a shuffle join.
    """
    return (
        F.broadcast(dimension)
        if estimate_size_in_memory(dimension) <= limit_bytes
        else dimension
    )


def estimate_size_in_memory(df: DataFrame) -> int:
    """Estimate a flat DataFrame's size in bytes with one aggregation. Compressed file sizes greatly understate it."""
    size_exprs = [str(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns))]
    size_exprs += [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
