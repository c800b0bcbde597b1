"""Co-occurrence and set-similarity searches that avoid generating all pairs within large groups."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators import ordered
from playmart.operators.joins import skew_aware_join
from playmart.operators.ranking import top_per_group
from playmart.session import materialize, materialize_and_measure

BLOCK_ROWS = 256

_SIGNATURE_WORDS = 4


def top_cooccurring_items(
    basket_items: DataFrame, k: int, large_basket_threshold: int = BLOCK_ROWS
) -> DataFrame:
    """Return the top ``k`` co-occurring items for each item, given distinct (``basket``, ``item``) rows.

    Pairs in small baskets are counted directly. Baskets larger than ``large_basket_threshold`` are never expanded
    into pairs, however many there are. Each is encoded as one bit in a per-item bitmask, so the number of large
    baskets two items share is a bit count. See :func:`_large_basket_candidates` for pairs that co-occur only in
    large baskets.

    Returns:
        ``item``, ``rank``, ``partner``, ``shared`` (basket count) and ``jaccard``. Ties go to the smallest partner.
    """
    basket_items = materialize(basket_items)
    largest_first = [F.desc("count"), "basket"]
    large_basket_sizes = (
        basket_items.groupBy("basket")
        .count()
        .filter(f"count > {large_basket_threshold}")
    )
    large_baskets, metrics = materialize_and_measure(
        large_basket_sizes.select(
            "basket",
            (F.row_number().over(Window.orderBy(*largest_first)) - 1).alias("bit"),
        ),
        giants=F.count("*"),
    )
    if metrics["giants"]:
        counts = _count_pairs_with_large_baskets(
            basket_items, large_baskets, metrics["giants"], k
        )
    else:
        counts = _count_pairs(basket_items)

    top_pairs = top_per_group(
        counts, ["item"], [F.desc("shared"), "partner"], k, "rank"
    )
    totals = basket_items.groupBy("item").agg(F.expr("count(*) AS baskets"))
    with_totals = skew_aware_join(
        top_pairs.join(totals, "item"),
        totals.toDF("partner", "partner_baskets"),
        "partner",
    )
    return with_totals.selectExpr(
        "item",
        "rank",
        "partner",
        "shared",
        "shared / (baskets + partner_baskets - shared) AS jaccard",
    )


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    pairs = _blocked_join(
        basket_items,
        basket_items.withColumnRenamed("item", "partner"),
        "basket",
        "partner",
    )
    counts = pairs.filter("item < partner").groupBy("item", "partner").count()
    return counts.selectExpr(
        "stack(2, item, partner, partner, item) AS (item, partner)", "count AS shared"
    )


def _count_pairs_with_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, num_large_baskets: int, k: int
) -> DataFrame:
    item_bits = materialize(
        skew_aware_join(basket_items, large_baskets, "basket").select("item", "bit")
    )
    words = item_bits.groupBy("item", F.expr("bit >> 6 AS word")).agg(
        F.expr("bit_or(shiftleft(1L, bit & 63)) AS bits")
    )
    word_maps = words.groupBy("item").agg(
        F.expr("map_from_entries(collect_list(struct(word, bits))) AS words")
    )
    mask_sql = f"transform(sequence(0, {(num_large_baskets - 1) >> 6}), word -> coalesce(try_element_at(words, word), 0)) AS mask"
    masks = materialize(word_maps.selectExpr("item", mask_sql))
    small_basket_counts = _count_pairs(
        skew_aware_join(basket_items, large_baskets, "basket", "left_anti")
    )
    candidates = small_basket_counts.unionByName(
        _large_basket_candidates(
            skew_aware_join(item_bits, masks, "item"), k
        ).withColumn("shared", F.lit(0))
    )
    pairs = candidates.groupBy("item", "partner").agg(F.sum("shared").alias("shared"))
    with_masks = skew_aware_join(
        skew_aware_join(pairs, masks, "item", "left"),
        masks.toDF("partner", "partner_mask"),
        "partner",
        "left",
    )
    return with_masks.selectExpr(
        "item",
        "partner",
        f"shared + coalesce({_common_bit_count_sql('mask')}, 0) AS shared",
    )


def _common_bit_count_sql(mask_col: str) -> str:
    return f"aggregate(zip_with({mask_col}, partner_{mask_col}, (a, b) -> bit_count(a & b)), 0, (total, bits) -> total + bits)"


def _large_basket_candidates(item_bits: DataFrame, k: int) -> DataFrame:
    """Return the pairs that can reach the top ``k`` on large baskets alone, at most ``k + 1`` per item and basket.

    Bits are numbered from the largest basket. At the smallest large basket a pair shares, its count depends only
    on the two masks up to that bit (the ``prefix``). Items with equal prefixes form an equivalence class, so each
    class is probed once and contributes only its smallest items. The largest basket is a single class.
    """
    last_word_sql = "mask[bit >> 6] & shiftrightunsigned(-1L, 63 - (bit & 63))"
    item_prefixes = item_bits.selectExpr(
        "item",
        "bit",
        f"array_append(slice(mask, 1, bit >> 6), {last_word_sql}) AS prefix",
    )
    representatives = top_per_group(item_prefixes, ["prefix"], ["item"], k + 1, "place")
    probes = representatives.filter("place = 1").select("bit", "prefix")
    partners = representatives.selectExpr(
        "bit", "prefix AS partner_prefix", "item AS partner"
    )
    pairs = _blocked_join(probes, partners, "bit", "partner")
    top_partners = top_per_group(
        pairs,
        ["prefix"],
        [-F.expr(_common_bit_count_sql("prefix")), "partner"],
        k + 1,
        "place",
    )
    candidates = skew_aware_join(
        item_prefixes, top_partners.select("prefix", "partner"), "prefix"
    )
    return candidates.filter("item <> partner").select("item", "partner")


def similar_sets(
    sets: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    rows_per_slice: int = ordered.ROWS_PER_SLICE,
) -> DataFrame:
    """Return all owner pairs whose sets meet a Jaccard threshold, given distinct (``owner``, ``item``) rows.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008): similar
    sets must share one of their rarest items, so their frequent items generate no candidates. Size, position and
    256-bit signature filters then prune almost all remaining pairs in the join. No filter causes false negatives.

    Returns:
        ``lesser`` and ``greater`` owner, ``shared`` (item count) and ``jaccard``.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    word_cols = [f"word_{i}" for i in range(_SIGNATURE_WORDS)]
    sets = materialize(sets.withColumn("hash", F.xxhash64("item")))
    signature_exprs = [
        f"bit_xor(if(pmod(hash >> 6, {len(word_cols)}) = {i}, shiftleft(1L, int(hash & 63)), 0L)) AS {word}"
        for i, word in enumerate(word_cols)
    ]
    owners = (
        sets.groupBy("owner")
        .agg(F.expr("count(*) AS size"), *map(F.expr, signature_exprs))
        .filter(f"size >= {min_size}")
    )
    ranked = _rank_items_by_rarity(
        skew_aware_join(sets, owners, "owner"), sets, rows_per_slice
    )
    # ``rest`` counts this item and all later ones: an upper bound on the overlap if this is the first shared item.
    entries = ranked.selectExpr(
        "item", "owner", "size", "size - position + 1 AS rest", *word_cols
    )
    probes = materialize(entries.filter(f"rest * {denominator} >= size * {numerator}"))
    indexed = probes.filter(
        f"rest * {numerator + denominator} >= 2 * size * {numerator}"
    )
    indexed = indexed.toDF("item", *(f"other_{name}" for name in indexed.columns[1:]))

    hamming_distance_sql = " + ".join(
        f"bit_count({word} ^ other_{word})" for word in word_cols
    )
    predicates = [
        "other_size < size OR other_size = size AND other_owner < owner",
        f"least(rest, other_rest) * {numerator + denominator} >= (size + other_size) * {numerator}",
        f"({hamming_distance_sql}) * {numerator + denominator} <= (size + other_size) * {denominator - numerator}",
    ]
    pairs = _blocked_join(probes, indexed, "item", "other_owner").filter(
        " AND ".join(f"({predicate})" for predicate in predicates)
    )
    candidates = pairs.selectExpr(
        "owner", "other_owner", "size + other_size AS sizes"
    ).distinct()
    return _verify_candidates(candidates, sets, threshold)


def probably_similar_sets(
    sets: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    recall: float = 0.98,
    band_size: int = 5,
) -> DataFrame:
    """Approximate :func:`similar_sets` with MinHash LSH banding, so frequent items add no cost.

    Every returned pair is verified exactly. A pair at the threshold is found with probability ``recall``, and more
    similar pairs with higher probability.
    """
    band_match_prob = float(threshold) ** band_size
    num_bands = (
        math.ceil(math.log(1 - recall, 1 - band_match_prob))
        if band_match_prob < 1
        else 1
    )
    sets = materialize(sets)
    hashed = sets.hint("rebalance", "owner").selectExpr(
        "owner", "xxhash64(item) AS hash"
    )
    minhash_sql = ", ".join(
        f"min(xxhash64(hash, band, {seed}))" for seed in range(band_size)
    )
    banded = hashed.withColumn(
        "band", F.explode(F.lit(list(range(num_bands))))
    ).groupBy("owner", "band")
    band_keys = banded.agg(
        F.expr(f"xxhash64({minhash_sql}) AS key"), F.expr("count(*) AS size")
    ).filter(f"size >= {min_size}")
    band_keys = materialize(band_keys.select("key", "owner", "size"))
    pairs = _blocked_join(
        band_keys,
        band_keys.toDF("key", "other_owner", "other_size"),
        "key",
        "other_owner",
    )
    ordered_pairs = pairs.filter(
        "other_size < size OR other_size = size AND other_owner < owner"
    )
    size_filtered = ordered_pairs.filter(
        f"other_size * {threshold.denominator} >= size * {threshold.numerator}"
    )
    candidates = size_filtered.selectExpr(
        "owner", "other_owner", "size + other_size AS sizes"
    ).distinct()
    return _verify_candidates(candidates, sets, threshold)


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    numerator = threshold.numerator
    denominator = threshold.denominator
    smaller_set_items = skew_aware_join(
        candidates, sets.selectExpr("owner AS other_owner", "item"), "other_owner"
    )
    shared_items = skew_aware_join(
        smaller_set_items, sets.select("owner", "item"), ["owner", "item"], "left_semi"
    )
    counts = shared_items.groupBy("owner", "other_owner", "sizes").agg(
        F.expr("count(*) AS shared")
    )
    return counts.filter(
        f"shared * {numerator + denominator} >= sizes * {numerator}"
    ).selectExpr(
        "least(owner, other_owner) AS lesser",
        "greatest(owner, other_owner) AS greater",
        "shared",
        "shared / (sizes - shared) AS jaccard",
    )


def _rank_items_by_rarity(
    sets_with_size: DataFrame, sets: DataFrame, rows_per_slice: int
) -> DataFrame:
    """Rank each owner's items by ascending frequency. Only sets larger than ``rows_per_slice`` are sliced."""
    with_frequency = skew_aware_join(
        sets_with_size,
        sets.groupBy("item").agg(F.expr("count(*) AS frequency")),
        "item",
    )
    slices = F.expr(f"if(size > {rows_per_slice}, frequency * 256 + (hash >> 56), 0)")
    order = ["frequency", "hash", "item"]
    return ordered.with_running_aggregate(
        with_frequency,
        "position",
        F.sum,
        F.lit(1),
        keys=["owner"],
        order=order,
        slices=slices,
    )


def _blocked_join(
    left: DataFrame, right: DataFrame, join_key: str, right_id_col: str
) -> DataFrame:
    """Run a many-to-many join in blocks of about ``BLOCK_ROWS`` right rows per key.

    Such a join can have small inputs but skewed output, which adaptive query execution cannot detect. Hot keys are
    therefore salted: their right rows are hashed into blocks and their left rows are replicated to every block.
    """
    hot_keys = (
        right.groupBy(join_key)
        .agg(F.expr(f"int(ceil(count(*) / {BLOCK_ROWS})) AS blocks"))
        .filter("blocks > 1")
    )
    salted_right = skew_aware_join(right, hot_keys, join_key, "left").selectExpr(
        *right.columns, f"pmod(hash({right_id_col}), coalesce(blocks, 1)) AS block"
    )
    replicated_left = skew_aware_join(left, hot_keys, join_key, "left").selectExpr(
        *left.columns, "explode(sequence(0, coalesce(blocks, 1) - 1)) AS block"
    )
    return replicated_left.join(salted_right, [join_key, "block"]).drop("block")
