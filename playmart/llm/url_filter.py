"""Allow or block URLs using explicit site rules and association rules mined from labelled URLs.

FP-growth finds the frequent token itemsets among blocked URLs. Those with enough support and confidence over all
labelled URLs become rules. An inverted index keys each rule by its rarest token, so a URL is tested only against
the few rules indexed under one of its tokens.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.identity import with_unique_ids
from playmart.operators.joins import skew_aware_join, broadcast_if_small
from playmart.operators.literals import create_literal_df
from playmart.session import materialize, materialize_and_measure, release

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_HOST, _PATH, _QUERY = 1, 2, 3
_RULES_DDL = "tokens string, support double, confidence double"


class SiteRule(NamedTuple):
    """An allow or block rule for paths that start with ``path``, on a host and all of its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z. Empty if missing."""
    return F.translate(
        _extract_url_part(url, _HOST), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return _extract_url_part(url, _PATH)


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct lowercase tokens, prefixed by component, such as ``host:casino`` or ``path:de``."""

    def tokenize(prefix: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize("host", _HOST), tokenize("path", _PATH), tokenize("query", _QUERY)
        )
    )


def apply_site_rules(pages: DataFrame, site_rules: Sequence[SiteRule]) -> DataFrame:
    """Add the ``url``'s ``host`` and ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    Ties between rules of equal length go to the first in the list.
    """
    host, path = F.col("host"), F.col("path")
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))
    parsed = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.9,
    min_count: int = 5,
    max_rule_tokens: int = 3,
    basket_tokens: int = 12,
) -> DataFrame:
    """Mine blocking rules from ``url`` and ``blocked``. Rows with a null in either are ignored; duplicates are counted.

    Args:
        min_support: Minimum fraction of all labelled URLs that a rule must block correctly.
        min_confidence: Minimum fraction of blocked URLs among those that a rule matches.
        min_count: Minimum number of URLs that a rule must block correctly, which matters when there are few labels.
        max_rule_tokens: Maximum number of tokens in a rule.
        basket_tokens: Basket size limit. The cost of FP-growth doubles with each token in a basket, so a URL with
            more tokens is split across several baskets. Does not affect the result.

    Returns:
        Each rule's ``tokens`` (space-separated, rarest first), ``support`` and ``confidence``.
        A rule that is a superset of another is pruned, since it cannot change any verdict. In multi-token rules,
        tokens that occur in exactly the same labelled URLs are represented by the first in sort order.
    """
    tokenized = (
        labelled.select("url", "blocked")
        .dropna()
        .select(url_tokens(F.col("url")).alias("items"), "blocked")
    )
    examples, totals = materialize_and_measure(
        with_unique_ids(tokenized, "example"),
        urls=F.count("*"),
        blocked=F.count_if("blocked"),
    )
    min_hits = max(min_count, math.ceil(min_support * totals["urls"]), 1)
    if totals["blocked"] < min_hits:
        release(examples)
        return create_literal_df(labelled.sparkSession, [], _RULES_DDL)

    count_exprs = [F.count("*").alias("urls"), F.count_if("blocked").alias("hits")]
    postings = examples.selectExpr("example", "blocked", "explode(items) AS token")
    token_counts = postings.groupBy("token").agg(
        *count_exprs, F.expr("bit_xor(xxhash64(example)) AS holders")
    )
    frequent = materialize(token_counts.filter(F.col("hits") >= min_hits))

    # Tokens that qualify as rules on their own are excluded from longer rules.
    is_confident = F.col("hits") / F.col("urls") >= min_confidence
    combinable = (
        frequent.filter(~is_confident)
        .groupBy("urls", "holders")
        .agg(F.min("token").alias("token"))
    )
    baskets, basket_stats = materialize_and_measure(
        _build_baskets(
            skew_aware_join(postings.filter("blocked"), combinable, "token"),
            max_rule_tokens,
            basket_tokens,
        ),
        baskets=F.count("*"),
    )
    mined = (
        FPGrowth(minSupport=(min_hits - 0.5) / max(basket_stats["baskets"], min_hits))
        .fit(baskets)
        .freqItemsets
    )
    combinations = mined.filter(F.size("items").between(2, max_rule_tokens)).select(
        "items"
    )
    itemsets = combinations.union(
        frequent.filter(is_confident).select(F.array("token"))
    )

    itemset_tokens = itemsets.selectExpr("items", "explode(items) AS token")
    rarest_first = F.expr(
        "array_join(sort_array(collect_list(struct(urls, token))).token, ' ') AS tokens"
    )
    candidates = materialize(
        itemset_tokens.join(frequent, "token")
        .groupBy("items")
        .agg(rarest_first)
        .select("tokens")
    )
    rule_stats = (
        _match_rules(examples, candidates)
        .groupBy("tokens")
        .agg(*count_exprs)
        .filter(F.col("hits") >= min_hits)
    )
    rule_stats = rule_stats.selectExpr(
        "tokens", f"hits / {totals['urls']} AS support", "hits / urls AS confidence"
    )
    confident = materialize(rule_stats.filter(F.col("confidence") >= min_confidence))

    supersets = _match_rules(
        confident.selectExpr("tokens AS longer", "split(tokens, ' ') AS items"),
        confident,
    )
    redundant = supersets.filter("longer <> tokens").selectExpr("longer AS tokens")
    rules = materialize(confident.join(redundant, "tokens", "left_anti"))
    release(examples, frequent, baskets, candidates, confident)
    return rules


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Add a ``verdict`` for each ``url``: from a site rule, else ``block`` if a mined rule matches, else ``allow``.

    Adds the columns of :func:`apply_site_rules` and the matching ``mined_rule`` with the highest ``confidence``;
    ties go to the last in sort order. A URL that is null or has no ``://`` gets an empty host and path and is
    allowed. Long URLs are never truncated, duplicate rows are kept, and empty input gives empty output. Other
    columns are preserved unless an output column has the same name.
    """
    urls = pages.select("url").distinct().withColumn("items", url_tokens(F.col("url")))
    best_rules = (
        _match_rules(urls, mined_rules)
        .groupBy("url")
        .agg(F.expr("max(struct(confidence, tokens)) AS best"))
    )
    site_verdicts = apply_site_rules(pages.drop("mined_rule", "confidence"), site_rules)
    joined = skew_aware_join(
        site_verdicts.select("url", F.struct("*").alias("page")),
        best_rules,
        "url",
        "left",
    )
    annotated = joined.selectExpr(
        "page.*", "best.tokens AS mined_rule", "best.confidence"
    )
    return annotated.withColumn(
        "verdict",
        F.coalesce("verdict", F.nvl2("mined_rule", F.lit(BLOCK), F.lit(ALLOW))),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _build_baskets(
    postings: DataFrame, rule_tokens: int, basket_tokens: int
) -> DataFrame:
    """Build bounded ``items`` baskets so that any ``rule_tokens`` tokens of an ``example`` co-occur in at least one.

    An example's tokens are split into groups, and each combination of ``rule_tokens`` groups forms a basket. Most
    URLs produce just one. Extra baskets can only increase an itemset's count, so no frequent itemset is missed.
    """
    group_size = max(basket_tokens // rule_tokens, 1)
    tokens = postings.groupBy("example").agg(
        F.expr("sort_array(collect_list(token)) AS tokens")
    )
    n_groups_sql = f"greatest(int(ceil(size(tokens) / {group_size})), {rule_tokens})"
    baskets = tokens.selectExpr(
        "tokens", "slice(tokens, 1, 0) AS items", "-1 AS chosen"
    )
    for remaining in range(rule_tokens, 0, -1):
        baskets = baskets.withColumn(
            "chosen",
            F.expr(f"explode(sequence(chosen + 1, {n_groups_sql} - {remaining}))"),
        )
        baskets = baskets.withColumn(
            "items",
            F.expr(
                f"concat(items, slice(tokens, chosen * {group_size} + 1, {group_size}))"
            ),
        )
    return baskets.select("items")


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``tokens`` are a subset of the row's ``items``."""
    index = broadcast_if_small(
        rules.withColumn("token", F.substring_index("tokens", " ", 1))
    )
    candidates = skew_aware_join(
        df.withColumn("token", F.explode("items")), index, "token"
    )
    return candidates.filter("size(array_except(split(tokens, ' '), items)) = 0")
