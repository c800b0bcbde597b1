"""Artist similarity, listener similarity and community detection."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.graph import detect_bipartite_communities
from playmart.operators.joins import skew_aware_join
from playmart.operators.similarity import (
    probably_similar_sets,
    similar_sets,
    top_cooccurring_items,
)
from playmart.plans.measures import min_value_per_key
from playmart.plans.star import drop_nulls


def similar_artists(facts: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` artists that share the most sessions with each artist. Exact for sessions of any size."""
    plays = drop_nulls(facts, "user_id", "session_id", "artist_id")
    basket_items = plays.selectExpr(
        "struct(user_id, session_id) AS basket", "artist_id AS item"
    ).distinct()
    return top_cooccurring_items(basket_items, k).selectExpr(
        "item AS artist_id",
        "rank AS similar_rank",
        "partner AS similar_artist_id",
        "shared AS shared_sessions",
        "jaccard",
    )


def similar_listeners(
    facts: DataFrame,
    threshold: Fraction = Fraction(1, 2),
    min_songs: int = 5,
    exact: bool = False,
) -> DataFrame:
    """Return pairs of users whose sets of played songs have a Jaccard similarity of at least ``threshold``.

    The default search may miss a few pairs. ``exact`` finds all of them, at a cost quadratic in the users per song.
    """
    sets = (
        drop_nulls(facts, "user_id", "song_id")
        .selectExpr("user_id AS owner", "song_id AS item")
        .distinct()
    )
    search_fn = similar_sets if exact else probably_similar_sets
    return search_fn(sets, threshold, min_songs).toDF(
        "user_a", "user_b", "shared_songs", "jaccard"
    )


def detect_audience_communities(facts: DataFrame) -> DataFrame:
    """Assign a ``community`` to each ``artist_id`` that has a known listener.

    User-artist edges are weighted by distinct songs played, so repeated plays of one song add no weight.
    """
    user_songs = (
        drop_nulls(facts, "user_id", "artist_id")
        .select("user_id", "artist_id", "song_id")
        .distinct()
    )
    edges = user_songs.groupBy(
        F.expr("artist_id AS node"), F.expr("user_id AS peer")
    ).agg(F.expr("count(*) AS weight"))
    return detect_bipartite_communities(edges).withColumnRenamed("node", "artist_id")


def artist_communities(facts: DataFrame, artists: DataFrame) -> DataFrame:
    """Group artists by shared audience, as a proxy for genre.

    Returns:
        Per artist: ``name``; ``community_id``, the id of the community's highest-degree artist; ``community_size``;
        and ``loyalty``, the share of the artist's listening that comes from the community's own audience.
    """
    members = detect_audience_communities(facts)
    communities = members.groupBy("community").agg(
        F.expr("min_by(artist_id, struct(-degree, artist_id)) AS community_id"),
        F.expr("count(*) AS community_size"),
    )
    with_names = members.join(
        min_value_per_key(artists, "artist_id", "name"), "artist_id", "left"
    )
    return skew_aware_join(with_names, communities, "community").selectExpr(
        "artist_id",
        "name",
        "community_id",
        "community_size",
        "inside / degree AS loyalty",
    )
