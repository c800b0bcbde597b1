"""Song recommendations based on a mixture of artist communities.

Artists are clustered into communities by shared audience. Each user is modelled as a mixture of communities, and
each community has a song ranking. A song's score is the user's affinity for its community times its listening share
in that community. Ranks are precomputed, so the top unplayed songs are found without scoring every user-song pair.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators import ordered
from playmart.operators.joins import skew_aware_join
from playmart.operators.ranking import top_per_group
from playmart.plans.affinity import detect_audience_communities
from playmart.plans.star import drop_nulls
from playmart.session import run_concurrently, materialize

# Pseudo-count, in songs, that smooths each user's affinities toward global popularity.
GLOBAL_PRIOR_SONGS = 2

_RANKS_PER_ROW = 1024


@dataclass(frozen=True)
class RecommenderModel:
    """A trained recommender. A ``taste`` is either a community or ``general``, which covers all songs.

    Attributes:
        rankings: ``taste``, ``song_id``, its 1-based rank ``place`` and its listening ``share`` within the taste.
        affinities: ``user_id``, ``taste``, the user's ``affinity`` and the number of songs ``played`` in that taste.
    """

    rankings: DataFrame
    affinities: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RecommenderModel:
        return cls(
            spark.read.parquet(f"{path}/rankings"),
            spark.read.parquet(f"{path}/affinities"),
        )

    def save(self, path: str) -> None:
        def write_table(name: str) -> None:
            getattr(self, name).write.parquet(f"{path}/{name}")

        list(
            run_concurrently(
                self.rankings.sparkSession, write_table, ["rankings", "affinities"]
            )
        )


def build_listening_history(facts: DataFrame) -> DataFrame:
    """Return distinct (user, song, artist) rows, materialized because training and inference read them repeatedly."""
    return materialize(
        drop_nulls(facts, "user_id", "song_id")
        .select("user_id", "song_id", "artist_id")
        .distinct()
    )


def train(history: DataFrame) -> RecommenderModel:
    song_artist_communities = skew_aware_join(
        history.select("song_id", "artist_id").distinct(),
        detect_audience_communities(history),
        "artist_id",
        "left",
    )
    song_communities = song_artist_communities.groupBy("song_id").agg(
        F.min("community").alias("community")
    )
    taste_expr = (
        "explode(array_compact(array('general', 'like ' || community))) AS taste"
    )
    interactions = skew_aware_join(
        history.select("user_id", "song_id").distinct(), song_communities, "song_id"
    )
    interactions = materialize(
        interactions.selectExpr("user_id", "song_id", taste_expr)
    )

    listener_counts = interactions.groupBy("taste", "song_id").agg(
        F.expr("-count(*) AS minus_listeners")
    )
    order = ["minus_listeners", "song_id"]
    slices = ordered.sampled_slices(listener_counts, order)
    ranked_songs = ordered.with_running_aggregate(
        listener_counts,
        "place",
        F.sum,
        F.lit(1),
        keys=["taste"],
        order=order,
        slices=slices,
    )
    rankings = skew_aware_join(
        ranked_songs, interactions.groupBy("taste").count(), "taste"
    ).selectExpr("taste", "place", "song_id", "-minus_listeners / count AS share")

    played_counts = interactions.groupBy("user_id", "taste").agg(
        F.expr("count(*) AS played")
    )
    user_totals = played_counts.filter("taste = 'general'").selectExpr(
        "user_id", "played AS total"
    )
    affinity_expr = f"if(taste = 'general', {GLOBAL_PRIOR_SONGS}, played) / (total + {GLOBAL_PRIOR_SONGS}) AS affinity"
    return RecommenderModel(
        rankings,
        skew_aware_join(played_counts, user_totals, "user_id").selectExpr(
            "user_id", "taste", "played", affinity_expr
        ),
    )


def recommend(model: RecommenderModel, history: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` unplayed songs as ``user_id``, ``rec_rank``, ``song_id``, ``score``.

    The first ``played + k`` ranks of a taste always contain its top ``k`` unplayed songs, so the result is exact
    and the candidate set grows only linearly with the history.
    """
    rank_ranges = model.affinities.selectExpr(
        "*", f"explode(sequence(1L, played + {k}, {_RANKS_PER_ROW})) AS first_place"
    )
    last_rank_expr = f"least(first_place + {_RANKS_PER_ROW - 1}, played + {k})"
    candidate_ranks = rank_ranges.selectExpr(
        "user_id",
        "taste",
        "affinity",
        f"explode(sequence(first_place, {last_rank_expr})) AS place",
    )
    candidates = skew_aware_join(candidate_ranks, model.rankings, ["taste", "place"])
    unplayed = candidates.join(history, ["user_id", "song_id"], "left_anti")
    scored = unplayed.groupBy("user_id", "song_id").agg(
        F.expr("max(affinity * share) AS score")
    )
    top_songs = top_per_group(
        scored, ["user_id"], [F.desc("score"), "song_id"], k, "rec_rank"
    )
    return top_songs.select("user_id", "rec_rank", "song_id", "score")
