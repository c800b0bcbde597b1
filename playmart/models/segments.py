"""Segment users by their time-of-day listening patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import DAY_MS, HOUR_MS
from playmart.plans import star
from playmart.plans.measures import play_count
from playmart.session import run_concurrently, materialize, materialize_and_measure

HOURS_PER_BAND = 4
BANDS = [
    f"hours_{start_hour}_{start_hour + HOURS_PER_BAND - 1}"
    for start_hour in range(0, 24, HOURS_PER_BAND)
]

_RESTARTS_PER_ROUND = 3
_MAX_RESTARTS = 21


def build_time_of_day_profiles(events: DataFrame) -> DataFrame:
    """Return each user's total ``plays`` and the share of plays in each UTC hour band."""
    band_expr = f"pmod(ts, {DAY_MS}) div {HOURS_PER_BAND * HOUR_MS} AS band"
    plays = star.plays(events, "userid", "ts").selectExpr(
        "userid AS user_id", band_expr
    )
    shares = [
        F.expr(f"count_if(band = {index}) / count(*) AS {name}")
        for index, name in enumerate(BANDS)
    ]
    return plays.groupBy("user_id").agg(play_count(), *shares)


def segment(events: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each profile a k-means ``segment``. Users are weighted equally, and identical profiles share a segment."""
    profiles = materialize(build_time_of_day_profiles(events))
    features = array_to_vector(F.array(*BANDS))
    points, metrics = materialize_and_measure(
        profiles.groupBy(*BANDS).count(), different=F.count("*")
    )
    if metrics["different"] < 2:
        return profiles.withColumn("segment", F.lit(0))
    model = _fit_best_kmeans(
        points.withColumn("features", features), min(num_segments, metrics["different"])
    )
    return model.transform(profiles.withColumn("features", features)).drop("features")


def summarize_segments(segmented_profiles: DataFrame) -> DataFrame:
    """Return the number of ``users`` and the mean profile for each segment."""
    return segmented_profiles.groupBy("segment").agg(
        F.expr("count(*) AS users"), *(F.avg(name).alias(name) for name in BANDS)
    )


def _fit_best_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Return the lowest-cost model of several restarts, as one run can hit a poor optimum or leave a cluster empty."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            maxIter=100,
            seed=seed,
        ).fit(points)

    for first_seed in range(0, _MAX_RESTARTS, _RESTARTS_PER_ROUND):
        models = run_concurrently(
            points.sparkSession,
            fit,
            range(first_seed, first_seed + _RESTARTS_PER_ROUND),
        )
        valid_models = [
            model
            for model in models
            if sum(size > 0 for size in model.summary.clusterSizes) == num_segments
        ]
        if valid_models:
            return min(valid_models, key=lambda model: model.summary.trainingCost)
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_RESTARTS} starts"
    )
