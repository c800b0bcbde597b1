"""Predict whether users will upgrade or churn in the next four weeks.

Models are trained on features as of four weeks before the cutoff, whose labels are fully observed by the cutoff.
This prevents leakage: no data at or after the cutoff affects a score.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import DAY_MS, date_to_millis
from playmart.operators.literals import create_literal_df
from playmart.plans.star import IS_PLAY, drop_nulls
from playmart.session import materialize

SPAN_DAYS = 28
SPAN_MS = SPAN_DAYS * DAY_MS

# Aggregates over a user's events before the as-of time. ``age`` is an event's age in whole days and ``recent``
# flags events in the lookback window. Shares are smoothed toward zero for users with few events.
FEATURES = {
    "plays": f"ln(1 + count_if(recent AND {IS_PLAY}))",
    "plays_last_week": f"ln(1 + count_if(age < 7 AND {IS_PLAY}))",
    "active_days": "ln(1 + bit_count(bit_or(if(recent, shiftleft(1L, int(age)), 0L))))",
    "days_away": f"double(least(min(age), {SPAN_DAYS}))",
    "plan_views": "ln(1 + count_if(recent AND page = 'Plans'))",
    "paid_share": "count_if(recent AND level = 'paid') / (10 + count_if(recent))",
    **{
        f"{page.lower()}_share": f"count_if(recent AND page = '{page}') / (10 + count_if(recent))"
        for page in ("Plans", "Advert", "Like", "Error")
    },
}


@dataclass(frozen=True)
class PredictionTarget:
    """Definition of a binary prediction target.

    Attributes:
        name: Name of the label column.
        eligible: SQL aggregate over a user's past events that determines whether the user is eligible.
        event: SQL predicate on an event in the label window.
        expected: If true, the label is positive when a matching event occurs; if false, when none does.
    """

    name: str
    eligible: str
    event: str
    expected: bool


UPGRADE = PredictionTarget(
    "upgraded",
    eligible="max_by(level, struct(ts, event_id)) FILTER (WHERE level IS NOT NULL) = 'free'",
    event="level = 'paid'",
    expected=True,
)
LAPSE = PredictionTarget(
    "lapsed", eligible=f"any(recent AND {IS_PLAY})", event=IS_PLAY, expected=False
)


def build_examples(
    events: DataFrame, target: PredictionTarget, as_of_ms: int
) -> DataFrame:
    """Build one row per user eligible at ``as_of_ms`` (epoch ms), with features from before it and the label after."""
    user_events = drop_nulls(events, "userid", "ts").withColumnRenamed(
        "userid", "user_id"
    )
    past_events = user_events.filter(f"ts < {as_of_ms}").selectExpr(
        "*",
        f"({as_of_ms} - 1 - ts) div {DAY_MS} AS age",
        f"ts >= {as_of_ms - SPAN_MS} AS recent",
    )
    aggregates = {**FEATURES, "eligible": target.eligible}
    user_features = past_events.groupBy("user_id").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    label_events = user_events.filter(
        f"ts >= {as_of_ms} AND ts < {as_of_ms + SPAN_MS} AND {target.event}"
    )
    users_with_event = label_events.selectExpr("user_id", "true AS seen").distinct()
    label_expr = f"(seen IS NOT NULL) = {target.expected} AS {target.name}"
    return (
        user_features.filter("eligible")
        .join(users_with_event, "user_id", "left")
        .selectExpr("user_id", *FEATURES, label_expr)
    )


def train(events: DataFrame, target: PredictionTarget, cutoff: date) -> PipelineModel:
    """Fit a regularised logistic regression on the last label window before the cutoff."""
    examples = build_examples(events, target, date_to_millis(cutoff) - SPAN_MS)
    training_df = examples.selectExpr(*FEATURES, f"double({target.name}) AS label")
    # One all-zero example per class acts as a prior, so a short or single-class history still produces a model.
    prior = create_literal_df(events.sparkSession, [(0.0,), (1.0,)], "label double")
    prior = prior.selectExpr(*(f"0D AS {name}" for name in FEATURES), "label")
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.02),
    ]
    return Pipeline(stages=stages).fit(materialize(training_df.unionByName(prior)))


def score(
    model: PipelineModel, events: DataFrame, target: PredictionTarget, cutoff: date
) -> DataFrame:
    """Return ``user_id``, the label observed so far, and the predicted probability ``score`` as of the cutoff.

    The coefficients are inlined into a column expression, so neither vectors nor the model are sent to the executors.
    """
    assembler, regression = model.stages
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(assembler.getInputCols(), regression.coefficients)
    ]
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(regression.intercept))))
    return build_examples(events, target, date_to_millis(cutoff)).select(
        "user_id", target.name, probability.alias("score")
    )
