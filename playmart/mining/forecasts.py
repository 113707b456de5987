"""Predict listener behaviour in the two weeks from a cutoff, using activity in the preceding weeks.

Training examples are built by shifting the cutoff back, so that both their features and their labels
precede the real cutoff. The actual outcome after the real cutoff is returned alongside the score for
evaluation only and does not leak into it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.instants import DAY_MS, period_no
from playmart.model import PLAY_PAGE
from playmart.runtime import materialize_with_metric

HISTORY_DAYS = 28
HORIZON_DAYS = 14

# Maps each count column to the pages whose visits it counts.
COUNTED_PAGES = {
    "plays": (PLAY_PAGE,),
    "likes": ("Like", "AddToList"),
    "dislikes": ("Dislike",),
    "adverts": ("Advert",),
    "troubles": ("Error", "Help"),
    "upgrade_views": ("Upgrade",),
    "upgrades": ("SubmitUpgrade",),
}


@dataclass(frozen=True)
class PredictionTask:
    """A binary classification task, defined in SQL over the columns of :func:`build_listener_features`.

    name: the output column for the actual outcome.
    audience: the predicate that selects eligible listeners among those active in the history window.
    outcome: the label expression, evaluated over the prediction horizon.
    features: the feature expressions.
    training_shifts: the numbers of days to shift the cutoff back for training; each must be at least the horizon.
    """

    name: str
    audience: str
    outcome: str
    features: Sequence[str]
    training_shifts: Sequence[int]

    def __post_init__(self):
        if min(self.training_shifts) < HORIZON_DAYS:
            raise ValueError("training outcomes must lie before the cutoff")


def _smoothed_log_rate(count: str) -> str:
    """Return SQL for the log of ``count`` per event, smoothed for listeners with few events."""
    return f"ln(({count} + 0.5) / (events + 20))"


CHURN = PredictionTask(
    name="churned",
    audience="true",
    outcome="later_events = 0",
    features=(
        "ln(idle_days)",
        "ln(known_days)",
        "ln(active_days)",
        "log1p(recent_days)",
        "ln(events / active_days)",
        "double(ends_free)",
        *map(_smoothed_log_rate, ["likes", "dislikes", "troubles"]),
    ),
    training_shifts=(14,),
)

# Upgrades are rare in any two-week window, so this task trains on several periods.
UPGRADE = PredictionTask(
    name="upgraded",
    audience="ends_free",
    outcome="later_upgrades > 0",
    features=(
        "ln(idle_days)",
        "ln(active_days)",
        "log1p(plays)",
        "log1p(upgrade_views)",
        *map(_smoothed_log_rate, ["upgrade_views", "adverts", "likes"]),
    ),
    training_shifts=(14, 21, 28),
)


def build_listener_features(
    logs: DataFrame, cutoff: datetime, shifts: Sequence[int]
) -> DataFrame:
    """Compute features and ``later_`` outcome counts for each cutoff ``shift`` and listener active before it."""
    cutoff_ms = (cutoff - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
    start_ms = cutoff_ms - (max(shifts) + HISTORY_DAYS) * DAY_MS
    end_ms = cutoff_ms + HORIZON_DAYS * DAY_MS
    events = logs.filter(f"userid IS NOT NULL AND ts >= {start_ms} AND ts < {end_ms}")
    daily = events.groupBy(
        F.col("userid").alias("user_id"),
        period_no(f"ts - {cutoff_ms}", DAY_MS).alias("day"),
    ).agg(
        F.count("*").alias("events"),
        F.max("ts").alias("last_ts"),
        F.expr("max(ts) FILTER (WHERE NOT level <=> 'free') AS last_other_ts"),
        *(
            F.count_if(F.col("page").isin(*pages)).alias(count)
            for count, pages in COUNTED_PAGES.items()
        ),
    )
    shifted = daily.withColumn("shift", F.explode(F.lit(list(shifts)))).selectExpr(
        "*", "-(day + shift) AS age"
    )
    in_window = shifted.filter(f"age <= {HISTORY_DAYS} AND age > {-HORIZON_DAYS}")
    history_filter = "FILTER (WHERE age > 0)"
    horizon_filter = "FILTER (WHERE age <= 0)"
    metrics = {
        **{
            count: f"sum({count}) {history_filter}"
            for count in ["events", *COUNTED_PAGES]
        },
        "active_days": f"count(*) {history_filter}",
        "recent_days": "count_if(age BETWEEN 1 AND 7)",
        "idle_days": f"min(age) {history_filter}",
        "known_days": "max(age)",
        "ends_free": f"NOT max(last_ts) {history_filter} <=> max(last_other_ts) {history_filter}",
        **{
            f"later_{count}": f"coalesce(sum({count}) {horizon_filter}, 0)"
            for count in ["events", "upgrades"]
        },
    }
    aggregates = [F.expr(f"{expr} AS {name}") for name, expr in metrics.items()]
    return (
        in_window.groupBy("user_id", "shift").agg(*aggregates).filter("active_days > 0")
    )


def score_listeners(
    logs: DataFrame, task: PredictionTask, cutoff: datetime
) -> DataFrame:
    """Return the outcome and its predicted probability (``score``) for each eligible listener at ``cutoff`` (UTC).

    The model is a logistic regression, fitted in a few passes by iteratively reweighted least squares. If the
    training data lacks either class, no model is fitted and every listener gets the smoothed base rate.
    """
    examples = build_listener_features(logs, cutoff, [0, *task.training_shifts]).filter(
        task.audience
    )
    label = f"double({task.outcome}) AS label"
    features = f"array({', '.join(task.features)}) AS features"
    examples, train_counts = materialize_with_metric(
        examples.selectExpr("user_id", "shift", label, features),
        "struct(count_if(shift > 0) AS examples, count_if(shift > 0 AND label = 1) AS positives)",
    )
    examples = examples.withColumn("features", array_to_vector("features"))
    scoring_set = examples.filter("shift = 0")
    if 0 < train_counts.positives < train_counts.examples:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, predictionCol="score"
        )
        scored = estimator.fit(examples.filter("shift > 0")).transform(scoring_set)
    else:
        scored = scoring_set.withColumn(
            "score", F.lit((train_counts.positives + 1) / (train_counts.examples + 2))
        )
    return scored.selectExpr("user_id", f"label = 1 AS {task.name}", "score")
