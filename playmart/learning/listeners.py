"""Listener models: churn prediction, upgrade propensity and segmentation by listening times."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import latest
from playmart.functions.times import weekday
from playmart.learning.vectors import cluster
from playmart.operators.relational import count_by, not_null, union_batches
from playmart.plays import (
    CLOSE_ACCOUNT_PAGE,
    CONFIRM_UPGRADE_PAGE,
    UPGRADE_PAGE,
    is_play,
    select_non_null_plays,
)
from playmart.scratch import materialize

DAY_PARTS = ("night", "morning", "afternoon", "evening")

_FEATURE_PAGES = (
    UPGRADE_PAGE,
    CLOSE_ACCOUNT_PAGE,
    "Downgrade",
    "Advert",
    "Error",
    "Help",
)
_RECENT_DAYS = (7, 28)

# Minimum training examples per class. With fewer, a model would only fit noise.
_MIN_EXAMPLES = 5


def _build_user_features(
    events: DataFrame, cutoff: date | None, label_condition: Column
) -> DataFrame:
    """Compute each user's `features`, `plays` and `level` before `cutoff`, plus a `label`.

    The label is true if any event on or after the cutoff matches `label_condition`.
    """
    days_ago = F.datediff(F.lit(cutoff).cast("date"), F.to_date("ts"))
    before_cutoff = days_ago > 0
    is_past_play = before_cutoff & is_play()
    event_count = F.count_if(before_cutoff)
    tenure = F.max(F.when(before_cutoff, days_ago))
    recency = F.coalesce(F.min(F.when(is_past_play, days_ago)), tenure)
    page_views = [
        F.count_if(before_cutoff & (F.col("page") == page)) for page in _FEATURE_PAGES
    ]
    raw_features = [
        tenure,
        recency,
        F.count_if(is_past_play),
        *(F.count_if(is_past_play & (days_ago <= days)) for days in _RECENT_DAYS),
        *page_views,
    ]
    features = [
        *map(F.log1p, raw_features),
        recency / tenure,
        *(count / (event_count + 10) for count in page_views),
    ]
    return (
        not_null(events, "userid", "ts")
        .withColumn("level", F.when(before_cutoff, F.col("level")))
        .groupBy(F.col("userid").alias("user_id"))
        .agg(
            F.array(*features).alias("features"),
            F.count_if(is_past_play).alias("plays"),
            latest("level", by="ts").alias("level"),
            (F.count_if(~before_cutoff & label_condition) > 0).alias("label"),
        )
    )


def cross_fit_probabilities(
    users: DataFrame, num_folds: int = 4, reg_param: float = 0.02
) -> DataFrame:
    """Predict the probability (`chance`) of a true `label` by logistic regression on `features`.

    Users are hashed into folds by id, and each fold is scored by a model trained on the others.
    Out-of-fold scores never depend on a user's own label, so they can be evaluated without leakage.
    """
    users = materialize(
        users.withColumn("fold", F.pmod(F.xxhash64("user_id"), F.lit(num_folds)))
    )
    counts = {
        (fold, label): n
        for fold, label, n in count_by(users, ["fold", "label"]).collect()
    }
    examples = users.withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "target": F.col("label").cast("double"),
        }
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="target",
        predictionCol="chance",
        regParam=reg_param,
        tol=1e-2,
    )

    def score_fold(fold: int) -> DataFrame:
        held_out = F.col("fold") == fold
        minority_class_count = min(
            sum(
                counts.get((other, label), 0)
                for other in range(num_folds)
                if other != fold
            )
            for label in (False, True)
        )
        if minority_class_count < _MIN_EXAMPLES:
            return examples.filter(held_out).withColumn("chance", F.lit(0.5))
        return regression.fit(examples.filter(~held_out)).transform(
            examples.filter(held_out)
        )

    return union_batches(map(score_fold, range(num_folds))).select(
        "user_id", "label", "chance"
    )


def predict_churn(events: DataFrame, cutoff: date | None) -> DataFrame:
    """Return the `risk` and outcome of churn (no later plays) for listeners before `cutoff`."""
    listeners = _build_user_features(events, cutoff, is_play()).filter(
        F.col("plays") > 0
    )
    examples = listeners.select("user_id", "features", (~F.col("label")).alias("label"))
    return cross_fit_probabilities(examples).toDF("user_id", "churned", "risk")


def predict_upgrade(events: DataFrame, cutoff: date | None) -> DataFrame:
    """Return the upgrade probability (`chance`) and outcome for each free-tier user at `cutoff`."""
    users = _build_user_features(events, cutoff, F.col("page") == CONFIRM_UPGRADE_PAGE)
    free_users = users.filter(F.col("level") == "free")
    return cross_fit_probabilities(free_users).toDF("user_id", "upgraded", "chance")


def segment_listeners(events: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster listeners by daypart and weekend play shares; return the shares and `segment`."""
    time_slots = {
        part: F.floor(F.hour("ts") / 6) == index for index, part in enumerate(DAY_PARTS)
    }
    time_slots["weekend"] = weekday("ts").isin(0, 6)
    shares = materialize(
        select_non_null_plays(events, "userid", "ts")
        .groupBy(F.col("userid").alias("user_id"))
        .agg(
            *(
                (F.count_if(in_slot) / F.count("*")).alias(name)
                for name, in_slot in time_slots.items()
            )
        )
    )
    features = shares.withColumn("vector", F.array(*time_slots))
    segmented = cluster(features, num_segments, iterations=100, restarts=3)
    return segmented.select("user_id", *time_slots, F.col("cluster").alias("segment"))
