"""Predict the failure risk of login attempts so that high-risk attempts can be challenged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import seconds_between
from tidewatch.models.training import fit_logistic_regression, compute_training_cutoff
from tidewatch.operators.rows import all_not_null
from tidewatch.operators.timeline import Timeline, previous_value, sum_before
from tidewatch.plans.logins import is_failure, is_success
from tidewatch.session import materialize

# Grouping keys for the login history features. Attempts with a null IP form a single group.
_HISTORY_KEYS = ("user_id", "ip")
# Age at which the previous attempt's recency weight decays to 0.5.
_RECENCY_HALF_WEIGHT_SECONDS = 30


def predict_login_failures(logins: DataFrame) -> DataFrame:
    """Train on attempts up to the training cutoff, then score each later attempt from its prior history.

    Returns `seq`, `user_id`, the actual outcome `failed`, and the predicted failure `risk`.
    """
    valid_logins = logins.filter(
        all_not_null("user_id") & (is_failure() | is_success())
    )
    attempts = valid_logins.withColumn("failed", is_failure()).drop("event_type")
    for key in _HISTORY_KEYS:
        history = {
            f"{key}_last": previous_value(F.struct("ts", "failed")),
            f"{key}_failures": sum_before(F.col("failed").cast("long")),
            f"{key}_successes": sum_before((~F.col("failed")).cast("long")),
        }
        attempts = materialize(Timeline.of(attempts, [key]).scan(**history).rows)

    cutoff = compute_training_cutoff(valid_logins)
    features = [feature for key in _HISTORY_KEYS for feature in _build_features(key)]
    risk = fit_logistic_regression(
        attempts.filter(F.col("ts") <= cutoff), features, F.col("failed")
    )
    return attempts.filter(F.col("ts") > cutoff).select(
        "seq", "user_id", "failed", risk.alias("risk")
    )


def _build_features(key: str) -> list[Column]:
    last_attempt, failures, successes = (
        F.col(f"{key}_{suffix}") for suffix in ("last", "failures", "successes")
    )
    last_failed = F.zeroifnull(last_attempt["failed"].cast("int"))
    recency = F.zeroifnull(
        1
        / (1 + seconds_between(last_attempt["ts"], "ts") / _RECENCY_HALF_WEIGHT_SECONDS)
    )
    failure_log_odds = F.log((failures + 0.5) / (successes + 1.5))
    return [
        last_attempt.isNull(),
        last_failed,
        recency,
        last_failed * recency,
        failure_log_odds,
    ]
