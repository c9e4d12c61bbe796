"""Shared training utilities: time-based train/test splits and fitted linear models as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidewatch.functions.times import from_epoch, time_slot_index

TRAINING_PERCENT = 80
_REGULARIZATION = 1e-4


def compute_training_cutoff(
    events: DataFrame, percent: int = TRAINING_PERCENT
) -> Column:
    """Return the earliest second with at least `percent` percent of events at or before it, or null if empty.

    Computes the exact percentile without sorting the events: a daily histogram locates the day, then a
    per-second histogram of that day locates the second. The calendar limits each to roughly 100,000 rows.
    """
    daily_counts = _collect_histogram(events, "1 day")
    if not daily_counts:
        return F.lit(None).cast("timestamp")
    rank = -(-percent * sum(day.events for day in daily_counts) // 100)
    day, rank = _locate(daily_counts, rank)
    second, _ = _locate(
        _collect_histogram(
            events.filter(time_slot_index("ts", "1 day") == day), "1 second"
        ),
        rank,
    )
    return from_epoch(F.lit(second))


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return a column expression for the probability that `label` is true."""
    data = _build_training_data(examples, features, label)
    n_total, n_positive = data.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_total):
        return F.lit((n_positive + 1) / (n_total + 2))
    model = LogisticRegression(regParam=_REGULARIZATION, tol=1e-4).fit(data)
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))


def fit_linear_regression(
    examples: DataFrame, features: Sequence[Column], label: Column, default: Column
) -> Column:
    """Fit a linear regression and return a column expression predicting `label`, or `default` for empty input."""
    data = _build_training_data(examples, features, label)
    min_label, max_label = data.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return default if min_label is None else F.lit(min_label)
    return _linear_predictor(
        LinearRegression(regParam=_REGULARIZATION, solver="normal").fit(data), features
    )


def _collect_histogram(events: DataFrame, slot_duration: str) -> list[Row]:
    counts = events.groupBy(time_slot_index("ts", slot_duration).alias("slot")).agg(
        F.count("*").alias("events")
    )
    return sorted(counts.collect())


def _locate(histogram: list[Row], rank: int) -> tuple[int, int]:
    """Return the time slot containing the event at `rank`, and the event's rank within that slot."""
    for slot, n_events in histogram:
        if rank <= n_events:
            return slot, rank
        rank -= n_events
    raise ValueError("the rank lies beyond the last event")


def _build_training_data(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    return examples.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    terms = (
        float(weight) * feature.cast("double")
        for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, F.lit(float(model.intercept)))
