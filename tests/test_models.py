"""Test model output rows, accuracy on held-out events, and the absence of temporal data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    at,
    behavior,
    connect_duckdb,
    make_df,
    logins,
    requests,
    rows_of,
)
from tidewatch.models.cart_risk import predict_cart_timeouts
from tidewatch.models.client_segments import PROFILE_FEATURES, segment_clients
from tidewatch.models.login_risk import predict_login_failures
from tidewatch.models.recommendations import recommend_items
from tidewatch.models.training import compute_training_cutoff
from tidewatch.models.view_forecast import forecast_views
from tidewatch.queries import models, models_sql, traffic, traffic_sql
from tidewatch.queries.common_sql import REQUESTS
from tidewatch.sources.tables import BEHAVIOR_EVENTS, LOGIN_EVENTS

# Maps each query to (reference SQL for non-prediction columns, prediction column, prediction upper bound).
PREDICTIONS = {
    models.item_view_forecast: (models_sql.HELD_OUT_ITEM_HOURS, "forecast", 1e18),
    models.cart_timeout_model: (models_sql.HELD_OUT_CARTS, "risk", 1),
    models.login_failure_model: (models_sql.HELD_OUT_LOGINS, "risk", 1),
    models.client_segments: (models_sql.CLIENT_PROFILES, "segment", 4),
}


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_same_predictions(first, second, keys, prediction_col):
    first, second = rows_of(first, *keys, prediction_col), rows_of(
        second, *keys, prediction_col
    )
    assert len(first) > 100
    assert [row[:-1] for row in first] == [row[:-1] for row in second]
    assert [row[-1] for row in first] == pytest.approx(
        [row[-1] for row in second], abs=1e-6
    )


def get_median_time(df, time_col):
    return sorted(row[0] for row in df.select(time_col).collect())[df.count() // 2]


@pytest.mark.parametrize("query", PREDICTIONS)
def test_models_handle_edge_case_data(spark, awkward_dir, sliced, query):
    sql, prediction_col, upper_bound = PREDICTIONS[query]
    result = query(spark, awkward_dir)
    assert assert_matches_sql(result.drop(prediction_col), sql, awkward_dir) > 0
    assert all(
        0 <= value <= upper_bound for (value,) in rows_of(result, prediction_col)
    )


@pytest.mark.parametrize(
    ("seconds", "cutoff"),
    [([5], 5), ([1, 2, 3, 90_000, 90_001], 90_000), ([1, 1, 1, 1, 2, 3], 2)],
)
def test_training_cutoff_is_exact(spark, seconds, cutoff):
    events = make_df(spark, [(at(second),) for second in seconds], "ts TIMESTAMP")
    assert events.select(compute_training_cutoff(events)).first()[0] == at(cutoff)


def test_view_forecast(spark, data_dir):
    result = models.item_view_forecast(spark, data_dir)
    assert_matches_sql(
        result.drop("forecast"), models_sql.HELD_OUT_ITEM_HOURS, data_dir
    )
    logs = np.log1p(result.select("cnt", "next_cnt", "forecast").toPandas())
    assert np.linalg.norm(logs.forecast - logs.next_cnt) <= 0.56 * np.linalg.norm(
        logs.cnt - logs.next_cnt
    )

    cutoff = get_median_time(result, "window_end")
    perturbed_item_id = F.when(F.col("ts") >= cutoff, F.col("item_id") % 7).otherwise(
        F.col("item_id")
    )
    perturbed = forecast_views(
        BEHAVIOR_EVENTS.events(spark, data_dir).withColumn("item_id", perturbed_item_id)
    )
    is_past = F.col("window_end") <= cutoff
    assert_same_predictions(
        result.where(is_past),
        perturbed.where(is_past),
        ["item_id", "window_end"],
        "forecast",
    )


def test_cart_risk(spark, data_dir):
    result = models.cart_timeout_model(spark, data_dir)
    assert_matches_sql(result.drop("risk"), models_sql.HELD_OUT_CARTS, data_dir)
    scored = result.toPandas()
    assert compute_roc_auc(scored.risk, scored.timed_out) >= 0.58

    cutoff = get_median_time(result, "carted_at")
    is_past_or_cart = (F.col("ts") <= cutoff) | (F.col("behavior") == "cart")
    perturbed = predict_cart_timeouts(
        BEHAVIOR_EVENTS.events(spark, data_dir).where(is_past_or_cart)
    )
    is_past = F.col("carted_at") <= cutoff
    assert_same_predictions(
        result.where(is_past),
        perturbed.where(is_past),
        ["user_id", "item_id", "carted_at"],
        "risk",
    )


def test_login_risk(spark, data_dir):
    result = models.login_failure_model(spark, data_dir)
    assert_matches_sql(result.drop("risk"), models_sql.HELD_OUT_LOGINS, data_dir)
    scored = result.toPandas()
    assert compute_roc_auc(scored.risk, scored.failed) >= 0.8

    events = LOGIN_EVENTS.events(spark, data_dir)
    held_out = rows_of(events.join(result, "seq", "left_semi"), "ts", "seq")
    past_seqs, flipped_seqs = (
        [seq for _, seq in part] for part in (held_out[:201], held_out[200:])
    )
    opposite_type = F.when(F.col("event_type") == "fail", "success").otherwise("fail")
    perturbed_type = F.when(F.col("seq").isin(flipped_seqs), opposite_type).otherwise(
        F.col("event_type")
    )
    perturbed = predict_login_failures(events.withColumn("event_type", perturbed_type))
    assert_same_predictions(
        *(df.where(F.col("seq").isin(past_seqs)) for df in (result, perturbed)),
        ["seq"],
        "risk",
    )


def test_single_class_training_data_gives_constant_risk(spark):
    events = logins(
        spark,
        [(1, None, "success", second) for second in range(4)] + [(2, None, "fail", 9)],
    )
    assert rows_of(predict_login_failures(events)) == [
        (4, 2, True, pytest.approx(1 / 6))
    ]


def test_client_segments(spark, data_dir):
    clients = models.client_segments(spark, data_dir).toPandas()
    features = np.log1p(clients[list(PROFILE_FEATURES)])
    within_cluster_sse = (
        ((features - features.groupby(clients.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse <= 0.2 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert clients.groupby(list(PROFILE_FEATURES)).segment.nunique().max() == 1


def test_fewer_profiles_than_segments(spark):
    clients = segment_clients(requests(spark, [("a", None, 0), ("b", None, 9)]))
    assert rows_of(clients) == [(ip, 1, 0, 1, 1, 0) for ip in "ab"]


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    seen = defaultdict(set)
    held_out_items = defaultdict(set)
    recommendations = defaultdict(list)
    for user, item, is_held_out in (
        connect_duckdb(data_dir).sql(models_sql.VIEWED_PAIRS).fetchall()
    ):
        (held_out_items if is_held_out else seen)[user].add(item)
    for user, rnk, item in rows_of(models.personal_hot_items(spark, data_dir)):
        recommendations[user].append(item)
        assert rnk == len(recommendations[user])
    viewers = Counter(item for items in seen.values() for item in items)
    assert recommendations.keys() == seen.keys()
    assert all(
        len(set(items) & viewers.keys() - seen[user]) == len(items) == 10
        for user, items in recommendations.items()
    )

    popular_items = sorted(viewers, key=lambda item: (-viewers[item], item))
    baseline = {
        user: [item for item in popular_items if item not in items][:10]
        for user, items in seen.items()
    }

    def count_hits(items_by_user):
        return sum(
            len(held_out_items[user] & set(items))
            for user, items in items_by_user.items()
        )

    def count_distinct_items(items_by_user):
        return len(set().union(*items_by_user.values()))

    assert count_hits(recommendations) >= count_hits(baseline)
    assert count_distinct_items(recommendations) >= 2 * count_distinct_items(baseline)


def test_recommendations_are_top_scoring_unseen_items(spark, sliced):
    rng, catalogue = random.Random(0), range(40)
    category = {item: (1, 1, 2, 3, None)[item % 5] for item in catalogue}
    seen = {
        user: set(rng.sample(catalogue, size))
        for user, size in enumerate((40, 38, 25, 12, 9, 5, 3, 1))
    }
    views = [
        (user, item, category[item], "pv", 0)
        for user, items in seen.items()
        for item in items
    ]
    viewers = Counter(view[1] for view in views)

    def score(user, item):
        category_items = {
            other for other in catalogue if category[other] == category[item]
        }
        user_share = len(seen[user] & category_items) / sum(
            viewers[other] for other in category_items
        )
        return viewers[item] * (user_share + 10 / len(views))

    recommendations = defaultdict(list)
    for user, _, item in rows_of(
        recommend_items(behavior(spark, views + views[:9]), n=4)
    ):
        recommendations[user].append(item)
    for user, items in seen.items():
        top_scores = sorted(
            (score(user, item) for item in catalogue if item not in items), reverse=True
        )[:4]
        assert not items & set(recommendations[user])
        assert [score(user, item) for item in recommendations[user]] == pytest.approx(
            top_scores
        )


def test_page_importance_is_stationary_distribution(spark, awkward_dir):
    conn = connect_duckdb(awkward_dir)
    scores = dict(rows_of(traffic.page_importance(spark, awkward_dir)))
    assert {(url,) for url in scores} == set(
        conn.sql(f"SELECT url FROM {REQUESTS} WHERE url IS NOT NULL").fetchall()
    )
    contributions = Counter()
    for source, target, _, _, share in conn.sql(
        traffic_sql.PAGE_TRANSITIONS
    ).fetchall():
        contributions[target] += 0.85 * share * scores[source]
    teleport_prob = (1 - sum(contributions.values())) / len(scores)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)
    assert scores == pytest.approx(
        {url: contributions[url] + teleport_prob for url in scores}, rel=1e-7
    )
