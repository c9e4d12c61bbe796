"""Machine learning queries. Predictive models train on the earliest 80% of events and score the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.models import recommendations
from tidewatch.models.cart_risk import predict_cart_timeouts
from tidewatch.models.client_segments import segment_clients
from tidewatch.models.login_risk import predict_login_failures
from tidewatch.models.view_forecast import forecast_views
from tidewatch.sources.tables import BEHAVIOR_EVENTS, LOGIN_EVENTS, WEB_REQUESTS


def item_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active item's forecast and actual view counts for the next hour."""
    return forecast_views(BEHAVIOR_EVENTS.events(spark, data_dir))


def cart_timeout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart's predicted risk of no purchase within 15 minutes, with the actual outcome."""
    return predict_cart_timeouts(BEHAVIOR_EVENTS.events(spark, data_dir))


def login_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each login attempt's predicted risk of failure, with the actual outcome."""
    return predict_login_failures(LOGIN_EVENTS.events(spark, data_dir))


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster client IPs into five segments and return each IP's traffic profile and segment."""
    return segment_clients(WEB_REQUESTS.events(spark, data_dir))


def personal_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items to each user, excluding items they have already viewed."""
    return recommendations.personal_hot_items(BEHAVIOR_EVENTS.events(spark, data_dir))
