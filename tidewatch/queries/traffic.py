"""Web traffic queries on clients and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.jobs import batch
from tidewatch.operators.ranking import diff_rankings
from tidewatch.plans import traffic
from tidewatch.session import scratch_folder
from tidewatch.sources import lines
from tidewatch.sources.tables import ACCESS_LOG_LINES, WEB_REQUESTS


def hot_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three clients per one-minute sliding window in the raw access log and write them to a table."""
    return batch.rank_traffic(
        ACCESS_LOG_LINES.load(spark, data_dir), scratch_folder(spark, "hot-traffic")
    )


def hot_traffic_clock_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy 12-hour parser's traffic rankings and return the incorrect ranks with their corrections."""
    log_lines = ACCESS_LOG_LINES.load(spark, data_dir)
    legacy_rankings = batch.rank_traffic(
        log_lines, scratch_folder(spark, "legacy-traffic"), noon_as_midnight=True
    )
    correct_rankings = traffic.hot_traffic(
        lines.valid(lines.parse_access_log(log_lines))
    )
    return diff_rankings(
        correct_rankings, legacy_rankings, "ip", prefix="legacy_", how="full"
    )


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three most requested URLs per one-minute sliding window in the raw access log."""
    requests = lines.valid(
        lines.parse_access_log(ACCESS_LOG_LINES.load(spark, data_dir))
    )
    return traffic.hot_traffic(requests, key="url")


def hot_client_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most requested URL for each of the top three clients per one-minute sliding window."""
    return traffic.hot_client_top_pages(WEB_REQUESTS.events(spark, data_dir))


def client_rate_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a client sustained at least 30 requests per minute."""
    return traffic.rate_episodes(WEB_REQUESTS.events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between URLs requested consecutively by the same client."""
    return traffic.page_transitions(WEB_REQUESTS.events(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each URL by its importance in the page transition graph."""
    return traffic.page_importance(WEB_REQUESTS.events(spark, data_dir))
