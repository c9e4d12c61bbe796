"""Login attack detection and related fraud queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.jobs import batch
from tidewatch.plans import fraud, logins
from tidewatch.session import scratch_folder
from tidewatch.sources.tables import BEHAVIOR_EVENTS, LOGIN_EVENTS, WEB_REQUESTS


def login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the first event of each burst of two or more logins by a user within two seconds."""
    return batch.find_login_bursts(
        LOGIN_EVENTS.events(spark, data_dir), scratch_folder(spark, "bursts")
    )


def login_fail_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return sequences of five failed logins by a user in under ten seconds, the first two consecutive."""
    return batch.find_failure_sequences(
        LOGIN_EVENTS.events(spark, data_dir), scratch_folder(spark, "failures")
    )


def failed_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of two or more failed logins by a user within two seconds."""
    return logins.failure_bursts(LOGIN_EVENTS.events(spark, data_dir))


def adjacent_login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of consecutive failed logins by a user less than ten seconds apart, as an early warning."""
    return logins.adjacent_failures(LOGIN_EVENTS.events(spark, data_dir))


def login_failure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect slow brute-force attacks: runs of five or more consecutive failed logins by a user."""
    return logins.failure_runs(LOGIN_EVENTS.events(spark, data_dir))


def login_alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping five-failure alerts into incidents, so that each attack raises only one ticket."""
    return logins.incidents(LOGIN_EVENTS.events(spark, data_dir))


def password_spray_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs with failed logins on five or more accounts within a one-hour sliding window."""
    return logins.password_sprays(LOGIN_EVENTS.events(spark, data_dir))


def login_success_after_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible account takeovers: successful logins in the 15 minutes after a five-failure alert."""
    return fraud.successes_after_alert(LOGIN_EVENTS.events(spark, data_dir))


def purchases_after_login_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases in the hour after a five-failure alert on the same account."""
    return fraud.purchases_after_alert(
        LOGIN_EVENTS.events(spark, data_dir), BEHAVIOR_EVENTS.events(spark, data_dir)
    )


def login_alerts_from_hot_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-failure alerts from IPs that were among the top three web clients by request count at the time."""
    return fraud.alerts_from_hot_clients(
        LOGIN_EVENTS.events(spark, data_dir), WEB_REQUESTS.events(spark, data_dir)
    )


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into attack rings: connected components linked by repeated failed logins from shared IPs."""
    return fraud.attack_rings(LOGIN_EVENTS.load(spark, data_dir))


def alert_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's hop count to the nearest alerted account, via shared IPs with failed logins."""
    return fraud.exposure_hops(LOGIN_EVENTS.events(spark, data_dir))
