"""Order and payment queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.jobs import batch
from tidewatch.plans import orders
from tidewatch.session import scratch_folder
from tidewatch.sources.tables import ORDER_EVENTS


def order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each created order as paid within 15 minutes or timed out, storing the two outcomes separately."""
    return batch.classify_order_outcomes(
        ORDER_EVENTS.events(spark, data_dir), scratch_folder(spark, "orders")
    )


def order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order creation to its first subsequent payment, with no time limit."""
    return orders.payment_matches(ORDER_EVENTS.events(spark, data_dir))


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned, duplicate or late payments that may need a refund."""
    return orders.unmatched_payments(ORDER_EVENTS.events(spark, data_dir))


def order_timeout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order timeout rate per one-hour sliding window to detect payment outages."""
    return orders.timeout_rate(ORDER_EVENTS.events(spark, data_dir))


def open_orders_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders awaiting payment at each minute boundary."""
    return orders.backlog(ORDER_EVENTS.events(spark, data_dir))


def order_deadline_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that would time out under shorter and longer payment deadlines."""
    return orders.deadline_sweep(ORDER_EVENTS.events(spark, data_dir))
