"""Order payment matching, timeouts and latency.

The input is order events with `seq`, `order_id`, `event_type` and `ts`, sorted per order by `ts`, then
`seq`. Each create event is evaluated independently, one payment can match all preceding create events,
and other event types do not affect matching.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import record_text
from tidewatch.functions.times import (
    floor_div,
    later,
    duration_to_micros,
    seconds_between,
)
from tidewatch.operators.rows import alias_columns, all_not_null
from tidewatch.operators.sequences import (
    Pattern,
    attempts,
    first_following_event,
    matches,
)
from tidewatch.operators.timeline import Timeline, max_before, previous_value
from tidewatch.operators.windows import Windows, aggregate_windows

# Event types used for payment matching, and the resulting order statuses.
CREATE, PAY = "create", "pay"
SUCCESS, TIMEOUT = "success", "timeout"

PAYMENT_DEADLINE = "15 minutes"
RATE_WINDOWS = Windows("1 hour", "5 minutes")

ORDER = ("order_id",)
STATE_SCHEMA = (
    "order_id BIGINT, created_at TIMESTAMP, paid_at TIMESTAMP, "
    "last STRUCT<ts: TIMESTAMP, seq: BIGINT, event_type: STRING>, n_events BIGINT"
)


def is_create() -> Column:
    return F.col("event_type") == CREATE


def is_pay() -> Column:
    return F.col("event_type") == PAY


def status(met_deadline: Column) -> Column:
    return F.when(met_deadline, SUCCESS).otherwise(TIMEOUT)


def status_routes() -> dict[str, Column]:
    """Map each output name to the `status` predicate that selects its rows."""
    return {
        "successes": F.col("status") == SUCCESS,
        "timeouts": F.col("status") == TIMEOUT,
    }


def payment_pattern(within: str | None = PAYMENT_DEADLINE) -> Pattern:
    """Build a pattern for a create event followed by a payment. The deadline is exclusive."""
    return Pattern(is_create(), is_pay(), within=within)


def order_timeouts(
    orders: DataFrame, within: str | None = PAYMENT_DEADLINE
) -> DataFrame:
    """Return each create event with its deadline and status: success if paid before the deadline, else timeout."""
    return outcomes(
        attempts(orders.filter(all_not_null(*ORDER)), ORDER, payment_pattern(within))
    )


def outcomes(attempts_df: DataFrame) -> DataFrame:
    """Convert `payment_pattern` match attempts to order results with a success or timeout status."""
    return attempts_df.select(
        "begin.seq",
        "order_id",
        F.col("begin.ts").alias("created_at"),
        "deadline",
        status(F.col("matched")).alias("status"),
        F.when(F.col("matched"), first_following_event()["ts"]).alias("paid_at"),
    )


def with_result_text(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.withColumn(
        "result_text", record_text("OrderResult", "order_id", "status")
    )


def payment_matches(orders: DataFrame) -> DataFrame:
    """Match each create event to its first subsequent payment, with no deadline. Unpaid ones are excluded."""
    payment = first_following_event()
    return matches(
        orders.filter(all_not_null(*ORDER)), ORDER, payment_pattern(within=None)
    ).select(
        "begin.seq",
        "order_id",
        *alias_columns(
            pay_seq=payment["seq"],
            created_at=F.col("begin.ts"),
            paid_at=payment["ts"],
            wait_seconds=seconds_between("begin.ts", payment["ts"]),
        ),
    )


def unmatched_payments(orders: DataFrame, within: str = PAYMENT_DEADLINE) -> DataFrame:
    """Return payments that did not complete an order, with a `reason` of `orphan`, `repeat` or `late`."""
    creates_and_payments = orders.filter(
        all_not_null(*ORDER) & (is_create() | is_pay())
    )
    timeline = Timeline.of(creates_and_payments, ORDER).scan(
        created_at=max_before(F.when(is_create(), F.col("ts"))),
        after_payment=previous_value(is_pay()),
    )
    reason = (
        F.when(F.col("created_at").isNull(), "orphan")
        .when(F.col("after_payment"), "repeat")
        .when(F.col("ts") >= later("created_at", within), "late")
    )
    return (
        timeline.rows.filter(is_pay())
        .select(
            "seq",
            "order_id",
            F.col("ts").alias("paid_at"),
            "created_at",
            reason.alias("reason"),
        )
        .filter(all_not_null("reason"))
    )


def timeout_rate(
    orders: DataFrame, within: str = PAYMENT_DEADLINE, windows: Windows = RATE_WINDOWS
) -> DataFrame:
    """Compute the timeout rate, and the mean payment latency of successful orders, per creation-time window."""
    totals = aggregate_windows(
        order_timeouts(orders, within).withColumnRenamed("created_at", "ts"),
        [],
        windows,
        n_created=F.count("*"),
        n_timeouts=F.count_if(F.col("status") == TIMEOUT),
        waited=F.sum(seconds_between("ts", "paid_at")),
    )
    n_created = F.col("n_created")
    n_timeouts = F.col("n_timeouts")
    metrics = {
        "timeout_rate": n_timeouts / n_created,
        "mean_wait_seconds": F.try_divide("waited", n_created - n_timeouts),
    }
    return totals.withColumns(metrics).drop("waited")


def backlog(orders: DataFrame, within: str = PAYMENT_DEADLINE) -> DataFrame:
    """Return the open order count and the age of the oldest at each minute boundary that has open orders."""
    micros_per_minute = duration_to_micros("1 minute")

    def ceil_to_epoch_minute(ts: Column | str) -> Column:
        return floor_div(F.unix_micros(ts) + (micros_per_minute - 1), micros_per_minute)

    wait_intervals = (
        order_timeouts(orders, within)
        .groupBy(
            *alias_columns(
                start=ceil_to_epoch_minute("created_at"),
                stop=ceil_to_epoch_minute(F.coalesce("paid_at", "deadline")),
            )
        )
        .agg(*alias_columns(n_open=F.count("*"), oldest=F.min("created_at")))
        .filter(F.col("start") < F.col("stop"))
    )
    return (
        wait_intervals.withColumn(
            "minute", F.explode(F.sequence("start", F.col("stop") - 1))
        )
        .groupBy(
            F.timestamp_micros(F.col("minute") * micros_per_minute).alias("minute_ts")
        )
        .agg(*alias_columns(n_open=F.sum("n_open"), oldest=F.min("oldest")))
        .select(
            "minute_ts",
            "n_open",
            seconds_between("oldest", "minute_ts").alias("oldest_wait_seconds"),
        )
    )


def deadline_sweep(
    orders: DataFrame, deadline_minutes: Sequence[int] = (1, 5, 15, 30, 60, 1440)
) -> DataFrame:
    """Count the create events that would succeed or time out under each deadline, in a single pass."""

    def count_outcomes(minutes: int) -> Column:
        n_success = F.count_if(
            F.col("paid_at") < later("created_at", f"{minutes} minutes")
        )
        deadline = F.lit(minutes).cast("long")
        return F.struct(
            *alias_columns(
                deadline_minutes=deadline,
                n_success=n_success,
                n_timeouts=F.count("*") - n_success,
            )
        )

    sweep = order_timeouts(orders, within=None).agg(
        F.array(*map(count_outcomes, deadline_minutes)).alias("sweep")
    )
    return sweep.select(F.inline("sweep"))


def aggregate_order_states(orders: DataFrame) -> DataFrame:
    """Return each order's earliest creation and payment times, `last` event of any type, and event count."""
    event_state_cols = alias_columns(
        created_at=F.when(is_create(), F.col("ts")),
        paid_at=F.when(is_pay(), F.col("ts")),
        last=F.struct("ts", "seq", "event_type"),
        n_events=F.lit(1),
    )
    return merge_states(
        orders.filter(all_not_null(*ORDER)).select(*ORDER, *event_state_cols)
    )


def merge_states(partial: DataFrame) -> DataFrame:
    """Merge `aggregate_order_states` results for disjoint events into one row per order. The merge is commutative."""
    agg_exprs = alias_columns(
        created_at=F.min("created_at"),
        paid_at=F.min("paid_at"),
        last=F.max("last"),
        n_events=F.sum("n_events"),
    )
    return partial.groupBy(*ORDER).agg(*agg_exprs)
