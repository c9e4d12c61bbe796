"""Detect attack patterns in login events.

The input is login events with `seq`, `user_id`, `ip`, `event_type` and `ts`, ordered per user by `ts`, then
`seq`. Events are not deduplicated, types are matched exactly, and events with a null `user_id` are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import record_text
from tidewatch.functions.times import seconds_between
from tidewatch.operators.bursts import bursts, ticks, with_burst_ts
from tidewatch.operators.joins import lookup
from tidewatch.operators.rows import alias_columns, all_not_null
from tidewatch.operators.sequences import (
    Pattern,
    first_following_event,
    last_following_event,
    matches,
)
from tidewatch.operators.timeline import Timeline, next_value, previous_value
from tidewatch.operators.windows import (
    Windows,
    count_distinct_by_range,
    explode_windows,
)

# Login outcomes in the `event_type` column.
FAIL, SUCCESS = "fail", "success"

BURST_HORIZON = "2 seconds"
BURST_MIN_EVENTS = 2
# An alert requires an initial failure and ALERT_REPEATS more, all within ALERT_WITHIN.
ALERT_REPEATS = 4
ALERT_WITHIN = "10 seconds"
SPRAY_WINDOWS = Windows("1 hour", "5 minutes")

USER_KEYS = ("user_id",)


def is_failure() -> Column:
    return F.col("event_type") == FAIL


def is_success() -> Column:
    return F.col("event_type") == SUCCESS


def is_burst_eligible(event_type: str | None) -> Column:
    """Return the burst detection filter: a non-null user and, if given, a matching `event_type`."""
    return (
        all_not_null(*USER_KEYS)
        if event_type is None
        else all_not_null(*USER_KEYS) & (F.col("event_type") == event_type)
    )


def login_bursts(
    logins: DataFrame,
    horizon: str = BURST_HORIZON,
    min_events: int = BURST_MIN_EVENTS,
    event_type: str | None = None,
) -> DataFrame:
    """Return the first event and event count of each per-user burst with at least `min_events` events."""
    tick_counts = ticks(logins.filter(is_burst_eligible(event_type)), USER_KEYS)
    return summarize_bursts(bursts(tick_counts, USER_KEYS, horizon), min_events)


def summarize_bursts(bursts_df: DataFrame, min_events: int) -> DataFrame:
    """Filter to bursts with at least `min_events` events and select their first event and `cnt`."""
    qualifying_bursts = bursts_df.filter(F.col("cnt") >= min_events)
    return qualifying_bursts.select(
        "first.seq", "user_id", "first.ip", "first.event_type", "ts", "cnt"
    )


def format_burst_alerts(burst_summaries: DataFrame) -> DataFrame:
    """Format the first event of each burst as an alert message."""
    alert = record_text(
        "LoginEvent", "user_id", "ip", "event_type", F.unix_seconds("ts")
    )
    return burst_summaries.select("seq", "user_id", "cnt", alert.alias("alert"))


def failure_bursts(
    logins: DataFrame, horizon: str = BURST_HORIZON, min_events: int = BURST_MIN_EVENTS
) -> DataFrame:
    """Detect per-user bursts of failed logins, with each burst's end time and distinct IP count."""
    failures = logins.filter(is_burst_eligible(FAIL))
    burst_lookup = with_burst_ts(
        failures.select("user_id", "ts").distinct(), USER_KEYS, horizon
    )
    # Pre-aggregate duplicates so that large numbers of resent events do not inflate the join input.
    failure_counts = failures.groupBy("user_id", "ts", "ip").agg(
        *alias_columns(seq=F.min("seq"), copies=F.count("*"))
    )
    summary = _summarize_event_groups(
        lookup(failure_counts, burst_lookup, ["user_id", "ts"]),
        "burst_ts",
        cnt=F.sum("copies"),
    )
    return summary.filter(F.col("cnt") >= min_events).select(
        "first.seq", "user_id", "first.ip", "first.ts", "last_ts", "cnt", "n_ips"
    )


def alert_pattern(repeats: int = ALERT_REPEATS, within: str = ALERT_WITHIN) -> Pattern:
    """Build a pattern of `repeats` + 1 failed logins. Only the first two must be consecutive events."""
    return Pattern(
        is_failure(), is_failure(), times=repeats, adjacent=True, within=within
    )


def alerts(
    logins: DataFrame, repeats: int = ALERT_REPEATS, within: str = ALERT_WITHIN
) -> DataFrame:
    """Return all matches of `alert_pattern`, with `user_id`, the first failure in `begin` and the rest in `next`."""
    return matches(
        logins.filter(all_not_null(*USER_KEYS)),
        USER_KEYS,
        alert_pattern(repeats, within),
    )


def alert_details(alerts_df: DataFrame) -> DataFrame:
    """Flatten each alert to the IPs of its first two failures, its time range and the `seq` of every event."""
    return alerts_df.select(
        "begin.seq",
        "user_id",
        *alias_columns(
            first_ip=F.col("begin.ip"),
            second_ip=first_following_event()["ip"],
            first_ts=F.col("begin.ts"),
            last_ts=last_following_event()["ts"],
            next_seqs=F.col("next.seq"),
        ),
    )


def format_alert_messages(alerts_df: DataFrame) -> DataFrame:
    """Return each alert's user, first two failure IPs and event type, both as columns and as a message."""
    second_failure = first_following_event()
    message_cols = alias_columns(
        first_ip=F.col("begin.ip"),
        second_ip=second_failure["ip"],
        event_type=second_failure["event_type"],
    )
    alert = record_text("", "user_id", "first_ip", "second_ip", "event_type")
    return alerts_df.select("begin.seq", "user_id", *message_cols).withColumn(
        "alert", alert
    )


def adjacent_failures(logins: DataFrame, within: str = ALERT_WITHIN) -> DataFrame:
    """Return failed logins where the user's next event is another failure less than `within` later."""
    second_failure = first_following_event()
    return alerts(logins, 1, within).select(
        "begin.seq",
        "user_id",
        *alias_columns(
            next_seq=second_failure["seq"],
            first_ip=F.col("begin.ip"),
            second_ip=second_failure["ip"],
            first_ts=F.col("begin.ts"),
            gap_seconds=seconds_between("begin.ts", second_failure["ts"]),
        ),
    )


def failure_runs(logins: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find runs of consecutive failures, with no time limit, and flag those ended by a successful login."""
    events = logins.filter(all_not_null(*USER_KEYS))
    # All failures in a run share the next non-failure event (null if none), so it serves as the grouping key.
    terminating_event = F.when(is_failure(), None).otherwise(
        F.struct("seq", is_success().alias("success"))
    )
    failures = (
        Timeline.of(events, USER_KEYS)
        .scan(ending=next_value(terminating_event))
        .rows.filter(is_failure())
    )
    runs = _summarize_event_groups(failures, "ending").filter(
        F.col("cnt") >= min_failures
    )
    return runs.select(
        "first.seq",
        "user_id",
        F.col("first.ts").alias("first_ts"),
        "last_ts",
        "cnt",
        "n_ips",
        F.coalesce("ending.success", F.lit(False)).alias("ended_in_success"),
    )


def incidents(
    logins: DataFrame, repeats: int = ALERT_REPEATS, within: str = ALERT_WITHIN
) -> DataFrame:
    """Merge alerts that share failed logins, directly or transitively, into incidents."""
    alert_events = alerts(logins, repeats, within).select(
        "user_id",
        F.posexplode(F.array_prepend("next", F.col("begin"))).alias("place", "event"),
    )
    failures = alert_events.groupBy("user_id", "event.ts", "event.seq", "event.ip").agg(
        (F.min("place") == 0).alias("begins_alert"),
        # A failure that only appears at position 0 has no link to an earlier alert, so it starts an incident.
        (F.max("place") == 0).alias("begins_incident"),
    )
    incident_start_seq = F.when(F.col("begins_incident"), F.col("seq"))
    timeline = Timeline.of(
        failures, USER_KEYS, like=logins.filter(is_burst_eligible(FAIL))
    )
    incident_events = timeline.scan(
        incident=previous_value(incident_start_seq)
    ).rows.withColumn("incident", F.coalesce(incident_start_seq, "incident"))
    return _summarize_event_groups(
        incident_events, "incident", n_matches=F.count_if("begins_alert")
    ).select(
        "first.seq",
        "user_id",
        F.col("first.ts").alias("first_ts"),
        "last_ts",
        "n_matches",
        F.col("cnt").alias("n_failures"),
        "n_ips",
    )


def password_sprays(
    logins: DataFrame, min_users: int = 5, windows: Windows = SPRAY_WINDOWS
) -> DataFrame:
    """Return each IP and window with failed logins on at least `min_users` distinct accounts."""
    failures = logins.filter(is_failure() & all_not_null("user_id", "ip"))
    sprays = count_distinct_by_range(failures, ["ip"], "user_id", windows).filter(
        F.col("members") >= min_users
    )
    return explode_windows(sprays, windows).select(
        "ip",
        "window_end",
        *alias_columns(n_users=F.col("members"), n_failures=F.col("cnt")),
    )


def _summarize_event_groups(
    events: DataFrame, group_col: str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate events by user and `group_col` into the `first` event, `last_ts`, `cnt` and `n_ips`."""
    default_aggs = {
        "first": F.min(F.struct("ts", "seq", "ip")),
        "last_ts": F.max("ts"),
        "cnt": F.count("*"),
        "n_ips": F.count_distinct("ip"),
    }
    return events.groupBy("user_id", group_col).agg(
        *alias_columns(**(default_aggs | extra_aggs))
    )
