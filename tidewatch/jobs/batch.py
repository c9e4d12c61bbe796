"""Batch jobs over bounded input.

Each job writes its tables to the `output` directory and returns the stored result. Reruns overwrite the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.jobs.ingest import quarantine_malformed_lines
from tidewatch.operators.ranking import top_n_from_panes
from tidewatch.operators.rows import all_not_null
from tidewatch.operators.windows import Windows, aggregate_panes
from tidewatch.plans import estimates, items, logins, orders, traffic
from tidewatch.session import materialize
from tidewatch.sources.lines import malformed, parse_access_log, parse_behavior, valid
from tidewatch.sources.outputs import store, write_by_route


def rank_items(
    lines_df: DataFrame,
    output: str,
    behavior: str = items.VIEW,
    windows: Windows = items.SLIDING_HOUR,
    n: int = items.TOP_N,
    strict: bool = False,
) -> DataFrame:
    """Rank the top `n` items per window from behaviour lines. Writes `rankings` and `quarantine`."""
    counts_df = _count_and_quarantine(
        parse_behavior(lines_df),
        F.col("behavior") == behavior,
        "item_id",
        windows,
        output,
        strict,
    )
    return store(top_n_from_panes(counts_df, "item_id", windows, n), output, "rankings")


def rank_traffic(
    lines_df: DataFrame,
    output: str,
    key: str = "ip",
    windows: Windows = traffic.SLIDING_MINUTE,
    n: int = traffic.TOP_N,
    strict: bool = False,
    noon_as_midnight: bool = False,
) -> DataFrame:
    """Rank access log traffic by `key` (client IP by default). Writes `rankings` and `quarantine`."""
    counts_df = _count_and_quarantine(
        parse_access_log(lines_df, noon_as_midnight),
        all_not_null(key),
        key,
        windows,
        output,
        strict,
    )
    return store(top_n_from_panes(counts_df, key, windows, n), output, "rankings")


def find_login_bursts(
    login_events: DataFrame,
    output: str,
    horizon: str = logins.BURST_HORIZON,
    min_events: int = logins.BURST_MIN_EVENTS,
    event_type: str | None = None,
) -> DataFrame:
    """Find the first event of each login burst. Writes `alerts`."""
    return store(
        logins.login_bursts(login_events, horizon, min_events, event_type),
        output,
        "alerts",
    )


def find_failure_sequences(
    login_events: DataFrame,
    output: str,
    repeats: int = logins.ALERT_REPEATS,
    within: str = logins.ALERT_WITHIN,
) -> DataFrame:
    """Find all sequences of rapid login failures. Writes `matches`."""
    return store(
        logins.alert_details(logins.alerts(login_events, repeats, within)),
        output,
        "matches",
    )


def classify_order_outcomes(
    order_events: DataFrame, output: str, within: str = orders.PAYMENT_DEADLINE
) -> DataFrame:
    """Classify each created order as paid on time or timed out. Writes `successes` and `timeouts`."""
    return write_by_route(
        orders.order_timeouts(order_events, within), output, orders.status_routes()
    )


def count_item_views(
    events: DataFrame, output: str, windows: Windows = items.SLIDING_HOUR
) -> DataFrame:
    """Count views per item and window. Writes `counts`."""
    return store(items.item_window_counts(events, windows), output, "counts")


def summarize_viewers(events: DataFrame, output: str) -> DataFrame:
    """Build daily viewer sketches per category for `estimates.category_reach`. Writes `summaries`."""
    return store(
        estimates.daily_viewer_summaries(events),
        output,
        "summaries",
        partition_by="view_date",
    )


def _count_and_quarantine(
    parsed_df: DataFrame,
    predicate: Column,
    key: str,
    windows: Windows,
    output: str,
    strict: bool,
) -> DataFrame:
    """Count lines matching `predicate` per key and pane, passing malformed lines to `quarantine_malformed_lines`.

    Reading and parsing dominate the cost of a ranking job, so a single aggregation produces both results.
    Duplicate lines with the same text and source are therefore quarantined as one row with a `copies` count.
    """
    is_malformed = all_not_null("reason")
    quarantine_columns = {
        name: F.when(is_malformed, F.col(name)) for name in malformed(parsed_df).columns
    }
    filtered_df = parsed_df.filter(is_malformed | predicate).withColumns(
        quarantine_columns
    )
    counts_df = materialize(
        aggregate_panes(
            filtered_df, [key, *quarantine_columns], windows, cnt=F.count("*")
        )
    )
    quarantine_malformed_lines(
        counts_df.select(*quarantine_columns, F.col("cnt").alias("copies")),
        output,
        strict,
    )
    return valid(counts_df)
