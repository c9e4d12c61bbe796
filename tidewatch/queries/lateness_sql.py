"""Reference SQL for the queries in `lateness`."""

from tidewatch.queries.common_sql import (
    ALL_LOGINS,
    ALL_ORDER_EVENTS,
    CREATES,
    LINE_EVENTS,
    ORDER_EVENTS,
    REQUESTS,
    SLIDING_HOUR,
    SLIDING_MINUTE,
    order_outcomes_sql,
    assign_windows_sql,
    ranking_sql,
)


def _with_latest_seen_sql(events: str, order_by: str = "seq") -> str:
    """Build SQL that adds `seen`, the maximum event time among the events that arrived earlier."""
    return f"""(
    SELECT *, max(ms) OVER (ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM {events})"""


_REQUEST_WINDOWS = assign_windows_sql(_with_latest_seen_sql(REQUESTS), SLIDING_MINUTE)

LATE_REQUESTS = f"""
SELECT seq, ip, epoch_ms(ms) AS ts, epoch_ms(seen - 10000) AS watermark_ts,
       count(*) FILTER (seen - 10000 >= end_ms - 1) AS windows_missed
FROM {_REQUEST_WINDOWS} WHERE ms <= seen - 10000 GROUP BY seq, ip, ms, seen
"""

ASCENDING_TIME_VIOLATIONS = f"""
SELECT feed, seq, epoch_ms(ms) AS ts, (seen - ms) // 1000 AS behind_seconds
FROM (
    SELECT 'login_events' AS feed, seq, ms, seen FROM {_with_latest_seen_sql(ALL_LOGINS)}
    UNION ALL
    SELECT 'order_events', seq, ms, seen FROM {_with_latest_seen_sql(ALL_ORDER_EVENTS)})
WHERE ms < seen
"""


def _late_drop_counts_sql(delay_ms: int) -> str:
    return f"""
    SELECT {delay_ms}::BIGINT AS delay_ms, count(*) AS n_requests,
           count(*) FILTER (missed BETWEEN 1 AND 11) AS partly_lost, count(*) FILTER (missed = 12) AS wholly_lost,
           coalesce(sum(missed), 0)::BIGINT AS windows_missed
    FROM (SELECT count(*) FILTER (seen - {delay_ms} >= end_ms - 1) AS missed FROM w GROUP BY seq)"""


WATERMARK_DELAY_SWEEP = f"""
WITH w AS MATERIALIZED (SELECT seq, seen, end_ms FROM {_REQUEST_WINDOWS})
{" UNION ALL ".join(map(_late_drop_counts_sql, (1, 1_000, 10_000, 60_000, 600_000, 3_600_000)))}
"""

HOT_ITEMS_LATE_DROP = f"""
WITH counted AS (
    FROM {assign_windows_sql(_with_latest_seen_sql(LINE_EVENTS, "line_no"), SLIDING_HOUR)}
    WHERE behavior = 'pv' AND coalesce(seen < end_ms, true))
SELECT * FROM {ranking_sql("counted", "item_id")}
"""

HOT_TRAFFIC_LATE_CORRECTIONS = f"""
WITH w AS {_REQUEST_WINDOWS}, counted AS (FROM w WHERE coalesce(seen - 10000 < end_ms - 1, true))
SELECT window_end, rnk, a.ip, a.cnt, b.ip AS live_ip, b.cnt AS live_cnt
FROM {ranking_sql("w", "ip")} a LEFT JOIN {ranking_sql("counted", "ip")} b USING (window_end, rnk)
WHERE a.ip IS DISTINCT FROM b.ip OR a.cnt IS DISTINCT FROM b.cnt
"""

ORDER_TIMEOUTS_LATE_ERRORS = f"""
WITH on_time AS (FROM {_with_latest_seen_sql(ORDER_EVENTS)} WHERE coalesce(ms >= seen, true))
SELECT seq, a.order_id, a.status, coalesce(b.status, 'dropped') AS live_status
FROM {CREATES} a LEFT JOIN {order_outcomes_sql("on_time")} b USING (seq)
WHERE a.status <> live_status
"""
