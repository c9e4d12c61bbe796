"""Reference SQL for the labels and features returned by the queries in `models`, and for their evaluation data."""

from tidewatch.queries.common_sql import (
    ITEM_VIEWS,
    LOGINS,
    REQUESTS,
    counts,
    assign_windows_sql,
)
from tidewatch.queries.streams_sql import CART_TIMEOUTS_STREAM


def _training_cutoff_sql(events: str, time_col: str = "ms") -> str:
    return f"""(
    SELECT min({time_col}) FROM (
        SELECT {time_col} FROM {events} QUALIFY 5 * count(*) OVER (ORDER BY {time_col}) >= 4 * count(*) OVER ()))"""


HELD_OUT_ITEM_HOURS = f"""
WITH v AS {ITEM_VIEWS}, totals AS {counts(assign_windows_sql("v", (3_600_000, 3_600_000)), "item_id")}
SELECT a.item_id, a.window_end, a.cnt, coalesce(b.cnt, 0) AS next_cnt
FROM totals a LEFT JOIN totals b ON a.item_id = b.item_id AND b.window_end = a.window_end + INTERVAL 1 HOUR
WHERE epoch_ms(a.window_end) > {_training_cutoff_sql("v")} AND epoch_ms(a.window_end) <= (SELECT max(ms) FROM v)
"""

HELD_OUT_CARTS = f"""
WITH carts AS ({CART_TIMEOUTS_STREAM})
SELECT user_id, item_id, carted_at, status = 'timeout' AS timed_out
FROM carts WHERE carted_at > {_training_cutoff_sql("carts", "carted_at")}
"""

HELD_OUT_LOGINS = f"""
WITH attempts AS (FROM {LOGINS} WHERE event_type IN ('fail', 'success'))
SELECT seq, user_id, event_type = 'fail' AS failed FROM attempts WHERE ms > {_training_cutoff_sql("attempts")}
"""

CLIENT_PROFILES = f"""
SELECT ip, count(*) AS n_requests, count(DISTINCT url) AS n_urls, count(DISTINCT ms // 60000) AS n_minutes,
       max(in_minute) AS peak_minute
FROM (SELECT *, count(*) OVER (PARTITION BY ip, ms // 60000) AS in_minute FROM {REQUESTS})
GROUP BY ip
"""

VIEWED_PAIRS = f"""
WITH v AS (FROM {ITEM_VIEWS} WHERE user_id IS NOT NULL)
SELECT DISTINCT user_id, item_id, ms > {_training_cutoff_sql("v")} AS held_out FROM v
"""
