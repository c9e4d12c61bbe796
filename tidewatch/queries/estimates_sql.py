"""Reference SQL for the exact values that the queries in `estimates` approximate."""

from tidewatch.queries.common_sql import (
    CREATES,
    REQUESTS,
    VIEWS,
    counts,
    assign_windows_sql,
)

_TUMBLING_HOUR = (3_600_000, 3_600_000)

HOURLY_CLIENT_COUNTS = f"""
SELECT window_end, ip, cnt, sum(cnt) OVER (PARTITION BY window_end) AS n_requests
FROM {counts(assign_windows_sql(REQUESTS, _TUMBLING_HOUR), "ip")}
"""

HOURLY_WAITS = f"""
SELECT window_end, list(wait) AS waits FROM {assign_windows_sql(CREATES, _TUMBLING_HOUR)} WHERE wait IS NOT NULL GROUP BY ALL
"""

EXACT_CATEGORY_REACH = f"""
WITH viewers AS (
    SELECT category_id, epoch_ms(ms)::DATE AS view_date, user_id, count(*) AS cnt
    FROM {VIEWS} WHERE user_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, view_date = min(view_date) OVER (PARTITION BY category_id, user_id) AS is_new FROM viewers)
SELECT category_id, view_date, sum(cnt) AS n_views, count(*) AS day_users,
       sum(count(*) FILTER (is_new)) OVER (PARTITION BY category_id ORDER BY view_date) AS total_users
FROM marked GROUP BY category_id, view_date
"""
