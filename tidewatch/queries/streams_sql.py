"""Reference SQL for the expected results of the queries in `streams`."""

from tidewatch.queries.common_sql import (
    ALERTS,
    ALL_LOGINS,
    BEHAVIOR,
    CREATES,
    ITEM_VIEWS,
    LINE_VIEWS,
    LOG_REQUESTS,
    LOGINS,
    ORDER_EVENTS,
    REQUESTS,
    SLIDING_HOUR,
    SLIDING_MINUTE,
    VIEWS,
    counts,
    assign_windows_sql,
    parse_behavior_sql,
    ranking_sql,
    reports,
)
from tidewatch.queries.logins_sql import LOGIN_BURSTS

HOT_ITEMS_JOB = f"""
WITH payloads AS (SELECT payload AS line FROM behavior_topic WHERE topic = 'test'),
viewed AS (FROM {parse_behavior_sql("payloads")} WHERE reason IS NULL AND behavior = 'pv')
SELECT * FROM {reports(ranking_sql(assign_windows_sql("viewed", SLIDING_HOUR), "item_id"), "item_id", 0, ".0")}
"""

HOT_ITEMS_FILES_AND_TOPIC_JOB = f"""
WITH sent AS (SELECT line FROM behavior_lines UNION ALL SELECT payload FROM behavior_topic WHERE topic = 'test'),
viewed AS (FROM {parse_behavior_sql("sent")} WHERE reason IS NULL AND behavior = 'pv')
SELECT * FROM {ranking_sql(assign_windows_sql("viewed", SLIDING_HOUR), "item_id")}
"""

HOT_ITEMS_FROM_BROKER = f"""
SELECT * FROM {reports(ranking_sql(assign_windows_sql(LINE_VIEWS, SLIDING_HOUR), "item_id"), "item_id", 0, ".0")}
"""

HOT_TRAFFIC_JOB = f"""
SELECT * FROM {reports(ranking_sql(assign_windows_sql(LOG_REQUESTS, SLIDING_MINUTE), "ip"), "ip", 9, ".999")}
"""

LOGIN_BURSTS_JOB = f"""
SELECT seq, user_id, cnt,
       printf('LoginEvent(%d,%s,%s,%d)', user_id, coalesce(ip, 'null'), coalesce(event_type, 'null'),
              epoch_ms(ts) // 1000) AS alert
FROM ({LOGIN_BURSTS})
"""

LOGIN_FAIL_SEQUENCES_JOB = f"""
SELECT seq, user_id, ip AS first_ip, second_ip, event_type,
       printf('(%d,%s,%s,fail)', user_id, coalesce(ip, 'null'), coalesce(second_ip, 'null')) AS alert
FROM {ALERTS}
"""

ORDER_TIMEOUTS_JOB = f"""
SELECT seq, order_id, status, printf('OrderResult(%d,%s)', order_id, status) AS result_text FROM {CREATES}
"""

ALERT_FEED_STREAM = f"""
SELECT 'login_failures' AS kind, seq, user_id AS subject_id, epoch_ms(last_ms) AS alert_ts FROM {ALERTS}
UNION ALL
SELECT 'order_timeout', seq, order_id, epoch_ms(ms + 900000) FROM {CREATES} WHERE status = 'timeout'
"""

CART_TIMEOUTS_STREAM = f"""
WITH e AS (
    SELECT DISTINCT user_id, item_id, behavior, ms FROM {BEHAVIOR} WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
SELECT c.user_id, c.item_id, epoch_ms(c.ms) AS carted_at,
       CASE WHEN count(b.ms) > 0 THEN 'success' ELSE 'timeout' END AS status, epoch_ms(min(b.ms)) AS bought_at
FROM e c LEFT JOIN e b
  ON b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id AND b.ms - c.ms BETWEEN 0 AND 899000
WHERE c.behavior = 'cart'
GROUP BY c.user_id, c.item_id, c.ms
"""

USER_SESSIONS_STREAM = f"""
WITH marked AS (
    SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) >= 1800000, true) AS opens
    FROM {BEHAVIOR} WHERE user_id IS NOT NULL)
SELECT user_id, epoch_ms(min(ms)) AS first_ts, epoch_ms(max(ms)) AS last_ts, count(*) AS n_events,
       count(*) FILTER (behavior = 'pv') AS n_views, count(*) FILTER (behavior = 'buy') AS n_buys
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY ms) AS visit FROM marked)
GROUP BY user_id, visit
"""

EXACT_WINDOW_VISITORS = f"""
SELECT window_end, count(*) AS n_views, count(DISTINCT user_id) AS est_users
FROM {assign_windows_sql(VIEWS, SLIDING_HOUR)} WHERE user_id IS NOT NULL GROUP BY window_end
"""

CLIENT_WINDOW_COUNTS_STREAM = (
    f"SELECT * FROM {counts(assign_windows_sql(REQUESTS, SLIDING_MINUTE), 'ip')}"
)

FAILED_LOGIN_TRAFFIC_STREAM = f"""
SELECT l.seq, l.user_id, l.ip, epoch_ms(l.ms) AS ts, count(r.ms) AS n_requests, epoch_ms(max(r.ms)) AS last_request_ts
FROM {ALL_LOGINS} l LEFT JOIN {REQUESTS} r ON r.ip = l.ip AND r.ms >= l.ms - 60000 AND r.ms < l.ms
WHERE l.event_type = 'fail' AND l.ip IS NOT NULL
GROUP BY l.seq, l.user_id, l.ip, l.ms
"""

LOGIN_DEDUP_STREAM = (
    f"SELECT DISTINCT user_id, ip, event_type, epoch_ms(ms) AS ts FROM {LOGINS}"
)

HOT_ITEMS_LIVE_BOARD = f"SELECT * FROM {ranking_sql(assign_windows_sql(ITEM_VIEWS, SLIDING_HOUR), 'item_id')}"

ORDER_STATE_UPSERT = f"""
SELECT order_id, epoch_ms(min(ms) FILTER (event_type = 'create')) AS created_at,
       epoch_ms(min(ms) FILTER (event_type = 'pay')) AS paid_at,
       last(event_type ORDER BY pos) AS last_type, epoch_ms(max(ms)) AS last_ts, count(*) AS n_events
FROM {ORDER_EVENTS} GROUP BY order_id
"""
