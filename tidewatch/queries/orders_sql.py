"""Reference SQL for the expected results of the queries in `orders`."""

from tidewatch.queries.common_sql import (
    CREATES,
    ORDER_EVENTS,
    SLIDING_HOUR,
    assign_windows_sql,
)

ORDER_TIMEOUTS = f"""
SELECT seq, order_id, epoch_ms(ms) AS created_at, epoch_ms(ms + 900000) AS deadline, status,
       CASE WHEN status = 'success' THEN epoch_ms(pay_ms) END AS paid_at
FROM {CREATES}
"""

ORDER_PAYMENT_MATCH = f"""
SELECT seq, order_id, pay_seq, epoch_ms(ms) AS created_at, epoch_ms(pay_ms) AS paid_at, wait AS wait_seconds
FROM {CREATES} WHERE pay_seq IS NOT NULL
"""

UNMATCHED_PAYMENTS = f"""
WITH e AS {ORDER_EVENTS}
SELECT p.seq, p.order_id, epoch_ms(p.ms) AS paid_at, epoch_ms(c.ms) AS created_at,
       CASE WHEN c.seq IS NULL THEN 'orphan'
            WHEN p.pos > min(p.pos) OVER (PARTITION BY c.seq) THEN 'repeat'
            WHEN p.ms - c.ms >= 900000 THEN 'late' END AS reason
FROM (FROM e WHERE event_type = 'pay') p
ASOF LEFT JOIN (FROM e WHERE event_type = 'create') c ON p.order_id = c.order_id AND p.pos > c.pos
QUALIFY reason IS NOT NULL
"""

ORDER_TIMEOUT_RATE = f"""
SELECT window_end, count(*) AS n_created, count(*) FILTER (status = 'timeout') AS n_timeouts,
       n_timeouts / n_created AS timeout_rate, avg(wait) FILTER (status = 'success') AS mean_wait_seconds
FROM {assign_windows_sql(CREATES, SLIDING_HOUR)} GROUP BY window_end
"""

OPEN_ORDERS_BACKLOG = f"""
SELECT epoch_ms(minute_ms) AS minute_ts, count(*) AS n_open, max(minute_ms - ms) // 1000 AS oldest_wait_seconds
FROM (SELECT *, (ms // 60000 + unnest(generate_series(0, 15))) * 60000 AS minute_ms FROM {CREATES})
WHERE minute_ms >= ms AND minute_ms < least(pay_ms, ms + 900000)
GROUP BY minute_ms
"""

ORDER_DEADLINE_SWEEP = f"""
WITH c AS {CREATES}
SELECT deadline_minutes, (SELECT count(*) FROM c WHERE wait < 60 * deadline_minutes) AS n_success,
       (SELECT count(*) FROM c WHERE coalesce(wait >= 60 * deadline_minutes, true)) AS n_timeouts
FROM (SELECT unnest([1, 5, 15, 30, 60, 1440])::BIGINT AS deadline_minutes)
"""
