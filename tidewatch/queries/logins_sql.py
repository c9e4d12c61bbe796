"""Reference SQL for the queries in `logins`."""

from tidewatch.queries.common_sql import (
    ALERTS,
    BEHAVIOR,
    FAILURES,
    LOGINS,
    REQUESTS,
    SLIDING_HOUR,
    SLIDING_MINUTE,
    assign_bursts_sql,
    assign_windows_sql,
    ranking_sql,
)

LOGIN_BURSTS = f"""
SELECT first(seq ORDER BY pos) AS seq, user_id, first(ip ORDER BY pos) AS ip,
       first(event_type ORDER BY pos) AS event_type, epoch_ms(burst_ms) AS ts, count(*) AS cnt
FROM {assign_bursts_sql(LOGINS, "user_id")} GROUP BY user_id, burst_ms HAVING cnt >= 2
"""

FAILED_LOGIN_BURSTS = f"""
SELECT first(seq ORDER BY pos) AS seq, user_id, first(ip ORDER BY pos) AS ip, epoch_ms(burst_ms) AS ts,
       epoch_ms(max(ms)) AS last_ts, count(*) AS cnt, count(DISTINCT ip) AS n_ips
FROM {assign_bursts_sql(FAILURES, "user_id")} GROUP BY user_id, burst_ms HAVING cnt >= 2
"""

LOGIN_FAIL_SEQUENCES = f"""
SELECT seq, user_id, ip AS first_ip, second_ip, epoch_ms(ms) AS first_ts, epoch_ms(last_ms) AS last_ts, next_seqs
FROM {ALERTS}
"""

ADJACENT_LOGIN_FAILURES = f"""
WITH f AS {FAILURES}
SELECT a.seq, a.user_id, b.seq AS next_seq, a.ip AS first_ip, b.ip AS second_ip, epoch_ms(a.ms) AS first_ts,
       b.event_time - a.event_time AS gap_seconds
FROM f a JOIN f b ON a.user_id = b.user_id AND b.pos = a.pos + 1
WHERE gap_seconds < 10
"""

LOGIN_FAILURE_RUNS = f"""
WITH runs AS (
    SELECT arg_min(seq, pos) AS seq, user_id, epoch_ms(min(ms)) AS first_ts, epoch_ms(max(ms)) AS last_ts,
           count(*) AS cnt, count(DISTINCT ip) AS n_ips, max(pos) AS last_pos
    FROM {FAILURES} GROUP BY user_id, pos - nth HAVING cnt >= 5)
SELECT r.* EXCLUDE (last_pos), l.event_type IS NOT DISTINCT FROM 'success' AS ended_in_success
FROM runs r LEFT JOIN {LOGINS} l ON l.user_id = r.user_id AND l.pos = r.last_pos + 1
"""

LOGIN_ALERT_INCIDENTS = f"""
WITH marked AS (
    SELECT *, coalesce(nth - lag(nth) OVER (PARTITION BY user_id ORDER BY nth) > 4, true) AS opens FROM {ALERTS}),
incidents AS (
    SELECT user_id, min(nth) AS first_nth, max(nth) + 4 AS last_nth, count(*) AS n_matches
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY nth) AS incident FROM marked)
    GROUP BY user_id, incident)
SELECT arg_min(f.seq, f.pos) AS seq, i.user_id, epoch_ms(min(f.ms)) AS first_ts, epoch_ms(max(f.ms)) AS last_ts,
       n_matches, count(*) AS n_failures, count(DISTINCT f.ip) AS n_ips
FROM incidents i JOIN {FAILURES} f ON f.user_id = i.user_id AND f.nth BETWEEN first_nth AND last_nth
GROUP BY i.user_id, first_nth, n_matches
"""

PASSWORD_SPRAY_WINDOWS = f"""
SELECT ip, window_end, count(DISTINCT user_id) AS n_users, count(*) AS n_failures
FROM {assign_windows_sql(FAILURES, SLIDING_HOUR)} WHERE ip IS NOT NULL GROUP BY ALL HAVING n_users >= 5
"""

LOGIN_SUCCESS_AFTER_ALERT = f"""
WITH successes AS (
    SELECT *, CASE WHEN ip IS NOT NULL THEN pos = min(pos) OVER (PARTITION BY user_id, ip) END AS new_ip
    FROM {LOGINS} WHERE event_type = 'success')
SELECT s.seq, s.user_id, s.ip, epoch_ms(s.ms) AS ts, epoch_ms(a.last_ms) AS alert_ts, s.new_ip
FROM successes s ASOF JOIN {ALERTS} a ON s.user_id = a.user_id AND s.pos > a.last_pos
WHERE s.ms - a.last_ms < 900000
"""

PURCHASES_AFTER_LOGIN_ALERT = f"""
SELECT b.user_id, b.item_id, epoch_ms(b.ms) AS bought_at, epoch_ms(a.last_ms) AS alert_ts
FROM {BEHAVIOR} b ASOF JOIN {ALERTS} a ON b.user_id = a.user_id AND b.ms >= a.last_ms
WHERE b.behavior = 'buy' AND b.ms - a.last_ms < 3600000
"""

LOGIN_ALERTS_FROM_HOT_CLIENTS = f"""
SELECT seq, user_id, ip, count(*) AS hot_windows, min(rnk) AS best_rnk
FROM {assign_windows_sql(ALERTS, SLIDING_MINUTE)}
JOIN {ranking_sql(assign_windows_sql(REQUESTS, SLIDING_MINUTE), "ip")} USING (ip, window_end)
GROUP BY ALL
"""

LOGIN_ATTACK_RINGS = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT user_id, ip FROM login_events
    WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip IS NOT NULL GROUP BY ALL HAVING count(*) >= 2),
labels(user_id, ring_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM links
    UNION ALL
    SELECT b.user_id, min(l.ring_id)
    FROM labels l JOIN links a USING (user_id) JOIN links b USING (ip)
    JOIN recurring.labels known ON known.user_id = b.user_id
    WHERE l.ring_id < known.ring_id GROUP BY b.user_id),
rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS n_users, count(DISTINCT ip) AS n_ips
    FROM labels JOIN links USING (user_id) GROUP BY ring_id)
SELECT user_id, ring_id, n_users, n_ips FROM labels JOIN rings USING (ring_id) WHERE n_users >= 2
"""

ALERT_EXPOSURE_HOPS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT user_id, ip FROM {FAILURES}),
reached(user_id, hops, nearest_alerted_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0::BIGINT, user_id FROM {ALERTS}
    UNION ALL
    SELECT b.user_id, min(r.hops) + 1, min(r.nearest_alerted_id)
    FROM reached r JOIN links a USING (user_id) JOIN links b USING (ip)
    WHERE b.user_id NOT IN (SELECT user_id FROM recurring.reached) GROUP BY b.user_id)
SELECT * FROM reached
"""
