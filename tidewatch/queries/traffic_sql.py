"""Reference SQL for the expected results of the queries in `traffic`."""

from tidewatch.queries.common_sql import (
    LOG_REQUESTS,
    REQUESTS,
    SLIDING_MINUTE,
    counts,
    assign_windows_sql,
    ranking_sql,
)

_WINDOWED_REQUESTS = assign_windows_sql(REQUESTS, SLIDING_MINUTE)

HOT_TRAFFIC = f"SELECT * FROM {ranking_sql(assign_windows_sql(LOG_REQUESTS, SLIDING_MINUTE), 'ip')}"

_LEGACY_REQUESTS = f"(SELECT ip, ms - if(hour(epoch_ms(ms)) = 12, 43200000, 0) AS ms FROM {LOG_REQUESTS})"

HOT_TRAFFIC_CLOCK_CORRECTIONS = f"""
WITH t AS ({HOT_TRAFFIC}), l AS {ranking_sql(assign_windows_sql(_LEGACY_REQUESTS, SLIDING_MINUTE), "ip")}
SELECT window_end, rnk, t.ip, t.cnt, l.ip AS legacy_ip, l.cnt AS legacy_cnt FROM t FULL JOIN l USING (window_end, rnk)
WHERE t.ip IS DISTINCT FROM l.ip OR t.cnt IS DISTINCT FROM l.cnt
"""

HOT_PAGES = f"SELECT * FROM {ranking_sql(assign_windows_sql(LOG_REQUESTS, SLIDING_MINUTE), 'url')}"

HOT_CLIENT_TOP_PAGES = f"""
SELECT window_end, rnk, ip, r.cnt, count(u.url) AS n_urls,
       first(u.url ORDER BY u.cnt DESC, u.url) AS top_url, coalesce(max(u.cnt), 0) AS top_url_cnt
FROM {ranking_sql(_WINDOWED_REQUESTS, "ip")} r
LEFT JOIN (FROM {counts(_WINDOWED_REQUESTS, "ip, url")} WHERE url IS NOT NULL) u USING (window_end, ip)
GROUP BY window_end, rnk, ip, r.cnt
"""

CLIENT_RATE_EPISODES = f"""
WITH busy AS (
    SELECT *, epoch_ms(window_end) - 5000 * row_number() OVER (PARTITION BY ip ORDER BY window_end) AS episode
    FROM {counts(_WINDOWED_REQUESTS, "ip")} WHERE cnt >= 30),
episodes AS (
    SELECT ip, min(window_end) AS first_window_end, max(window_end) AS last_window_end, max(cnt) AS peak_cnt
    FROM busy GROUP BY ip, episode)
SELECT e.*, count(*) AS n_requests
FROM episodes e JOIN {REQUESTS} r
  ON r.ip = e.ip AND r.ms >= epoch_ms(first_window_end) - 60000 AND r.ms < epoch_ms(last_window_end)
GROUP BY ALL
"""

PAGE_TRANSITIONS = f"""
WITH visits AS (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY ms, seq) AS pos FROM {REQUESTS} WHERE url IS NOT NULL)
SELECT a.url AS from_url, b.url AS to_url, count(*) AS cnt, count(DISTINCT a.ip) AS n_clients,
       count(*) / sum(count(*)) OVER (PARTITION BY a.url) AS next_share
FROM visits a JOIN visits b ON a.ip = b.ip AND b.pos = a.pos + 1
WHERE b.ms - a.ms < 1800000
GROUP BY a.url, b.url
"""
