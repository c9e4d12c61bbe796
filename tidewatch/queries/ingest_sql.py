"""Reference SQL for the queries in `ingest`."""

from tidewatch.queries.common_sql import (
    LINE_EVENTS,
    LOG_REQUESTS,
    PARSED_BEHAVIOR,
    PARSED_LOG,
)

PARSE_BEHAVIOR = f"SELECT line_no, user_id, item_id, category_id, behavior, epoch_ms(ms) AS ts FROM {LINE_EVENTS}"

PARSE_ACCESS_LOG = (
    f"SELECT line_no, ip, user_id, epoch_ms(ms) AS ts, method, url FROM {LOG_REQUESTS}"
)

MALFORMED_LINES = f"""
SELECT 'behavior_lines' AS feed, line_no, reason, line FROM {PARSED_BEHAVIOR} WHERE reason IS NOT NULL
UNION ALL
SELECT 'access_log_lines', line_no, reason, line FROM {PARSED_LOG} WHERE reason IS NOT NULL
"""


def _load_audit_sql(
    feed: str,
    key: str,
    other_cols: str,
    time_col: str = "event_time",
    unit_ms: int = 1000,
) -> str:
    return f"""
    SELECT '{feed}' AS feed, count(*) AS rows_read,
           count(*) FILTER ({key} IS NULL) AS null_key,
           count(*) FILTER ({key} IS NOT NULL AND ms IS NULL) AS bad_time,
           count(ms) AS loaded,
           count(ms) - count(DISTINCT ({key}, {other_cols}, ms)) FILTER (ms IS NOT NULL) AS resent,
           epoch_ms(min(ms)) AS first_ts, epoch_ms(max(ms)) AS last_ts
    FROM (
        SELECT *, CASE WHEN {key} IS NOT NULL AND {time_col} BETWEEN 1 AND {10**13 // unit_ms - 1}
                       THEN {time_col} * {unit_ms} END AS ms
        FROM {feed})"""


TYPED_EVENTS_LOAD = f"""
{_load_audit_sql("behavior_events", "item_id", "user_id, category_id, behavior")}
UNION ALL {_load_audit_sql("web_requests", "ip", "user_name, http_method, url", "event_ms", 1)}
UNION ALL {_load_audit_sql("login_events", "user_id", "ip, event_type")}
UNION ALL {_load_audit_sql("order_events", "order_id", "event_type")}
"""

LOG_CLOCK_DIFFERENCES = f"""
SELECT * FROM (
    SELECT line_no, epoch_ms(ms) AS ts,
           CASE WHEN split_part(f[4], ':', 2) = '12' THEN ts - INTERVAL 12 HOUR ELSE ts END AS legacy_ts,
           CASE WHEN regexp_full_match(f[5], '[+-][0-9]{{4}}') AND f[5][2:3] <= '14' AND f[5][4:5] <= '59'
                THEN ts - to_minutes(f[5]::INTEGER // 100 * 60 + f[5]::INTEGER % 100) ELSE ts END AS zoned_ts
    FROM {LOG_REQUESTS})
WHERE legacy_ts <> ts OR zoned_ts <> ts
"""

LOG_FUTURE_TIME_GUARD = f"""
WITH numbered AS (SELECT line_no, line, ms, row_number() OVER (ORDER BY line_no) AS pos FROM {LOG_REQUESTS}),
followed AS (SELECT *, pos + unnest(generate_series(1, 9)) AS next_pos FROM numbered)
SELECT a.line_no, a.line, epoch_ms(a.ms) AS ts, count(*) FILTER (b.ms <= a.ms - 10000) AS n_behind
FROM followed a JOIN numbered b ON b.pos = a.next_pos
GROUP BY a.line_no, a.line, a.ms HAVING 2 * n_behind > count(*)
"""

PUBLISH_LINES = """
SELECT 'test' AS topic, NULL::VARCHAR AS record_key, line AS payload FROM behavior_lines WHERE line IS NOT NULL
"""

TOPIC_ARCHIVE_STREAM = """
SELECT DISTINCT shard, record_offset, payload, appended_at::DATE AS append_date
FROM behavior_topic WHERE topic = 'test'
"""

TOPIC_OFFSET_AUDIT = """
SELECT topic, shard, count(*) AS deliveries, count(DISTINCT record_offset) AS records,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       last_offset - first_offset + 1 - records AS missing,
       count(*) FILTER (step > 1) AS gaps, greatest(coalesce(max(step), 0) - 1, 0) AS longest_gap
FROM (
    SELECT *, record_offset - lag(record_offset) OVER (PARTITION BY topic, shard ORDER BY record_offset) AS step
    FROM behavior_topic)
GROUP BY topic, shard
"""
