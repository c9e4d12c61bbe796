"""Reference SQL for the expected results of the queries in `operators`."""

from tidewatch.queries import orders_sql, streams_sql
from tidewatch.queries.common_sql import (
    ALL_LOGINS,
    ALL_ORDER_EVENTS,
    ALL_REQUESTS,
    BEHAVIOR,
    FAILURES,
    ITEM_VIEWS,
    LOGINS,
    ORDER_EVENTS,
    PARSED_BEHAVIOR,
    REQUESTS,
    SLIDING_HOUR,
    SLIDING_MINUTE,
    counts,
    assign_bursts_sql,
    assign_windows_sql,
    parse_log_time_sql,
    ranking_sql,
    reports,
)

_PURCHASE_WINDOWS = assign_windows_sql(
    f"(FROM {BEHAVIOR} WHERE behavior = 'buy')", SLIDING_HOUR
)

TOPIC_LINES = "SELECT shard, record_offset, payload AS line FROM behavior_topic WHERE topic = 'test'"

TYPED_EVENTS = (
    f"SELECT seq, user_id, ip, event_type, epoch_ms(ms) AS ts FROM {ALL_LOGINS}"
)

FILTER_EVENTS = f"SELECT user_id, item_id, category_id, behavior, epoch_ms(ms) AS ts FROM {ITEM_VIEWS}"

SPLIT_FIELDS = "SELECT line_no, string_split(line, ',') AS fields FROM behavior_lines"

CAST_NUMERIC = f"SELECT line_no, user_id, item_id, category_id FROM {PARSED_BEHAVIOR}"

EPOCH_TO_TIMESTAMP = (
    f'SELECT seq, epoch_ms(ms) AS ts, ts::DATE AS "day" FROM {ALL_REQUESTS}'
)

PARSE_LOG_TIME = f"""
SELECT *, {parse_log_time_sql("written")} AS ts
FROM (SELECT line_no, string_split(line, ' ')[4] AS written FROM access_log_lines)
"""

FORMAT_WINDOW_TIME = f"""
SELECT DISTINCT window_end, strftime(window_end, '%Y-%m-%d %H:%M:%S.0') AS end_text,
       strftime(epoch_ms(end_ms + 9999), '%Y-%m-%d %H:%M:%S.%g') AS header_text
FROM {assign_windows_sql(ALL_REQUESTS, SLIDING_MINUTE)}
"""

RANKING_REPORT = f"""
SELECT * FROM {reports(ranking_sql(assign_windows_sql(ITEM_VIEWS, SLIDING_HOUR), "item_id"), "item_id", 0, ".0")}
"""

FORMAT_RECORD = """
SELECT seq, printf('OrderEvent(%s,%s,%s)', coalesce(order_id::VARCHAR, 'null'), coalesce(event_type, 'null'),
                   coalesce(event_time::VARCHAR, 'null')) AS text
FROM order_events
"""

GROUP_BY_KEY = f"SELECT order_id, created_at, paid_at, n_events FROM ({streams_sql.ORDER_STATE_UPSERT})"

SLIDING_WINDOW = (
    f"SELECT user_id, item_id, epoch_ms(ms) AS ts, window_end FROM {_PURCHASE_WINDOWS}"
)

WINDOWED_COUNT = (
    f"SELECT * FROM {counts(assign_windows_sql(FAILURES, SLIDING_HOUR), 'user_id')}"
)

WINDOW_RESULT = f"""
SELECT event_type, window_end - INTERVAL 1 HOUR AS window_start, window_end, cnt
FROM {counts(assign_windows_sql(ALL_ORDER_EVENTS, SLIDING_HOUR), "event_type")}
"""

RANK_IN_WINDOW = f"""
SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, http_method) AS rnk
FROM {counts(assign_windows_sql(ALL_REQUESTS, SLIDING_HOUR), "http_method")} WHERE http_method IS NOT NULL
"""

TOP_N_PER_WINDOW = f"""
WITH known AS (FROM {_PURCHASE_WINDOWS} WHERE item_id IS NOT NULL)
SELECT * FROM {ranking_sql("known", "item_id", n=5)}
"""


def _closed_minute_counts_sql(events: str, key: str, delay_ms: int) -> str:
    return f"""
    SELECT * FROM {counts(assign_windows_sql(events, (60_000, 60_000)), key)}
    WHERE {key} IS NOT NULL AND epoch_ms(window_end) - 1 <= (SELECT max(ms) - {delay_ms} FROM {events})"""


WATERMARK_BOUNDED = _closed_minute_counts_sql(ALL_REQUESTS, "http_method", 10_000)

WATERMARK_ASCENDING = _closed_minute_counts_sql(ALL_LOGINS, "event_type", 1)

LATE_DATA_DROP = f"""
WITH first_half AS (SELECT seq FROM web_requests QUALIFY 2 * (rank() OVER (ORDER BY seq) - 1) < count(*) OVER ()),
watermark AS (SELECT coalesce(max(ms) - 10000, 0) AS mark FROM {ALL_REQUESTS} WHERE seq IN (FROM first_half)),
counted AS (
    FROM {assign_windows_sql(ALL_REQUESTS, SLIDING_MINUTE)}
    WHERE http_method IS NOT NULL AND (seq IN (FROM first_half) OR end_ms - 1 > (FROM watermark)))
SELECT * FROM {counts("counted", "http_method")}
"""

STREAM_TOP_N = f"""
WITH known AS (FROM {BEHAVIOR} WHERE category_id IS NOT NULL)
SELECT * FROM {ranking_sql(assign_windows_sql("known", SLIDING_HOUR), "category_id")}
"""

KEYED_BURSTS = f"""
SELECT first(seq ORDER BY ms, seq) AS seq, ip, epoch_ms(burst_ms) AS ts, count(*) AS cnt
FROM {assign_bursts_sql(f"(SELECT seq, ip, ms FROM {REQUESTS})", "ip")} GROUP BY ip, burst_ms HAVING cnt >= 3
"""


def _match_endpoints_sql(
    events: str,
    key: str,
    start_type: str,
    following_type: str,
    times: int = 1,
    condition: str = "true",
) -> str:
    return f"""
    WITH e AS (
        SELECT *, count(*) FILTER (event_type = '{following_type}') OVER (PARTITION BY {key} ORDER BY pos) AS followers
        FROM {events})
    SELECT a.seq, a.{key}, epoch_ms(a.ms) AS first_ts, b.seq AS last_seq, epoch_ms(b.ms) AS last_ts
    FROM e a JOIN e b ON a.{key} = b.{key} AND b.followers = a.followers + {times}
    WHERE a.event_type = '{start_type}' AND b.event_type = '{following_type}' AND {condition}"""


SEQUENCE_NEXT = _match_endpoints_sql(
    LOGINS, "user_id", "fail", "success", condition="b.pos = a.pos + 1"
)

SEQUENCE_FOLLOWED_BY = _match_endpoints_sql(
    ORDER_EVENTS, "order_id", "create", "cancel"
)

SEQUENCE_TIMES = _match_endpoints_sql(LOGINS, "user_id", "success", "fail", times=3)

SEQUENCE_WITHIN = _match_endpoints_sql(
    ORDER_EVENTS, "order_id", "pay", "pay", condition="b.ms - a.ms < 60000"
)

SEQUENCE_SELECT = streams_sql.LOGIN_FAIL_SEQUENCES_JOB

SEQUENCE_TIMEOUT = f"""
SELECT seq, user_id, epoch_ms(ms + 300000) AS deadline
FROM {FAILURES}
ANTI JOIN ({_match_endpoints_sql(LOGINS, "user_id", "fail", "success", condition="b.ms - a.ms < 300000")}) USING (seq)
"""

SIDE_OUTPUT = orders_sql.UNMATCHED_PAYMENTS
