"""Subqueries that the expected results share, in DuckDB's SQL. Times are epoch milliseconds in `ms`."""


def _valid_time_sql(table: str) -> str:
    return f"(SELECT *, event_time * 1000 AS ms FROM {table} WHERE event_time BETWEEN 1 AND 9999999999)"


BEHAVIOR = _valid_time_sql("behavior_events")
VIEWS = f"(FROM {BEHAVIOR} WHERE behavior = 'pv')"
ITEM_VIEWS = f"(FROM {VIEWS} WHERE item_id IS NOT NULL)"

ALL_REQUESTS = "(SELECT *, event_ms AS ms FROM web_requests WHERE event_ms BETWEEN 1 AND 9999999999999)"
REQUESTS = f"(FROM {ALL_REQUESTS} WHERE ip IS NOT NULL)"

# `pos` is the row number within each user's logins or each order's events.
ALL_LOGINS = _valid_time_sql("login_events")
LOGINS = f"""(
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ms, seq) AS pos
    FROM {ALL_LOGINS} WHERE user_id IS NOT NULL)"""
ALL_ORDER_EVENTS = _valid_time_sql("order_events")
ORDER_EVENTS = f"""(
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ms, seq) AS pos
    FROM {ALL_ORDER_EVENTS} WHERE order_id IS NOT NULL)"""

# `nth` numbers each user's failures. An alert row is the first failure joined with columns from the next four.
FAILURES = f"""(
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pos) AS nth
    FROM {LOGINS} WHERE event_type = 'fail')"""
ALERTS = f"""(
    WITH f AS {FAILURES}
    SELECT a.*, b.ip AS second_ip, e.ms AS last_ms, e.pos AS last_pos, [b.seq, c.seq, d.seq, e.seq] AS next_seqs
    FROM f a
    JOIN f b ON b.user_id = a.user_id AND b.pos = a.pos + 1
    JOIN f c ON c.user_id = a.user_id AND c.nth = a.nth + 2
    JOIN f d ON d.user_id = a.user_id AND d.nth = a.nth + 3
    JOIN f e ON e.user_id = a.user_id AND e.nth = a.nth + 4
    WHERE e.ms - a.ms < 10000)"""


def order_outcomes_sql(events: str) -> str:
    """Build SQL that joins each create event to the order's next payment by `pos` and derives its status."""
    return f"""(
    SELECT c.seq, c.order_id, c.ms, p.seq AS pay_seq, p.ms AS pay_ms, (p.ms - c.ms) // 1000 AS wait,
           CASE WHEN p.ms - c.ms < 900000 THEN 'success' ELSE 'timeout' END AS status
    FROM (FROM {events} WHERE event_type = 'create') c
    ASOF LEFT JOIN (FROM {events} WHERE event_type = 'pay') p ON c.order_id = p.order_id AND c.pos < p.pos)"""


CREATES = order_outcomes_sql(ORDER_EVENTS)


def parse_integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def parse_log_time_sql(expr: str) -> str:
    parsed = f"try_strptime({expr}, '%d/%m/%Y:%H:%M:%S')"
    return f"CASE WHEN regexp_full_match({expr}, '[0-9/:]+') AND year({parsed}) BETWEEN 1971 AND 2285 THEN {parsed} END"


def parse_behavior_sql(lines: str) -> str:
    """Build SQL that parses behavior lines into typed columns and a rejection `reason` (null for valid lines)."""
    return f"""(
    SELECT *, CASE WHEN coalesce(line, '') = '' THEN 'empty'
                   WHEN len(f) < 5 THEN 'short'
                   WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL THEN 'id'
                   WHEN ms IS NULL THEN 'time' END AS reason
    FROM (
        SELECT *, {parse_integer_sql("f[1]")} AS user_id, {parse_integer_sql("f[2]")} AS item_id,
               {parse_integer_sql("f[3]", "INTEGER")} AS category_id, f[4] AS behavior, {parse_integer_sql("f[5]")} AS epoch,
               CASE WHEN epoch BETWEEN 1 AND 9999999999 THEN epoch * 1000 END AS ms
        FROM (SELECT *, string_split(line, ',') AS f FROM {lines})))"""


PARSED_BEHAVIOR = parse_behavior_sql("behavior_lines")
LINE_EVENTS = f"(FROM {PARSED_BEHAVIOR} WHERE reason IS NULL)"
LINE_VIEWS = f"(FROM {LINE_EVENTS} WHERE behavior = 'pv')"

PARSED_LOG = f"""(
    SELECT *, CASE WHEN coalesce(line, '') = '' THEN 'empty'
                   WHEN len(f) < 7 THEN 'short'
                   WHEN ms IS NULL THEN 'time' END AS reason
    FROM (
        SELECT *, f[1] AS ip, f[2] AS user_id, epoch_ms({parse_log_time_sql("f[4]")}) AS ms, f[6] AS method, f[7] AS url
        FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS f FROM access_log_lines)))"""
LOG_REQUESTS = f"(FROM {PARSED_LOG} WHERE reason IS NULL)"

# Window sizes and slide intervals in milliseconds.
SLIDING_MINUTE = (60_000, 5_000)
SLIDING_HOUR = (3_600_000, 300_000)


def assign_windows_sql(events: str, windows: tuple[int, int]) -> str:
    """Build SQL that explodes each event into one row per window containing it, adding `end_ms` and `window_end`."""
    size, slide = windows
    return f"""(
    SELECT *, epoch_ms(end_ms) AS window_end
    FROM (SELECT *, (ms // {slide} + unnest(generate_series(1, {size // slide}))) * {slide} AS end_ms FROM {events}))"""


def counts(windowed: str, keys: str) -> str:
    return f"(SELECT {keys}, window_end, count(*) AS cnt FROM {windowed} GROUP BY ALL)"


def top(
    relation: str, order_by: str, partition_by: str = "window_end", n: int = 3
) -> str:
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS rnk FROM {relation} QUALIFY rnk <= {n})"""


def ranking_sql(windowed: str, key: str, n: int = 3) -> str:
    return f"(SELECT window_end, rnk, {key}, cnt FROM {top(counts(windowed, key), f'cnt DESC, {key}', n=n)})"


def reports(
    rankings: str, key: str, header_delay_seconds: int, fraction_suffix: str
) -> str:
    header_time = f"strftime(window_end + INTERVAL {header_delay_seconds} SECOND, '%Y-%m-%d %H:%M:%S') || '{fraction_suffix}'"
    return f"""(
    SELECT window_end,
           repeat('=', 36) || chr(10) || '时间：' || {header_time} || chr(10)
           || string_agg('No' || rnk || ':  商品ID=' || {key} || '  浏览量=' || cnt || chr(10), '' ORDER BY rnk)
           || repeat('=', 36) || chr(10) || chr(10) AS report
    FROM {rankings} GROUP BY window_end)"""


def assign_bursts_sql(events: str, key: str) -> str:
    """Build SQL that adds `burst_ms`, the start time of each event's two-second burst, using a recursive CTE."""
    return f"""(
    WITH RECURSIVE e AS MATERIALIZED {events},
    instants AS MATERIALIZED (SELECT DISTINCT {key}, ms FROM e),
    hops AS MATERIALIZED (
        SELECT a.{key}, a.ms, b.ms AS next_ms
        FROM instants a ASOF JOIN instants b ON a.{key} = b.{key} AND a.ms + 2000 < b.ms),
    openings AS (
        SELECT {key}, min(ms) AS ms FROM e GROUP BY {key}
        UNION ALL
        SELECT {key}, next_ms FROM openings JOIN hops USING ({key}, ms))
    SELECT e.*, o.ms AS burst_ms FROM e ASOF JOIN openings o ON e.{key} = o.{key} AND e.ms >= o.ms)"""
