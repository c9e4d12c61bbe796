"""Reference SQL for the queries in `items`."""

from tidewatch.queries.common_sql import (
    BEHAVIOR,
    ITEM_VIEWS,
    LINE_VIEWS,
    SLIDING_HOUR,
    VIEWS,
    counts,
    assign_windows_sql,
    ranking_sql,
    top,
)

_VIEW_WINDOWS = assign_windows_sql(ITEM_VIEWS, SLIDING_HOUR)

HOT_ITEMS = f"SELECT * FROM {ranking_sql(assign_windows_sql(LINE_VIEWS, SLIDING_HOUR), 'item_id')}"

_JSON_VIEWS = """(
    FROM (
        SELECT epoch_us(ts) // 1000 AS ms,
               CASE WHEN json_type(document, '$.k') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(document ->> '$.k' AS BIGINT) END AS item_id
        FROM (SELECT ts, try_cast(props AS JSON) AS document FROM events WHERE event_type = 'view'))
    WHERE ms IS NOT NULL AND item_id IS NOT NULL)"""

HOT_ITEMS_FROM_JSON_EVENTS = f"SELECT * FROM {ranking_sql(assign_windows_sql(_JSON_VIEWS, SLIDING_HOUR), 'item_id')}"

ITEM_WINDOW_COUNTS = f"SELECT * FROM {counts(_VIEW_WINDOWS, 'item_id')}"

CATEGORY_WINDOW_RANKS = f"""
SELECT window_end, category_id,
       row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, category_id) AS rnk,
       cnt, cnt / sum(cnt) OVER (PARTITION BY window_end) AS view_share
FROM {counts(assign_windows_sql(VIEWS, SLIDING_HOUR), "category_id")}
WHERE category_id IS NOT NULL
"""

HOT_ITEMS_PER_CATEGORY = f"""
SELECT window_end, category_id, rnk, item_id, cnt
FROM {top(counts(_VIEW_WINDOWS, "category_id, item_id"), "cnt DESC, item_id", "window_end, category_id")}
WHERE category_id IS NOT NULL
"""

HOT_ITEMS_BY_VIEWERS = f"""
WITH totals AS (
    SELECT window_end, item_id, count(DISTINCT user_id) AS viewers, count(*) AS cnt
    FROM {_VIEW_WINDOWS} WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT window_end, rnk, item_id, viewers, cnt FROM {top("totals", "viewers DESC, item_id")}
"""

TOP_ITEMS_ROLLING_DAY = f"""
WITH chosen AS (FROM {BEHAVIOR} WHERE item_id IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')),
totals AS {counts(assign_windows_sql("chosen", (86_400_000, 300_000)), "behavior, item_id")}
SELECT window_end, behavior, rnk, item_id, cnt FROM {top("totals", "cnt DESC, item_id", "window_end, behavior")}
"""

TRENDING_ITEMS = f"""
WITH totals AS {counts(_VIEW_WINDOWS, "item_id")},
gains AS (
    SELECT a.*, coalesce(b.cnt, 0) AS prev_cnt, a.cnt - prev_cnt AS gain
    FROM totals a LEFT JOIN totals b ON a.item_id = b.item_id AND b.window_end = a.window_end - INTERVAL 1 HOUR)
SELECT window_end, rnk, item_id, cnt, prev_cnt, gain FROM {top("gains", "gain DESC, item_id")} WHERE gain > 0
"""

HOT_ITEM_STREAKS = f"""
SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       count(*) AS n_windows, min(rnk) AS best_rnk, max(cnt) AS peak_cnt
FROM (
    SELECT *, epoch_ms(window_end) - 300000 * row_number() OVER (PARTITION BY item_id ORDER BY window_end) AS streak
    FROM {ranking_sql(_VIEW_WINDOWS, "item_id")})
GROUP BY item_id, streak
"""

HOT_ITEM_CONVERSION = f"""
WITH totals AS (
    SELECT window_end, item_id,
           count(*) FILTER (behavior = 'cart') AS n_carts, count(*) FILTER (behavior = 'buy') AS n_buys
    FROM {assign_windows_sql(BEHAVIOR, SLIDING_HOUR)} GROUP BY ALL)
SELECT window_end, rnk, item_id, cnt, n_carts, n_buys, n_buys / cnt AS buy_rate
FROM {ranking_sql(_VIEW_WINDOWS, "item_id")} JOIN totals USING (window_end, item_id)
"""

BEHAVIOR_HOURLY_TOTALS = f"""
SELECT date_trunc('hour', epoch_ms(ms)) + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (behavior = 'pv') AS n_views, count(*) FILTER (behavior = 'cart') AS n_carts,
       count(*) FILTER (behavior = 'fav') AS n_favs, count(*) FILTER (behavior = 'buy') AS n_buys,
       count(*) - n_views - n_carts - n_favs - n_buys AS n_other, count(DISTINCT user_id) AS n_users
FROM {BEHAVIOR} GROUP BY window_end
"""

PURCHASE_FUNNEL = f"""
WITH e AS (FROM {BEHAVIOR} WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL),
steps AS (SELECT DISTINCT user_id, item_id, behavior, ms FROM e),
attempts AS (
    SELECT v.id, v.ms, v.category_id, count(c.ms) > 0 AS carted, count(b.ms) > 0 AS bought
    FROM (SELECT *, row_number() OVER () AS id FROM e WHERE behavior = 'pv') v
    LEFT JOIN steps c ON c.behavior = 'cart' AND c.user_id = v.user_id AND c.item_id = v.item_id
                     AND c.ms >= v.ms AND c.ms < v.ms + 3600000
    LEFT JOIN steps b ON b.behavior = 'buy' AND b.user_id = v.user_id AND b.item_id = v.item_id
                     AND b.ms >= c.ms AND b.ms < v.ms + 3600000
    GROUP BY ALL)
SELECT epoch_ms(ms)::DATE AS view_date, category_id, count(*) AS n_views,
       count(*) FILTER (carted) AS n_carted, count(*) FILTER (bought) AS n_bought
FROM attempts GROUP BY ALL
"""

_OLD_AND_NEW_VIEWS = f"""(
    SELECT item_id, ms, false AS is_new FROM {ITEM_VIEWS} UNION ALL SELECT item_id, ms, true FROM {LINE_VIEWS})"""

ITEM_COUNTS_MERGE = f"""
SELECT item_id, epoch_ms((ms // 300000 + 1) * 300000) AS slot_end, count(*) AS cnt,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS merge_action
FROM {_OLD_AND_NEW_VIEWS} GROUP BY item_id, slot_end
"""

HOT_ITEMS_REFRESH = f"""
SELECT window_end, rnk, a.item_id, a.cnt, b.item_id AS old_item_id, b.cnt AS old_cnt
FROM {ranking_sql(assign_windows_sql(_OLD_AND_NEW_VIEWS, SLIDING_HOUR), "item_id")} a
LEFT JOIN {ranking_sql(_VIEW_WINDOWS, "item_id")} b USING (window_end, rnk)
WHERE a.item_id IS DISTINCT FROM b.item_id OR a.cnt IS DISTINCT FROM b.cnt
"""
