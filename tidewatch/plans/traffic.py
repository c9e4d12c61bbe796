"""Web traffic analytics: top clients and pages, high request rates and page navigation.

The input requests have columns `ip`, `url`, `ts` and, where ordering matters, `seq`. Duplicate requests and
all HTTP methods are counted, and strings are compared exactly. Rankings break ties by ascending UTF-8 bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import later
from tidewatch.operators.graphs import page_rank
from tidewatch.operators.joins import with_group_totals
from tidewatch.operators.ranking import top_n_by_count, with_window_ranks
from tidewatch.operators.rows import alias_columns, all_not_null
from tidewatch.operators.timeline import Timeline, next_value
from tidewatch.operators.windows import (
    Windows,
    aggregate_panes,
    accumulate_window_ranges,
    sum_panes_by_range,
    with_run_id,
)
from tidewatch.session import materialize

SLIDING_MINUTE = Windows("1 minute", "5 seconds")
TOP_N = 3
NAVIGATION_GAP = "30 minutes"


def hot_traffic(
    requests: DataFrame,
    key: str = "ip",
    windows: Windows = SLIDING_MINUTE,
    n: int = TOP_N,
) -> DataFrame:
    """Return the top `n` clients by request count per window, or the top pages with `key="url"`."""
    return top_n_by_count(requests, key, windows, n)


def hot_client_top_pages(
    requests: DataFrame, windows: Windows = SLIDING_MINUTE, n: int = TOP_N
) -> DataFrame:
    """Return the top `n` clients per window with their distinct URL count and most requested URL."""
    rankings = hot_traffic(requests, "ip", windows, n)
    url_panes = aggregate_panes(
        requests.filter(all_not_null("ip")), ["ip", "url"], windows, cnt=F.count("*")
    )
    top_client_panes = with_window_ranks(url_panes, rankings, "ip", windows).filter(
        F.size("places") > 0
    )
    # Requests with a null URL keep their client in the result but are excluded from the page counts.
    has_url = all_not_null("url").cast("long")
    url_counts = sum_panes_by_range(top_client_panes, ["ip", "url"]).withColumns(
        {
            "n_urls": has_url,
            "top_url": F.col("url"),
            "top_url_cnt": has_url * F.col("cnt"),
        }
    )
    agg_exprs = alias_columns(
        n_urls=F.sum("n_urls"),
        top_url=F.min(F.struct(-F.col("top_url_cnt"), "top_url"))["top_url"],
        top_url_cnt=F.max("top_url_cnt"),
    )
    # A URL's window ranges never overlap, so URLs can be pre-aggregated before exploding to windows.
    # Each range falls within one pane's windows, so the same rank lookup works for ranges and panes.
    range_stats = url_counts.groupBy("ip", "start", "stop").agg(*agg_exprs)
    ranked_stats = with_window_ranks(range_stats, rankings, "ip", windows).select(
        "*", F.inline("places")
    )
    return ranked_stats.groupBy("window_end", "rnk", "ip", "cnt").agg(*agg_exprs)


def rate_episodes(
    requests: DataFrame, min_requests: int = 30, windows: Windows = SLIDING_MINUTE
) -> DataFrame:
    """Find runs of consecutive windows in which a client sent at least `min_requests` requests per window."""
    cnt = F.col("cnt")
    # `sent` is a cumulative sum, so its change over an episode gives the request total without double counting.
    counts = accumulate_window_ranges(
        aggregate_panes(
            requests.filter(all_not_null("ip")), ["ip"], windows, cnt=F.count("*")
        ),
        ["ip"],
        (F.col("start"), {"cnt": cnt, "sent": cnt}),
        (F.col("stop"), {"cnt": -cnt}),
    )
    agg_exprs = alias_columns(
        first_window_end=windows.end(F.min("start")),
        last_window_end=windows.end(F.max("stop") - 1),
        peak_cnt=F.max(cnt),
        n_requests=F.max("sent") - F.min(F.col("sent") - cnt),
    )
    return (
        with_run_id(counts.filter(cnt >= min_requests), ["ip"])
        .groupBy("ip", "run")
        .agg(*agg_exprs)
        .drop("run")
    )


def page_steps(requests: DataFrame, gap: str = NAVIGATION_GAP) -> DataFrame:
    """Pair each request with the same client's next request, if it occurs less than `gap` later."""
    visits = requests.filter(all_not_null("ip", "url")).select("ip", "url", "ts", "seq")
    transitions = (
        Timeline.of(visits, ["ip"]).scan(then=next_value(F.struct("ts", "url"))).rows
    )
    return transitions.filter(F.col("then.ts") < later("ts", gap)).select(
        "ip", F.col("url").alias("from_url"), F.col("then.url").alias("to_url")
    )


def page_transitions(requests: DataFrame, gap: str = NAVIGATION_GAP) -> DataFrame:
    """Compute the count, distinct client count and probability of each URL-to-URL transition."""
    by_url_pair = page_steps(requests, gap).groupBy("from_url", "to_url")
    counts = materialize(
        by_url_pair.agg(
            *alias_columns(cnt=F.count("*"), n_clients=F.count_distinct("ip"))
        )
    )
    counts_with_totals = with_group_totals(counts, ["from_url"], total=F.sum("cnt"))
    return counts_with_totals.withColumn(
        "next_share", F.col("cnt") / F.col("total")
    ).drop("total")


def page_importance(
    requests: DataFrame, gap: str = NAVIGATION_GAP, damping: float = 0.85
) -> DataFrame:
    """Compute each URL's PageRank in the page transition graph, with edges weighted by transition count."""
    nodes = requests.filter(all_not_null("ip", "url")).select(
        F.col("url").alias("node")
    )
    by_edge = page_steps(requests, gap).groupBy(
        *alias_columns(source=F.col("from_url"), target=F.col("to_url"))
    )
    return page_rank(
        nodes, by_edge.agg(F.count("*").alias("weight")), damping
    ).withColumnRenamed("node", "url")
