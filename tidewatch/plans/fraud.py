"""Correlate login alerts with subsequent logins and purchases, web traffic, and related accounts.

An alert is a match of `logins.alert_pattern`, triggered by the last failed login in the match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import later
from tidewatch.operators.graphs import connected_components, bipartite_bfs
from tidewatch.operators.joins import lookup, with_group_totals
from tidewatch.operators.ranking import with_window_ranks
from tidewatch.operators.rows import alias_columns, all_not_null
from tidewatch.operators.sequences import last_following_event
from tidewatch.operators.time_joins import as_of_join
from tidewatch.operators.timeline import Timeline, max_before
from tidewatch.operators.windows import Windows
from tidewatch.plans import traffic
from tidewatch.plans.items import BUY
from tidewatch.plans.logins import USER_KEYS, alerts, is_failure, is_success
from tidewatch.session import materialize


def successes_after_alert(logins: DataFrame, within: str = "15 minutes") -> DataFrame:
    """Find possible account takeovers: successful logins less than `within` after an alert.

    `new_ip` is true for the user's first successful login from that IP, and null if `ip` is null.
    """
    events = logins.filter(all_not_null(*USER_KEYS))
    successes = events.filter(is_success())
    triggers = _get_alert_triggers(logins).withColumn("alert_ts", F.col("ts"))
    timeline = Timeline.of(
        successes.unionByName(triggers, allowMissingColumns=True),
        USER_KEYS,
        like=events,
    )
    with_alert_ts = timeline.scan(alert_ts=max_before(F.col("alert_ts"))).rows
    suspicious_logins = with_alert_ts.filter(
        is_success() & (F.col("ts") < later("alert_ts", within))
    )

    first_successes = successes.groupBy("user_id", "ip").agg(
        F.min(F.struct("ts", "seq"))["seq"].alias("first_seq")
    )
    return lookup(suspicious_logins, first_successes, ["user_id", "ip"], "left").select(
        "seq",
        "user_id",
        "ip",
        "ts",
        "alert_ts",
        (F.col("seq") == F.col("first_seq")).alias("new_ip"),
    )


def purchases_after_alert(
    logins: DataFrame, behavior_events: DataFrame, within: str = "1 hour"
) -> DataFrame:
    """Return an account's purchases from the second of an alert until `within` after it."""
    purchases = behavior_events.filter(
        (F.col("behavior") == BUY) & all_not_null(*USER_KEYS)
    )
    return as_of_join(
        purchases, _get_alert_triggers(logins), USER_KEYS, within, "alert_ts"
    ).select("user_id", "item_id", F.col("ts").alias("bought_at"), "alert_ts")


def alerts_from_hot_clients(
    logins: DataFrame,
    requests: DataFrame,
    windows: Windows = traffic.SLIDING_MINUTE,
    n: int = traffic.TOP_N,
) -> DataFrame:
    """Return alerts whose first failure came from one of the top `n` IPs by request count at that time."""
    bounds = alias_columns(
        start=windows.start("begin.ts"), stop=windows.stop("begin.ts")
    )
    first_failures = materialize(
        alerts(logins).select("begin.seq", "user_id", "begin.ip", *bounds)
    )
    # One attack triggers many alerts for the same IP and pane, so deduplicate before looking up ranks.
    pane_keys = ["ip", "start", "stop"]
    rankings = traffic.hot_traffic(requests, "ip", windows, n)
    hot_panes = (
        with_window_ranks(
            first_failures.select(*pane_keys).distinct(), rankings, "ip", windows
        )
        .select(
            *pane_keys,
            *alias_columns(
                hot_windows=F.size("places").cast("long"),
                best_rnk=F.array_min("places.rnk"),
            ),
        )
        .filter(F.col("hot_windows") > 0)
    )
    return lookup(first_failures, hot_panes, pane_keys).select(
        "seq", "user_id", "ip", "hot_windows", "best_rnk"
    )


def attack_rings(logins: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find connected components of two or more accounts linked by failed logins from shared IPs.

    An account is linked to an IP by at least `min_failures` failures at any time. `ts` is not required.
    """
    failure_counts = (
        logins.filter(is_failure() & all_not_null("user_id", "ip"))
        .groupBy("user_id", "ip")
        .count()
    )
    # Represent each IP by its smallest user ID, giving one edge per link instead of one per pair of accounts.
    links = materialize(
        with_group_totals(
            failure_counts.filter(F.col("count") >= min_failures),
            ["ip"],
            anchor=F.min("user_id"),
        )
    )
    is_anchor = F.col("user_id") == F.col("anchor")
    components = connected_components(
        links.filter(~is_anchor).select(
            *alias_columns(a=F.col("user_id"), b=F.col("anchor"))
        )
    )

    anchored_ip_counts = links.groupBy("user_id").agg(
        F.count_if(is_anchor).alias("anchored_ips")
    )
    members = materialize(
        components.withColumnRenamed("node", "user_id").join(
            anchored_ip_counts, "user_id"
        )
    )
    rings = with_group_totals(
        members,
        ["component"],
        ring_id=F.min("user_id"),
        n_users=F.count("*"),
        n_ips=F.sum("anchored_ips"),
    )
    return rings.select("user_id", "ring_id", "n_users", "n_ips")


def exposure_hops(logins: DataFrame) -> DataFrame:
    """Compute each account's distance to the nearest alerted account, where a hop is a shared failed-login IP."""
    failures = logins.filter(is_failure() & all_not_null("user_id", "ip"))
    distances = bipartite_bfs(
        links=failures.select(*alias_columns(node=F.col("user_id"), hub=F.col("ip"))),
        sources=alerts(logins.drop("ip")).select(F.col("user_id").alias("node")),
    )
    return distances.withColumnsRenamed(
        {"node": "user_id", "origin": "nearest_alerted_id"}
    )


def _get_alert_triggers(logins: DataFrame) -> DataFrame:
    """Return the `user_id`, `ts` and `seq` of the failed login that triggered each alert."""
    return alerts(logins.drop("ip")).select(
        "user_id",
        *alias_columns(
            ts=last_following_event()["ts"], seq=last_following_event()["seq"]
        ),
    )
