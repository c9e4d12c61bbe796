"""Test the physical plan properties that let queries scale to large and skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import settings
from tidewatch.operators import graphs
from tidewatch.operators.joins import with_group_totals
from tidewatch.operators.timeline import Timeline, sum_before
from tidewatch.plans import fraud, items, lateness, logins, orders, shoppers, traffic
from tidewatch.sources import lines
from tidewatch.sources.tables import (
    BEHAVIOR_EVENTS,
    BEHAVIOR_LINES,
    LOGIN_EVENTS,
    ORDER_EVENTS,
    WEB_REQUESTS,
)

PLANS = {
    BEHAVIOR_EVENTS: (
        items.hot_items,
        items.hot_items_by_viewers,
        items.category_ranks,
        shoppers.purchase_funnel,
    ),
    WEB_REQUESTS: (
        traffic.hot_client_top_pages,
        traffic.rate_episodes,
        lateness.traffic_corrections,
    ),
    LOGIN_EVENTS: (
        logins.login_bursts,
        logins.incidents,
        logins.failure_runs,
        fraud.successes_after_alert,
    ),
    ORDER_EVENTS: (orders.timeout_rate, orders.backlog, lateness.order_timeout_errors),
}


def get_query_plan(df, capsys) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("feed", "analysis"),
    [
        pytest.param(feed, plan, id=plan.__name__)
        for feed, plans in PLANS.items()
        for plan in plans
    ],
)
def test_plan_has_no_python_stage_cross_join_or_single_partition(
    spark, small_data_dir, sliced, capsys, feed, analysis
):
    plan = get_query_plan(analysis(feed.events(spark, small_data_dir)), capsys)
    assert (
        re.findall(r"Python|Pandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan)
        == []
    )


def test_ranking_pushes_down_filters_prunes_columns_and_limits_before_shuffle(
    spark, small_data_dir, capsys
):
    plan = get_query_plan(
        items.hot_items(BEHAVIOR_EVENTS.events(spark, small_data_dir)), capsys
    )
    assert "EqualTo(behavior,pv)" in plan and "GreaterThan(event_time,0)" in plan
    assert (
        "ReadSchema: struct<item_id:bigint,behavior:string,event_time:bigint>" in plan
    )
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2


@pytest.mark.parametrize(
    ("analysis", "most_shuffles"), [(logins.alerts, 3), (logins.incidents, 10)]
)
def test_key_splitting_scans_input_once(
    spark, small_data_dir, sliced, capsys, analysis, most_shuffles
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_query_plan(
            analysis(LOGIN_EVENTS.events(spark, small_data_dir)), capsys
        )
    assert plan.count("login_events.parquet") == 1
    assert len(re.findall(r"- Exchange ", plan)) <= most_shuffles


def test_parser_splits_each_line_once(spark, small_data_dir, capsys):
    events = lines.valid(
        lines.parse_behavior(BEHAVIOR_LINES.load(spark, small_data_dir))
    )
    assert get_query_plan(items.hot_items(events), capsys).count("split(") == 1


@pytest.mark.parametrize("keys", [["key"], []])
def test_rows_with_same_key_and_timestamp_are_spread_across_partitions(spark, keys):
    size = 200_000
    key = F.when(F.col("id") < 0.9 * size, 0).otherwise(F.col("id"))
    df = spark.range(size).withColumns(
        {"key": key, "ts": F.timestamp_seconds(F.lit(1)), "seq": F.col("id")}
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        scanned = (
            Timeline.of(df, keys)
            .scan(ahead=sum_before(F.lit(1)))
            .rows.where(F.col("key") == 0)
        )
        counts = scanned.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("ahead") == F.col("seq")).alias("right")
        )
        partition_shares = [row.right / (0.9 * size) for row in counts.collect()]
    assert sum(partition_shares) == pytest.approx(1)
    assert max(partition_shares) < 0.3


def test_lookup_allows_aqe_skew_join_optimization(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    df = spark.range(100_000, numPartitions=8).withColumn("key", key)
    with settings(spark, skew_join_conf):
        totals = (
            with_group_totals(df, ["key"], size=F.count("*"))
            .groupBy("key")
            .agg(F.max("size"), F.sum("id"))
        )
        assert len(totals.collect()) == 10_000
        assert "skew=true" in get_query_plan(totals, capsys)


def test_page_rank_avoids_broadcasts_and_excess_shuffle_partitions(
    spark, monkeypatch, capsys
):
    def record_partition_count(flows, tolerance, original=graphs._settled_arrivals):
        partition_counts.append(
            int(flows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return original(flows, tolerance)

    partition_counts = []
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(graphs, "_settled_arrivals", record_partition_count)
    monkeypatch.setattr(graphs, "_EDGES_PER_PART", 2)
    size = 4 * cores
    ring_edges = spark.range(size).selectExpr(
        "id AS source", f"(id + 1) % {size} AS target", "1 AS weight"
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(size),
            "spark.sql.maxBroadcastTableSize": "1b",
        },
    ):
        scores = graphs.page_rank(spark.range(size).toDF("node"), ring_edges)
        assert [row.score for row in scores.collect()] == pytest.approx(
            [1 / size] * size
        )
    assert "Broadcast" not in get_query_plan(scores, capsys)
    assert partition_counts == [cores]
