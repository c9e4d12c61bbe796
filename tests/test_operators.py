"""Compare operators with pure Python reference implementations on random data with key skew."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import SPLIT_EVERY_ROW_CONF, T0, at, make_df, rows_of, settings
from tidewatch.operators import graphs, timeline
from tidewatch.operators.bursts import bursts, ticks
from tidewatch.operators.joins import lookup
from tidewatch.operators.ranking import top_n_by_count
from tidewatch.operators.sequences import Pattern, attempts
from tidewatch.operators.time_joins import as_of_join, with_trailing_count
from tidewatch.operators.timeline import Timeline
from tidewatch.operators.windows import (
    Windows,
    count_distinct_by_range,
    explode_windows,
    aggregate_windows,
)

SCHEMA = "key BIGINT, ts TIMESTAMP, seq BIGINT, value BIGINT"


def generate_random_events(
    seed: int, seconds: int, count: int = 300, values=(None, None, None, 1, 2, 3)
) -> list[tuple]:
    """Return random `(key, second, seq, value)` tuples in event order. About half of the rows have key 1."""
    rng = random.Random(seed)
    keys = (1, 1, 1, 1, 2, 3, 4, 5)
    events = [
        (rng.choice(keys), rng.randrange(seconds), seq, rng.choice(values))
        for seq in range(count)
    ]
    return sorted(events, key=lambda event: event[1:3])


def make_events_df(spark, events):
    return make_df(
        spark,
        ((key, at(second), seq, value) for key, second, seq, value in events),
        SCHEMA,
    )


@pytest.fixture(params=[{}, SPLIT_EVERY_ROW_CONF], ids=["whole", "sliced"])
def whole_or_sliced(spark, request):
    with settings(spark, request.param):
        yield


@pytest.mark.parametrize("keys", [["key"], []])
def test_timeline_scans(spark, whole_or_sliced, keys):
    events = [
        (None if key == 5 else key, *rest)
        for key, *rest in generate_random_events(seed=1, seconds=6)
    ]
    value = F.col("value")
    scanned = Timeline.of(make_events_df(spark, events), keys).scan(
        before=timeline.previous_value(value),
        after=timeline.next_value(value),
        highest=timeline.max_before(value),
        total=timeline.sum_before(value),
        upcoming=timeline.next_values(value, 3),
    )
    chained = scanned.scan(total_of_totals=timeline.sum_before(F.col("total")))

    expected, totals = [], Counter()
    for i, (key, _, seq, _) in enumerate(events):
        preceding = [v for k, _, _, v in events[:i] if v and (k == key or not keys)]
        following = [
            v for k, _, _, v in events[i + 1 :] if v and (k == key or not keys)
        ]
        group = key if keys else None
        nearest = (
            preceding[-1] if preceding else None,
            following[0] if following else None,
        )
        expected.append(
            (
                seq,
                *nearest,
                max(preceding, default=None),
                sum(preceding),
                following[:3],
                totals[group],
            )
        )
        totals[group] += sum(preceding)
    columns = (
        "seq",
        "before",
        "after",
        "highest",
        "total",
        "upcoming",
        "total_of_totals",
    )
    assert rows_of(chained.rows, *columns) == sorted(expected)


@pytest.mark.parametrize(
    ("times", "adjacent", "within"),
    [(1, False, None), (1, True, 2), (3, False, 9), (4, True, 12)],
)
def test_sequence_pattern_matching(spark, whole_or_sliced, times, adjacent, within):
    events = generate_random_events(seed=times, seconds=120)
    pattern = Pattern(
        F.col("value") <= 2,
        F.col("value") >= 2,
        times,
        adjacent,
        within and f"{within} seconds",
    )

    expected = []
    for i, (key, second, seq, value) in enumerate(events):
        if value in (1, 2):
            following = [event for event in events[i + 1 :] if event[0] == key]
            next_matches = [event for event in following if event[3] in (2, 3)][:times]
            matched = (
                len(next_matches) == times
                and (not adjacent or next_matches[0] == following[0])
                and (within is None or next_matches[-1][1] - second < within)
            )
            expected.append((seq, [event[2] for event in next_matches], matched))
    assert {matched for _, _, matched in expected} == {True, False}
    actual = attempts(make_events_df(spark, events), ["key"], pattern)
    assert rows_of(actual, "begin.seq", "next.seq", "matched") == sorted(expected)


@pytest.mark.parametrize(
    ("horizon", "seconds"),
    [(0, 200), (2, 3_000), (7, 9_000), (450, 30_000), (1_000, 400_000)],
)
def test_bursts_across_block_boundaries(spark, horizon, seconds):
    events = generate_random_events(seed=horizon, seconds=seconds, count=6_000)
    expected, open_bursts = [], {}
    for key, second, seq, _ in events:
        if key not in open_bursts or second > open_bursts[key][1] + horizon:
            open_bursts[key] = [key, second, seq, 0]
            expected.append(open_bursts[key])
        open_bursts[key][3] += 1
    actual = bursts(
        ticks(make_events_df(spark, events), ["key"]), ["key"], f"{horizon} seconds"
    )
    assert rows_of(actual, "key", "ts", "first.seq", "cnt") == sorted(
        (k, at(t), seq, n) for k, t, seq, n in expected
    )


def test_bursts_start_at_fixed_intervals_for_continuously_active_key(spark):
    events = [(1, second, second, 0) for second in range(1, 4_000)]
    actual = bursts(ticks(make_events_df(spark, events), ["key"]), ["key"], "6 seconds")
    assert rows_of(actual, "first.seq") == [(second,) for second in range(1, 4_000, 7)]


@pytest.mark.parametrize(
    ("count", "step_ms", "jitter_ms", "horizon_ms"),
    [
        (900_000, 1, 1, 2_000),
        (300_000, 300_000, 299_993, 450_000),
        (400_000, 1_000, 997, 2_000),
    ],
    ids=["every millisecond", "100,000 linked blocks", "days without a pause"],
)
def test_bursts_for_single_hot_key(spark, count, step_ms, jitter_ms, horizon_ms):
    seq = F.col("id")
    ts = F.timestamp_millis(seq * step_ms + seq * seq % jitter_ms + T0 * 1_000)
    events = spark.range(count).select(
        F.lit(1).alias("key"), ts.alias("ts"), seq.alias("seq")
    )
    expected, burst_end_ms = [], -1
    for i in range(count):
        if (time_ms := i * step_ms + i**2 % jitter_ms) > burst_end_ms:
            expected.append([i, 0])
            burst_end_ms = time_ms + horizon_ms
        expected[-1][1] += 1
    actual = (
        bursts(ticks(events, ["key"]), ["key"], f"{horizon_ms} milliseconds")
        .select("first.seq", "cnt")
        .toArrow()
    )
    assert np.column_stack(actual.sort_by("seq").columns).tolist() == expected


def group_by_window(events, size, slide):
    """Group event values by sliding window end and key."""
    groups = defaultdict(list)
    for key, second, _, value in events:
        latest_start = (T0 + second) // slide * slide - T0
        for start in range(latest_start, second - size, -slide):
            groups[at(start + size), key].append(value)
    return groups


@pytest.mark.parametrize(("size", "slide"), [(10, 10), (60, 5), (50, 7), (300, 2)])
def test_window_totals_distinct_counts_and_rankings(spark, size, slide):
    events = generate_random_events(seed=size, seconds=900, count=200, values=range(8))
    df = make_events_df(spark, events)
    windows = Windows(f"{size} seconds", f"{slide} seconds")
    groups = group_by_window(events, size, slide)

    counts = sorted(
        (end, key, len(values), len(set(values)))
        for (end, key), values in groups.items()
    )
    distinct_counts = explode_windows(
        count_distinct_by_range(df, ["key"], "value", windows), windows
    )
    assert rows_of(distinct_counts, "window_end", "key", "cnt", "members") == counts

    by_window = defaultdict(list)
    for end, key, cnt, _ in counts:
        by_window[end].append((-cnt, key))
    totals = [
        (end, -sum(cnt for cnt, _ in entries)) for end, entries in by_window.items()
    ]
    assert rows_of(aggregate_windows(df, [], windows)) == totals
    rankings = [
        (end, rnk, key, -cnt)
        for end, entries in by_window.items()
        for rnk, (cnt, key) in enumerate(sorted(entries)[:2], 1)
    ]
    assert rows_of(top_n_by_count(df, "key", windows, 2)) == rankings


@pytest.mark.parametrize(
    ("size", "slide"), [("1 minute", "2 minutes"), ("1 minute", "0 seconds")]
)
def test_sliding_windows_reject_invalid_slide(size, slide):
    with pytest.raises(ValueError, match="slide"):
        Windows(size, slide)


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="types"):
        lookup(
            make_df(spark, [(1,)], "key INT"),
            make_df(spark, [(1,)], "key BIGINT"),
            ["key"],
        )


def test_as_of_join(spark, whole_or_sliced):
    events = generate_random_events(seed=2, seconds=200)
    right_events = generate_random_events(seed=3, seconds=200, count=40)
    expected = []
    for key, second, seq, _ in events:
        if recent := [
            t for k, t, _, _ in right_events if k == key and 0 <= second - t < 5
        ]:
            expected.append((seq, at(max(recent))))
    joined = as_of_join(
        make_events_df(spark, events),
        make_events_df(spark, right_events),
        ["key"],
        "5 seconds",
        "mark",
    )
    assert rows_of(joined, "seq", "mark") == sorted(expected)


def test_trailing_count(spark, whole_or_sliced):
    events = generate_random_events(seed=4, seconds=200)
    right_events = generate_random_events(seed=5, seconds=200)
    counts = ticks(make_events_df(spark, right_events), ["key"]).withColumn(
        "last_ts", F.col("ts")
    )
    expected = []
    for key, second, seq, _ in events:
        recent = [
            at(t)
            for k, t, _, _ in right_events
            if k == key and second - 5 <= t < second
        ]
        expected.append((seq, len(recent), max(recent, default=None)))
    actual = with_trailing_count(
        make_events_df(spark, events), counts, ["key"], "5 seconds"
    )
    assert rows_of(actual, "seq", "cnt", "last_ts") == sorted(expected)


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    expected = [set(range(200)), set(range(1_000, 1_050)), {-7}]
    edges = (
        [(n, n + 1) for n in range(199)]
        + [(1_049, n) for n in range(1_000, 1_049)]
        + [(-7, -7), (1, 0)]
    )
    components = graphs.connected_components(
        make_df(spark, edges, "a BIGINT, b BIGINT")
    )
    nodes_by_component = defaultdict(set)
    for node, component in rows_of(components, "node", "component"):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len, reverse=True) == expected


def test_bfs_picks_nearest_source_and_breaks_ties_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_LEVELS_PER_TABLE", 2)
    chain = [(node + step, node) for node in range(1, 7) for step in (0, 1)] + [
        (50, 50)
    ]
    sources = make_df(spark, [(7,), (1,), (1,), (99,)], "node BIGINT")
    reached = graphs.bipartite_bfs(
        make_df(spark, chain, "node BIGINT, hub BIGINT"), sources
    )
    from_first = [(1, 0, 1), (2, 1, 1), (3, 2, 1), (4, 3, 1)]
    from_last = [(5, 2, 7), (6, 1, 7), (7, 0, 7)]
    assert rows_of(reached) == [*from_first, *from_last, (99, 0, 99)]


def test_bfs_prunes_visited_hub_and_unreachable_edges(spark, monkeypatch):
    def counting_lookup(rows, table, on, how="inner"):
        if how == "left" and on == ["hub"]:
            edge_counts.append(rows.count())
        return lookup(rows, table, on, how)

    edge_counts = []
    monkeypatch.setattr(graphs, "lookup", counting_lookup)
    monkeypatch.setattr(graphs, "_HOPS_BEFORE_PRUNING", 3)
    hub_edges = [(node, 0) for node in range(2_000)]
    unreachable_edges = [(-node, -1) for node in range(1, 501)]
    chain = [(node + step, node) for node in range(1_999, 2_003) for step in (0, 1)]
    edges = make_df(
        spark, hub_edges + unreachable_edges + chain, "node BIGINT, hub BIGINT"
    )
    reached = rows_of(
        graphs.bipartite_bfs(edges, make_df(spark, [(0,)], "node BIGINT")),
        "node",
        "hops",
    )
    assert reached == [(node, max(node - 1_998, min(node, 1))) for node in range(2_004)]
    assert edge_counts == [2_508, 508, 6, 4, 2, 0]


def test_page_rank_matches_exact_solution_with_hubs_self_loops_and_dangling_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "_EDGES_PER_PART", 4)
    size, damping, rng = 20, 0.6, random.Random(0)
    weights = {(0, target): 1 for target in range(1, 19)} | {(17, 17): 5, (3, 3): 2}
    weights |= {
        (rng.randrange(15), rng.randrange(19)): rng.randint(1, 4) for _ in range(50)
    }

    adjacency = np.zeros((size, size))
    for (source, target), weight in weights.items():
        adjacency[target, source] = weight
    visits = np.linalg.solve(
        np.eye(size) - damping * adjacency / np.maximum(adjacency.sum(axis=0), 1),
        np.ones(size),
    )

    weighted_edges = [(*edge, weight) for edge, weight in weights.items()]
    edges = make_df(
        spark, weighted_edges, "source BIGINT, target BIGINT, weight BIGINT"
    )
    scores = rows_of(graphs.page_rank(spark.range(size).toDF("node"), edges, damping))
    assert [score for _, score in scores] == pytest.approx(
        visits / visits.sum(), rel=1e-7
    )
