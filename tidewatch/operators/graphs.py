"""Iterative graph algorithms implemented with joins and aggregations.

Intermediate results are materialized to truncate lineage, so losing an executor only recomputes work since
the last write. No algorithm builds adjacency lists or neighbour pairs, so high-degree nodes are safe.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.joins import lookup
from tidewatch.operators.rows import alias_columns, all_not_null
from tidewatch.session import (
    IterationTable,
    materialize,
    get_shuffle_partitions,
    clone_session,
)

_LEVELS_PER_TABLE = 64
_HOPS_BEFORE_PRUNING = 12
_STEPS_PER_CHECK = 8
_EDGES_PER_PART = 50_000
_PARTS_PER_TASK = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`, a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each node is merged into the
    neighbour with the lowest hash, which may be itself. This shrinks any graph by a constant factor on
    average, so even a long chain converges in a logarithmic number of iterations.
    """
    mappings: list[DataFrame] = []
    edges_table = IterationTable()
    edges = edges_table.replace(edges.select("a", "b"))
    while not mappings or not edges.isEmpty():
        min_endpoint = F.least(
            *(_with_priority(F.col(endpoint), step=len(mappings)) for endpoint in "ab")
        )
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("lower")
        )
        mappings.append(
            materialize(
                endpoints.groupBy("node").agg(F.min("lower")["id"].alias("component"))
            )
        )
        for endpoint in "ab":
            edges = _relabel(edges, endpoint, mappings[-1])
        cross_edges = edges.filter(F.col("a") != F.col("b"))
        edges = edges_table.replace(
            cross_edges.select(
                *alias_columns(a=F.least("a", "b"), b=F.greatest("a", "b"))
            ).distinct()
        )
    return reduce(
        lambda acc, mapping: _relabel(mapping, "component", acc), reversed(mappings)
    )


def bipartite_bfs(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search in which nodes that share a hub are one hop apart.

    `links` has columns `node` and `hub`, and `sources` has `node`. Returns every reachable node with
    its distance in `hops` and its `origin`, the smallest source at that distance.

    Each hub is visited once and its links are then dropped. This removes all links of already expanded nodes,
    so each hop processes fewer rows. Long-running searches also prune unreachable components.
    """
    frontier = materialize(
        sources.select(
            "node", *alias_columns(origin=F.col("node"), hops=F.lit(0))
        ).distinct()
    )
    levels = [frontier]
    links_table = IterationTable()
    levels_table = IterationTable()
    links = links_table.replace(links.select("node", "hub").distinct())
    links = lookup(
        links,
        links.groupBy("hub").count().filter(F.col("count") > 1).select("hub"),
        ["hub"],
        "left_semi",
    )
    for hops in count(1):
        if hops == _HOPS_BEFORE_PRUNING:
            links = links_table.replace(_filter_reachable_links(links, frontier))
        hubs = (
            lookup(links, frontier, ["node"])
            .groupBy("hub")
            .agg(F.min("origin").alias("origin"))
        )
        links_with_origin = links_table.replace(lookup(links, hubs, ["hub"], "left"))
        links = links_with_origin.filter(~all_not_null("origin")).drop("origin")
        reached = (
            links_with_origin.filter(all_not_null("origin"))
            .groupBy("node")
            .agg(F.min("origin").alias("origin"))
        )
        frontier = materialize(
            reached.join(frontier, "node", "left_anti").withColumn("hops", F.lit(hops))
        )
        if frontier.isEmpty():
            break
        levels.append(frontier)
        if len(levels) == _LEVELS_PER_TABLE:
            levels = [levels_table.replace(reduce(DataFrame.unionByName, levels))]
    return reduce(DataFrame.unionByName, levels).select(
        "node", F.col("hops").cast("long"), "origin"
    )


def _filter_reachable_links(links: DataFrame, frontier: DataFrame) -> DataFrame:
    """Keep only the links in connected components that contain a frontier node."""
    star_edges = lookup(
        links, links.groupBy("hub").agg(F.min("node").alias("b")), ["hub"]
    ).withColumnRenamed("node", "a")
    components = materialize(connected_components(star_edges))
    reachable = (
        components.join(frontier, "node", "left_semi").select("component").distinct()
    )
    return lookup(
        links,
        lookup(components, reachable, ["component"]).select("node"),
        ["node"],
        "left_semi",
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the weighted PageRank `score` of each distinct `node`. The scores sum to 1.

    `edges` must have a `weight` and be unique on (`source`, `target`), both of which must be in `nodes`.
    The random walk follows an edge with probability `damping`. Otherwise, and always from a dangling node,
    it teleports to a random node. Iteration stops once no score's relative change exceeds `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    edges = materialize(edges)
    nodes = materialize(_index_nodes(nodes, edges, damping))
    size = nodes.agg(F.sum(F.col("n_edges") + 1)).first()[0]
    if size is None:
        return nodes.select("node", F.lit(0.0).alias("score"))
    # Iterations are short and identical, so disable AQE and use only as many partitions as the graph needs.
    num_partitions = _tasks_per_step(edges.sparkSession, size)
    iteration_session = clone_session(
        edges.sparkSession,
        {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.enabled": "false",
        },
    )
    arrivals = _settled_arrivals(
        materialize(_build_transitions(nodes, edges), iteration_session), tolerance
    )
    raw_scores = nodes.join(
        _prevent_broadcast(materialize(arrivals, nodes.sparkSession)), "id"
    ).select("node", (F.col("score") * F.col("stay")).alias("score"))
    return raw_scores.withColumn(
        "score", F.col("score") / raw_scores.agg(F.sum("score")).first()[0]
    )


def _tasks_per_step(spark: SparkSession, size: int) -> int:
    """Choose the task count per iteration. Beyond one task per core, prefer larger tasks to limit driver overhead."""
    num_parts = size // _EDGES_PER_PART + 2
    return min(
        get_shuffle_partitions(spark),
        num_parts,
        max(spark.sparkContext.defaultParallelism, num_parts // _PARTS_PER_TASK),
    )


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a table that scales with the graph is not broadcast based on its compressed size."""
    return df.hint("merge")


def _index_nodes(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Assign each node a numeric `id`, a salt bucket count (`parts`) and its transition probability terms.

    Self-loops slow convergence, so they are solved in closed form here. The iteration computes only each
    node's arrival rate, and `stay` is the expected number of steps spent at the node per arrival.
    """
    weight = F.col("weight").cast("double")
    totals = (
        edges.withColumnRenamed("source", "node")
        .unionByName(nodes.select("node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum(weight).alias("total"),
            F.sum(F.when(F.col("target") == F.col("node"), weight)).alias("loop"),
            F.count("target").alias("n_edges"),
        )
    )
    expected_stay = 1 / (1 - F.zeroifnull(damping * F.col("loop") / F.col("total")))
    transition_cols = alias_columns(
        parts=F.floor(F.col("n_edges") / _EDGES_PER_PART) + 1,
        stay=expected_stay,
        jump_chance=F.when(F.isnull("total"), 1.0).otherwise(
            (1 - damping) * expected_stay
        ),
        chance_per_weight=damping * expected_stay / F.col("total"),
    )
    return totals.select(
        "node", F.monotonically_increasing_id().alias("id"), "n_edges", *transition_cols
    )


def _build_transitions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the transition probability (`chance`) from each `id` to each `target`, salting high-degree nodes.

    Each node also gets a zero-probability self-transition that carries its attributes to the next iteration.
    """
    sources = _prevent_broadcast(
        nodes.select(F.col("node").alias("source"), "id", "parts", "chance_per_weight")
    )
    targets = _prevent_broadcast(
        nodes.select(*alias_columns(target=F.col("node"), target_id=F.col("id")))
    )
    indexed_edges = lookup(
        lookup(edges.filter(F.col("source") != F.col("target")), sources, ["source"]),
        targets,
        ["target"],
    )
    transition_cols = alias_columns(
        part=F.pmod(F.xxhash64("target_id"), "parts"),
        target=F.col("target_id"),
        chance=F.col("weight") * F.col("chance_per_weight"),
    )
    self_edges = nodes.select(
        "id",
        *alias_columns(part=F.lit(0), target=F.col("id"), chance=F.lit(0.0)),
        "parts",
        "jump_chance",
    )
    return indexed_edges.select("id", *transition_cols).unionByName(
        self_edges, allowMissingColumns=True
    )


def _settled_arrivals(flows: DataFrame, tolerance: float) -> DataFrame:
    """Iterate over the transitions in `flows` until the arrival rate (`score`) of each `id` converges."""
    arrivals = flows.filter(F.isnotnull("parts")).withColumns(
        {"score": F.lit(1.0), "before": F.lit(0.0)}
    )
    # Cache the transitions partitioned by the join keys, so each iteration shuffles only the scores.
    keys = ["id", "part"] if arrivals.agg(F.max("parts")).first()[0] > 1 else ["id"]
    flows = flows.repartition(
        get_shuffle_partitions(flows.sparkSession), *keys
    ).persist()
    arrivals_table = IterationTable()
    try:
        while True:
            teleport_mass, max_change = arrivals.agg(
                F.avg(F.col("score") * F.col("jump_chance")),
                F.max(F.abs(1 - F.col("before") / F.col("score"))),
            ).first()
            if max_change <= tolerance:
                return arrivals.select("id", "score")
            # Reuse the teleport mass for several iterations. This does not change the fixed point.
            arrivals = arrivals.withColumn("jump", F.lit(teleport_mass))
            for _ in range(_STEPS_PER_CHECK):
                arrivals = _propagate_scores(arrivals, flows, keys)
            arrivals = arrivals_table.replace(arrivals)
    finally:
        flows.unpersist()


def _propagate_scores(
    arrivals: DataFrame, flows: DataFrame, keys: list[str]
) -> DataFrame:
    """Run one PageRank iteration, keeping the previous scores in `before`."""
    if "part" in keys:
        arrivals = arrivals.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
    contributions = flows.join(
        arrivals.select(*keys, "score", "jump").hint("shuffle_hash"), keys
    )
    return contributions.groupBy(F.col("target").alias("id")).agg(
        (F.sum(F.col("score") * F.col("chance")) + F.max("jump")).alias("score"),
        F.max(F.when(F.col("target") == F.col("id"), F.col("score"))).alias("before"),
        *(F.max(name).alias(name) for name in ("jump", "parts", "jump_chance")),
    )


def _with_priority(node: Column, step: int) -> Column:
    """Wrap a node in a struct that sorts by a hash of the node and the iteration number.

    The first iteration sorts by node alone, so a star centred on its smallest node contracts immediately.
    """
    priority = F.xxhash64(node, F.lit(step)) if step else F.lit(0)
    return F.struct(priority.alias("priority"), node.alias("id"))


def _relabel(rows: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its component. Nodes missing from `labels` are unchanged."""
    mapping = labels.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    return (
        lookup(rows, mapping, [node_col], "left")
        .withColumn(node_col, F.coalesce("_label", node_col))
        .drop("_label")
    )
