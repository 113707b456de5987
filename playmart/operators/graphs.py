"""Iterative graph algorithms on edge tables.

Each iteration consists of joins and aggregations, so a high-degree node is split like any hot key. Intermediate
results are materialized to shared storage, which truncates lineage and limits recomputation after executor loss.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import null_safe_join, lookup
from playmart.runtime import materialize, materialize_with_metric

# PageRank runs this many iterations as one query, which shuffles or broadcasts the edges once for all of them.
_ITERATIONS_PER_QUERY = 5
# Percentage of nodes allowed to change community in one sweep.
_MOVABLE_NODE_PERCENT = 60
# A level converges when this many consecutive sweeps improve modularity by less than the minimum gain.
_MAX_STALLED_SWEEPS = 2
_MIN_MODULARITY_GAIN = 1e-4


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return (node, score) after a fixed number of PageRank iterations over (source, target, weight) edges.

    Score that a node doesn't pass along its edges is distributed uniformly: the teleport share, or the entire
    score of a dangling node. It is routed through a virtual null node, so every iteration is the same join and
    sum, and none has to wait for a global total.
    """
    transitions = materialize(_build_transition_matrix(nodes, edges, damping))
    scores = transitions.filter("node IS NULL").selectExpr(
        "target AS node", "flow AS score"
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_QUERY == 0:
            scores = materialize(scores)
        contributions = null_safe_join(transitions, scores, ["node"], "inner").groupBy(
            F.col("target").alias("node")
        )
        scores = contributions.agg(F.expr("sum(flow * score) AS score"))
    return scores.filter("node IS NOT NULL")


def _build_transition_matrix(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute ``flow``, the fraction of its score that each ``node`` sends to a ``target`` per iteration.

    The null node holds the teleport mass for the next iteration. Each node that contributes to a target
    therefore also sends the null node the part of that contribution the target will not pass along an edge.
    """
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("total")
    )
    nodes, node_count = materialize_with_metric(
        nodes.join(out_weights, "node", "left"), "count(*)"
    )
    edges_with_totals = lookup(
        edges.withColumnRenamed("source", "node"), nodes, ["node"], "inner"
    )
    edge_flows = edges_with_totals.selectExpr(
        "node", "target", f"{damping}D * weight / total AS flow"
    )
    flows = edge_flows.union(
        nodes.selectExpr("NULL", "node", f"1D / {max(node_count, 1)}")
    )

    teleport_probs = nodes.selectExpr(
        "node AS target", f"if(total IS NULL, 1D, 1 - {damping}D) AS kept_back"
    )
    teleports = (
        lookup(flows, teleport_probs, ["target"])
        .groupBy("node")
        .agg(F.expr("sum(flow * kept_back) AS flow"))
    )
    return flows.union(teleports.selectExpr("node", "NULL", "flow"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for undirected (source, target) edges, where root is the component's smallest node.

    Roots and isolated nodes are omitted. Large-star and small-star steps alternate until each component is a
    star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count never grows,
    and a chain of length n converges in about log(n) iterations.
    """
    oriented = edges.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    links = materialize(oriented.filter("high <> low").distinct())
    steps = (_large_star, _small_star)
    stable_steps = 0
    for step in itertools.cycle(steps):
        updated_links = (
            step(links).groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
        )
        updated_links, moved_count = materialize_with_metric(
            updated_links, "count_if(moved)"
        )
        links = updated_links.drop("moved")
        stable_steps = 0 if moved_count else stable_steps + 1
        if stable_steps == len(steps):
            return links.toDF("node", "root")


def _large_star(links: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each link with that node's smallest lower neighbour, if any."""
    min_neighbours = links.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return lookup(links, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's link to its smallest neighbour, and relink its other lower neighbours to that neighbour."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("lowest"))
    return lookup(links, min_neighbours, ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low", "low <> lowest AS moved"
    )


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return (node, community) for (source, target, weight) edges, which must be given in both directions.

    Uses the Louvain method (Blondel et al., 2008). In each sweep, nodes move to the neighbouring community with the
    highest modularity gain. Once sweeps converge, each community is collapsed into one node of the next level's
    graph, until a whole level yields too little gain. A community's id is that of a current or former member.
    """
    edges, total_weight = materialize_with_metric(edges, "double(sum(weight))")
    edges = edges.selectExpr(
        "source", "target", f"weight / {total_weight or 1.0!r}D AS weight"
    )
    membership = None
    for level in itertools.count():
        links = materialize(_with_degrees_and_self_loops(edges))
        labels, gain = _optimize_modularity(links, level)
        membership = (
            labels
            if membership is None
            else _relabel_nodes(membership, "community", labels)
        )
        if gain < _MIN_MODULARITY_GAIN:
            return membership
        community_edges = _relabel_nodes(
            _relabel_nodes(links, "source", labels), "target", labels
        )
        edges = community_edges.groupBy("source", "target").agg(
            F.sum("weight").alias("weight")
        )


def _optimize_modularity(links: DataFrame, level: int) -> tuple[DataFrame, float]:
    """Run sweeps from singleton communities and return the best (node, community) labels and their modularity gain."""
    labels = links.filter("source = target").selectExpr(
        "source AS node", "source AS community", "degree"
    )
    history: list[tuple[float, DataFrame]] = []
    for sweep in itertools.count():
        updated, score = materialize_with_metric(
            _run_local_move_sweep(links, labels, level, sweep),
            "round(nvl(sum(score), 0), 9)",
        )
        history.append((score, labels))
        labels = updated.drop("score")
        best_score, best_labels = max(history, key=lambda entry: entry[0])
        if any(
            best_score - past_score < _MIN_MODULARITY_GAIN
            for past_score, _ in history[:-_MAX_STALLED_SWEEPS]
        ):
            return best_labels.drop("degree"), best_score - history[0][0]


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup(df, labels.toDF(column, "_label"), [column])
    return joined.drop(column).withColumnRenamed("_label", column)


def _with_degrees_and_self_loops(edges: DataFrame) -> DataFrame:
    """Add the source degree to each edge and give every node exactly one self-loop, with zero weight if it had none.

    The self-loop makes a node's own community count as a neighbouring community.
    """
    nodes = edges.groupBy("source").agg(
        F.sum("weight").alias("degree"),
        F.expr("sum(if(source = target, weight, 0)) AS loop_weight"),
    )
    self_loops = nodes.selectExpr(
        "source", "source AS target", "loop_weight AS weight", "degree"
    )
    return lookup(
        edges.filter("source <> target"), nodes.drop("loop_weight"), ["source"]
    ).unionByName(self_loops)


def _run_local_move_sweep(
    links: DataFrame, labels: DataFrame, level: int, sweep: int
) -> DataFrame:
    """Run one local-move sweep. Only a sample of nodes may move, so neighbours don't swap communities indefinitely.

    ``score`` is a node's modularity contribution before the sweep, excluding its self-loop, which is constant.
    """
    neighbours = lookup(
        links, labels.selectExpr("node AS target", "community"), ["target"]
    )
    candidates = neighbours.groupBy(F.col("source").alias("node"), "community").agg(
        F.expr("sum(if(source = target, 0, weight)) AS pull"),
        F.expr("bool_or(source = target) AS own"),
        F.max("degree").alias("degree"),
    )
    volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
    eligible = candidates.filter(
        f"own OR pmod(xxhash64(node, {level}, {sweep}), 100) < {_MOVABLE_NODE_PERCENT}"
    )
    # Round so that floating-point summation order cannot break ties between equal gains.
    gain = "round(pull / degree - volume + if(own, degree, 0), 12)"
    best_community = F.expr(
        f"max(struct({gain}, own, community)).community AS community"
    )
    score = F.expr("sum(if(own, pull - degree * volume, 0)) AS score")
    by_node = lookup(eligible, volumes, ["community"]).groupBy("node")
    return by_node.agg(best_community, F.max("degree").alias("degree"), score)
