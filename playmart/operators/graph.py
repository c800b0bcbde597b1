"""Iterative graph algorithms implemented with joins and aggregations.

State is materialized to shared storage between passes, and each pass releases the previous pass's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.identity import with_unique_ids
from playmart.operators.joins import skew_aware_join
from playmart.session import materialize, materialize_and_measure, release

_STEPS_PER_PASS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked by (``source``, ``target``) edges with its ``component``, the smallest node in it.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), so a path of length n takes about log(n) passes and the edge count never grows.
    """
    directed_edges = edges.selectExpr(
        "greatest(source, target) AS child", "least(source, target) AS parent"
    )
    parent_edges = materialize(directed_edges.filter("child <> parent").distinct())
    while not _is_star_forest(parent_edges):
        previous_edges = parent_edges
        large_star_edges = materialize(_large_star(parent_edges))
        parent_edges = materialize(_small_star(large_star_edges))
        release(previous_edges, large_star_edges)
    roots = parent_edges.selectExpr("parent AS child", "parent").distinct()
    return parent_edges.unionByName(roots).toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_child) AND count(*) > 1 AS busy"))
        .filter("busy")
        .isEmpty()
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("child", "parent")
    return skew_aware_join(edges, grandparents, "parent", "left").selectExpr(
        "child", "coalesce(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    with_min_parent = skew_aware_join(edges, _get_min_parents(edges), "child")
    return with_min_parent.selectExpr(
        "if(parent = least, child, parent) AS child", "least AS parent"
    ).distinct()


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_passes: int = 100,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over (``source``, ``target``, ``weight``) edges. Scores sum to 1.

    Dangling nodes (those with no outgoing edges) teleport to a random node. Each pass chains several power
    iteration steps into one job, with the teleport mass fixed at its value from the start of the pass. Iteration
    stops when the L1 change in scores over one step is within ``tolerance``.
    """
    # Shuffle numeric ids instead of arbitrarily long node names.
    indexed_nodes = materialize(with_unique_ids(nodes, "id"))
    for endpoint in ("source", "target"):
        edges = (
            skew_aware_join(
                edges, indexed_nodes.toDF(f"{endpoint}_id", endpoint), endpoint
            )
            .drop(endpoint)
            .withColumnRenamed(f"{endpoint}_id", endpoint)
        )
    edges = materialize(edges)
    transitions, graph_metrics = materialize_and_measure(
        _build_transitions(indexed_nodes, edges, damping),
        size=F.count("jump"),
        jumping=F.sum("jump"),
    )
    release(edges)
    if not graph_metrics["size"]:
        release(indexed_nodes, transitions)
        return nodes.selectExpr("node", "0D AS score")

    scores = indexed_nodes.selectExpr("id", "1D AS score")
    teleport_mass = graph_metrics["jumping"]
    # Every step in a pass reads the same transition columns, so they all reuse one shuffle.
    edge_probs = transitions.drop("jump")
    teleport_probs = transitions.filter("jump IS NOT NULL").selectExpr(
        "source AS id", "jump"
    )
    for _ in range(max_passes):
        previous_scores = scores
        for _ in range(_STEPS_PER_PASS):
            scores = _propagate_scores(
                edge_probs, scores, teleport_mass / graph_metrics["size"]
            )
        scores = scores.join(teleport_probs, "id")
        scores, pass_metrics = materialize_and_measure(
            scores,
            total=F.sum("score"),
            jumping=F.expr("sum(score * jump)"),
            change=F.expr("sum(abs(score - before))"),
        )
        release(previous_scores)
        if pass_metrics["change"] <= tolerance * pass_metrics["total"]:
            release(transitions)
            return indexed_nodes.join(scores, "id").select(
                "node", (F.col("score") / pass_metrics["total"]).alias("score")
            )
        teleport_mass = pass_metrics["jumping"]
    raise RuntimeError(f"PageRank did not converge in {max_passes} passes")


def _build_transitions(
    indexed_nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's transition probability (``chance``), keyed by node ids.

    A zero-weight self-loop keeps each node present in every step and stores its teleport probability (``jump``).
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    edge_probs = skew_aware_join(edges, out_weights, "source").selectExpr(
        "source", "target", f"{damping}D * weight / total AS chance"
    )
    self_loops = indexed_nodes.selectExpr("id AS source", "id AS target").join(
        out_weights, "source", "left"
    )
    self_loops = self_loops.selectExpr(
        "source",
        "target",
        "0D AS chance",
        f"if(total IS NULL, 1D, 1 - {damping}D) AS jump",
    )
    return edge_probs.unionByName(self_loops, allowMissingColumns=True)


def _propagate_scores(
    transitions: DataFrame, scores: DataFrame, teleport_mass_per_node: float
) -> DataFrame:
    contributions = skew_aware_join(
        transitions, scores.selectExpr("id AS source", "score AS held"), "source"
    )
    return contributions.groupBy(F.expr("target AS id")).agg(
        (F.expr("sum(chance * held)") + teleport_mass_per_node).alias("score"),
        F.expr("max(if(source = target, held, NULL)) AS before"),
    )


def detect_bipartite_communities(
    edges: DataFrame, tolerance: float = 1e-3, max_passes: int = 100
) -> DataFrame:
    """Detect communities on the ``node`` side of a bipartite graph of distinct (``node``, ``peer``, ``weight``) edges.

    The two sides are alternately assigned to the neighbouring community with the highest modularity gain, as in Barber,
    "Modularity and community detection in bipartite networks" (2007). Each update is linear in the edge count: nodes
    that share a peer are never paired. Modularity never decreases; the algorithm converges when a pass gains at most
    ``tolerance``, and raises an error if that takes more than ``max_passes``.

    Returns:
        ``node``, ``community``, the node's ``degree``, and its intra-community edge weight ``inside``.
    """
    weighted_edges, graph_metrics = materialize_and_measure(
        edges, weight=F.sum("weight")
    )
    degrees = weighted_edges.groupBy("node").agg(
        F.sum("weight").alias("degree"), F.count("peer").alias("peers")
    )
    # Shuffle numeric ids instead of arbitrarily long node names.
    indexed_nodes = materialize(
        with_unique_ids(
            degrees.filter("node IS NOT NULL AND peers > 0").drop("peers"), "id"
        )
    )
    singleton_exprs = ["xxhash64(node) AS community", "degree", "degree AS inside"]
    if not graph_metrics["weight"]:
        release(weighted_edges)
        return indexed_nodes.selectExpr("node", *singleton_exprs)
    edges = skew_aware_join(weighted_edges, indexed_nodes, "node").selectExpr(
        "id AS node", "peer", "weight", "degree AS node_degree"
    )
    edges = materialize(
        skew_aware_join(
            edges,
            weighted_edges.groupBy("peer").agg(F.sum("weight").alias("peer_degree")),
            "peer",
        )
    )
    release(weighted_edges)
    nodes = indexed_nodes.selectExpr("id", *singleton_exprs).withColumnRenamed(
        "id", "node"
    )
    modularity = 0.0
    for _ in range(max_passes):
        # Materialize the peers because the next update reads them twice and would otherwise recompute them.
        previous_nodes = nodes
        peers = materialize(
            _assign_best_community(
                edges, nodes, "node", "peer", graph_metrics["weight"]
            )
        )
        nodes, pass_metrics = materialize_and_measure(
            _assign_best_community(
                edges, peers, "peer", "node", graph_metrics["weight"]
            ),
            surplus=F.sum("surplus"),
        )
        release(previous_nodes, peers)
        modularity, previous_modularity = (
            pass_metrics["surplus"] / graph_metrics["weight"],
            modularity,
        )
        if modularity - previous_modularity <= tolerance:
            release(edges)
            assignments = indexed_nodes.select("id", "node").join(
                nodes.withColumnRenamed("node", "id"), "id"
            )
            return assignments.select("node", "community", "degree", "inside")
    raise RuntimeError(f"the communities did not converge in {max_passes} passes")


def _assign_best_community(
    edges: DataFrame,
    fixed_assignments: DataFrame,
    fixed_col: str,
    update_col: str,
    total_weight: int,
) -> DataFrame:
    """Assign each ``update_col`` vertex to the community where its edge weight most exceeds the expected weight."""
    volumes = fixed_assignments.groupBy("community").agg(
        F.sum("degree").alias("volume")
    )
    labelled_edges = skew_aware_join(
        edges, fixed_assignments.select(fixed_col, "community"), fixed_col
    ).withColumnRenamed(f"{update_col}_degree", "degree")
    community_weights = labelled_edges.groupBy(update_col, "degree", "community").agg(
        F.sum("weight").alias("inside")
    )
    candidates = skew_aware_join(community_weights, volumes, "community")
    best_community_expr = f"max(struct(inside - degree * (volume / {total_weight}) AS surplus, community, inside)) AS best"
    return (
        candidates.groupBy(update_col, "degree")
        .agg(F.expr(best_community_expr))
        .select(update_col, "degree", "best.*")
    )
