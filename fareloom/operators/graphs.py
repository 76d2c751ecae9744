"""Iterative graph algorithms on edge tables.

High-degree nodes do not cause skew: incoming values are partially aggregated, and outgoing values
use a :func:`join_lookup` that Spark can split. Iterations are materialized to the shared folder,
which truncates the lineage, so a lost executor costs at most the current iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from fareloom.operators.joins import join_lookup
from fareloom.operators.rows import union_all
from fareloom.storage import materialize, release, replace_materialized

# Search steps are compacted into one table whenever a plan would read more than this many.
_STEPS_PER_PLAN = 16


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge ``(a, b)`` into two directed ``(node, neighbour)`` rows."""
    return edges.selectExpr("*", "stack(2, a, b, b, a) AS (node, neighbour)").drop(
        "a", "b"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, the id of one member.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node picks the node with
    the lowest hash among itself and its neighbours, and the edges between the resulting groups form
    the next, smaller graph. The expected number of iterations is logarithmic, even on a long chain.
    """
    levels = []
    for seed in count():
        representatives = materialize(_choose_representatives(edges, seed))
        levels.append(representatives)
        edges = replace_materialized(
            edges if seed else None, _contract_edges(edges, representatives)
        )
        if edges.isEmpty():
            break
    release(edges)

    components = levels.pop()
    for representatives in reversed(levels):
        roots = components.selectExpr("node AS leader", "leader AS top")
        components = join_lookup(representatives, roots, ["leader"]).selectExpr(
            "node", "coalesce(top, leader) AS leader"
        )
    return components.withColumnRenamed("leader", "component")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour or itself, then apply one pointer jump."""
    min_hash_node = expr(f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b)")
    choices = (
        symmetrize_edges(edges.withColumn("choice", min_hash_node))
        .groupBy("node")
        .agg(expr(f"min_by(choice, xxhash64({seed}, choice)) AS choice"))
    )
    return join_lookup(choices, choices.toDF("choice", "leader"), ["choice"]).drop(
        "choice"
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges, representatives.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    return (
        edges.filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` for every reachable ``node``.

    ``edges`` holds each undirected edge ``(a, b)`` once, and ``sources`` has one row of ``node``
    and ``source`` label per source. Ties in distance are broken by the smallest label.

    A plain breadth-first search would take one Spark job per edge along a chain, so chains are
    compressed first and each search step advances from one junction to the next. A step writes
    only the nodes whose best path improved.
    """
    routes = _compress_chains(edges, sources)
    steps = [
        materialize(sources.selectExpr("node", "struct(0L AS distance, source) AS way"))
    ]
    while not steps[-1].isEmpty():
        frontier = steps[-1].withColumnRenamed("node", "target")
        candidates = join_lookup(routes, frontier, ["target"], "inner").selectExpr(
            "node", "struct(way.distance + length AS distance, way.source) AS way"
        )
        visited = union_all(steps).toDF("known_node", "known_way")
        is_dominated = expr("node = known_node AND known_way <= way")
        improved = materialize(
            _select_shortest_paths(candidates).join(visited, is_dominated, "left_anti")
        )
        if len(steps) == _STEPS_PER_PLAN:
            previous_steps = steps
            steps = [materialize(_select_shortest_paths(union_all(steps)))]
            release(*previous_steps)
        steps.append(improved)
    release(routes)
    return _select_shortest_paths(union_all(steps)).select("node", "way.*")


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("node").agg(F.min("way").alias("way"))


def _compress_chains(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Extend each edge from its ``node`` to the first ``target`` that is not a waypoint.

    A waypoint is a non-source node of degree two. A route that ends at one is extended by that
    waypoint's onward route (pointer jumping), which doubles its ``length`` in each iteration.
    """
    directed_edges = symmetrize_edges(edges)
    waypoints = materialize(
        directed_edges.groupBy("node")
        .count()
        .filter("count = 2")
        .join(sources, "node", "left_anti")
        .selectExpr("node", "true AS is_waypoint")
    )
    flagged = join_lookup(directed_edges, waypoints, ["node"])
    flagged = join_lookup(
        flagged, waypoints.toDF("neighbour", "is_open"), ["neighbour"]
    )
    routes = materialize(
        flagged.selectExpr(
            "node",
            "is_waypoint IS TRUE AS is_waypoint",
            "neighbour AS first_step",
            "node AS last_step",
            "neighbour AS target",
            "1L AS length",
            "is_open IS TRUE AS is_open",
        )
    )

    # Routes on a cycle of only waypoints never close, so also stop when the open count is
    # unchanged. Such cycles are unreachable from any source.
    prev_open_count = None
    while (open_count := routes.filter("is_open").count()) not in (0, prev_open_count):
        routes = replace_materialized(routes, _extend_routes(routes))
        prev_open_count = open_count
    release(waypoints)
    return routes


def _extend_routes(routes: DataFrame) -> DataFrame:
    onward_routes = routes.filter("is_waypoint").select(struct("*").alias("onward"))
    join_condition = expr("target = onward.node AND last_step != onward.first_step")
    return routes.join(onward_routes, join_condition, "left").selectExpr(
        "node",
        "is_waypoint",
        "first_step",
        "coalesce(onward.last_step, last_step) AS last_step",
        "coalesce(onward.target, target) AS target",
        "length + coalesce(onward.length, 0) AS length",
        "onward.is_open IS TRUE AS is_open",
    )


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute personalized PageRank on the undirected edges ``(a, b, weight)``.

    ``seeds`` assigns a ``base`` score to a subset of nodes. In each iteration a node distributes
    ``damping`` of its score to its neighbours in proportion to weight and regains ``1 - damping``
    of its base. Returns ``node`` and ``score`` for the nodes that received a score.
    """
    directed_edges = symmetrize_edges(edges)
    node_weights = directed_edges.groupBy("node").agg(
        F.sum("weight").alias("node_weight")
    )
    transitions = materialize(
        join_lookup(directed_edges, node_weights, ["node"]).select(
            "node",
            "neighbour",
            (damping * col("weight") / col("node_weight")).alias("share"),
        )
    )
    restart = seeds.select("node", ((1 - damping) * col("base")).alias("score"))

    scores = seeds.selectExpr("node", "base AS score")
    for iteration in range(1, iterations + 1):
        contribs = join_lookup(transitions, scores, ["node"], "inner").selectExpr(
            "neighbour AS node", "score * share AS score"
        )
        scores = (
            contribs.unionByName(restart)
            .groupBy("node")
            .agg(F.sum("score").alias("score"))
        )
        # Each iteration reads the previous one only once, so materializing periodically is enough.
        if iteration % 4 == 0:
            scores = materialize(scores)
    return scores
