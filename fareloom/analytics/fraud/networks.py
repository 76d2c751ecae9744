"""Graph-based fraud detection for accounts linked by shared trips or vehicles.

Node ids are prefixed strings such as ``rider:7``, since rider, driver and vehicle ids can collide.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from fareloom.operators.graphs import (
    symmetrize_edges,
    connected_components,
    find_nearest_sources,
    personalized_pagerank,
)
from fareloom.operators.joins import join_lookup
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.staging import stg_drivers
from fareloom.plans.terms import has, is_completed, has_fraud_indicator
from fareloom.storage import materialize, replace_materialized

_NODE_ACCOUNT_EXPRS = (
    "substring_index(node, ':', 1) AS account_type",
    "bigint(substring_index(node, ':', -1)) AS account_id",
)


def _node_sql(kind: str) -> str:
    return f"concat('{kind}:', {kind}_id)"


def _build_rider_driver_edges(trips: DataFrame) -> DataFrame:
    """Build one edge per rider-driver pair in ``trips``, with the pair's trip count as ``weight``."""
    return (
        trips.filter(has("rider_id", "driver_id"))
        .groupBy("rider_id", "driver_id")
        .count()
        .selectExpr(
            f"{_node_sql('rider')} AS a",
            f"{_node_sql('driver')} AS b",
            "count AS weight",
        )
    )


def _suspended_driver_nodes(drivers: DataFrame) -> DataFrame:
    suspended = drivers.filter("driver_status = 'suspended'")
    return suspended.selectExpr(f"{_node_sql('driver')} AS node", "driver_id")


def fraud_rings(
    spark: SparkSession, source: Source, min_flagged_trips: int = 2
) -> DataFrame:
    """Find fraud rings: connected components of riders and drivers linked by repeated flagged trips.

    ``ring_id`` is the smallest driver id in the ring. ``links`` is the account's node degree.
    """
    flagged_trips = resolve_relations(spark, source)["fct_trips"].filter(
        has_fraud_indicator()
    )
    edges = _build_rider_driver_edges(flagged_trips).filter(
        col("weight") >= min_flagged_trips
    )
    edges = materialize(edges.drop("weight"))

    members = materialize(
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("links"))
        .join(connected_components(edges), "node")
        .selectExpr(*_NODE_ACCOUNT_EXPRS, "component", "links")
    )
    rings = members.groupBy("component").agg(
        expr("min(account_id) FILTER (WHERE account_type = 'driver') AS ring_id"),
        expr("count_if(account_type = 'rider') AS ring_riders"),
        expr("count_if(account_type = 'driver') AS ring_drivers"),
    )
    return join_lookup(members, rings, ["component"]).select(
        "account_type", "account_id", "ring_id", "ring_riders", "ring_drivers", "links"
    )


def fraud_risk_propagation(
    spark: SparkSession, source: Source, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score account risk with personalized PageRank over the graph of completed trips.

    Each suspended driver is seeded with a score of 1, and scores always sum to the number of seeds.
    """
    tables = resolve_relations(spark, source)
    edges = materialize(
        _build_rider_driver_edges(tables["stg_trips"].filter(is_completed()))
    )
    accounts = materialize(
        symmetrize_edges(edges)
        .select("node")
        .distinct()
        .join(_suspended_driver_nodes(tables["stg_drivers"]), "node", "left")
        .selectExpr("node", "driver_id IS NOT NULL AS is_suspended")
    )
    seeds = accounts.filter("is_suspended").selectExpr("node", "1D AS base")
    scores = personalized_pagerank(edges, seeds, iterations, damping)
    return accounts.join(scores, "node", "left").selectExpr(
        *_NODE_ACCOUNT_EXPRS, "is_suspended", "nvl(score, 0D) AS risk_score"
    )


def suspended_driver_links(spark: SparkSession, source: Source) -> DataFrame:
    """Find drivers reachable from a suspended driver through shared vehicles.

    Includes vehicles from all historical driver versions. ``hops`` is the number of vehicles on the
    shortest path to a suspended driver, and ``suspended_driver_id`` is the smallest id at that
    distance. Vehicles are modeled as nodes, so each adds one edge per driver rather than one per
    pair of drivers.
    """
    tables = resolve_relations(spark, source)
    edges = materialize(
        stg_drivers.clean(tables["drivers_raw"])
        .filter("vehicle_id != ''")
        .selectExpr(f"{_node_sql('driver')} AS a", f"{_node_sql('vehicle')} AS b")
        .distinct()
    )
    # Prune single-driver vehicles: they link no drivers and would turn their driver into a branch node.
    shared_vehicles = edges.groupBy("b").count().filter("count > 1")
    edges = replace_materialized(
        edges, join_lookup(edges, shared_vehicles, ["b"], "left_semi")
    )
    drivers = materialize(tables["stg_drivers"].select("driver_id", "driver_status"))
    reachable = find_nearest_sources(
        edges, _suspended_driver_nodes(drivers).withColumnRenamed("driver_id", "source")
    )
    return (
        drivers.selectExpr("*", f"{_node_sql('driver')} AS node")
        .join(reachable, "node")
        .selectExpr(
            "driver_id",
            "driver_status",
            "int(distance DIV 2) AS hops",
            "source AS suspended_driver_id",
        )
    )
