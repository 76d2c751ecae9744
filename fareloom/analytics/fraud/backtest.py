"""Backtest of fraud indicators and detectors against investigator verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fareloom.analytics.fraud.accounts import collusion_pairs
from fareloom.analytics.fraud.networks import fraud_rings
from fareloom.analytics.fraud.timing import overlapping_driver_trips
from fareloom.concurrency import run_concurrently
from fareloom.functions.money import safe_divide
from fareloom.functions.text import lower_code_sql
from fareloom.operators.joins import join_lookup
from fareloom.operators.rows import latest_per_key
from fareloom.plans.relations import Relations, Source, resolve_relations
from fareloom.plans.terms import FRAUD_INDICATORS, has
from fareloom.storage import materialize

_DETECTORS = (fraud_rings, collusion_pairs, overlapping_driver_trips)
RULES = (*FRAUD_INDICATORS, *(detector.__name__ for detector in _DETECTORS))

_TRIP_COLUMNS = (
    "trip_id",
    "rider_id",
    "driver_id",
    "city_id",
    "trip_status",
    "net_revenue",
)
_MEASURES = {
    "raised_trips": "count_if({rule})",
    "confirmed_trips": "count_if({rule} AND verdict = 'confirmed')",
    "cleared_trips": "count_if({rule} AND verdict = 'cleared')",
    "all_confirmed": "count_if(verdict = 'confirmed')",
    "sole_catches": "count_if({rule} AND verdict = 'confirmed' AND rules_raised = 1)",
    "confirmed_net_revenue": "nvl(sum(if({rule} AND verdict = 'confirmed', net_revenue, NULL)), 0)",
}


def fraud_rule_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the four fraud indicators and three detectors against each trip's latest verdict.

    ``hit_rate`` is a rule's precision on trips that were confirmed or cleared, and
    ``detection_rate`` is its recall. ``sole_catches`` counts confirmed trips flagged only by that rule.
    """
    tables = resolve_relations(spark, source)
    reviews = tables["fraud_reviews"].filter(has("trip_id"))
    verdicts = latest_per_key(
        reviews, ["trip_id"], ["reviewed_at", "review_id"]
    ).selectExpr("trip_id", f"{lower_code_sql('verdict')} AS verdict")
    stack_rows = (
        f"'{rule}', {', '.join(_MEASURES.values()).format(rule=rule)}" for rule in RULES
    )
    confirmed = col("confirmed_trips")
    return (
        _with_rule_flags(tables)
        .join(verdicts, "trip_id", "left")
        .withColumn(
            "rules_raised", expr(" + ".join(f"int({rule} IS TRUE)" for rule in RULES))
        )
        .selectExpr(
            f"stack({len(RULES)}, {', '.join(stack_rows)}) (rule_name, {', '.join(_MEASURES)})"
        )
        .select(
            "rule_name",
            "raised_trips",
            "confirmed_trips",
            "cleared_trips",
            safe_divide(confirmed, confirmed + col("cleared_trips")).alias("hit_rate"),
            safe_divide(confirmed, "all_confirmed").alias("detection_rate"),
            "sole_catches",
            "confirmed_net_revenue",
        )
    )


def _with_rule_flags(tables: Relations) -> DataFrame:
    """Return all trips with one boolean column per rule, true where the rule flags the trip."""
    trips = materialize(
        tables["fct_trips"].select(
            *_TRIP_COLUMNS, *FRAUD_INDICATORS, "picked_up_at", "dropped_off_at"
        )
    )
    shared_tables = Relations(tables.spark, fct_trips=trips, stg_trips=trips)
    detections = run_concurrently(
        tables.spark, _DETECTORS, lambda detector: detector(tables.spark, shared_tables)
    )

    for role in ("rider", "driver"):
        members = detections[fraud_rings].filter(f"account_type = '{role}'")
        rings = members.selectExpr(
            f"account_id AS {role}_id", f"ring_id AS {role}_ring"
        )
        trips = join_lookup(trips, rings, [f"{role}_id"])
    pairs = detections[collusion_pairs].selectExpr(
        "rider_id", "driver_id", "true AS collusion_pairs"
    )
    overlapping_trips = detections[overlapping_driver_trips].selectExpr(
        "stack(2, first_trip_id, second_trip_id) AS trip_id",
        "true AS overlapping_driver_trips",
    )
    return (
        join_lookup(trips, pairs, ["rider_id", "driver_id"])
        .join(overlapping_trips.distinct(), "trip_id", "left")
        .withColumn("fraud_rings", col("rider_ring") == col("driver_ring"))
    )
