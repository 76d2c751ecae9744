"""Reconcile successful payments against reported revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from fareloom.functions.money import net_revenue, sum_or_zero
from fareloom.operators.joins import join_lookup
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import is_payment_success

_BUCKET_SQL = """
    CASE WHEN trip_id IS NULL THEN 'no_trip_id'
         WHEN completed IS NULL THEN 'unknown_trip'
         WHEN NOT completed THEN 'not_completed'
         WHEN known_rider IS NULL THEN 'unknown_rider'
         ELSE 'lifetime_value'
    END AS bucket
"""


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile collected payments with fact table revenue and rider lifetime value (LTV).

    The ``no_trip_id`` and ``unknown_trip`` buckets are excluded from both. ``not_completed`` and
    ``unknown_rider`` are included in the fact table but not in LTV. ``lifetime_value`` is in both.
    """
    tables = resolve_relations(spark, source)
    trips_df = tables["stg_trips"].selectExpr(
        "trip_id", "rider_id", "trip_status <=> 'completed' AS completed"
    )
    riders_df = tables["stg_riders"].selectExpr("rider_id", "true AS known_rider")
    payments_df = tables["stg_payments"].filter(is_payment_success())
    return (
        join_lookup(
            join_lookup(payments_df, trips_df, ["trip_id"]), riders_df, ["rider_id"]
        )
        .groupBy(expr(_BUCKET_SQL), "currency")
        .agg(
            count("*").alias("payments"),
            sum_or_zero("payment_amount").alias("amount"),
            sum_or_zero("payment_fee").alias("fee"),
        )
        .withColumn("net", net_revenue("amount", "fee"))
    )
