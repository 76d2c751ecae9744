"""Payment retry recovery and duplicate charge detection.

Each trip's first failed or successful attempt is found with a partial aggregate and joined back.
Unlike a window partitioned by trip, this spreads a retry storm on one trip over many tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct

from fareloom.functions.times import SECOND, floor_div, micros_between
from fareloom.operators.joins import join_lookup
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import has, is_payment_failure, is_payment_success
from fareloom.storage import materialize


def _seconds_between(start: str, end: str) -> Column:
    return floor_div(micros_between(start, end), SECOND)


def payment_retry_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Return the retry outcome, recovery time and provider for each trip with a failed payment.

    Attempts are ordered by timestamp, then payment ID. The recovery is the first success after the
    first failure; earlier successes are ignored.
    """
    attempts = materialize(
        resolve_relations(spark, source)["stg_payments"]
        .filter(
            has("trip_id", "created_at") & (is_payment_failure() | is_payment_success())
        )
        .select(
            "trip_id",
            is_payment_failure().alias("failed"),
            struct("created_at", "payment_id", "payment_provider").alias("attempt"),
        )
    )
    failures = attempts.filter("failed")
    first_failures = failures.groupBy("trip_id").agg(
        F.min("attempt").alias("first_failure")
    )
    recoveries = (
        join_lookup(attempts.filter("NOT failed"), first_failures, ["trip_id"], "inner")
        .filter("attempt > first_failure")
        .groupBy("trip_id")
        .agg(F.min("attempt").alias("recovery"))
    )
    return (
        join_lookup(failures, recoveries, ["trip_id"])
        .groupBy("trip_id", "recovery")
        .agg(
            F.min("attempt").alias("first_failure"),
            expr(
                "count_if(recovery IS NULL OR attempt < recovery) AS failures_before_recovery"
            ),
        )
        .select(
            "trip_id",
            col("first_failure.created_at").alias("first_failed_at"),
            col("first_failure.payment_provider").alias("failed_provider"),
            "failures_before_recovery",
            col("recovery.payment_id").alias("recovery_payment_id"),
            col("recovery.payment_provider").alias("recovery_provider"),
            _seconds_between("first_failure.created_at", "recovery.created_at").alias(
                "seconds_to_recover"
            ),
        )
    )


def duplicate_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return successful charges after a trip's first, paired with the original for refund review.

    ``same_charge`` is true when the amount, currency and provider all match the original.
    """
    charge = struct(
        isnull("created_at").alias("undated"),
        "created_at",
        "payment_id",
        struct("payment_amount", "currency", "payment_provider").alias("terms"),
    )
    charges = (
        resolve_relations(spark, source)["stg_payments"]
        .filter(is_payment_success() & has("trip_id"))
        .select("trip_id", charge.alias("charge"))
    )
    original_charges = (
        charges.groupBy("trip_id")
        .agg(F.min("charge").alias("original"), count("*").alias("charges"))
        .filter("charges > 1")
    )
    return (
        join_lookup(charges, original_charges, ["trip_id"], "inner")
        .filter("charge.payment_id != original.payment_id")
        .select(
            "charge.payment_id",
            "trip_id",
            col("original.payment_id").alias("original_payment_id"),
            "charge.terms.payment_amount",
            "charge.terms.currency",
            _seconds_between("original.created_at", "charge.created_at").alias(
                "seconds_after_original"
            ),
            expr("charge.terms <=> original.terms AS same_charge"),
        )
    )
