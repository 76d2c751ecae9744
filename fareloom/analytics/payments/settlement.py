"""Fare reconciliation and payment provider reliability metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, datediff, lit, when

from fareloom import periods
from fareloom.functions.money import safe_divide, subtract, sum_or_zero
from fareloom.functions.times import utc_date, utc_month
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import is_completed, is_payment_failure, is_payment_success


def fare_settlement_exceptions(
    spark: SparkSession, source: Source, as_of: date = periods.REPORTING_DATE
) -> DataFrame:
    """Return completed trips whose collected payments differ from the fare, aged to ``as_of``.

    ``balance`` is the outstanding amount; fees and currencies are ignored.
    """
    fare = col("actual_fare_amount")
    collected = col("successful_payment_amount")
    exception_type = (
        when(fare.isNull(), "no_fare")
        .when(collected == 0, "unpaid")
        .when(collected < fare, "underpaid")
        .otherwise("overpaid")
    )
    return (
        resolve_relations(spark, source)["fct_trips"]
        .filter(is_completed() & ~fare.eqNullSafe(collected))
        .select(
            "trip_id",
            "rider_id",
            "payment_method",
            exception_type.alias("problem"),
            fare,
            collected,
            subtract(fare, collected).alias("balance"),
            "failed_payment_count",
            datediff(lit(as_of), utc_date("requested_at")).alias("age_days"),
        )
    )


def payment_provider_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly failure rate, settled amount and fee rate by provider and currency.

    Attempts that neither succeeded nor failed are counted but excluded from the failure rate.
    """
    successes = count_if(is_payment_success())
    failures = count_if(is_payment_failure())
    amount = sum_or_zero("payment_amount", where=is_payment_success())
    fee = sum_or_zero("payment_fee", where=is_payment_success())
    return (
        resolve_relations(spark, source)["stg_payments"]
        .groupBy(
            "payment_provider",
            "currency",
            utc_month("created_at").alias("payment_month"),
        )
        .agg(
            count("*").alias("attempts"),
            successes.alias("successes"),
            failures.alias("failures"),
            safe_divide(failures, successes + failures).alias("failure_rate"),
            amount.alias("settled_amount"),
            fee.alias("settled_fee"),
            when(amount > 0, safe_divide(fee, amount)).alias("fee_rate"),
        )
    )
