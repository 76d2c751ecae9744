"""Historical payment provider outages, used to support SLA claims."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_micros

from fareloom.functions.money import sum_or_zero
from fareloom.functions.times import HOUR, period_number
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import has, is_payment_failure, is_outage, is_payment_success


def provider_outages(
    spark: SparkSession, source: Source, min_failures: int = 3
) -> DataFrame:
    """Merge each provider's consecutive outage hours (UTC) into intervals, with the failed amount.

    An outage hour has at least ``min_failures`` failed attempts and a failure rate of at least 50%.
    """
    measures = {
        "attempts": count("*"),
        "failures": count_if(is_payment_failure()),
        "failed_amount": sum_or_zero("payment_amount", where=is_payment_failure()),
    }
    outage_hours = (
        resolve_relations(spark, source)["stg_payments"]
        .filter(
            has("payment_provider", "created_at")
            & (is_payment_success() | is_payment_failure())
        )
        .groupBy("payment_provider", period_number("created_at", HOUR).alias("hour"))
        .agg(*(expr.alias(name) for name, expr in measures.items()))
        .filter(is_outage(min_failures))
    )
    # Gaps and islands: hour minus row number is constant within a run of consecutive hours.
    row_number = F.row_number().over(
        Window.partitionBy("payment_provider").orderBy("hour")
    )
    return (
        outage_hours.withColumn("run", col("hour") - row_number)
        .groupBy("payment_provider", "run")
        .agg(
            timestamp_micros(F.min("hour") * HOUR).alias("started_at"),
            timestamp_micros((F.max("hour") + 1) * HOUR).alias("ended_at"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .drop("run")
    )
