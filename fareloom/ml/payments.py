"""Predict payment failures using only features available just before each attempt."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from fareloom import periods
from fareloom.functions.times import (
    MINUTE,
    SECOND,
    elapsed_sql,
    timestamp_literal,
    period_number,
)
from fareloom.ml.evaluation import store_classification
from fareloom.ml.linear import LinearModel
from fareloom.operators.joins import join_lookup
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import has, is_payment_failure, is_payment_success
from fareloom.storage import join_path, materialize

# A provider's recent failure rate covers the last few complete time buckets before the attempt's.
_TIME_BUCKET_MICROS = 10 * MINUTE
_LOOKBACK_BUCKETS = 9

PAYMENT_FAILURE_MODEL = LinearModel(
    label="failed",
    features={
        "log_amount": "ln(1 + abs(double(payment_amount)))",
        "no_provider": "payment_provider IS NULL",
        "is_retry": "first_failed_at < created_at",
        "log_retrying_for": f"ln(1 + {elapsed_sql('first_failed_at', 'created_at', SECOND)})",
        "recent_failure_rate": "recent_failures / (recent_attempts + 2)",
    },
    categories=("payment_provider", "currency", "payment_method", "rider_id"),
    logistic=True,
)


def payment_failure_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: datetime = periods.TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the failure probability of each settled attempt from ``cutoff`` on, to guide routing.

    Features cover the attempt, its trip, earlier failures for that trip and the provider's failure
    rate over the previous 90 minutes, which captures outages.
    """
    tables = resolve_relations(spark, source)
    output_dir = join_path(tables.output_folder(output), "payment_failure")
    attempts = materialize(
        _build_payment_features(tables["stg_payments"], tables["stg_trips"])
    )
    is_train = col("created_at") < timestamp_literal(cutoff)

    PAYMENT_FAILURE_MODEL.train(
        attempts.filter(is_train), join_path(output_dir, "model")
    )
    scored = PAYMENT_FAILURE_MODEL.predict(
        attempts.filter(~is_train), join_path(output_dir, "model")
    )
    return store_classification(
        scored.selectExpr("payment_id", "failed", "prediction AS probability"),
        "failed",
        output_dir,
    )


def _build_payment_features(payments: DataFrame, trips: DataFrame) -> DataFrame:
    """Enrich settled attempts with trip attributes and features from strictly earlier attempts."""
    attempts = materialize(
        payments.filter(
            has("created_at") & (is_payment_success() | is_payment_failure())
        ).select(
            "payment_id",
            "trip_id",
            "payment_amount",
            "currency",
            "payment_provider",
            "created_at",
            period_number("created_at", _TIME_BUCKET_MICROS).alias("slot"),
            is_payment_failure().alias("failed"),
        )
    )
    first_failures = (
        attempts.filter(col("failed") & has("trip_id"))
        .groupBy("trip_id")
        .agg(F.min("created_at").alias("first_failed_at"))
    )
    provider_stats = (
        attempts.groupBy("payment_provider", "slot")
        .agg(count("*").alias("attempts"), count_if("failed").alias("failures"))
        .withColumn(
            "slot", expr(f"explode(sequence(slot + 1, slot + {_LOOKBACK_BUCKETS}))")
        )
        .groupBy("payment_provider", "slot")
        .agg(
            F.sum("attempts").alias("recent_attempts"),
            F.sum("failures").alias("recent_failures"),
        )
    )
    attempts = join_lookup(
        attempts, trips.select("trip_id", "rider_id", "payment_method"), ["trip_id"]
    )
    attempts = join_lookup(attempts, provider_stats, ["payment_provider", "slot"])
    return join_lookup(attempts, first_failures, ["trip_id"]).withColumn(
        "first_failed_at",
        expr("if(first_failed_at < created_at, first_failed_at, NULL)"),
    )
