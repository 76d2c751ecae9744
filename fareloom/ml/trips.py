"""Predict trip cancellation and duration using features available at request time."""

import sys
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareloom import periods
from fareloom.functions.times import MINUTE, elapsed, timestamp_literal, utc_hour
from fareloom.ml.evaluation import store_classification, store_regression
from fareloom.ml.linear import LinearModel
from fareloom.plans.intermediate import EXTREME_SURGE
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import has, is_cancelled, is_completed
from fareloom.storage import join_path, materialize

# Log of the estimated fare before surge, a proxy for distance. Null if there is no usable estimate.
_LOG_BASE_FARE = (
    "ln(double(estimated_fare_amount) / greatest(double(surge_multiplier), 1))"
)

CANCELLATION_MODEL = LinearModel(
    label="cancelled",
    features={
        "log_surge": "ln(greatest(surge_multiplier, 1))",
        "extreme_surge": f"surge_multiplier > {EXTREME_SURGE}",
        "log_base_fare": _LOG_BASE_FARE,
        "no_quote": f"{_LOG_BASE_FARE} IS NULL",
        "corporate": "is_corporate_trip",
    },
    categories=("rider_id", "city_id", "payment_method", "hour"),
    logistic=True,
)

# A log label makes errors relative, so a trip left open for days does not dominate the fit.
DURATION_MODEL = LinearModel(
    label="ln(1 + trip_duration_minutes)",
    features={
        "log_base_fare": _LOG_BASE_FARE,
        # Hinge features capture the non-linearity that the fixed fare component adds to short trips.
        **{
            f"bend_{knot}": f"greatest({_LOG_BASE_FARE} - {knot}, 0)"
            for knot in (1, 1.5, 2, 2.5, 3)
        },
        "no_quote": f"{_LOG_BASE_FARE} IS NULL",
        "log_surge": "ln(greatest(surge_multiplier, 1))",
        "extreme_surge": f"surge_multiplier > {EXTREME_SURGE}",
    },
    categories=("city_id", "hour"),
)


def _train_and_score(
    model: LinearModel,
    trips: DataFrame,
    outcome: str,
    cutoff: datetime,
    output_dir: str,
) -> DataFrame:
    """Train on the trips requested before ``cutoff`` and score the rest with the saved model."""
    requests = materialize(
        trips.filter(has("requested_at", outcome)).select(
            "trip_id",
            outcome,
            "rider_id",
            "city_id",
            "payment_method",
            "estimated_fare_amount",
            "surge_multiplier",
            "is_corporate_trip",
            utc_hour("requested_at").alias("hour"),
            (col("requested_at") < timestamp_literal(cutoff)).alias("is_past"),
        )
    )
    model.train(requests.filter("is_past"), join_path(output_dir, "model"))
    return model.predict(requests.filter("NOT is_past"), join_path(output_dir, "model"))


def cancellation_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: datetime = periods.TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the cancellation probability of each closed trip requested from ``cutoff`` on."""
    tables = resolve_relations(spark, source)
    output_dir = join_path(tables.output_folder(output), "cancellation")
    closed_trips = tables["stg_trips"].filter(is_completed() | is_cancelled())
    scored = _train_and_score(
        CANCELLATION_MODEL,
        closed_trips.withColumn("cancelled", is_cancelled()),
        "cancelled",
        cutoff,
        output_dir,
    ).selectExpr("trip_id", "cancelled", "prediction AS probability")
    return store_classification(scored, "cancelled", output_dir)


def trip_duration_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: datetime = periods.TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the typical duration in minutes of completed trips requested from ``cutoff`` on."""
    tables = resolve_relations(spark, source)
    output_dir = join_path(tables.output_folder(output), "trip_duration")
    label_col = "trip_duration_minutes"
    completed_trips = (
        tables["stg_trips"]
        .filter(is_completed())
        .withColumn(label_col, elapsed("picked_up_at", "dropped_off_at", MINUTE))
    )
    scored = _train_and_score(
        DURATION_MODEL, completed_trips, label_col, cutoff, output_dir
    ).selectExpr(
        "trip_id",
        label_col,
        f"least(greatest(expm1(prediction), 0), {sys.float_info.max}D) AS predicted_minutes",
    )
    return store_regression(scored, label_col, "predicted_minutes", output_dir)
