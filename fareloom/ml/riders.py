"""Predict rider churn and value over the next 90 days.

To avoid leaking data from after the cutoff, the models train on historical snapshots. Features are
computed as of the start of each past horizon, and labels from the activity during that horizon.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, expr, lit, when

from fareloom import periods
from fareloom.functions.money import safe_divide, sum_or_zero
from fareloom.functions.times import DAY, floor_div, timestamp_literal, micros_between
from fareloom.ml.evaluation import store_classification, store_regression
from fareloom.ml.linear import LinearModel
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import has, is_completed
from fareloom.storage import join_path, materialize, replace_materialized, write_json

HORIZON_DAYS = 90

_BEHAVIOUR_FEATURES = {
    "log_recency": "ln(1 + recency_days)",
    "log_tenure": "ln(1 + tenure_days)",
    "log_trips": "ln(trips)",
    "log_trips_30d": "ln(1 + trips_30d)",
    "log_trips_90d": "ln(1 + trips_90d)",
    # Trips expected since the last one, at the rider's historical trip rate.
    "log_missed_trips": "ln(1 + recency_days * trips / (tenure_days + 30))",
}

CHURN_MODEL = LinearModel(
    label="future_trips = 0", features=_BEHAVIOUR_FEATURES, logistic=True
)

# Baseline trips per horizon, extrapolated from the rider's recent trip rate. The last 90 days get
# double weight, and a prior of one trip per 60 days smooths the rate for new riders.
_DAYS_OBSERVED = "least(tenure_days, 90) + least(tenure_days, 180) + 60"
_BASELINE_TRIPS = (
    f"({HORIZON_DAYS} * (trips_90d + trips_180d + 1) / ({_DAYS_OBSERVED}))"
)

# The label is relative to the baseline so high-volume accounts like booking desks do not dominate.
# Trip features are ratios, since the exponential would amplify extrapolation to such high counts.
TRIP_RATE_MODEL = LinearModel(
    label=f"ln(1 + future_trips / {_BASELINE_TRIPS})",
    features={
        **{
            name: _BEHAVIOUR_FEATURES[name]
            for name in ("log_recency", "log_tenure", "log_missed_trips")
        },
        "few_trips": "1 / sqrt(trips)",
        "last_month_share": "(trips_30d + 0.5) / (trips_90d + 1.5)",
        "last_quarter_share": "(trips_90d + 0.5) / (trips_180d + 1)",
    },
)

# Softplus keeps the multiplier positive without clipping all lapsed riders to the same value.
_SOFTPLUS = "greatest(prediction, 0) + log1p(exp(-16 * abs(prediction))) / 16"
_UNCALIBRATED_TRIPS = f"{_BASELINE_TRIPS} * expm1({_SOFTPLUS})"

# Smoothing strength: at this many trips, the rider and global values per trip have equal weight.
_PRIOR_TRIPS = 3


def build_rider_snapshots(
    trips: DataFrame, riders: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build each known rider's features and labels as of ``horizons_ago`` before the cutoff."""
    days_before_cutoff = floor_div(
        micros_between("requested_at", timestamp_literal(cutoff)) - 1, DAY
    )
    # Trip age is 0 on the last day before the snapshot, and negative from the snapshot on.
    age = col("days_before_cutoff") - col("horizons_ago") * HORIZON_DAYS
    is_past = age >= 0
    in_horizon = age.between(-HORIZON_DAYS, -1)
    completed_trips = materialize(
        trips.filter(is_completed() & has("requested_at")).select(
            "rider_id", "net_revenue", days_before_cutoff.alias("days_before_cutoff")
        )
    )
    # One snapshot per horizon with completed trips, so the date range bounds the snapshot count.
    horizon = floor_div("days_before_cutoff", HORIZON_DAYS) + 1
    horizons = completed_trips.filter(horizon > 0).select(horizon).distinct().collect()
    return replace_materialized(
        completed_trips,
        completed_trips.withColumn(
            "horizons_ago", explode(lit([0, *(row[0] for row in horizons)]))
        )
        .groupBy("rider_id", "horizons_ago")
        .agg(
            count_if(is_past).alias("trips"),
            *(
                count_if(is_past & (age < days)).alias(f"trips_{days}d")
                for days in (30, 90, 180)
            ),
            F.min(when(is_past, age)).alias("recency_days"),
            F.max(age).alias("tenure_days"),
            sum_or_zero("net_revenue", where=is_past).alias("past_value"),
            count_if(in_horizon).alias("future_trips"),
            sum_or_zero("net_revenue", where=in_horizon).alias("future_value"),
        )
        .filter("trips > 0")
        .join(riders.select("rider_id"), "rider_id"),
    )


def _train_and_score(
    model: LinearModel, snapshots: DataFrame, output_dir: str
) -> DataFrame:
    model.train(snapshots.filter("horizons_ago > 0"), join_path(output_dir, "model"))
    return model.predict(
        snapshots.filter("horizons_ago = 0"), join_path(output_dir, "model")
    )


def rider_churn_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: datetime = periods.TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the 90-day churn probability of riders active in the 90 days before ``cutoff``."""
    tables = resolve_relations(spark, source)
    output_dir = join_path(tables.output_folder(output), "rider_churn")
    # The churn model does not use revenue, so avoid reading payments.
    trips = tables["stg_trips"].withColumn("net_revenue", lit(0))
    active = build_rider_snapshots(trips, tables["stg_riders"], cutoff).filter(
        "trips_90d > 0"
    )
    scored = _train_and_score(CHURN_MODEL, active, output_dir).selectExpr(
        "rider_id", "future_trips = 0 AS churned", "prediction AS probability"
    )
    return store_classification(scored, "churned", output_dir)


def rider_value_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: datetime = periods.TRAINING_CUTOFF,
) -> DataFrame:
    """Forecast 90-day net revenue from ``cutoff`` for each rider with a prior completed trip.

    The forecast is the expected trip count times the rider's value per trip, which is shrunk
    towards the global mean for riders with few trips.
    """
    tables = resolve_relations(spark, source)
    output_dir = join_path(tables.output_folder(output), "rider_value")
    snapshots = build_rider_snapshots(tables["fct_trips"], tables["stg_riders"], cutoff)

    cutoff_snapshot = snapshots.filter("horizons_ago = 0")
    global_mean = cutoff_snapshot.select(
        safe_divide(F.sum("past_value"), F.sum("trips"))
    ).scalar()
    value_per_trip = safe_divide(
        col("past_value") + _PRIOR_TRIPS * global_mean, col("trips") + _PRIOR_TRIPS
    )
    scored = _train_and_score(TRIP_RATE_MODEL, snapshots, output_dir)
    expected_trips = expr(_UNCALIBRATED_TRIPS) * _fit_calibration_factor(
        snapshots, output_dir
    )
    scored = scored.select(
        "rider_id",
        "future_value",
        (expected_trips * value_per_trip).alias("predicted_value"),
    )
    return store_regression(scored, "future_value", "predicted_value", output_dir)


def _fit_calibration_factor(snapshots: DataFrame, output_dir: str) -> float:
    """Fit and save the factor that corrects predicted trips for log retransformation bias."""
    model_path = join_path(output_dir, "model")
    # Sum as decimals so the results do not depend on row order.
    actual, predicted = (
        expr(f"sum(CAST({trips_sql} AS decimal(38,6)))")
        for trips_sql in ("future_trips", _UNCALIBRATED_TRIPS)
    )
    fitted = TRIP_RATE_MODEL.predict(snapshots.filter("horizons_ago > 0"), model_path)
    (scale,) = fitted.select(coalesce(safe_divide(actual, predicted), lit(1.0))).first()
    write_json(snapshots.sparkSession, join_path(model_path, "scale.json"), scale)
    return scale
