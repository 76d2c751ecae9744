"""Tests for ML models: holdout accuracy, data leakage and edge-case input."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from fareloom import Relations, periods
from fareloom.definitions import sql_definition
from fareloom.functions.times import timestamp_literal
from fareloom.jobs import JOBS_BY_AREA
from fareloom.ml.anomalies import trip_anomaly_scores
from fareloom.ml.demand import city_demand_forecast
from fareloom.ml.elasticity import surge_price_elasticity
from fareloom.ml.riders import build_rider_snapshots
from fareloom.ml.trips import trip_duration_model
from fareloom.sources.schemas import EXTRACTED_AT
from tests.samples import (
    at,
    city,
    driver,
    make_in_memory_relations,
    payment,
    rider,
    trip,
)
from tests.support import run_reference_sql, to_records, run_sql, values

MODELS = JOBS_BY_AREA["Models"]

# Each model's key columns, followed by its prediction column.
PREDICTION_COLUMNS = {
    "cancellation_model": ["trip_id", "probability"],
    "trip_duration_model": ["trip_id", "predicted_minutes"],
    "payment_failure_model": ["payment_id", "probability"],
    "rider_churn_model": ["rider_id", "probability"],
    "rider_value_forecast": ["rider_id", "predicted_value"],
    "city_demand_forecast": ["city_id", "forecast_date", "predicted_requests"],
    "rider_segments": ["rider_id", "segment"],
    "trip_anomaly_scores": ["trip_id", "anomaly_score"],
    "surge_price_elasticity": ["city_id", "ride_elasticity"],
}


def run_models(spark, sources, output=None):
    """Run models on their sources concurrently, since no single model saturates the machine."""

    def run_model(name):
        result = MODELS[name](spark, sources[name], output).toArrow().to_pandas()
        return result.sort_values(PREDICTION_COLUMNS[name][:-1], ignore_index=True)

    with ThreadPoolExecutor(8) as pool:
        return dict(zip(sources, pool.map(run_model, sources)))


@pytest.fixture(scope="module")
def saved(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def scored(spark, realistic, saved):
    return run_models(spark, dict.fromkeys(MODELS, realistic), saved)


def reference_roc_auc(labels, probabilities):
    num_positives = labels.sum()
    u_statistic = (
        probabilities.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(labels) - num_positives))


@pytest.mark.parametrize(
    ("name", "outcome", "least_area"),
    [
        ("cancellation", "cancelled", 0.65),
        ("payment_failure", "failed", 0.72),
        ("rider_churn", "churned", 0.7),
    ],
)
def test_classifiers_meet_min_auc_and_are_calibrated(
    spark, scored, saved, name, outcome, least_area
):
    predictions = scored[f"{name}_model"]
    auc = reference_roc_auc(predictions[outcome], predictions.probability)
    assert auc >= least_area
    assert predictions.probability.mean() == pytest.approx(
        predictions[outcome].mean(), abs=0.04
    )
    reported_metrics = spark.read.parquet(f"{saved}/{name}/quality").first()
    assert reported_metrics.roc_auc == pytest.approx(auc, abs=0.002)


def test_duration_model_beats_median_baseline(scored):
    predictions = scored["trip_duration_model"]
    actual = predictions.trip_duration_minutes
    baseline_error = (actual.median() - actual).abs().median()
    assert (
        predictions.predicted_minutes - actual
    ).abs().median() <= 0.5 * baseline_error


def test_rider_value_forecast_tracks_actual_ranking_and_total(scored):
    predictions = scored["rider_value_forecast"]
    predicted = predictions.predicted_value
    actual = predictions.future_value.astype(float)
    assert predicted.rank().corr(actual.rank()) >= 0.5
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_demand_forecast_beats_seasonal_naive_baseline(spark, scored, saved, realistic):
    trips = run_reference_sql("dated_trips", realistic).to_pandas()
    demand = trips.groupby(["city_id", "trip_date"]).size()
    predictions = scored["city_demand_forecast"]
    assert len(predictions) == 28 * run_reference_sql("stg_cities", realistic).num_rows
    city_days = zip(predictions.city_id, predictions.forecast_date)
    assert list(predictions.actual_requests) == [
        demand.get(key, 0) for key in city_days
    ]
    assert (
        spark.read.parquet(f"{saved}/city_demand_forecast/quality").first().error_ratio
        <= 0.7
    )


def test_segments_are_compact_and_match_saved_model(scored, saved):
    riders = scored["rider_segments"]
    features = np.log1p(
        riders[["recency_days", "trips", "net_revenue"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    squared_errors = (
        features - features.groupby(riders.segment).transform("mean")
    ) ** 2
    assert squared_errors.to_numpy().sum() <= 0.3 * (features**2).to_numpy().sum()

    model = json.loads(Path(saved, "rider_segments", "model.json").read_text())
    assert [s["riders"] for s in model["segments"]] == [
        (riders.segment == n).sum() for n in range(5)
    ]
    assert riders.segment.nunique() == 5


def test_predictions_are_independent_of_future_labels_and_partitioning(
    spark, realistic, scored
):
    tables = Relations(spark, realistic)
    trips = tables["stg_trips"].repartition(5)
    payments = tables["stg_payments"].repartition(3)

    def is_at_or_after(column, cutoff=periods.TRAINING_CUTOFF):
        return col(column) >= timestamp_literal(cutoff)

    def update_where(df, column, sql, condition):
        return df.withColumn(column, when(condition, expr(sql)).otherwise(col(column)))

    flip_trip_sql = (
        "decode(trip_status, 'completed', 'cancelled', 'cancelled', 'completed')"
    )
    flip_payment_sql = (
        "decode(payment_status, 'success', 'failed', 'failed', 'success')"
    )
    delay_dropoff_sql = (
        "if(dropped_off_at >= picked_up_at, dropped_off_at + INTERVAL 1 HOUR, NULL)"
    )
    flipped_trips = update_where(
        trips, "trip_status", flip_trip_sql, is_at_or_after("requested_at")
    )
    extended_trips = update_where(
        trips, "dropped_off_at", delay_dropoff_sql, is_at_or_after("requested_at")
    )
    before_cutoff = trips.where(~is_at_or_after("requested_at"))
    before_origin = trips.where(
        ~is_at_or_after("requested_at", periods.FORECAST_ORIGIN)
    )

    # Flip the label of one scored payment attempt and of every attempt after it.
    flip_start = values(
        payments.where(is_at_or_after("created_at", at("2025-02-15"))), "created_at"
    )[0][0]
    flipped_payments = update_where(
        payments,
        "payment_status",
        flip_payment_sql,
        is_at_or_after("created_at", flip_start),
    )
    unaffected_ids = payments.where(
        col("created_at") <= timestamp_literal(flip_start)
    ).toArrow()["payment_id"]

    inputs = {
        "cancellation_model": {"stg_trips": flipped_trips},
        "trip_duration_model": {"stg_trips": extended_trips},
        "payment_failure_model": {"stg_payments": flipped_payments},
        "rider_churn_model": {"stg_trips": before_cutoff},
        "rider_value_forecast": {"stg_trips": before_cutoff},
        "city_demand_forecast": {"stg_trips": before_origin},
        "rider_segments": {"stg_trips": trips},
    }
    rescored = run_models(
        spark, {name: Relations(spark, realistic, **inputs[name]) for name in inputs}
    )
    for name, predictions in rescored.items():
        row_selector = (
            predictions.payment_id.isin(unaffected_ids.to_pylist())
            if "payment_id" in predictions
            else predictions.index
        )
        columns = PREDICTION_COLUMNS[name]
        assert len(predictions) == len(scored[name])
        assert predictions.loc[row_selector, columns].equals(
            scored[name].loc[row_selector, columns]
        ), name


@pytest.fixture(scope="module")
def scored_odd_rows(awkward_spark, hostile):
    return run_models(awkward_spark, dict.fromkeys(MODELS, hostile))


@pytest.mark.parametrize("name", MODELS)
def test_edge_case_rows_get_finite_predictions(scored_odd_rows, name):
    predictions, (*key_columns, prediction_column) = (
        scored_odd_rows[name],
        PREDICTION_COLUMNS[name],
    )
    assert len(predictions) and not predictions.duplicated(key_columns).any()
    assert np.isfinite(predictions[prediction_column]).all()


# Reference queries for the rows each model must score and their ground-truth values.
OUTCOME_QUERIES = {
    "cancellation_model": """
        SELECT trip_id, NOT completed AS cancelled FROM ({dated_trips})
        WHERE trip_status IN ('completed', 'cancelled') AND trip_date >= '2025-01-01'
    """,
    "trip_duration_model": """
        SELECT trip_id, trip_duration_minutes FROM ({dated_trips})
        WHERE completed AND trip_duration_minutes IS NOT NULL AND trip_date >= '2025-01-01'
    """,
    "payment_failure_model": """
        SELECT payment_id, payment_status = 'failed' AS failed FROM ({stg_payments})
        WHERE payment_status IN ('success', 'failed') AND created_at >= '2025-01-01 00:00:00+00'
    """,
    "rider_churn_model": """
        SELECT rider_id, max(trip_date) < '2025-01-01' AS churned
        FROM ({dated_trips}) SEMI JOIN ({stg_riders}) USING (rider_id)
        WHERE completed AND trip_date - DATE '2025-01-01' BETWEEN -90 AND 89
        GROUP BY rider_id HAVING min(trip_date) < '2025-01-01'
    """,
    "rider_value_forecast": """
        SELECT rider_id,
               sum(if(trip_date - DATE '2025-01-01' BETWEEN 0 AND 89, net_revenue, 0)) future_value
        FROM ({dated_trips}) SEMI JOIN ({stg_riders}) USING (rider_id)
        WHERE completed
        GROUP BY rider_id HAVING min(trip_date) < '2025-01-01'
    """,
    "rider_segments": "SELECT rider_id, recency_days, trips, net_revenue FROM ({rider_rfm_scores})",
}


@pytest.mark.parametrize("name", OUTCOME_QUERIES)
def test_scored_rows_and_labels_match_reference_sql(scored_odd_rows, hostile, name):
    inputs = ("dated_trips", "stg_payments", "stg_riders", "rider_rfm_scores")
    query = OUTCOME_QUERIES[name].format(
        **{relation: sql_definition(relation) for relation in inputs}
    )
    expected = run_sql(f"{query} ORDER BY 1", hostile).to_pandas()
    assert scored_odd_rows[name][expected.columns].equals(expected)


def test_models_handle_empty_training_data(spark, empty):
    assert all(
        predictions.empty
        for predictions in run_models(spark, dict.fromkeys(MODELS, empty)).values()
    )

    single_trip = trip(1, requested_at="2025-02-01T00:00", estimated_fare=None)
    tables = make_in_memory_relations(spark, trips_raw=[single_trip])
    names = ["cancellation_model", "trip_duration_model", "rider_segments"]
    for name, predictions in run_models(spark, dict.fromkeys(names, tables)).items():
        assert list(np.isfinite(predictions[PREDICTION_COLUMNS[name][-1]])) == [
            True
        ], name


def test_fare_anomalies_are_scored_per_city(spark):
    fares = {n: (1, "20") if n % 2 else (2, "200") for n in range(8000)} | {
        -1: (1, "200")
    }
    tables = make_in_memory_relations(
        spark,
        trips_raw=[
            trip(
                n,
                city_id=city_id,
                actual_fare=fare,
                estimated_fare=fare if n >= 0 else "20",
            )
            for n, (city_id, fare) in fares.items()
        ],
        payments_raw=[payment(n, n, amount=fare) for n, (_, fare) in fares.items()],
    )
    (anomaly,) = to_records(
        trip_anomaly_scores(spark, tables).where("anomaly_score > 0")
    )
    assert (anomaly["trip_id"], anomaly["main_signal"]) == (-1, "fare_to_quote")
    assert anomaly["needs_review"] and not anomaly["flagged"]


def test_elasticity_controls_for_time_of_day(spark):
    """Evenings have both more surge and more cancellations; only city 2 is price-sensitive."""
    rng, trips = np.random.default_rng(0), []
    for trip_id in range(20_000):
        city_id = 1 + trip_id % 2
        is_evening = rng.random() < 0.5
        surge = rng.choice([1, 3], p=[0.2, 0.8] if is_evening else [0.8, 0.2])
        completion_prob = 0.95 - 0.3 * is_evening - 0.2 * np.log(surge) * (city_id == 2)
        trips.append(
            trip(
                trip_id,
                city_id=city_id,
                surge_multiplier=str(surge),
                requested_at="2024-06-01T22:00" if is_evening else "2024-06-01T10:00",
                status="completed" if rng.random() < completion_prob else "cancelled",
            )
        )
    estimates = surge_price_elasticity(
        spark, make_in_memory_relations(spark, trips_raw=trips)
    )
    insensitive_city, sensitive_city = to_records(estimates, "city_id")
    assert insensitive_city["ride_elasticity"] == pytest.approx(0, abs=0.05)
    assert sensitive_city["ride_elasticity"] == pytest.approx(-0.2 / 0.69, abs=0.05)
    assert sensitive_city["completed_trips_change"] < 0


def test_elasticity_controls_for_driver_supply_and_counts_every_trip(spark):
    """Surge is common on the day with low driver supply, but has no effect on either day."""
    trips, events = [], []
    for day, offline_time, num_surged, completed_per_ten in [
        ("01", "11:00", 100, 10),
        ("02", "10:05", 900, 5),
    ]:
        for status, time in [("online", "10:00"), ("offline", offline_time)]:
            timestamp = f"2024-06-{day}T{time}"
            event = {
                "status": status,
                "event_timestamp": timestamp,
                EXTRACTED_AT: timestamp,
            }
            events.append({"event_id": len(events), "driver_id": 1, **event})
        for i in range(1000):
            trip_status = "completed" if i % 10 < completed_per_ten else "cancelled"
            overrides = {
                "surge_multiplier": "3" if i < num_surged else "1",
                "status": trip_status,
            }
            trips.append(
                trip(len(trips), requested_at=f"2024-06-{day}T10:00", **overrides)
            )
    trips += [trip(-1, surge_multiplier=None), trip(-2, surge_multiplier="11")]
    trips += [trip(-3, requested_at=None), trip(-4, city_id=None, surge_multiplier="0")]
    tables = make_in_memory_relations(
        spark,
        trips_raw=trips,
        payments_raw=[payment(i, i) for i in range(-4, 1)],
        drivers_raw=[driver(1)],
        driver_status_events_raw=events,
    )
    estimates = surge_price_elasticity(spark, tables)
    assert values(
        estimates, "city_id", "completed_trips", "net_revenue", "ride_elasticity"
    ) == [
        (1, 1503, 76, pytest.approx(0, abs=1e-6)),
        (None, 1, 19, pytest.approx(0, abs=1e-6)),
    ]


def test_old_history_affects_weekly_seasonality_but_outlier_does_not_inflate_city_age(
    spark,
):
    def forecast(request_times):
        trips = [
            trip(trip_id, requested_at=timestamp)
            for trip_id, timestamp in enumerate(request_times)
        ]
        tables = make_in_memory_relations(spark, trips_raw=trips, cities_raw=[city(1)])
        rows = to_records(city_demand_forecast(spark, tables, days=7), "forecast_date")
        return [row["predicted_requests"] for row in rows]

    last_week = [at("2025-03-03T12:00") - timedelta(day) for day in range(7)] * 10
    assert sum(forecast([*last_week, "1970-01-01T00:00"])) == pytest.approx(70)
    tuesday, *other_days = forecast(last_week + ["2024-06-04T12:00"] * 500)
    assert tuesday > 2 * max(other_days)


def test_training_snapshots_include_labels_from_long_before_cutoff(spark):
    """The only returning rider made their repeat trip about a year before the cutoff."""
    requests = [
        (1, "2023-12-01T00:00"),
        (1, "2024-02-01T00:00"),
        (2, "2024-12-01T00:00"),
    ]
    trips = [
        trip(n, rider_id=rider_id, requested_at=timestamp)
        for n, (rider_id, timestamp) in enumerate(requests)
    ]
    tables = make_in_memory_relations(
        spark, trips_raw=trips, riders_raw=[rider(1), rider(2)]
    )
    snapshots = build_rider_snapshots(
        tables["fct_trips"], tables["stg_riders"], periods.TRAINING_CUTOFF
    )
    labels = values(
        snapshots.where("horizons_ago > 0"), "rider_id", "horizons_ago", "future_trips"
    )
    assert labels == [(1, 1, 0), (1, 4, 1)]


def test_duration_model_predicts_multi_day_trips(spark):
    trips = [
        trip(1, dropoff_at="2024-06-03T10:05"),
        trip(2, requested_at="2025-02-01T00:00"),
    ]
    (prediction,) = to_records(
        trip_duration_model(spark, make_in_memory_relations(spark, trips_raw=trips))
    )
    assert prediction["predicted_minutes"] == pytest.approx(2880, rel=1e-4)
