"""Tests for approximate aggregates against exact results, including inputs above sketch capacity."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from fareloom import Relations
from fareloom.analytics.estimates.extremes import (
    approx_fare_quantiles,
    approx_heavy_hitters,
)
from fareloom.analytics.estimates.reach import (
    approx_active_riders,
    approx_city_rider_overlap,
    estimate_distinct_riders,
)
from fareloom.jobs import JOBS_BY_AREA
from fareloom.sources.schemas import EXTRACTED_AT
from tests.support import assert_same_rows, run_reference_sql, to_records, values


@pytest.fixture(scope="module")
def completed(hostile):
    return [
        row
        for row in to_records(run_reference_sql("dated_trips", hostile))
        if row["completed"]
    ]


def generate_trips(spark, rows, num_partitions, **columns):
    """Generate completed trips with columns defined as SQL expressions over the row ``id``."""
    trips = spark.range(0, rows, numPartitions=num_partitions).selectExpr(
        "'completed' AS trip_status",
        *(f"{sql} AS {name}" for name, sql in columns.items()),
    )
    return Relations(spark, stg_trips=trips)


def test_active_riders_are_exact_at_low_cardinality(awkward_spark, hostile, completed):
    riders = defaultdict(list)
    for row in completed:
        if None not in (row["city_id"], row["trip_date"], row["rider_id"]):
            riders[row["city_id"], row["trip_date"]].append(row["rider_id"])

    def count_active_riders(city, day, days):
        window_dates = (day - timedelta(offset) for offset in range(days))
        return len(
            {
                rider
                for trip_date in window_dates
                for rider in riders.get((city, trip_date), [])
            }
        )

    result = approx_active_riders(awkward_spark, hostile)
    assert values(result, *result.columns) == [
        (
            *key,
            len(riders[key]),
            *(count_active_riders(*key, days) for days in (1, 7, 28)),
        )
        for key in sorted(riders)
    ]


def test_active_rider_estimates_are_accurate_and_deterministic_at_high_cardinality(
    spark, output
):
    # Each of 30 days has 20,000 riders, half of whom also rode the day before.
    columns = {
        "city_id": "1L",
        "requested_at": "timestamp_seconds(id DIV 20000 * 86400)",
        "rider_id": "id DIV 20000 * 10000 + id % 20000",
    }
    result = approx_active_riders(
        spark, generate_trips(spark, 600_000, 7, **columns), output
    )
    for day, row in enumerate(to_records(result, "trip_date"), 1):
        for days in (1, 7, 28):
            assert row[f"riders_{days}d"] == pytest.approx(
                10_000 * (min(day, days) + 1), rel=0.05
            )
    repartitioned = generate_trips(spark, 600_000, 11, **columns)
    assert_same_rows(result, approx_active_riders(spark, repartitioned))

    sketches = spark.read.parquet(f"{output}/daily_rider_sketches")
    ten_day_estimate = estimate_distinct_riders(
        sketches, date(1970, 1, 3), date(1970, 1, 12)
    )
    assert ten_day_estimate.first().riders == pytest.approx(110_000, rel=0.05)


def test_rider_overlap_covers_all_city_pairs(awkward_spark, hostile, completed):
    riders = defaultdict(set)
    for row in completed:
        if None not in (row["city_id"], row["rider_id"]):
            riders[row["city_id"]].add(row["rider_id"])
    result = approx_city_rider_overlap(awkward_spark, hostile)
    assert values(result, *result.columns) == [
        (a, b, len(riders[a] | riders[b]), len(riders[a] & riders[b]))
        for a, b in combinations(sorted(riders), 2)
    ]


def test_large_city_overlap_error_is_within_one_percent_of_union(spark):
    columns = {"city_id": "id % 2", "rider_id": "id DIV 2 + id % 2 * 300000"}
    trips = generate_trips(spark, 800_000, 8, **columns)
    (row,) = to_records(approx_city_rider_overlap(spark, trips))
    assert row["either_riders"] == pytest.approx(700_000, rel=0.05)
    assert row["shared_riders"] == pytest.approx(100_000, abs=7_000)


def test_fare_percentiles_match_nearest_rank(awkward_spark, hostile, completed):
    fares = defaultdict(list)
    for row in completed:
        if row["actual_fare_amount"] is not None:
            for group in (("city", row["city_id"]), ("total", None)):
                fares[group].append(row["actual_fare_amount"])
    result = approx_fare_quantiles(awkward_spark, hostile)
    assert Counter(values(result, *result.columns)) == Counter(
        (
            *group,
            percent,
            len(amounts),
            sorted(amounts)[(percent * len(amounts) + 99) // 100 - 1],
        )
        for group, amounts in fares.items()
        for percent in (25, 50, 75, 95, 99)
    )


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    def make_raw_table(rows, column, value_sql):
        return spark.range(0, rows, numPartitions=8).selectExpr(
            f"bigint({value_sql}) AS {column}",
            f"timestamp_seconds(0) AS {EXTRACTED_AT}",
        )

    # Of 600,000 rows, rider -1 has a third, rider -2 has 1,200 and rider -3 has 599.
    rider_id_sql = """
        CASE WHEN id % 3 = 0 THEN -1
             WHEN id % 1500 IN (1, 2, 4) THEN -2
             WHEN id % 900 = 5 AND id < 599 * 900 THEN -3
             ELSE id
        END
    """
    tables = Relations(
        spark,
        trips_raw=make_raw_table(600_000, "rider_id", rider_id_sql),
        payments_raw=make_raw_table(
            30, "trip_id", "CASE WHEN id < 10 THEN 1 WHEN id < 14 THEN 2 END"
        ),
        driver_status_events_raw=make_raw_table(100, "driver_id", "id"),
    )
    result = approx_heavy_hitters(spark, tables)
    assert values(result, "table_name", "id_value", "estimated_rows", "total_rows") == [
        ("payments_raw", 1, 10, 14),
        ("trips_raw", -2, pytest.approx(1_200, abs=600), 600_000),
        ("trips_raw", -1, pytest.approx(200_000, abs=600), 600_000),
    ]


@pytest.mark.parametrize("name", JOBS_BY_AREA["Estimates"])
def test_empty_input_returns_no_estimates(spark, empty, name):
    assert JOBS_BY_AREA["Estimates"][name](spark, empty).isEmpty()
