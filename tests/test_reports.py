"""Tests for reports on small boundary-case inputs, with hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from fareloom import storage
from fareloom.functions.money import MONEY_TYPE, add, exceeds_multiple, subtract
from fareloom.jobs import JOBS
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
from tests.support import values

JUNE_1, JUNE_2, JUNE_3 = (date(2024, 6, day) for day in (1, 2, 3))
LATER_TIMESTAMP = "2024-06-09T00:00"


@pytest.fixture
def report(spark):
    """Provide a function that runs a job on raw rows and returns its rows sorted by all columns."""

    def run_report(name, options=None, **raw_tables):
        result_df = JOBS[name](
            spark, make_in_memory_relations(spark, **raw_tables), **(options or {})
        )
        return values(result_df, *result_df.columns)

    return run_report


def make_june_timestamp(time, day=1):
    return at(f"2024-06-{day:02}T{time}")


def make_payment_attempt(payment_id, trip_id, time, status="success", **fields):
    created_at = time and make_june_timestamp(time)
    return payment(
        payment_id, trip_id, created_at=created_at, payment_status=status, **fields
    )


def make_timed_trip(trip_id, pickup_at, dropoff_at, **fields):
    return trip(trip_id, pickup_at=pickup_at, dropoff_at=dropoff_at, **fields)


def test_revenue_rollup(report):
    trips = [trip(1), trip(2, requested_at="2024-07-01T00:00", status="cancelled")]
    trips.append(trip(3, city_id=9, requested_at="2031-01-01T00:00"))
    payments = [payment(1, 1), payment(2, 2, amount="5")]
    rows = report(
        "revenue_rollup", trips_raw=trips, payments_raw=payments, cities_raw=[city(1)]
    )
    assert rows == [
        ("city", "norland", 1, None, None, 2, 25, 2, 23),
        ("city", None, 9, None, None, 1, 0, 0, 0),
        ("country", "norland", None, None, None, 2, 25, 2, 23),
        ("country", None, None, None, None, 1, 0, 0, 0),
        ("quarter", "norland", 1, 2024, 2, 1, 20, 1, 19),
        ("quarter", "norland", 1, 2024, 3, 1, 5, 1, 4),
        ("quarter", None, 9, None, None, 1, 0, 0, 0),
        ("total", None, None, None, None, 3, 25, 2, 23),
        ("year", "norland", 1, 2024, None, 2, 25, 2, 23),
        ("year", None, 9, None, None, 1, 0, 0, 0),
    ]


def test_rider_cohort_retention(report):
    request_times = [
        "2023-12-31T23:59:59",
        "2024-01-01T00:00",
        "2024-01-31T23:59:59",
        "2024-03-01T00:00",
    ]
    rows = report(
        "rider_cohort_retention",
        riders_raw=[rider(1), rider(2), rider(3, signup_date="2024-02-29")],
        trips_raw=[
            trip(trip_id, requested_at=ts) for trip_id, ts in enumerate(request_times)
        ],
        payments_raw=[payment(n, n) for n in range(4)],
    )
    assert rows == [
        (date(2024, 1, 1), 0, 2, 1, 0.5, 38, 38),
        (date(2024, 1, 1), 1, 2, 0, 0.0, 0, 38),
        (date(2024, 1, 1), 2, 2, 1, 0.5, 19, 57),
        (date(2024, 2, 1), 0, 1, 0, 0.0, 0, 0),
    ]


def test_payment_retry_recovery(report):
    payments = [
        make_payment_attempt(1, 1, "10:00"),
        make_payment_attempt(2, 1, "10:00", "failed"),
        make_payment_attempt(3, 1, "10:01", "pending"),
        make_payment_attempt(4, 1, "10:01:59.9", "failed"),
        make_payment_attempt(5, 1, "10:01:59.9", payment_provider="paypal"),
        make_payment_attempt(6, 1, "10:05", "failed"),
        make_payment_attempt(7, 2, "11:00", "failed"),
        make_payment_attempt(8, 2, None),
    ]
    assert report("payment_retry_recovery", payments_raw=payments) == [
        (1, make_june_timestamp("10:00"), "stripe", 2, 5, "paypal", 119),
        (2, make_june_timestamp("11:00"), "stripe", 1, None, None, None),
    ]


def test_duplicate_charges(report):
    payments = [
        make_payment_attempt(1, 1, None, currency=None),
        make_payment_attempt(2, 1, "10:00:01.9"),
        make_payment_attempt(3, 1, "10:00", currency=None),
        make_payment_attempt(4, 1, "09:00", "failed"),
        *(make_payment_attempt(payment_id, None, "10:00") for payment_id in (5, 6)),
    ]
    assert report("duplicate_charges", payments_raw=payments) == [
        (1, 1, 3, 20, None, None, True),
        (2, 1, 3, 20, "GBP", 1, False),
    ]


def test_rider_request_velocity(report):
    request_times = [
        make_june_timestamp("10:00"),
        make_june_timestamp("10:59:59.999999"),
        make_june_timestamp("11:00"),
        *[make_june_timestamp("10:00", 2)] * 2,
    ]
    rows = report(
        "rider_request_velocity",
        trips_raw=[
            trip(trip_id, requested_at=ts) for trip_id, ts in enumerate(request_times)
        ],
        payments_raw=[payment(1, 0), payment(2, 1, payment_status="failed")],
    )
    assert [row[3:] for row in rows] == [
        (1, 1, 0, 20),
        (2, 2, 1, 20),
        (2, 3, 1, 20),
        (2, 4, 1, 0),
        (2, 4, 1, 0),
    ]


def test_driver_daily_utilization(report):
    events = [
        {
            "event_id": n,
            "driver_id": 1,
            "status": status,
            "event_timestamp": ts,
            EXTRACTED_AT: LATER_TIMESTAMP,
        }
        for n, (status, ts) in enumerate(
            [
                ("offline", make_june_timestamp("22:00")),
                ("online", make_june_timestamp("22:00")),
                ("offline", make_june_timestamp("20:00", 2)),
            ]
        )
    ]
    trips = [
        make_timed_trip(1, make_june_timestamp("21:00"), make_june_timestamp("22:30")),
        make_timed_trip(2, make_june_timestamp("22:15"), make_june_timestamp("23:00")),
    ]
    trips += [
        make_timed_trip(
            3, make_june_timestamp("07:00", 2), make_june_timestamp("11:00", 2)
        ),
        make_timed_trip(4, make_june_timestamp("23:30"), make_june_timestamp("23:10")),
    ]
    assert report(
        "driver_daily_utilization", driver_status_events_raw=events, trips_raw=trips
    ) == [
        (1, JUNE_1, 7200, 3600, 0.5),
        (1, JUNE_2, 36_000, 10_800, 0.3),
    ]


def test_driver_retention_curve(report):
    days_by_driver = {
        1: ("02-23", "03-01"),
        2: ("03-02",),
        3: ("02-01", "02-08", "04-01"),
    }
    days_by_driver[4] = ("03-01", "03-31")
    trips = [
        trip(
            10 * driver_id + index,
            driver_id=driver_id,
            requested_at=f"2025-{day}T00:00",
        )
        for driver_id in days_by_driver
        for index, day in enumerate(days_by_driver[driver_id])
    ]
    rows = report(
        "driver_retention_curve",
        trips_raw=trips,
        drivers_raw=list(map(driver, days_by_driver)),
    )
    assert [row[1:5] for row in rows] == [(0, 4, 1, 1), (1, 2, 1, 0), (4, 1, 0, 1)]
    assert [row[5] for row in rows] == pytest.approx([0.75, 0.375, 0.375])


def test_peak_concurrent_trips(report):
    trips = [
        make_timed_trip(1, make_june_timestamp("10:00"), make_june_timestamp("11:00")),
        make_timed_trip(
            2, make_june_timestamp("11:00"), make_june_timestamp("00:00", 3)
        ),
        make_timed_trip(3, make_june_timestamp("12:00"), make_june_timestamp("13:00")),
        make_timed_trip(
            4, make_june_timestamp("23:00"), make_june_timestamp("01:00", 2)
        ),
        make_timed_trip(5, make_june_timestamp("12:30"), make_june_timestamp("12:30")),
    ]
    assert report("peak_concurrent_trips", trips_raw=trips) == [
        (1, JUNE_1, 4, 2, make_june_timestamp("12:00")),
        (1, JUNE_2, 2, 2, make_june_timestamp("00:00", 2)),
    ]


def test_ingestion_lag(report):
    update_times = ["12:00:00.5", "11:59", "10:00", "09:59:59"]
    trips = [
        trip(trip_id, updated_at=make_june_timestamp(time))
        for trip_id, time in enumerate(update_times)
    ]
    trips += [
        trip(1, LATER_TIMESTAMP, updated_at=make_june_timestamp("11:59")),
        trip(9, updated_at=None),
    ]
    assert report(
        "ingestion_lag",
        trips_raw=trips,
        payments_raw=[make_payment_attempt(1, 1, "12:00:00.5")],
    ) == [
        ("payments_raw", JUNE_1, 1, 0, -1, -1, -1),
        ("trips_raw", JUNE_1, 4, 1, 60, 7201, 7201),
    ]


def test_calendar_activity(report):
    trips = [
        trip(1),
        trip(2, status="cancelled"),
        trip(3, requested_at="2020-12-31T23:59"),
    ]
    rows = report("calendar_activity", trips_raw=trips, payments_raw=[payment(1, 1)])
    assert len(rows) == 3652
    assert [row for row in rows if row[11]] == [
        (20240601, JUNE_1, 2024, 2, 6, "June", 22, 1, 7, "Saturday", True, 2, 1, 20, 19)
    ]


def test_load_volume_anomalies_flags_ongoing_ingestion_outage(report):
    extraction_times = [
        make_june_timestamp("12:00") + timedelta(day)
        for day in range(38)
        for _ in range(40)
    ]
    rows = report(
        "load_volume_anomalies",
        {"as_of": date(2024, 7, 9)},
        trips_raw=[
            trip(1, ts)
            for ts in extraction_times + extraction_times[-40:] + extraction_times[-41:]
        ],
        payments_raw=[payment(1, 1, ts) for ts in extraction_times[:-80]],
    )
    assert rows == [
        ("payments_raw", date(2024, 7, 7), 0, 40, "low"),
        ("payments_raw", date(2024, 7, 8), 0, 40, "low"),
        ("trips_raw", date(2024, 7, 8), 120, 40, "high"),
    ]


def test_closed_trip_corrections(report):
    trips = [
        trip(1, make_june_timestamp("11:00"), status="in_progress", actual_fare=None),
        trip(1),
        trip(1, make_june_timestamp("13:00"), status=" Completed"),
        trip(1, LATER_TIMESTAMP, actual_fare="17.5", city_id=None),
    ]
    assert report("closed_trip_corrections", trips_raw=trips * 2) == [
        (1, at(LATER_TIMESTAMP), "actual_fare_amount,city_id", Decimal("-2.5"), 8)
    ]


def test_provider_outages(report):
    counts_by_time = {
        "10:59:59": (3, 3),
        "11:00": (4, 0),
        "12:00": (3, 4),
        "13:00": (2, 0),
        "14:00": (3, 0),
    }
    attempts = [
        (time, status)
        for time, (failures, successes) in counts_by_time.items()
        for status in ["failed"] * failures + ["success"] * successes + ["pending"]
    ]
    payments = [
        make_payment_attempt(payment_id, 1, *fields)
        for payment_id, fields in enumerate(attempts)
    ]
    assert report("provider_outages", payments_raw=payments) == [
        (
            "stripe",
            make_june_timestamp("10:00"),
            make_june_timestamp("12:00"),
            10,
            7,
            140,
        ),
        (
            "stripe",
            make_june_timestamp("14:00"),
            make_june_timestamp("15:00"),
            3,
            3,
            60,
        ),
    ]


def test_unregistered_vehicle_trips(report):
    drivers = [
        driver(1),
        driver(
            1, LATER_TIMESTAMP, vehicle_id="V2", updated_at=make_june_timestamp("10:00")
        ),
    ]
    trips = [
        trip(1),
        trip(2, requested_at=make_june_timestamp("09:59:59")),
        trip(3, vehicle_id=" V2\t"),
        trip(4, vehicle_id=""),
        trip(5, vehicle_id="V9", requested_at="2023-01-01T00:00"),
        trip(6, status="cancelled"),
    ]
    assert report(
        "unregistered_vehicle_trips", drivers_raw=drivers, trips_raw=trips
    ) == [(1, 1, make_june_timestamp("10:00"), "V1", "V2")]


def test_booking_funnel(report):
    quote_requests = [
        (1, "10:00"),
        (1, "09:30"),
        (1, "09:29:59.999999"),
        (1, "09:59"),
        (None, "09:59"),
    ]
    quotes = [
        {
            "quote_id": quote_id,
            "rider_id": rider_id,
            "city_id": 1,
            "quoted_at": make_june_timestamp(time),
        }
        for quote_id, (rider_id, time) in enumerate(quote_requests)
    ]
    trips = [
        trip(1),
        trip(2, rider_id=None, driver_id=None),
        trip(3, status="cancelled"),
    ]
    trips.append(trip(4, requested_at=make_june_timestamp("00:00", 3), pickup_at=None))
    payments = [payment(1, 1), payment(2, 2)]
    rows = report(
        "booking_funnel", lost_quotes=quotes * 2, trips_raw=trips, payments_raw=payments
    )
    assert rows == [
        (1, date(2024, 5, 27), 8, 3, 2, 2, 1, 1, 0.125, 2),
        (1, JUNE_3, 1, 1, 1, 0, 0, 0, 0, 0),
    ]


def test_fraud_rule_backtest(report):
    """Trips 1-3 trigger the surge rule; only 1 and 2 also overlap and form a fraud ring."""
    trips = [trip(n, surge_multiplier="11", driver_id=n // 3) for n in (1, 2, 3)]
    verdicts = [
        (1, "cleared", LATER_TIMESTAMP),
        (1, " Confirmed", LATER_TIMESTAMP),
        (1, "cleared", None),
    ]
    verdicts += [
        (2, "cleared", None),
        *((n, "confirmed", LATER_TIMESTAMP) for n in (3, 4, 99, None)),
    ]
    reviews = [
        {
            "review_id": review_id,
            "trip_id": trip_id,
            "verdict": verdict,
            "reviewed_at": reviewed_at,
        }
        for review_id, (trip_id, verdict, reviewed_at) in enumerate(verdicts)
    ]
    rows = report(
        "fraud_rule_backtest",
        trips_raw=[*trips, trip(4, driver_id=5)],
        payments_raw=[payment(1, 1)],
        fraud_reviews=reviews,
    )
    assert len(rows) == 7 and rows[0] == ("collusion_pairs", 0, 0, 0, None, 0, 0, 0)
    assert [row for row in rows if row[1]] == [
        ("extreme_surge_flag", 3, 2, 1, 2 / 3, 2 / 3, 1, 19),
        ("fraud_rings", 2, 1, 1, 0.5, 1 / 3, 0, 19),
        ("overlapping_driver_trips", 2, 1, 1, 0.5, 1 / 3, 0, 19),
    ]


def test_long_driver_chain_with_unshared_vehicles_converges_in_few_iterations(
    report, monkeypatch
):
    drivers = [
        driver(
            n,
            make_june_timestamp("00:00", day),
            vehicle_id=vehicle_id,
            driver_status="active" if n else "suspended",
        )
        for n in range(200)
        for day, vehicle_id in enumerate(
            [f"own-{n}", f"fleet-{n}", f"fleet-{n + 1}"], 1
        )
    ]
    scratch_calls = []
    original = storage.scratch_folder
    monkeypatch.setattr(
        storage, "scratch_folder", lambda s: scratch_calls.append(1) or original(s)
    )
    rows = report("suspended_driver_links", drivers_raw=drivers)
    assert [hops for _, _, hops, _ in rows] == list(range(200))
    assert len(scratch_calls) <= 20


def test_money_arithmetic_supports_29_integer_digits(spark):
    large_amount = "9" * 29 + ".000000001"
    max_amount = "9" * 29 + ".999999999"
    payment_row = payment(1, 1, amount=max_amount, fee="0.999999998")
    fact_df = make_in_memory_relations(
        spark, trips_raw=[trip(1)], payments_raw=[payment_row]
    )["fct_trips"]
    assert values(fact_df, "net_revenue") == [(Decimal(large_amount),)]

    amounts = Decimal(large_amount), Decimal(f"-{max_amount}")
    amounts_df = spark.createDataFrame([amounts], f"a {MONEY_TYPE}, b {MONEY_TYPE}")
    result_df = amounts_df.select(
        add(col("a"), col("b"), amounts_df.schema["a"].dataType),
        subtract("b", lit(-1)),
        exceeds_multiple("a", Fraction(1), "a"),
        exceeds_multiple("b", Fraction(6, 5), "b"),
    )
    assert result_df.dtypes[0][1] == result_df.dtypes[1][1] == MONEY_TYPE
    expected = Decimal("-0.999999998"), Decimal(f"-{'9' * 28}8.999999999"), False, True
    assert result_df.first() == expected
