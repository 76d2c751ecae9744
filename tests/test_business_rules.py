"""Test warehouse business rules on hand-written rows with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from fareloom.functions.text import WHITE_SPACE
from fareloom.plans.marts import dim_date
from tests.samples import city, driver, make_in_memory_relations, payment, rider, trip
from tests.support import to_records, values

LATER = "2024-06-02T00:00"


@pytest.fixture(scope="module")
def tables(awkward_spark):
    trips = [
        trip(1, LATER, status="cancelled", updated_at="2024-06-01T10:01"),
        trip(
            1,
            status=" Completed ",
            vehicle_id=" V1 ",
            pickup_at="2024-06-01T10:05:50",
            dropoff_at="2024-06-01T10:20:10",
        ),
        trip(1, "2024-06-03T00:00", status="cancelled", updated_at=None),
        trip(
            2,
            surge_multiplier="10",
            requested_at="2024-02-29T23:59:59",
            dropoff_at="2024-06-01T10:05",
        ),
        trip(
            3,
            rider_id=2,
            driver_id=2,
            status="cancelled",
            surge_multiplier="10.01",
            pickup_at=None,
        ),
        trip(4, rider_id=2, surge_multiplier=None, dropoff_at="2024-06-01T10:04:30"),
        trip(5, rider_id=99, driver_id=2, requested_at=None),
        trip(5, LATER, rider_id=99, driver_id=2, requested_at=None, status=None),
        trip(None),
    ]
    payments = [
        payment(10, 1, payment_status="failed"),
        payment(11, 1, payment_status="failed"),
        payment(
            11,
            1,
            LATER,
            amount="20.000000001",
            currency=" gbp ",
            payment_status=" SUCCESS ",
        ),
        payment(20, 2, amount="30", fee=None),
        payment(21, 2, amount="30", fee="1.5", currency="USD"),
        payment(30, 3, amount="5", fee="5.25"),
        payment(31, 3, payment_status="failed"),
        payment(50, 5, payment_status="failed"),
        payment(51, 5, payment_status="pending"),
        payment(60, 999),
        payment(70, None),
        payment(None, 1),
    ]
    return make_in_memory_relations(
        awkward_spark,
        trips_raw=trips * 2,
        payments_raw=payments * 2,
        riders_raw=[
            rider(1, referral_code=" \t"),
            rider(2, referral_code=" Ab "),
            rider(3),
        ],
        drivers_raw=[driver(1, vehicle_id=" V1 "), driver(2), driver(3)],
        cities_raw=[
            city(
                1, country=f"{WHITE_SPACE}SÜD LAND{WHITE_SPACE}", city_name="\x1fAshby "
            )
        ],
    )


@pytest.fixture(scope="module")
def fact(tables):
    return {row["trip_id"]: row for row in to_records(tables["fct_trips"])}


def column(rows_by_trip_id, column_name):
    return [
        rows_by_trip_id[trip_id][column_name] for trip_id in sorted(rows_by_trip_id)
    ]


def test_deduplicates_trips_and_drops_null_ids(tables):
    assert values(tables["fct_trips"], "trip_id") == [(1,), (2,), (3,), (4,), (5,)]


def test_latest_updated_at_takes_precedence_over_later_extraction_and_nulls(fact):
    assert fact[1]["trip_status"] == "completed"


def test_nulls_are_not_filled_from_older_versions(fact):
    assert fact[5]["trip_status"] is None


def test_revenue_is_exact_and_includes_only_successful_payments(fact):
    expected = ["19.000000001", "58.5", "-0.25", "0", "0"]
    assert column(fact, "net_revenue") == [Decimal(amount) for amount in expected]


def test_duration_is_whole_elapsed_minutes_and_null_when_negative(fact):
    assert column(fact, "trip_duration_minutes") == [14, 0, None, None, 20]


def test_date_key_is_utc_request_date(fact):
    assert (fact[2]["date_key"], fact[5]["date_key"]) == (20240229, None)


@pytest.mark.parametrize(
    ("indicator", "expected"),
    [
        ("multiple_payment_attempts_flag", [True, True, True, False, True]),
        ("duplicate_successful_payment_flag", [False, True, False, False, False]),
        ("failed_payment_on_completed_trip", [True, False, False, False, None]),
        ("extreme_surge_flag", [False, False, True, None, False]),
    ],
)
def test_fraud_indicators(fact, indicator, expected):
    assert column(fact, indicator) == expected


def test_aggregates_payments_with_unmatched_or_null_trip_ids(tables):
    assert values(
        tables["int_payments"], "trip_id", "payment_count", "failed_payment_count"
    ) == [
        (1, 2, 1),
        (2, 2, 0),
        (3, 2, 1),
        (5, 2, 1),
        (999, 1, 0),
        (None, 1, 0),
    ]


def test_lifetime_totals_count_completed_trips_only(tables):
    driver_trip_counts = values(
        tables["dim_driver"], "driver_id", "driver_lifetime_trips"
    )
    assert driver_trip_counts == [(1, 3), (2, 0), (3, 0)]
    assert values(tables["dim_rider"], "rider_id", "rider_lifetime_value") == [
        (1, Decimal("77.500000001")),
        (2, 0),
        (3, 0),
    ]


def test_trimming_removes_only_surrounding_whitespace(tables):
    assert values(tables["dim_city"], "country", "city_name") == [
        ("süd land", "\x1fAshby")
    ]


def test_blank_strings_become_empty_and_codes_preserve_case(tables):
    assert values(tables["dim_rider"], "referral_code") == [("",), ("Ab",), (None,)]


def test_vehicle_ids_are_trimmed_for_drivers_but_not_for_trips(tables, fact):
    assert values(tables["dim_driver"], "vehicle_id")[0] == ("V1",)
    assert fact[1]["vehicle_id"] == " V1 "


def test_date_dimension_covers_ten_years_with_iso_weeks(awkward_spark):
    days = {row["date"]: row for row in to_records(dim_date(awkward_spark))}
    assert (len(days), sum(day["is_weekend"] for day in days.values())) == (3652, 1044)
    assert list(days[date(2021, 1, 1)].values()) == [
        *(20210101, date(2021, 1, 1), 2021, 1, 1, "January"),
        *(53, 1, 6, "Friday", False),
    ]
    assert days[date(2024, 12, 30)]["week_of_year"] == 1
    assert days[date(2021, 1, 3)]["day_of_week"] == 1
