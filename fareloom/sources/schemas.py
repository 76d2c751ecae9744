"""Declared schemas for the six raw tables, the feed that populates them and two log tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from fareloom.functions.money import MONEY_TYPE

# When the loader read the row from the transactional database. The last column of every raw table.
EXTRACTED_AT = "_airbyte_extracted_at"

# The ID of the feed message that a row came from. Present only on landed rows.
MESSAGE_ID = "_message_id"


def message_id_sql(columns: Sequence[str]) -> str:
    """Return a select expression for the message ID, or a typed null if ``columns`` lacks it."""
    return MESSAGE_ID if MESSAGE_ID in columns else f"bigint(NULL) AS {MESSAGE_ID}"


@dataclass(frozen=True)
class SourceTable:
    """The name and schema of a warehouse input table."""

    name: str
    columns: Mapping[str, str]

    @property
    def key(self) -> str:
        """The name of the record ID column. Its values repeat across versions and may be null."""
        return next(iter(self.columns))

    @property
    def record_columns(self) -> dict[str, str]:
        """The transactional database's columns, excluding the extraction timestamp."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name != EXTRACTED_AT
        }

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def _raw(name: str, /, **columns: str) -> SourceTable:
    return SourceTable(name, {**columns, EXTRACTED_AT: "timestamp"})


CITIES = _raw(
    "cities_raw",
    city_id="bigint",
    country="string",
    city_name="string",
    launch_date="date",
)
DRIVERS = _raw(
    "drivers_raw",
    driver_id="bigint",
    city_id="bigint",
    vehicle_id="string",
    driver_status="string",
    rating=MONEY_TYPE,
    onboarding_date="date",
    created_at="timestamp",
    updated_at="timestamp",
)
STATUS_EVENTS = _raw(
    "driver_status_events_raw",
    event_id="bigint",
    driver_id="bigint",
    status="string",
    event_timestamp="timestamp",
)
RIDERS = _raw(
    "riders_raw",
    rider_id="bigint",
    country="string",
    referral_code="string",
    signup_date="date",
    created_at="timestamp",
)
TRIPS = _raw(
    "trips_raw",
    trip_id="bigint",
    rider_id="bigint",
    driver_id="bigint",
    city_id="bigint",
    vehicle_id="string",
    status="string",
    payment_method="string",
    actual_fare=MONEY_TYPE,
    estimated_fare=MONEY_TYPE,
    surge_multiplier=MONEY_TYPE,
    is_corporate="boolean",
    requested_at="timestamp",
    pickup_at="timestamp",
    dropoff_at="timestamp",
    created_at="timestamp",
    updated_at="timestamp",
)
PAYMENTS = _raw(
    "payments_raw",
    payment_id="bigint",
    trip_id="bigint",
    amount=MONEY_TYPE,
    fee=MONEY_TYPE,
    currency="string",
    payment_status="string",
    payment_provider="string",
    created_at="timestamp",
)
RAW_TABLES = {
    table.name: table
    for table in (CITIES, DRIVERS, STATUS_EVENTS, RIDERS, TRIPS, PAYMENTS)
}

FEED = SourceTable(
    "extract_feed",
    {
        "message_id": "bigint",
        "source_table": "string",
        "emitted_at": "timestamp",
        "payload": "string",
    },
)

# Unversioned log tables with no extraction timestamp. Entries logged twice are exact duplicates.
LOST_QUOTES = SourceTable(
    "lost_quotes",
    {
        "quote_id": "bigint",
        "rider_id": "bigint",
        "city_id": "bigint",
        "quoted_fare": MONEY_TYPE,
        "surge_multiplier": MONEY_TYPE,
        "quoted_at": "timestamp",
    },
)
FRAUD_REVIEWS = SourceTable(
    "fraud_reviews",
    {
        "review_id": "bigint",
        "trip_id": "bigint",
        "verdict": "string",
        "reviewed_at": "timestamp",
    },
)
SOURCE_TABLES = RAW_TABLES | {
    table.name: table for table in (FEED, LOST_QUOTES, FRAUD_REVIEWS)
}
