"""The warehouse's 85 data quality checks, grouped by layer."""

from fareloom.plans.marts import FACT_DIMENSIONS
from fareloom.plans.terms import FRAUD_INDICATORS
from fareloom.quality.checks import AcceptedValues, Check, NotNull, Relationship, Unique

# Accepted business codes, after normalization in staging.
DRIVER_STATUSES = ("active", "inactive", "suspended")
TRIP_STATUSES = ("cancelled", "completed")
PAYMENT_METHODS = ("card", "cash", "wallet")
PAYMENT_STATUSES = ("failed", "success")
PAYMENT_PROVIDERS = ("paypal", "stripe")

_TRIP_FOREIGN_KEYS = {
    "rider_id": "stg_riders",
    "driver_id": "stg_drivers",
    "city_id": "stg_cities",
}


def _not_null_checks(relation: str, *columns: str) -> list[Check]:
    return [NotNull(relation, column) for column in columns]


def _primary_key_checks(
    relation: str, column: str, found_in: str | None = None
) -> list[Check]:
    relationship_checks = [Relationship(relation, column, found_in)] if found_in else []
    return [NotNull(relation, column), Unique(relation, column), *relationship_checks]


def _foreign_key_checks(relation: str, **parents: str) -> list[Check]:
    relationship_checks = [
        Relationship(relation, column, parent) for column, parent in parents.items()
    ]
    return [*_not_null_checks(relation, *parents), *relationship_checks]


def _required_enum_checks(
    relation: str, column: str, accepted_values: tuple[str, ...]
) -> list[Check]:
    return [
        NotNull(relation, column),
        AcceptedValues(relation, column, accepted_values),
    ]


STAGING_CHECKS = (
    # Raw ids repeat whenever a record changes; the counts show how much staging has to deduplicate.
    *_primary_key_checks("trips_raw", "trip_id"),
    *_primary_key_checks("payments_raw", "payment_id"),
    *_primary_key_checks("stg_cities", "city_id"),
    *_primary_key_checks("stg_drivers", "driver_id"),
    *_required_enum_checks("stg_drivers", "driver_status", DRIVER_STATUSES),
    *_primary_key_checks("stg_driver_status_events", "event_id"),
    *_foreign_key_checks("stg_driver_status_events", driver_id="stg_drivers"),
    *_primary_key_checks("stg_riders", "rider_id"),
    *_primary_key_checks("stg_trips", "trip_id"),
    *_foreign_key_checks("stg_trips", **_TRIP_FOREIGN_KEYS),
    *_required_enum_checks("stg_trips", "trip_status", TRIP_STATUSES),
    AcceptedValues("stg_trips", "payment_method", PAYMENT_METHODS),
    *_primary_key_checks("stg_payments", "payment_id"),
    *_foreign_key_checks("stg_payments", trip_id="stg_trips"),
    *_required_enum_checks("stg_payments", "payment_status", PAYMENT_STATUSES),
    AcceptedValues("stg_payments", "payment_provider", PAYMENT_PROVIDERS),
)

INTERMEDIATE_CHECKS = (
    *_primary_key_checks("int_payments", "trip_id", found_in="stg_trips"),
    *_not_null_checks(
        "int_payments",
        "payment_count",
        "successful_payment_count",
        "successful_payment_amount",
        "successful_payment_fee",
        "failed_payment_count",
        "multiple_payment_attempts_flag",
        "duplicate_successful_payment_flag",
    ),
    *_primary_key_checks("int_trips", "trip_id", found_in="stg_trips"),
    *_foreign_key_checks("int_trips", **_TRIP_FOREIGN_KEYS),
    *_not_null_checks(
        "int_trips", "corporate_trip_flag", "net_revenue", *FRAUD_INDICATORS
    ),
    *_primary_key_checks("int_drivers", "driver_id", found_in="stg_drivers"),
    *_not_null_checks("int_drivers", "driver_lifetime_trips"),
    *_primary_key_checks("int_riders", "rider_id", found_in="stg_riders"),
    *_not_null_checks("int_riders", "rider_lifetime_value"),
)

MART_CHECKS = (
    *(
        check
        for key, mart in FACT_DIMENSIONS.items()
        for check in _primary_key_checks(mart, key)
    ),
    *_primary_key_checks("fct_trips", "trip_id"),
    *_foreign_key_checks("fct_trips", **FACT_DIMENSIONS),
)

ALL_CHECKS = (*STAGING_CHECKS, *INTERMEDIATE_CHECKS, *MART_CHECKS)
