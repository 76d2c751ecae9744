"""Staging layer: deduplicate raw records, rename columns and normalize text.

The raw layer is append-only, so a record appears once per extraction. Deduplication keeps the
version with the latest change time, breaking ties by extraction time. The whole row is kept; nulls
are never backfilled from older versions. Rows with a null key are dropped.

Spark optimizes the ``row_number() = 1`` filter into a window group limit on both sides of the
shuffle, so a key with many versions or duplicates shuffles only one row per input partition.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fareloom.functions.text import lower_code_sql, trimmed_sql, upper_code_sql
from fareloom.sources import schemas
from fareloom.sources.schemas import (
    MESSAGE_ID,
    EXTRACTED_AT,
    SourceTable,
    message_id_sql,
)

# Tie-breaker columns for cleaned versions that have the same change time.
INGESTION_ORDER = ("ingested_at", MESSAGE_ID)


@dataclass(frozen=True)
class StagingModel:
    """Staging definition for one raw table. Call it with the raw DataFrame to stage it."""

    raw: SourceTable
    change_time: str | None
    columns: Sequence[str]
    derived: Mapping[str, str]

    @property
    def version_order(self) -> list[str]:
        """The :meth:`clean` output columns that order a record's versions, oldest to latest."""
        return [*filter(None, [self.change_time]), *INGESTION_ORDER]

    def raw_order(self, raw_columns: Sequence[str]) -> list[str]:
        """Return the raw columns that order versions. Message id breaks ties for landed rows."""
        return [
            name
            for name in (self.change_time, EXTRACTED_AT, MESSAGE_ID)
            if name in raw_columns
        ]

    def _select_list(self) -> list[str]:
        expressions = [
            f"{self.derived.get(name, name)} AS {name}" for name in self.columns
        ]
        return [*expressions, f"{EXTRACTED_AT} AS ingested_at"]

    def clean(self, raw: DataFrame) -> DataFrame:
        """Drop rows with a null key, then rename and normalize columns without deduplicating.

        Keeps the message id if present. Also supports streaming DataFrames.
        """
        keyed_df = raw.filter(f"{self.raw.key} IS NOT NULL")
        return keyed_df.selectExpr(*self._select_list(), message_id_sql(raw.columns))

    def sql(self, raw_columns: Sequence[str]) -> str:
        """Return the staging query, with the raw table name as a ``{placeholder}``."""
        key = self.raw.key
        order_by_sql = ", ".join(
            f"{name} DESC NULLS LAST" for name in self.raw_order(raw_columns)
        )
        return f"""
            SELECT {", ".join(self._select_list())}
            FROM (
                SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order_by_sql}) AS age
                FROM {{{self.raw.name}}}
                WHERE {key} IS NOT NULL
            )
            WHERE age = 1
        """

    def __call__(self, raw: DataFrame) -> DataFrame:
        return raw.sparkSession.sql(self.sql(raw.columns), **{self.raw.name: raw})


stg_cities = StagingModel(
    raw=schemas.CITIES,
    change_time=None,
    columns=("city_id", "country", "city_name", "launch_date"),
    derived={
        "country": lower_code_sql("country"),
        "city_name": trimmed_sql("city_name"),
    },
)

stg_drivers = StagingModel(
    raw=schemas.DRIVERS,
    change_time="updated_at",
    columns=tuple(schemas.DRIVERS.record_columns),
    derived={
        "vehicle_id": trimmed_sql("vehicle_id"),
        "driver_status": lower_code_sql("driver_status"),
    },
)

stg_driver_status_events = StagingModel(
    raw=schemas.STATUS_EVENTS,
    change_time=None,
    columns=("event_id", "driver_id", "driver_status", "event_timestamp"),
    derived={"driver_status": lower_code_sql("status")},
)

stg_riders = StagingModel(
    raw=schemas.RIDERS,
    change_time="created_at",
    columns=tuple(schemas.RIDERS.record_columns),
    derived={
        "country": lower_code_sql("country"),
        "referral_code": trimmed_sql("referral_code"),
    },
)

# Unlike in stg_drivers, vehicle_id is not trimmed.
stg_trips = StagingModel(
    raw=schemas.TRIPS,
    change_time="updated_at",
    columns=(
        "trip_id",
        "rider_id",
        "driver_id",
        "city_id",
        "vehicle_id",
        "trip_status",
        "payment_method",
        "actual_fare_amount",
        "estimated_fare_amount",
        "surge_multiplier",
        "is_corporate_trip",
        "requested_at",
        "picked_up_at",
        "dropped_off_at",
        "created_at",
        "updated_at",
    ),
    derived={
        "trip_status": lower_code_sql("status"),
        "payment_method": lower_code_sql("payment_method"),
        "actual_fare_amount": "actual_fare",
        "estimated_fare_amount": "estimated_fare",
        "is_corporate_trip": "is_corporate",
        "picked_up_at": "pickup_at",
        "dropped_off_at": "dropoff_at",
    },
)

stg_payments = StagingModel(
    raw=schemas.PAYMENTS,
    change_time="created_at",
    columns=(
        "payment_id",
        "trip_id",
        "payment_amount",
        "payment_fee",
        "currency",
        "payment_status",
        "payment_provider",
        "created_at",
    ),
    derived={
        "payment_amount": "amount",
        "payment_fee": "fee",
        "currency": upper_code_sql("currency"),
        "payment_status": lower_code_sql("payment_status"),
        "payment_provider": lower_code_sql("payment_provider"),
    },
)

STAGING = {
    "stg_cities": stg_cities,
    "stg_drivers": stg_drivers,
    "stg_driver_status_events": stg_driver_status_events,
    "stg_riders": stg_riders,
    "stg_trips": stg_trips,
    "stg_payments": stg_payments,
}
