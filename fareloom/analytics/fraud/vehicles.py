"""Trips in a vehicle not registered to the driver, a sign of a shared or sold account."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.functions.text import trimmed_sql
from fareloom.operators.sequences import join_as_of
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import has, is_completed
from fareloom.warehouse.history import get_driver_versions


def unregistered_vehicle_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Find completed trips whose vehicle was not the driver's registered vehicle at request time.

    Vehicle ids are trimmed before comparison. A trip is excluded if either id is null or empty.
    """
    tables = resolve_relations(spark, source)
    trips = (
        tables["stg_trips"]
        .filter(is_completed() & has("driver_id", "requested_at"))
        .selectExpr(
            "trip_id",
            "driver_id",
            "requested_at",
            f"{trimmed_sql('vehicle_id')} AS used",
        )
        .filter("used != ''")
    )
    registrations = get_driver_versions(tables["drivers_raw"]).selectExpr(
        "driver_id", "updated_at AS since", "0L AS rank", "nvl(vehicle_id, '') AS value"
    )
    return (
        join_as_of(
            trips, "driver_id", "requested_at", "trip_id", registered=registrations
        )
        .filter("registered NOT IN ('', used)")
        .withColumnsRenamed(
            {"used": "vehicle_id", "registered": "registered_vehicle_id"}
        )
    )
