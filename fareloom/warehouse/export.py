"""Denormalized export of the star schema for reporting tools that do not support joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, date_format, lit

from fareloom.functions.times import utc_date
from fareloom.operators.joins import join_lookup
from fareloom.plans.marts import FACT_DIMENSIONS
from fareloom.plans.relations import Source, resolve_relations
from fareloom.storage import join_path, store_table

_FACT_COLUMNS = (
    "rider_id",
    "driver_id",
    "city_id",
    "trip_status",
    "corporate_trip_flag",
    "net_revenue",
)
_DIMENSION_COLUMNS = {
    "city_id": ("city_name", "country"),
    "driver_id": ("driver_status", "rating", "driver_lifetime_trips"),
    "rider_id": ("referral_code", "rider_lifetime_value"),
    "date_key": ("day_name", "is_weekend"),
}


def export_trips_wide(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export all trips joined to their four dimensions, partitioned by UTC month.

    A null or unmatched join key leaves that dimension's columns null. Trips without a request time
    are written to the ``unknown`` partition. Each run overwrites the entire export.
    """
    # Compute the fact table and both lifetime totals in a single pass over trips and payments.
    tables = resolve_relations(spark, source)
    if not tables.is_given("fct_trips"):
        tables = tables.sharing("int_trips")
    trips = tables["fct_trips"].select(
        "trip_id", *_FACT_COLUMNS, "date_key", "requested_at"
    )
    for join_key, columns in _DIMENSION_COLUMNS.items():
        trips = join_lookup(
            trips,
            tables[FACT_DIMENSIONS[join_key]].select(join_key, *columns),
            [join_key],
        )

    month = coalesce(date_format(utc_date("requested_at"), "yyyy-MM"), lit("unknown"))
    wide_df = trips.select(
        "trip_id",
        month.alias("trip_month"),
        *_FACT_COLUMNS,
        *(column for columns in _DIMENSION_COLUMNS.values() for column in columns),
    )
    # Rebalancing coalesces a small month into one file and splits a skewed one across tasks.
    path = join_path(tables.output_folder(output), "trips_wide")
    return store_table(
        wide_df.hint("rebalance", "trip_month"), path, partition_by=["trip_month"]
    )
