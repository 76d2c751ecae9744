"""Approximate distinct rider counts per city, using Theta sketches.

A sketch keeps the 2^precision smallest hashes of its input ids. It is exact below that cardinality
and independent of row order, so estimates are reproducible.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    unix_date,
    xxhash64,
)

from fareloom.functions.times import utc_date
from fareloom.operators.rows import explode_range
from fareloom.operators.sequences import RunningTotal, build_sequences
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import has, is_completed
from fareloom.storage import join_path, materialize, store_table

# Standard errors of 1.1% (at most 64 KiB) and 0.3% (at most 1 MiB), respectively. An intersection is
# a small fraction of a large set, so overlap estimates need the higher precision.
DAILY_PRECISION = 13
OVERLAP_PRECISION = 17

# Shard each city's high-precision sketch so that no single task merges all its partial sketches.
_NUM_SHARDS = 64


def daily_rider_sketches(trips: DataFrame) -> DataFrame:
    """Aggregate ``completed_trips`` and a ``riders`` sketch per city and UTC day."""
    return (
        trips.filter(is_completed() & has("rider_id", "city_id", "requested_at"))
        .groupBy("city_id", utc_date("requested_at").alias("trip_date"))
        .agg(
            count("*").alias("completed_trips"),
            theta_sketch_agg("rider_id", DAILY_PRECISION).alias("riders"),
        )
    )


def estimate_distinct_riders(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct riders per city over an inclusive date range by merging daily sketches."""
    return (
        sketches.filter(col("trip_date").between(start_date, end_date))
        .groupBy("city_id")
        .agg(
            theta_sketch_estimate(theta_union_agg("riders", DAILY_PRECISION)).alias(
                "riders"
            )
        )
    )


def approx_active_riders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate trailing 1-, 7- and 28-day active riders per city, for each day with a trip.

    The daily sketches are stored as ``daily_rider_sketches`` for :func:`estimate_distinct_riders`.
    """
    tables = resolve_relations(spark, source)
    path = join_path(tables.output_folder(output), "daily_rider_sketches")
    sketches = store_table(daily_rider_sketches(tables["stg_trips"]), path)
    city_window = Window.partitionBy("city_id").orderBy("day")

    def estimate_rolling_riders(days: int) -> Column:
        rolling_window = city_window.rangeBetween(1 - days, 0)
        merged_sketch = theta_union_agg("riders", DAILY_PRECISION).over(rolling_window)
        return theta_sketch_estimate(merged_sketch).alias(f"riders_{days}d")

    return sketches.withColumn("day", unix_date("trip_date")).select(
        "city_id",
        "trip_date",
        "completed_trips",
        theta_sketch_estimate("riders").alias("riders_1d"),
        estimate_rolling_riders(7),
        estimate_rolling_riders(28),
    )


def approx_city_rider_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the union and intersection sizes of the rider sets for each pair of cities.

    Avoids a rider-level self-join. Each city is aggregated to one sketch, numbered, and joined to
    all lower-numbered cities, giving one sketch comparison per output row.
    """
    city_sketches = (
        resolve_relations(spark, source)["stg_trips"]
        .filter(is_completed() & has("rider_id", "city_id"))
        .groupBy("city_id", pmod(xxhash64("rider_id"), lit(_NUM_SHARDS)))
        .agg(theta_sketch_agg("rider_id", OVERLAP_PRECISION).alias("riders"))
        .groupBy("city_id")
        .agg(
            theta_union_agg("riders", OVERLAP_PRECISION).alias("riders"),
            lit(1).alias("one"),
        )
    )
    ordered_cities = build_sequences(city_sketches, keys=[], order=["city_id"])
    numbered_cities = materialize(ordered_cities.scan(number=RunningTotal("one")).rows)

    second_cities = numbered_cities.selectExpr("number AS second")
    pairs = explode_range(second_cities, lit(1), col("second") - 1, "first")
    for side in ("first", "second"):
        sketch_lookup = numbered_cities.selectExpr(
            f"number AS {side}",
            f"city_id AS {side}_city_id",
            f"riders AS {side}_riders",
        )
        pairs = pairs.join(sketch_lookup, side)
    union_sketch = theta_union("first_riders", "second_riders", OVERLAP_PRECISION)
    intersection_sketch = theta_intersection("first_riders", "second_riders")
    return pairs.select(
        "first_city_id",
        "second_city_id",
        theta_sketch_estimate(union_sketch).alias("either_riders"),
        theta_sketch_estimate(intersection_sketch).alias("shared_riders"),
    )
