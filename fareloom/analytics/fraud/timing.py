"""Time-based fraud signals: overlapping trips and request velocity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fareloom.functions.times import DAY, HOUR, SECOND, elapsed_sql
from fareloom.operators.joins import join_lookup
from fareloom.operators.rows import explode_range
from fareloom.operators.sequences import RunningTotal, build_sequences
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import has, is_completed_with_duration
from fareloom.storage import materialize


def overlapping_driver_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Find all pairs of completed trips by the same driver that overlap in time.

    Each driver's trips are numbered in pickup order. A trip overlaps exactly those later trips
    whose number is at most the count of pickups before its drop-off. Only that range is joined, so
    the cost scales with the number of overlaps rather than quadratically with a driver's trip
    count, and no limit on trip duration is needed.
    """
    trip_events = (
        resolve_relations(spark, source)["stg_trips"]
        .filter(is_completed_with_duration() & has("driver_id"))
        .selectExpr(
            "driver_id",
            "trip_id",
            "city_id",
            "stack(2, picked_up_at, 1, dropped_off_at, 0) AS (time, is_pickup)",
        )
    )
    # Drop-offs sort before pickups at the same timestamp, so back-to-back trips do not overlap.
    timeline = build_sequences(
        trip_events, ["driver_id"], ["time", "is_pickup", "trip_id"]
    ).scan(pickups=RunningTotal("is_pickup"))
    numbered_trips = materialize(
        timeline.rows.groupBy("driver_id", "trip_id", "city_id").agg(
            F.min("time").alias("picked_up_at"),
            F.max("time").alias("dropped_off_at"),
            F.min("pickups").alias("number"),
            F.max("pickups").alias("last_overlapping"),
        )
    )

    overlap_pairs = explode_range(
        numbered_trips, col("number") + 1, col("last_overlapping"), "partner"
    )
    later_trips = numbered_trips.selectExpr(
        "driver_id", "number AS partner", "struct(*) AS later"
    )
    overlap_end_sql = "least(dropped_off_at, later.dropped_off_at)"
    return join_lookup(
        overlap_pairs, later_trips, ["driver_id", "partner"], "inner"
    ).selectExpr(
        "least(trip_id, later.trip_id) AS first_trip_id",
        "greatest(trip_id, later.trip_id) AS second_trip_id",
        "driver_id",
        f"{elapsed_sql('later.picked_up_at', overlap_end_sql, SECOND)} AS overlap_seconds",
        "(city_id != later.city_id) IS TRUE AS different_city",
    )


def rider_request_velocity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each trip with its rider's trailing request counts, failed payments and spend.

    The 1-hour and 24-hour lookback windows cover ``(requested_at - length, requested_at]``. Instead
    of aggregating a window per trip, each trip is added to running totals at request time and
    subtracted an hour or a day later. Totals are read after all deltas at the trip's timestamp are
    applied. The cost stays linear even for an account that books continuously.
    """
    events = (
        resolve_relations(spark, source)["fct_trips"]
        .filter(has("rider_id", "requested_at"))
        .selectExpr(
            "rider_id",
            "trip_id",
            "unix_micros(requested_at) AS now",
            "failed_payment_count AS failed",
            "successful_payment_amount AS paid",
        )
        .selectExpr(
            "rider_id",
            "trip_id",
            f"""stack(
                4,
                now,          false,  1,  1,  failed,  paid,
                now + {HOUR}, false, -1,  0,  NULL,    NULL,
                now + {DAY},  false,  0, -1, -failed, -paid,
                now,          true,   0,  0,  NULL,    NULL
            ) AS (time, reads, hourly, daily, failures, amount)""",
        )
    )
    running_totals = {
        "requests_1h": RunningTotal("hourly"),
        "requests_24h": RunningTotal("daily"),
        "failed_payments_24h": RunningTotal("failures"),
        "amount_24h": RunningTotal("amount"),
    }
    return (
        build_sequences(events, ["rider_id"], ["time", "reads", "trip_id"])
        .scan(**running_totals)
        .rows.filter("reads")
        .selectExpr(
            "trip_id",
            "rider_id",
            "timestamp_micros(time) AS requested_at",
            *running_totals,
        )
    )
