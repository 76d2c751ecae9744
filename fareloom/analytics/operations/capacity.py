"""City capacity metrics: supply and demand, peak concurrency and service times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dayofweek,
    expr,
    lit,
    timestamp_micros,
    when,
)

from fareloom.analytics.drivers.availability import online_periods
from fareloom.functions.money import safe_divide, sum_or_zero
from fareloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    elapsed,
    period_number,
    utc_date,
    utc_hour,
)
from fareloom.operators.ranks import compute_distribution, percentile
from fareloom.operators.rows import split_periods, union_all
from fareloom.operators.sequences import Next, RunningTotal, build_sequences
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import (
    has,
    is_cancelled,
    is_completed,
    is_completed_with_duration,
)


def city_hourly_supply_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Compare trip requests with driver online time for each city and UTC hour that has either.

    Online time is attributed to the driver's home city.
    """
    tables = resolve_relations(spark, source)
    supply = (
        split_periods(online_periods(tables), HOUR)
        .groupBy("driver_id", "slot")
        .agg(F.sum(col("end") - col("start")).alias("online_micros"))
        .join(tables["stg_drivers"], "driver_id")
        .select("city_id", "slot", "online_micros")
    )
    demand = (
        tables["stg_trips"]
        .filter(has("requested_at"))
        .withColumn("slot", period_number("requested_at", HOUR))
        .select("city_id", "slot", "trip_id", "trip_status")
    )
    return (
        union_all([supply, demand])
        .filter(has("city_id"))
        .groupBy("city_id", timestamp_micros(col("slot") * HOUR).alias("hour_start"))
        .agg(
            count("trip_id").alias("requests"),
            count_if(is_cancelled()).alias("cancelled_trips"),
            count("online_micros").alias("online_drivers"),
            (sum_or_zero("online_micros") / SECOND).alias("online_seconds"),
        )
        .withColumn(
            "requests_per_online_hour",
            safe_divide(3600 * col("requests"), "online_seconds"),
        )
    )


def peak_concurrent_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Compute peak concurrent trips per city and UTC day, and when the peak was first reached.

    A trip that crosses midnight counts toward every day it spans. A trip that ends exactly when
    another starts does not overlap it.
    """
    deltas = (
        resolve_relations(spark, source)["stg_trips"]
        .filter(is_completed_with_duration() & has("city_id"))
        .selectExpr(
            "city_id",
            "stack(2, unix_micros(picked_up_at), 1, unix_micros(dropped_off_at), -1)"
            " AS (start, change)",
        )
        .groupBy("city_id", "start")
        .agg(F.sum("change").alias("change"), expr("count_if(change > 0) AS pickups"))
    )
    concurrency = build_sequences(deltas, ["city_id"], ["start"]).scan(
        under_way=RunningTotal("change"), end=Next("start")
    )
    # The daily trip count is the trips in progress at midnight plus that day's later pickups.
    trip_count_increment = expr(f"if(start = slot * {DAY}, under_way, pickups)")
    return (
        split_periods(concurrency.rows.filter("under_way > 0"), DAY)
        .groupBy("city_id", "slot")
        .agg(
            F.sum(trip_count_increment).alias("rides"),
            expr("max(struct(under_way, -start AS earliness)) AS peak"),
        )
        .selectExpr(
            "city_id",
            "date_from_unix_date(int(slot)) AS ride_date",
            "rides",
            "peak.under_way AS peak_rides",
            "timestamp_micros(-peak.earliness) AS peak_at",
        )
    )


def service_time_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute request counts and service time percentiles per city, day of week and UTC hour.

    Pickup waits are in whole seconds and trip durations in whole minutes, both for completed trips
    only. The median and the 90th percentile are exact.
    """
    group_keys = ["city_id", "day_of_week", "hour_of_day"]
    wait_seconds = when(is_completed(), elapsed("requested_at", "picked_up_at", SECOND))
    duration_minutes = when(
        is_completed(), elapsed("picked_up_at", "dropped_off_at", MINUTE)
    )
    observations = (
        resolve_relations(spark, source)["stg_trips"]
        .filter(has("requested_at"))
        .select(
            "city_id",
            dayofweek(utc_date("requested_at")).alias("day_of_week"),
            utc_hour("requested_at").alias("hour_of_day"),
            wait_seconds.alias("wait"),
            duration_minutes.alias("duration"),
        )
        # Add a constant measure so that every request is counted after the unpivot and null filter.
        .withColumn("request", lit(0))
        .unpivot(group_keys, ["request", "wait", "duration"], "measure", "value")
        .filter(has("value"))
    )
    measure = col("measure")
    return (
        compute_distribution(observations, [*group_keys, "measure"], "value")
        .groupBy(*group_keys)
        .agg(
            sum_or_zero("rows_equal", where=measure == "request").alias("requests"),
            *(
                percentile("value", percent, where=measure == name).alias(
                    f"{name}_p{percent}"
                )
                for name in ("wait", "duration")
                for percent in (50, 90)
            ),
        )
    )
