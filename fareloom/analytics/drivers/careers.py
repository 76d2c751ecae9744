"""Driver earnings leaderboard and retention curve."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    lit,
    product,
)

from fareloom import periods
from fareloom.functions.money import safe_divide, sum_or_zero
from fareloom.functions.times import timestamp_literal, utc_date, utc_month
from fareloom.operators.rows import top_n_per_key
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import has, is_completed


def driver_leaderboard(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return the top drivers by net revenue for each city and month.

    Ties are broken by higher trip count, then lower driver id. Drivers missing from ``dim_driver``
    are still ranked.
    """
    tables = resolve_relations(spark, source)
    earnings = (
        tables["fct_trips"]
        .filter(is_completed() & has("driver_id", "city_id", "requested_at"))
        .groupBy("city_id", utc_month("requested_at").alias("trip_month"), "driver_id")
        .agg(
            count("*").alias("completed_trips"),
            sum_or_zero("net_revenue").alias("net_revenue"),
        )
    )
    order_by = [desc("net_revenue"), desc("completed_trips"), "driver_id"]
    return (
        top_n_per_key(earnings, ["city_id", "trip_month"], order_by, places, "place")
        .join(tables["dim_driver"].drop("city_id"), "driver_id", "left")
        .select(
            "city_id",
            "trip_month",
            "place",
            "driver_id",
            "completed_trips",
            "net_revenue",
            "driver_status",
            "rating",
            "driver_lifetime_trips",
        )
    )


def driver_retention_curve(
    spark: SparkSession,
    source: Source,
    as_of: date = periods.REPORTING_DATE,
    idle_days: int = 30,
) -> DataFrame:
    """Compute the Kaplan-Meier driver retention curve by home city and tenure in weeks.

    A driver has churned after more than ``idle_days`` without a completed trip. Other drivers are
    right-censored: they count as at risk up to their current tenure.
    """
    tables = resolve_relations(spark, source)
    first_trip_date = utc_date(F.min("requested_at"))
    last_trip_date = utc_date(F.max("requested_at"))
    driver_tenures = (
        tables["stg_trips"]
        .filter(is_completed() & (col("requested_at") < timestamp_literal(as_of)))
        .groupBy("driver_id")
        .agg(
            floor(datediff(last_trip_date, first_trip_date) / 7)
            .cast("int")
            .alias("tenure_weeks"),
            (datediff(lit(as_of), last_trip_date) > idle_days).alias("has_left"),
        )
    )
    tenure_counts = (
        driver_tenures.join(tables["stg_drivers"], "driver_id")
        .groupBy("city_id", "tenure_weeks")
        .agg(count("*").alias("drivers"), count_if("has_left").alias("left_drivers"))
    )

    # Window partitions stay small: one row per tenure week, regardless of a city's driver count.
    city_window = Window.partitionBy("city_id")
    return tenure_counts.select(
        "city_id",
        "tenure_weeks",
        F.sum("drivers")
        .over(city_window.orderBy(desc("tenure_weeks")))
        .alias("at_risk"),
        "left_drivers",
        (col("drivers") - col("left_drivers")).alias("censored_drivers"),
    ).withColumn(
        "survival",
        product(1 - safe_divide("left_drivers", "at_risk")).over(
            city_window.orderBy("tenure_weeks")
        ),
    )
