"""Revenue and activity trends by city.

Trips are pre-aggregated to one row per city and day or month, so each window partition is bounded
by the length of the calendar, even when trip volume is skewed toward one city.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    unix_date,
)

from fareloom.functions.money import safe_divide, sum_or_zero
from fareloom.functions.times import month_number, utc_date, utc_month
from fareloom.operators.rows import fill_gaps
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import has, in_calendar, is_completed

_DAILY_MEASURES = ("requests", "completed_trips", "gross_revenue", "net_revenue")


def _daily_totals(trips: DataFrame, *keys: str) -> DataFrame:
    return trips.groupBy(*keys).agg(
        count("*").alias("requests"),
        count_if(is_completed()).alias("completed_trips"),
        sum_or_zero("successful_payment_amount").alias("gross_revenue"),
        sum_or_zero("net_revenue").alias("net_revenue"),
    )


def daily_city_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily revenue and running totals for each city, from its first trip to its last.

    Days without trips are zero-filled. Trips outside the calendar range are excluded.
    """
    trip_date = utc_date("requested_at")
    trips = (
        resolve_relations(spark, source)["fct_trips"]
        .filter(has("city_id") & in_calendar(trip_date))
        .withColumn("day", unix_date(trip_date))
    )
    city_window = Window.partitionBy("city_id").orderBy("day")
    return fill_gaps(_daily_totals(trips, "city_id", "day"), "city_id", "day").select(
        "city_id",
        date_from_unix_date("day").alias("trip_date"),
        *_DAILY_MEASURES,
        F.sum("net_revenue")
        .over(city_window.rowsBetween(-6, 0))
        .alias("net_revenue_7d"),
        F.sum("net_revenue").over(city_window).alias("net_revenue_to_date"),
    )


def calendar_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Join daily trips and revenue to the full date dimension for weekday and seasonal analysis."""
    tables = resolve_relations(spark, source)
    calendar = tables["dim_date"]
    return calendar.join(
        _daily_totals(tables["fct_trips"], "date_key"), "date_key", "left"
    ).selectExpr(
        *calendar.columns, *(f"nvl({name}, 0) AS {name}" for name in _DAILY_MEASURES)
    )


def city_growth_since_launch(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly completed trips by city, with month-over-month and year-over-year growth.

    Growth is null if the city had no completed trips in the comparison month.
    """
    tables = resolve_relations(spark, source)
    monthly_totals = (
        tables["fct_trips"]
        .filter(is_completed() & has("requested_at"))
        .groupBy("city_id", utc_month("requested_at").alias("trip_month"))
        .agg(
            count("*").alias("completed_trips"),
            count_distinct("rider_id").alias("active_riders"),
            count_distinct("driver_id").alias("active_drivers"),
            sum_or_zero("net_revenue").alias("net_revenue"),
        )
        .withColumn("month", month_number("trip_month"))
    )

    def compute_growth_rate(months: int) -> Column:
        lag_window = (
            Window.partitionBy("city_id")
            .orderBy("month")
            .rangeBetween(-months, -months)
        )
        return (
            safe_divide("completed_trips", F.max("completed_trips").over(lag_window))
            - 1
        )

    return monthly_totals.join(tables["dim_city"], "city_id").select(
        "city_id",
        "trip_month",
        "city_name",
        (col("month") - month_number("launch_date")).alias("months_since_launch"),
        "completed_trips",
        "active_riders",
        "active_drivers",
        "net_revenue",
        compute_growth_rate(1).alias("month_growth"),
        compute_growth_rate(12).alias("year_growth"),
    )
