"""The star schema: the trip fact table and its city, driver, rider and date dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from fareloom.functions.times import date_key, utc_date

# The range of the date dimension. Both bounds are inclusive.
CALENDAR_START = date(2021, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# The columns of the trip fact table, in order.
FACT_COLUMNS = (
    "trip_id",
    "rider_id",
    "driver_id",
    "city_id",
    "date_key",
    "vehicle_id",
    "trip_status",
    "payment_method",
    "actual_fare_amount",
    "estimated_fare_amount",
    "successful_payment_amount",
    "successful_payment_fee",
    "net_revenue",
    "surge_multiplier",
    "trip_duration_minutes",
    "corporate_trip_flag",
    "failed_payment_count",
    "multiple_payment_attempts_flag",
    "duplicate_successful_payment_flag",
    "failed_payment_on_completed_trip",
    "extreme_surge_flag",
    "requested_at",
    "picked_up_at",
    "dropped_off_at",
    "created_at",
    "updated_at",
)

# Maps each foreign key in the fact table to the dimension it references.
FACT_DIMENSIONS = {
    "rider_id": "dim_rider",
    "driver_id": "dim_driver",
    "city_id": "dim_city",
    "date_key": "dim_date",
}


def with_date_key(trips: DataFrame) -> DataFrame:
    """Add ``date_key``, derived from the UTC date on which each trip was requested."""
    return trips.withColumn("date_key", date_key(utc_date("requested_at")))


def fct_trips(trips: DataFrame) -> DataFrame:
    """Return one row per trip of any status, with a date key for its UTC request date.

    No dimensions are joined, so trips with null or unmatched foreign keys are retained.
    """
    return with_date_key(trips).select(*FACT_COLUMNS)


def dim_city(cities: DataFrame) -> DataFrame:
    """Return the current name, country and launch date of each city."""
    return cities.select("city_id", "city_name", "country", "launch_date")


def dim_driver(drivers: DataFrame) -> DataFrame:
    """Return each driver's current attributes and lifetime trips, without audit timestamps."""
    return drivers.drop("created_at", "updated_at", "ingested_at")


def dim_rider(riders: DataFrame) -> DataFrame:
    """Return the referral code, signup date and lifetime value of each rider."""
    return riders.select(
        "rider_id", "referral_code", "signup_date", "rider_lifetime_value"
    )


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Return one row per day from ``start`` to ``end``, inclusive.

    Weeks are ISO weeks while ``year`` is the calendar year; days of the week run from 1 (Sunday)
    to 7 (Saturday).
    """
    days = spark.range(0, (end - start).days + 1, numPartitions=1).select(
        date_add(lit(start), col("id").cast("int")).alias("date")
    )
    return days.withColumn("date_key", date_key("date")).selectExpr(
        "date_key",
        "date",
        "bigint(year(date)) AS year",
        "bigint(quarter(date)) AS quarter",
        "bigint(month(date)) AS month",
        "date_format(date, 'MMMM') AS month_name",
        "bigint(weekofyear(date)) AS week_of_year",
        "bigint(dayofmonth(date)) AS day_of_month",
        "bigint(dayofweek(date)) AS day_of_week",
        "date_format(date, 'EEEE') AS day_name",
        "weekday(date) >= 5 AS is_weekend",
    )
