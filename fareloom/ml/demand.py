"""Forecast daily ride requests per city for the coming weeks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff, expr, lag, lit

from fareloom import periods
from fareloom.functions.money import coalesce_zero, safe_divide
from fareloom.functions.times import utc_date
from fareloom.plans.relations import Source, resolve_relations
from fareloom.storage import join_path, materialize, store_table

# Half-life of the exponential decay applied to historical demand.
_HALF_LIFE_WEEKS = 4

# A longer gap between requests resets the city's service start date, so the gap after a request
# with a bad timestamp is not counted as zero-demand days.
_MAX_INACTIVE_DAYS = 365

# Smoothing strength: at this many requests, city and global weekday patterns have equal weight.
_PRIOR_REQUESTS = 1000


def city_demand_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    origin: date = periods.FORECAST_ORIGIN,
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual requests per city for ``days`` days from ``origin``.

    The forecast is a smoothed weekly level times the weekday's share of weekly demand. Its squared
    error is stored alongside that of a seasonal naive baseline, which repeats the last week.
    Cities with no history get a forecast of 0.
    """
    tables = resolve_relations(spark, source)
    output_dir = join_path(tables.output_folder(output), "city_demand_forecast")
    # Days are offsets from the origin, so history is negative and day mod 7 identifies the weekday.
    demand = materialize(
        tables["stg_trips"]
        .select("city_id", datediff(utc_date("requested_at"), lit(origin)).alias("day"))
        .filter(col("day") < days)
        .groupBy("city_id", "day", expr("pmod(day, 7) AS weekday"))
        .agg(count("*").alias("requests"))
    )
    history = demand.filter("day < 0")
    last_week = history.filter("day >= -7").selectExpr(
        "city_id", "weekday", "requests AS repeated"
    )

    cities = tables["stg_cities"].select("city_id")
    forecast = (
        cities.selectExpr("city_id", f"explode(sequence(0, {days - 1})) AS day")
        .withColumn("weekday", col("day") % 7)
        .join(_forecast_by_weekday(cities, history), ["city_id", "weekday"])
        .join(last_week, ["city_id", "weekday"], "left")
        .join(demand, ["city_id", "day"], "left")
        .select(
            "city_id",
            date_add(lit(origin), "day").alias("forecast_date"),
            coalesce_zero("requests").alias("actual_requests"),
            "predicted_requests",
            coalesce_zero("repeated").alias("last_week_requests"),
        )
    )
    predictions = store_table(forecast, join_path(output_dir, "predictions"))

    metrics = predictions.selectExpr(
        "sum(pow(predicted_requests - actual_requests, 2)) AS squared_error",
        "sum(pow(last_week_requests - actual_requests, 2)) AS last_week_squared_error",
    ).withColumn("error_ratio", safe_divide("squared_error", "last_week_squared_error"))
    store_table(metrics, join_path(output_dir, "quality"))
    return predictions.drop("last_week_requests")


def _forecast_by_weekday(cities: DataFrame, history: DataFrame) -> DataFrame:
    """Compute ``predicted_requests`` for each city and weekday."""
    global_totals = history.groupBy("weekday").agg(
        F.sum("requests").alias("requests_everywhere")
    )
    city_totals = history.groupBy("city_id", "weekday").agg(
        F.sum("requests").alias("requests")
    )

    city_window = Window.partitionBy("city_id")
    global_count = coalesce_zero("requests_everywhere") + 1
    global_share = global_count / F.sum(global_count).over(city_window)
    weight = coalesce_zero("requests") + _PRIOR_REQUESTS * global_share
    share = weight / (
        coalesce_zero(F.sum("requests").over(city_window)) + _PRIOR_REQUESTS
    )
    return (
        cities.selectExpr("city_id", "explode(sequence(0, 6)) AS weekday")
        .join(global_totals, "weekday", "left")
        .join(city_totals, ["city_id", "weekday"], "left")
        .join(_compute_weekly_levels(history), "city_id", "left")
        .select(
            "city_id",
            "weekday",
            (coalesce_zero("level") * share).alias("predicted_requests"),
        )
    )


def _compute_weekly_levels(history: DataFrame) -> DataFrame:
    """Compute each city's exponentially weighted mean weekly requests over its service period."""
    decay = 0.5 ** (1 / (7 * _HALF_LIFE_WEEKS))
    # Sum as decimals so the result does not depend on row order.
    weighted_sum = F.sum(
        (col("requests") * F.pow(decay, -1 - col("day"))).cast("decimal(28,9)")
    )
    gap_days = col("day") - lag("day").over(
        Window.partitionBy("city_id").orderBy("day")
    )
    first_day = expr(f"max(if(pause <= {_MAX_INACTIVE_DAYS}, NULL, day))")
    level = 7 * safe_divide(weighted_sum, (1 - F.pow(decay, -first_day)) / (1 - decay))
    return (
        history.withColumn("pause", gap_days)
        .groupBy("city_id")
        .agg(level.alias("level"))
    )
