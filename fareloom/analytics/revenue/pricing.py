"""Surge pricing and fare estimate metrics by city. Null city IDs form a separate group."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    stddev_pop,
    var_pop,
    when,
)

from fareloom.functions.money import (
    exceeds_multiple,
    safe_divide,
    subtract,
    sum_or_zero,
)
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import has, is_cancelled, is_completed

_SURGE_BAND_SQL = """
    CASE WHEN surge_multiplier IS NULL THEN 'unknown'
         WHEN surge_multiplier <= 1 THEN 'none'
         WHEN surge_multiplier <= 1.5 THEN 'low'
         WHEN surge_multiplier <= 2 THEN 'medium'
         WHEN NOT extreme_surge_flag THEN 'high'
         ELSE 'extreme'
    END AS surge_band
"""


def surge_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate requests, cancellations and revenue by city and surge multiplier band."""
    completed_fare = when(is_completed(), col("actual_fare_amount"))
    band_metrics = (
        resolve_relations(spark, source)["fct_trips"]
        .groupBy("city_id", expr(_SURGE_BAND_SQL))
        .agg(
            count("*").alias("requests"),
            count_if(is_cancelled()).alias("cancelled_trips"),
            sum_or_zero("net_revenue").alias("net_revenue"),
            safe_divide(F.sum(completed_fare), count(completed_fare)).alias(
                "mean_completed_fare"
            ),
        )
    )
    city_requests = F.sum("requests").over(Window.partitionBy("city_id"))
    return band_metrics.select(
        "city_id",
        "surge_band",
        "requests",
        "cancelled_trips",
        safe_divide("cancelled_trips", "requests").alias("cancellation_rate"),
        safe_divide("requests", city_requests).alias("request_share"),
        "net_revenue",
        "mean_completed_fare",
    )


def fare_estimate_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Compare estimated and actual fares for completed trips in each city.

    A trip is underquoted if its fare exceeds 1.2 times the estimate. Slope is null if the estimates
    are constant, and correlation is null if either column is. Constant columns are detected from
    the exact fares rather than from a rounded variance.
    """
    actual = col("actual_fare_amount")
    estimate = col("estimated_fare_amount")
    error = subtract(actual, estimate)
    is_underquoted = exceeds_multiple(
        "actual_fare_amount", Fraction(6, 5), "estimated_fare_amount"
    )
    covariance = covar_pop(actual, estimate)
    estimates_vary, fares_vary = (
        F.min(fare) < F.max(fare) for fare in (estimate, actual)
    )
    correlation = safe_divide(covariance, stddev_pop(actual) * stddev_pop(estimate))
    return (
        resolve_relations(spark, source)["stg_trips"]
        .filter(is_completed() & has("actual_fare_amount") & (estimate > 0))
        .groupBy("city_id")
        .agg(
            count("*").alias("trips"),
            sum_or_zero(error).alias("total_error"),
            avg(safe_divide(F.abs(error), estimate)).alias("mean_relative_error"),
            count_if(is_underquoted).alias("underquoted_trips"),
            when(estimates_vary, safe_divide(covariance, var_pop(estimate))).alias(
                "slope"
            ),
            when(estimates_vary & fares_vary, correlation).alias("correlation"),
        )
    )
