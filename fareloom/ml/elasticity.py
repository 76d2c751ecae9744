"""Estimate the surge price elasticity of completed rides and revenue.

Driver shortage is a confounder: it raises both surge and cancellations. Trips are therefore
stratified by city, time of day, customer type and supply pressure in a fixed-effects regression
computed from aggregated sums. The estimate only covers riders who made a request; those who saw
the price and dropped off are covered by the booking funnel.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    log,
    sqrt,
    timestamp_micros,
    when,
)

from fareloom.analytics.operations.capacity import city_hourly_supply_demand
from fareloom.functions.money import coalesce_zero, safe_divide, sum_or_zero
from fareloom.functions.times import HOUR, period_number, utc_hour
from fareloom.plans.intermediate import EXTREME_SURGE
from fareloom.plans.relations import Relations, Source, resolve_relations
from fareloom.plans.terms import has, is_cancelled, is_completed
from fareloom.storage import join_path, store_table

# Prior standard deviation of a city's slope around the pooled slope.
_CITY_PRIOR_STDDEV = 0.05


def surge_price_elasticity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    price_change: float = 0.10,
) -> DataFrame:
    """Estimate the effect of a ``price_change`` in surge on each city's rides and revenue.

    ``ride_elasticity`` is the relative change in completed rides per relative change in price.
    Revenue per ride scales with price, so ``revenue_elasticity`` is ``ride_elasticity + 1``. Cities
    with little surge variation are shrunk towards the pooled slope, and ``standard_error`` shows by
    how much. Trips with null or extreme multipliers are excluded from the slope but included in
    the totals, where trips with no city get their own row. The underlying aggregates are stored as
    ``city_moments``.
    """
    tables = resolve_relations(spark, source)
    moments_path = join_path(
        tables.output_folder(output), "surge_elasticity", "city_moments"
    )
    moments = store_table(_compute_city_moments(tables), moments_path)
    pooled_slope = coalesce_zero(
        moments.select(safe_divide(F.sum("covariation"), F.sum("variation"))).scalar()
    )

    # Posterior under a normal prior centred on the pooled slope; completion is a Bernoulli outcome.
    completion_rate = (col("priced_rides") + 1) / (col("priced_requests") + 2)
    variance = completion_rate * (1 - completion_rate)
    precision = col("variation") / variance + _CITY_PRIOR_STDDEV**-2
    slope = (
        col("covariation") / variance + pooled_slope * _CITY_PRIOR_STDDEV**-2
    ) / precision

    def estimate_change(base_col: str, elasticity_col: str) -> Column:
        return col(base_col).cast("double") * (
            F.pow(1 + price_change, elasticity_col) - 1
        )

    return moments.select(
        "city_id",
        "requests",
        "surged_requests",
        "completed_trips",
        "net_revenue",
        (slope / completion_rate).alias("ride_elasticity"),
        (1 / sqrt(precision) / completion_rate).alias("standard_error"),
        (1 + slope / completion_rate).alias("revenue_elasticity"),
    ).withColumns(
        {
            "completed_trips_change": estimate_change(
                "completed_trips", "ride_elasticity"
            ),
            "net_revenue_change": estimate_change("net_revenue", "revenue_elasticity"),
        }
    )


def _compute_city_moments(tables: Relations) -> DataFrame:
    """Sum the within-stratum variation of log surge and its covariation with completion by city."""
    surge = col("surge_multiplier")
    is_priced = (surge > 0) & (surge <= EXTREME_SURGE) & has("requested_at")
    log_surge = when(is_priced, log(surge))
    aggregations = {
        "requests": count("*"),
        "surged_requests": count_if(surge > 1),
        "completed_trips": count_if(is_completed()),
        "net_revenue": sum_or_zero("net_revenue", where=is_completed()),
        "priced_requests": count_if(is_priced),
        "priced_rides": count_if(is_priced & is_completed()),
        "x": F.sum(log_surge),
        "xx": F.sum(log_surge * log_surge),
        "xy": sum_or_zero(log_surge, where=is_completed()),
    }
    hourly_totals = (
        tables["fct_trips"]
        .filter(is_completed() | is_cancelled())
        .groupBy(
            "city_id",
            timestamp_micros(period_number("requested_at", HOUR) * HOUR).alias(
                "hour_start"
            ),
            "corporate_trip_flag",
        )
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    supply_pressure = city_hourly_supply_demand(tables.spark, tables).selectExpr(
        "city_id", "hour_start", "round(log2(requests_per_online_hour)) AS pressure"
    )
    strata = (
        hourly_totals.join(supply_pressure, ["city_id", "hour_start"], "left")
        .groupBy(
            "city_id",
            "corporate_trip_flag",
            "pressure",
            floor(utc_hour("hour_start") / 4),
        )
        .agg(*(F.sum(name).alias(name) for name in aggregations))
    )
    return strata.groupBy("city_id").agg(
        *(F.sum(name).alias(name) for name in aggregations if not name.startswith("x")),
        F.expr("round(nvl(sum(xx - x * x / priced_requests), 0), 9) AS variation"),
        F.expr(
            "round(nvl(sum(xy - x * priced_rides / priced_requests), 0), 9) AS covariation"
        ),
    )
