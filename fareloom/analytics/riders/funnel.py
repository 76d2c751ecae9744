"""Booking conversion funnel, from fare quote to paid trip."""

from datetime import timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, trunc, unix_micros

from fareloom.functions.money import safe_divide
from fareloom.functions.times import to_micros, micros_between, utc_date
from fareloom.operators.rows import union_all
from fareloom.operators.sequences import join_as_of
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import has
from fareloom.storage import materialize

# Predicate for each funnel stage. A trip must also satisfy all preceding stages.
_STAGES = {
    "requests": "true",
    "assigned": "driver_id IS NOT NULL",
    "picked_up": "picked_up_at IS NOT NULL",
    "completed": "trip_status = 'completed'",
    "paid": "successful_payment_amount > 0",
}


def booking_funnel(
    spark: SparkSession,
    source: Source,
    recovered_within: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Count weekly offers by city and their conversions to requests, pickups and paid trips.

    An offer is a trip or a lost (unconverted) quote. A lost quote counts as recovered if its rider
    requests any later trip within ``recovered_within``. Weeks start on Monday, in UTC.
    """
    tables = resolve_relations(spark, source)
    stage_conditions = accumulate(
        _STAGES.values(), lambda acc, condition: f"{acc} AND {condition}"
    )
    trips = materialize(
        tables["fct_trips"].selectExpr(
            "rider_id",
            "city_id",
            "requested_at AS offered_at",
            *(
                f"{condition} AS {stage}"
                for stage, condition in zip(_STAGES, stage_conditions)
            ),
        )
    )
    quotes = tables["lost_quotes"].selectExpr(
        "quote_id", "rider_id", "city_id", "quoted_at AS offered_at"
    )
    quotes_with_wait = _with_time_to_next_request(quotes.distinct(), trips)
    return (
        union_all([trips, quotes_with_wait])
        .groupBy("city_id", trunc(utc_date("offered_at"), "week").alias("week_start"))
        .agg(
            count("*").alias("offers"),
            *(count_if(stage).alias(stage) for stage in _STAGES),
            safe_divide(count_if("completed"), count("*")).alias("conversion_rate"),
            count_if(col("wait") <= to_micros(recovered_within)).alias(
                "recovered_quotes"
            ),
        )
    )


def _with_time_to_next_request(quotes: DataFrame, trips: DataFrame) -> DataFrame:
    """Add microseconds until the rider's next request via an as-of join on negated timestamps."""
    requests = trips.filter(has("rider_id", "offered_at")).selectExpr(
        "rider_id",
        "1 - unix_micros(offered_at) AS since",
        "0L AS rank",
        "offered_at AS value",
    )
    reversed_quotes = quotes.withColumn("reversed_time", -unix_micros("offered_at"))
    joined = join_as_of(
        reversed_quotes, "rider_id", "reversed_time", "quote_id", next_request=requests
    )
    return joined.withColumn("wait", micros_between("offered_at", "next_request"))
