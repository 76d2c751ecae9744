"""Rider RFM scores and lifetime value by referral campaign."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, expr, lit

from fareloom import periods
from fareloom.functions.money import MONEY_TYPE, safe_divide, sum_or_zero
from fareloom.functions.times import timestamp_literal, utc_date
from fareloom.operators.ranks import with_rank_counts
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import has, is_completed
from fareloom.storage import materialize

# SQL expression for each RFM measure. Recency is negated so that higher is always better.
_SCORED_MEASURES = {
    "recency": "-recency_days",
    "frequency": "trips",
    "value": "net_revenue",
}


def rider_activity(trips: DataFrame, as_of: date) -> DataFrame:
    """Compute per-rider recency, trip count and net revenue of completed trips before ``as_of``."""
    return (
        trips.filter(
            is_completed()
            & has("rider_id")
            & (col("requested_at") < timestamp_literal(as_of))
        )
        .groupBy("rider_id")
        .agg(
            datediff(lit(as_of), utc_date(F.max("requested_at"))).alias("recency_days"),
            count("*").alias("trips"),
            sum_or_zero("net_revenue").alias("net_revenue"),
        )
    )


def rider_rfm_scores(
    spark: SparkSession, source: Source, as_of: date = periods.REPORTING_DATE
) -> DataFrame:
    """Score every rider from 1 to 5 on recency, frequency and value, and rank them by value.

    Each score is a quintile based on the number of riders who rank strictly lower, so ties always
    get the same score. All three rankings share one distributed scan.
    """
    riders = materialize(
        rider_activity(resolve_relations(spark, source)["fct_trips"], as_of)
    )
    stack_args = ", ".join(
        f"'{k}', CAST({v} AS {MONEY_TYPE})" for k, v in _SCORED_MEASURES.items()
    )
    unpivoted = riders.selectExpr("*", f"stack(3, {stack_args}) AS (measure, merit)")

    score = "int(1 + 5 * rows_below DIV group_rows)"
    rank = "1 + group_rows - rows_below - rows_equal"
    return (
        with_rank_counts(unpivoted, ["measure"], "merit")
        .groupBy(*riders.columns)
        .agg(
            *(
                expr(f"max({score}) FILTER (WHERE measure = '{name}') AS {name}_score")
                for name in _SCORED_MEASURES
            ),
            expr(f"max({rank}) FILTER (WHERE measure = 'value') AS value_rank"),
        )
    )


def referral_performance(
    spark: SparkSession, source: Source, activation_days: int = 30
) -> DataFrame:
    """Compute rider signups, activations and lifetime value by referral code.

    A rider is activated by a completed trip within ``activation_days`` of signing up. Null and
    empty referral codes form two separate groups.
    """
    tables = resolve_relations(spark, source)
    # Pre-aggregate to one row per rider and day to limit join skew from high-volume accounts.
    daily_rider_totals = (
        tables["fct_trips"]
        .filter(is_completed())
        .groupBy("rider_id", utc_date("requested_at").alias("trip_date"))
        .agg(count("*").alias("trips"), F.sum("net_revenue").alias("net_revenue"))
    )
    in_activation_period = datediff("trip_date", "signup_date").between(
        0, activation_days
    )
    riders = (
        tables["dim_rider"]
        .join(daily_rider_totals, "rider_id", "left")
        .groupBy("rider_id", "referral_code")
        .agg(
            sum_or_zero("trips").alias("trips"),
            sum_or_zero("net_revenue").alias("net_revenue"),
            bool_or(in_activation_period).alias("activated"),
        )
    )
    return (
        riders.groupBy("referral_code")
        .agg(
            count("*").alias("riders"),
            count_if(col("trips") >= 1).alias("riding_riders"),
            count_if(col("trips") >= 2).alias("repeat_riders"),
            count_if("activated").alias("activated_riders"),
            sum_or_zero("net_revenue").alias("lifetime_value"),
        )
        .withColumn("value_per_rider", safe_divide("lifetime_value", "riders"))
    )
