"""Account-level fraud reports: the watchlist and rider-driver collusion pairs."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from fareloom.functions.money import coalesce_zero, safe_divide, sum_or_zero
from fareloom.operators.joins import join_lookup
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import (
    has,
    is_completed,
    has_fraud_indicator,
    explode_by_account,
)
from fareloom.storage import materialize


def fraud_watchlist(spark: SparkSession, source: Source) -> DataFrame:
    """Rank riders and drivers with flagged trips by flagged trip count, within each account type."""
    flagged_accounts = materialize(
        explode_by_account(resolve_relations(spark, source)["fct_trips"])
        .groupBy("account_type", "account_id")
        .agg(
            count("*").alias("trips"),
            count_if(has_fraud_indicator()).alias("flagged_trips"),
            count_if("multiple_payment_attempts_flag").alias("multiple_attempt_trips"),
            count_if("duplicate_successful_payment_flag").alias(
                "duplicate_payment_trips"
            ),
            count_if("failed_payment_on_completed_trip").alias("failed_payment_trips"),
            count_if("extreme_surge_flag").alias("extreme_surge_trips"),
            safe_divide(count_if(has_fraud_indicator()), count("*")).alias(
                "flagged_share"
            ),
            sum_or_zero("net_revenue", where=has_fraud_indicator()).alias(
                "flagged_net_revenue"
            ),
        )
        .filter("flagged_trips > 0")
    )
    # Rank the distinct counts rather than the accounts to keep window partitions small: n trips
    # yield at most sqrt(2n) distinct counts.
    higher_counts_window = (
        Window.partitionBy("account_type")
        .orderBy(desc("flagged_trips"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_keys = ["account_type", "flagged_trips"]
    rank = 1 + coalesce_zero(F.sum("count").over(higher_counts_window))
    ranks = (
        flagged_accounts.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, rank.alias("watch_rank"))
    )
    return join_lookup(flagged_accounts, ranks, rank_keys)


def collusion_pairs(
    spark: SparkSession,
    source: Source,
    min_trips: int = 5,
    min_rider_share: Fraction = Fraction(1, 4),
    min_driver_share: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Find rider-driver pairs whose trips together are a large share of each one's completed trips.

    ``lift`` is the ratio of the pair's observed trip count to the count expected by chance.
    """
    pairs = materialize(
        resolve_relations(spark, source)["fct_trips"]
        .filter(is_completed() & has("rider_id", "driver_id"))
        .groupBy("rider_id", "driver_id")
        .agg(
            count("*").alias("pair_trips"),
            count_if(has_fraud_indicator()).alias("flagged_trips"),
            sum_or_zero("net_revenue").alias("net_revenue"),
        )
    )
    pair_trips = col("pair_trips")

    def meets_min_share(min_share: Fraction, total_column: str) -> Column:
        min_share = Fraction(str(min_share))
        return (
            pair_trips * min_share.denominator
            >= col(total_column) * min_share.numerator
        )

    candidates = pairs.filter(pair_trips >= min_trips)
    for role, min_share in (("rider", min_rider_share), ("driver", min_driver_share)):
        totals = pairs.groupBy(f"{role}_id").agg(
            F.sum(pair_trips).alias(f"{role}_trips")
        )
        candidates = join_lookup(candidates, totals, [f"{role}_id"]).filter(
            meets_min_share(min_share, f"{role}_trips")
        )

    total_trips = pairs.select(F.sum(pair_trips)).scalar()
    return candidates.select(
        "rider_id",
        "driver_id",
        "pair_trips",
        "rider_trips",
        "driver_trips",
        (
            safe_divide(pair_trips, "rider_trips")
            * safe_divide(total_trips, "driver_trips")
        ).alias("lift"),
        "flagged_trips",
        "net_revenue",
    )
