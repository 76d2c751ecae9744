"""Monthly rider retention. A rider is active in any month with a completed trip.

Trips are pre-aggregated to one row per rider and month to limit skew from high-volume accounts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit, struct, trunc

from fareloom.functions.money import safe_divide, sum_or_zero
from fareloom.functions.times import month_number, month_start, utc_date
from fareloom.operators.rows import fill_gaps, union_all
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import has, in_calendar, is_completed


def rider_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and revenue for each signup-month cohort.

    Month offsets are contiguous from 0 to the cohort's last active month. Trips dated before the
    signup month are excluded.
    """
    tables = resolve_relations(spark, source)
    rider_cohorts = (
        tables["dim_rider"]
        .filter(has("signup_date"))
        .select("rider_id", trunc("signup_date", "month").alias("cohort_month"))
    )
    activity = (
        tables["fct_trips"]
        .filter(is_completed())
        .groupBy("rider_id", month_number(utc_date("requested_at")).alias("month"))
        .agg(F.sum("net_revenue").alias("net_revenue"))
        .join(rider_cohorts, "rider_id")
        .select(
            "cohort_month",
            (col("month") - month_number("cohort_month")).alias("month_offset"),
            lit(1).alias("active_riders"),
            "net_revenue",
        )
        .filter("month_offset >= 0")
    )
    signups = rider_cohorts.selectExpr(
        "cohort_month", "0 AS month_offset", "1 AS signups"
    )
    monthly_totals = (
        union_all([activity, signups])
        .groupBy("cohort_month", "month_offset")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("signups", "active_riders", "net_revenue")
            )
        )
    )

    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    cohort_size = F.sum("signups").over(cumulative_window)
    return fill_gaps(monthly_totals, "cohort_month", "month_offset").select(
        "cohort_month",
        "month_offset",
        cohort_size.alias("cohort_size"),
        "active_riders",
        safe_divide("active_riders", cohort_size).alias("retention"),
        "net_revenue",
        F.sum("net_revenue").over(cumulative_window).alias("cumulative_net_revenue"),
    )


def rider_growth_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly active riders (new, retained and returned) and lapsed riders.

    A month's active riders equal the previous month's plus new plus returned minus lapsed.
    """
    trip_date = utc_date("requested_at")
    rider_months = (
        resolve_relations(spark, source)["stg_trips"]
        .filter(is_completed() & has("rider_id") & in_calendar(trip_date))
        .select("rider_id", month_number(trip_date).alias("month"))
        .distinct()
    )
    previous_active_month = lag("month").over(
        Window.partitionBy("rider_id").orderBy("month")
    )
    monthly_counts = (
        rider_months.withColumn("months_away", col("month") - previous_active_month)
        .groupBy("month")
        .agg(
            struct(
                count("*").alias("active"),
                expr("count_if(months_away IS NULL) AS new"),
                expr("count_if(months_away = 1) AS retained"),
                expr("count_if(months_away > 1) AS returned"),
            ).alias("riders")
        )
    )
    # The calendar has 120 months, so their counts fit in one small map.
    timeline = monthly_counts.selectExpr(
        "map_from_entries(collect_list(struct(month, riders))) AS by_month",
        "sequence(min(month), max(month)) AS span",
    ).selectExpr("by_month", "explode(span) AS month")
    return timeline.withColumn("activity_month", month_start("month")).selectExpr(
        "activity_month",
        *(
            f"nvl(by_month[month].{segment}, 0) AS {segment}_riders"
            for segment in ("active", "new", "retained", "returned")
        ),
        "nvl(by_month[month - 1].active, 0) - retained_riders AS lapsed_riders",
    )
