"""Revenue rollups and cubes. Rows are pre-aggregated before expansion into grouping sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count, count_distinct, grouping_id, lit

from fareloom.functions.money import safe_divide, sum_or_zero
from fareloom.operators.rows import union_all
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import is_completed

# Level names, indexed by the number of rolled-up dimensions.
_ROLLUP_LEVELS = ("quarter", "year", "city", "country", "total")


def _with_placeholder_row(rows: DataFrame) -> DataFrame:
    """Append a zero-trip row, since Spark returns no grand total for an empty input."""
    return union_all([rows, rows.sparkSession.sql("SELECT 0L AS trips")])


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up trips and revenue by country, city, year and quarter, with a grand total.

    All trips are included, so each level sums to the grand total. ``level`` distinguishes subtotals
    from groups with an unknown city or date.
    """
    tables = resolve_relations(spark, source)
    measures = {
        "trips": lit(1),
        "gross_revenue": "successful_payment_amount",
        "fees": "successful_payment_fee",
        "net_revenue": "net_revenue",
    }
    daily_city_totals = (
        tables["fct_trips"]
        .groupBy("city_id", "date_key")
        .agg(*(sum_or_zero(value).alias(name) for name, value in measures.items()))
        .join(tables["dim_city"], "city_id", "left")
        .join(tables["dim_date"], "date_key", "left")
    )
    dimensions = ("country", "city_id", "year", "quarter")
    level = lit(list(_ROLLUP_LEVELS))[bit_count(grouping_id())]
    return (
        _with_placeholder_row(daily_city_totals)
        .rollup(*dimensions)
        .agg(
            level.alias("level"), *(sum_or_zero(name).alias(name) for name in measures)
        )
        .filter("trips > 0 OR level = 'total'")
        .select("level", *dimensions, *measures)
    )


def corporate_revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of completed trips by corporate flag, payment method and city.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4, 2 and 1, respectively). Distinct
    rider counts are exact.
    """
    dimensions = ("corporate_trip_flag", "payment_method", "city_id")
    rider_totals = (
        resolve_relations(spark, source)["fct_trips"]
        .filter(is_completed())
        .groupBy(*dimensions, "rider_id")
        .agg(
            count("*").alias("trips"),
            F.sum("net_revenue").alias("net_revenue"),
            F.sum("trip_duration_minutes").alias("minutes"),
            count("trip_duration_minutes").alias("timed_trips"),
        )
    )
    return (
        _with_placeholder_row(rider_totals)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            sum_or_zero("trips").alias("trips"),
            count_distinct("rider_id").alias("riders"),
            sum_or_zero("net_revenue").alias("net_revenue"),
            safe_divide(F.sum("minutes"), F.sum("timed_trips")).alias(
                "mean_duration_minutes"
            ),
        )
        .filter("trips > 0 OR rolled_up = 7")
        .selectExpr("rolled_up", "* EXCEPT (rolled_up)")
    )
