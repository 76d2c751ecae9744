"""Fare quantiles and heavy-hitter ids in daily loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from fareloom.functions.times import utc_date
from fareloom.operators.ranks import compute_distribution, percentile
from fareloom.operators.rows import union_all
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import has, is_completed
from fareloom.sources.schemas import EXTRACTED_AT

# Heavy hitters in these columns indicate a shared account, a retry storm or a faulty device.
_ID_COLUMN_BY_TABLE = {
    "trips_raw": "rider_id",
    "payments_raw": "trip_id",
    "driver_status_events_raw": "driver_id",
}

# The tolerance is 0.1% of the day's rows, with a minimum of five. Tracking _MAX_TRACKED_IDS ids keeps
# sketch error below a quarter of the tolerance, which fewer than _MAX_REPORTED_IDS ids can reach.
_TOLERANCE_SQL = "greatest(total_rows / 1000, 5)"
_MAX_TRACKED_IDS = 10_000
_MAX_REPORTED_IDS = 1_000

# Shard each day's ids across this many sketches so that no single task merges a volume spike.
_NUM_SHARDS = 8


def approx_fare_quantiles(
    spark: SparkSession, source: Source, percents: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute fare percentiles for completed trips, per city and overall.

    Uses a count per distinct fare, which is mergeable like a sketch but exact, and stays small
    because fares repeat. Spark's quantile sketches use doubles, so they could return an amount
    that does not occur in the data.
    """
    fares = (
        resolve_relations(spark, source)["stg_trips"]
        .filter(is_completed() & has("actual_fare_amount"))
        .selectExpr(
            "stack(2, 'city', city_id, 'total', NULL) AS (level, city_id)",
            "actual_fare_amount AS fare",
        )
    )
    quantiles = [
        struct(
            lit(percent).alias("percentile"), percentile("fare", percent).alias("fare")
        )
        for percent in percents
    ]
    return (
        compute_distribution(fares, ["level", "city_id"], "fare")
        .groupBy("level", "city_id")
        .agg(F.max("group_rows").alias("trips"), array(*quantiles).alias("quantiles"))
        .select("*", inline("quantiles"))
        .select("level", "city_id", "percentile", "trips", "fare")
    )


def approx_heavy_hitters(spark: SparkSession, source: Source) -> DataFrame:
    """Find rider, trip and driver ids that account for an unusually large share of a day's raw rows.

    Let m be the greater of 5 and 0.1% of the day's row count. Every id with at least 2m rows is
    reported, and none with fewer than m. Counts come from frequent-items sketches, and only the
    sketches are shuffled.
    """
    tables = resolve_relations(spark, source)
    ids = union_all(
        tables[table_name].selectExpr(
            f"'{table_name}' AS table_name", f"{id_column} AS id", EXTRACTED_AT
        )
        for table_name, id_column in _ID_COLUMN_BY_TABLE.items()
    )
    top_ids_by_shard = (
        ids.filter(has("id"))
        .groupBy(
            "table_name",
            utc_date(EXTRACTED_AT).alias("load_date"),
            pmod(xxhash64("id"), lit(_NUM_SHARDS)),
        )
        .agg(
            count("*").alias("shard_rows"),
            expr(
                f"approx_top_k(id, {_MAX_REPORTED_IDS}, {_MAX_TRACKED_IDS}) AS frequent"
            ),
        )
    )
    day_window = Window.partitionBy("table_name", "load_date")
    return (
        top_ids_by_shard.withColumn("total_rows", F.sum("shard_rows").over(day_window))
        .selectExpr(
            "table_name",
            "load_date",
            "inline(frequent) AS (id_value, estimated_rows)",
            "total_rows",
        )
        .filter(f"estimated_rows >= 1.5 * {_TOLERANCE_SQL}")
    )
