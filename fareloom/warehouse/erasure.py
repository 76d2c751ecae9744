"""Enforce the data retention policy for inactive riders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fareloom import periods
from fareloom.concurrency import run_concurrently
from fareloom.functions.money import sum_or_zero
from fareloom.functions.times import utc_date
from fareloom.operators.joins import join_lookup
from fareloom.operators.rows import union_all
from fareloom.plans.jobs import store_mart
from fareloom.plans.relations import Relations, Source, resolve_relations
from fareloom.storage import join_path, store_table


def erase_dormant_riders(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    retained_from: date = periods.RETAINED_FROM,
) -> DataFrame:
    """Erase the riders last active before ``retained_from``, keeping their trips and revenue.

    Activity includes signup and any request in any version of a trip; riders with no activity dates
    are retained. Writes four tables to the ``erased`` folder: raw riders without the dormant ones,
    raw trips with those rider IDs set to null, and the rider dimension and trip fact table rebuilt
    from them. The input is not modified. Returns an erasure summary per rider, after verifying that
    none of the four tables references an erased rider.
    """
    tables = resolve_relations(spark, source)
    folder = join_path(tables.output_folder(output), "erased")
    dormant_riders = store_table(
        _find_dormant_riders(tables, retained_from), join_path(folder, "erasures")
    )
    erased_ids = dormant_riders.selectExpr("rider_id", "true AS is_erased")

    scrubbed_tables = {
        "riders_raw": join_lookup(
            tables["riders_raw"], erased_ids, ["rider_id"], "left_anti"
        ),
        "trips_raw": join_lookup(tables["trips_raw"], erased_ids, ["rider_id"])
        .withColumn("rider_id", expr("if(is_erased, NULL, rider_id)"))
        .drop("is_erased"),
    }
    raw = run_concurrently(
        spark,
        scrubbed_tables,
        lambda name: store_table(scrubbed_tables[name], join_path(folder, name)),
    )
    rebuilt = Relations(spark, payments_raw=tables["payments_raw"], **raw)
    fact = store_mart(rebuilt["fct_trips"], join_path(folder, "fct_trips"))
    riders = Relations(spark, int_trips=fact, **raw)["dim_rider"]
    riders = store_mart(riders, join_path(folder, "dim_rider"))

    referenced_ids = union_all(
        df.select("rider_id") for df in (*raw.values(), fact, riders)
    ).distinct()
    if remaining_count := referenced_ids.join(erased_ids, "rider_id").count():
        raise RuntimeError(
            f"{remaining_count} dormant riders are still named in the tables under {folder}."
        )
    return dormant_riders


def _find_dormant_riders(tables: Relations, retained_from: date) -> DataFrame:
    """Find riders last active before ``retained_from``.

    All sources are unioned and reduced in a single aggregation, however many trips a rider has.
    """
    rider_sources = [
        tables["stg_riders"].selectExpr("rider_id", "signup_date AS active_on"),
        tables["riders_raw"].selectExpr("rider_id", "true AS is_rider_row"),
        tables["trips_raw"].select(
            "rider_id",
            utc_date("requested_at").alias("active_on"),
            expr("true AS is_trip_row"),
        ),
        tables["fct_trips"].select("rider_id", "net_revenue"),
    ]
    return (
        union_all(rider_sources)
        .groupBy("rider_id")
        .agg(
            F.max("active_on").alias("last_active_date"),
            count("is_rider_row").alias("rider_rows_deleted"),
            count("is_trip_row").alias("trip_rows_unlinked"),
            sum_or_zero("net_revenue").alias("net_revenue_unlinked"),
        )
        .filter("rider_id IS NOT NULL AND rider_rows_deleted > 0")
        .filter(col("last_active_date") < retained_from)
    )
