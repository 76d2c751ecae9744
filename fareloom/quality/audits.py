"""Audits for issues the quality checks miss: load volume anomalies and updates to closed trips."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    date_from_unix_date,
    datediff,
    expr,
    size,
    struct,
    unix_date,
)

from fareloom import periods
from fareloom.functions.money import coalesce_zero, subtract
from fareloom.functions.times import EPOCH, utc_date
from fareloom.operators.rows import (
    changed_columns,
    fill_gaps,
    latest_per_key,
    union_all,
)
from fareloom.operators.sequences import Lag, build_sequences
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.staging import INGESTION_ORDER, stg_trips
from fareloom.quality.suite import TRIP_STATUSES
from fareloom.sources.schemas import RAW_TABLES, EXTRACTED_AT

# A day's baseline is the median for the same weekday over this many preceding weeks.
_COMPARED_WEEKS = 5

# Trip columns that affect revenue attribution by city, period and account.
_AUDITED_COLUMNS = (
    "rider_id",
    "driver_id",
    "city_id",
    "trip_status",
    "actual_fare_amount",
    "requested_at",
)


def load_volume_anomalies(
    spark: SparkSession,
    source: Source,
    factor: float = 2.0,
    as_of: date = periods.REPORTING_DATE,
) -> DataFrame:
    """Return the days on which a raw table's load volume was abnormally low or high.

    Partial loads and full re-extractions still pass freshness checks. A day is flagged if its row
    count differs from the baseline by a ratio above ``factor`` and by more than random noise.
    Missing days are zero-filled through the day before ``as_of`` to detect ongoing outages.
    """
    tables = resolve_relations(spark, source)
    extractions_df = union_all(
        tables[name].selectExpr(f"'{name}' AS table_name", EXTRACTED_AT)
        for name in RAW_TABLES
    )
    counts_df = extractions_df.groupBy(
        "table_name", unix_date(utc_date(EXTRACTED_AT)).alias("day")
    ).count()
    last_day = (as_of - EPOCH.date()).days - 1
    daily_volume_df = (
        counts_df.selectExpr(
            "table_name", f"stack(2, day, count, {last_day}, 0L) AS (day, count)"
        )
        .groupBy("table_name", "day")
        .agg(F.sum("count").alias("loaded_rows"))
    )
    weekday_window = Window.partitionBy("table_name", expr("pmod(day, 7)")).orderBy(
        "day"
    )
    prior_counts = collect_list("loaded_rows").over(
        weekday_window.rowsBetween(-_COMPARED_WEEKS, -1)
    )
    return (
        fill_gaps(daily_volume_df, "table_name", "day")
        .select(
            "table_name",
            date_from_unix_date("day").alias("load_date"),
            "loaded_rows",
            array_sort(prior_counts).alias("earlier"),
        )
        .filter(size("earlier") == _COMPARED_WEEKS)
        .selectExpr(
            "* EXCEPT (earlier)", f"get(earlier, {_COMPARED_WEEKS // 2}) AS usual_rows"
        )
        .filter(
            f"greatest(loaded_rows, usual_rows) > {factor} * least(loaded_rows, usual_rows)"
        )
        .filter("abs(loaded_rows - usual_rows) > 5 * sqrt(usual_rows + 1)")
        .selectExpr("*", "if(loaded_rows > usual_rows, 'high', 'low') AS direction")
    )


def closed_trip_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Return every trip version that changed an audited column after the trip was closed.

    ``days_after_request`` shows how late corrections arrive, and so the lookback a backfill needs.
    Versions are ordered as in staging, so a re-extraction does not count as a correction.
    """
    order_columns = stg_trips.version_order
    cleaned_df = stg_trips.clean(resolve_relations(spark, source)["trips_raw"])
    versions_df = latest_per_key(
        cleaned_df, ["trip_id", *INGESTION_ORDER], order_columns
    ).select("trip_id", *order_columns, struct(*_AUDITED_COLUMNS).alias("new"))
    fare_change = subtract(
        coalesce_zero("new.actual_fare_amount"), coalesce_zero("old.actual_fare_amount")
    )
    delay_days = datediff(utc_date("ingested_at"), utc_date("old.requested_at"))
    return (
        build_sequences(versions_df, ["trip_id"], order_columns)
        .scan(old=Lag("new"))
        .rows.filter(col("old.trip_status").isin(*TRIP_STATUSES))
        .filter("old IS DISTINCT FROM new")
        .select(
            "trip_id",
            col("ingested_at").alias("extracted_at"),
            changed_columns("old", "new", _AUDITED_COLUMNS).alias("changed_columns"),
            fare_change.alias("fare_change"),
            delay_days.alias("days_after_request"),
        )
    )
