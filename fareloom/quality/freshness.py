"""Raw layer freshness monitoring: current status, historical breaches and ingestion lag."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from fareloom import periods
from fareloom.functions.money import sum_or_zero
from fareloom.functions.times import (
    SECOND,
    floor_div,
    timestamp_literal,
    to_micros,
    micros_between,
    period_number,
    utc_date,
)
from fareloom.operators.ranks import compute_distribution, percentile
from fareloom.operators.rows import union_all
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import has
from fareloom.sources.schemas import RAW_TABLES, EXTRACTED_AT

# Staleness thresholds for the age of a raw table's latest extraction.
WARN_AFTER = timedelta(hours=1)
ERROR_AFTER = timedelta(hours=2)

# Per table, the column recording when a row changed in the transactional database.
_CHANGE_TIME_COLUMNS = {
    "trips_raw": "updated_at",
    "payments_raw": "created_at",
    "driver_status_events_raw": "event_timestamp",
}


def _freshness_status(
    age_micros: Column, warn_after: timedelta, error_after: timedelta
) -> Column:
    return (
        when(age_micros.isNull() | (age_micros > to_micros(error_after)), "error")
        .when(age_micros > to_micros(warn_after), "warn")
        .otherwise("pass")
        .alias("status")
    )


def source_freshness(
    spark: SparkSession,
    source: Source,
    as_of: datetime = periods.PERIOD_END,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return each raw table's latest extraction age at ``as_of`` and a pass, warn or error status.

    An age equal to a threshold does not breach it. An empty table is reported as an error.
    """
    tables = resolve_relations(spark, source)
    latest_loads_df = union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name", f"max({EXTRACTED_AT}) AS max_loaded_at"
        )
        for name in RAW_TABLES
    )
    age_micros = micros_between("max_loaded_at", timestamp_literal(as_of))
    return latest_loads_df.select(
        "*",
        (age_micros / SECOND).alias("age_seconds"),
        _freshness_status(age_micros, warn_after, error_after),
    )


def freshness_breaches(
    spark: SparkSession,
    source: Source,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return every gap between a raw table's consecutive extractions that exceeded ``warn_after``.

    Timestamps are bucketed into ``warn_after`` intervals, so no breach fits inside one bucket. Each
    bucket is aggregated to its min and max, so the window runs over buckets instead of records.
    """
    tables = resolve_relations(spark, source)
    extractions_df = union_all(
        tables[name].selectExpr(f"'{name}' AS table_name", EXTRACTED_AT)
        for name in RAW_TABLES
    )
    buckets_df = extractions_df.groupBy(
        "table_name", period_number(EXTRACTED_AT, to_micros(warn_after)).alias("period")
    ).agg(
        F.min(EXTRACTED_AT).alias("first_stamp"),
        F.max(EXTRACTED_AT).alias("last_stamp"),
    )

    table_window = Window.partitionBy("table_name").orderBy("period")
    gaps_df = buckets_df.select(
        "table_name",
        lag("last_stamp").over(table_window).alias("gap_start"),
        col("first_stamp").alias("gap_end"),
    )
    gap_micros = micros_between("gap_start", "gap_end")
    return gaps_df.filter(gap_micros > to_micros(warn_after)).select(
        "*",
        (gap_micros / SECOND).alias("gap_seconds"),
        _freshness_status(gap_micros, warn_after, error_after),
    )


def ingestion_lag(
    spark: SparkSession, source: Source, late_after: timedelta = ERROR_AFTER
) -> DataFrame:
    """Return raw layer ingestion lag statistics, in seconds, per table and day.

    Lag is measured to a change's first extraction, ignoring duplicates and re-extractions. The
    median and 95th percentile are exact.
    """
    tables = resolve_relations(spark, source)
    versions_df = union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name",
            f"{RAW_TABLES[name].key} AS record_id",
            f"{change_time} AS changed_at",
            EXTRACTED_AT,
        )
        for name, change_time in _CHANGE_TIME_COLUMNS.items()
    )
    lags_df = (
        versions_df.filter(has("record_id", "changed_at"))
        .groupBy("table_name", "record_id", "changed_at")
        .agg(F.min(EXTRACTED_AT).alias("arrived_at"))
        .select(
            "table_name",
            utc_date("arrived_at").alias("arrival_date"),
            floor_div(micros_between("changed_at", "arrived_at"), SECOND).alias("lag"),
        )
    )
    group_keys = ["table_name", "arrival_date"]
    is_late = col("lag") > late_after.total_seconds()
    return (
        compute_distribution(lags_df, group_keys, "lag")
        .groupBy(*group_keys)
        .agg(
            sum_or_zero("rows_equal").alias("changes"),
            sum_or_zero("rows_equal", where=is_late).alias("late_changes"),
            percentile("lag", 50).alias("median_lag"),
            percentile("lag", 95).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
        )
    )
