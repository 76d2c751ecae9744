"""Compare the trip fact table against a previous period close, and backfill a date range."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, isnotnull, lit, when

from fareloom import periods
from fareloom.functions.money import coalesce_zero, subtract
from fareloom.functions.times import timestamp_literal
from fareloom.incremental.merges import MergedTable
from fareloom.operators.joins import KeyFilter
from fareloom.operators.rows import changed_columns, union_all
from fareloom.plans.marts import FACT_COLUMNS
from fareloom.plans.relations import Relations, Source, resolve_relations
from fareloom.storage import join_path, materialize

_CLOSE_LOAD_NUMBER = 0


def fct_trips_changes(
    spark: SparkSession, source: Source, close: datetime = periods.PREVIOUS_CLOSE
) -> DataFrame:
    """Return the trips inserted or updated since ``close``, with their changed columns.

    ``net_revenue_change`` sums to the difference between the current total and that at ``close``.
    """
    tables = _filter_changed_since(resolve_relations(spark, source), close)
    new_df = tables["fct_trips"].alias("new")
    old_df = tables.extracted(before=close)["fct_trips"].alias("old")
    is_update = isnotnull("old.trip_id")
    changed_cols = changed_columns("old", "new", FACT_COLUMNS)
    return (
        new_df.join(old_df, expr("new.trip_id = old.trip_id"), "left")
        .select(
            "new.trip_id",
            when(is_update, "updated").otherwise("inserted").alias("change_type"),
            when(is_update, changed_cols).alias("changed_columns"),
            col("old.date_key").alias("old_date_key"),
            col("new.date_key").alias("new_date_key"),
            subtract("new.net_revenue", coalesce_zero("old.net_revenue")).alias(
                "net_revenue_change"
            ),
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )


def fct_trips_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_day: date = periods.RESTATED_FROM,
    last_day: date = periods.RESTATED_TO,
    close: datetime = periods.PREVIOUS_CLOSE,
) -> DataFrame:
    """Restate a date range of the fact table from current raw data, leaving other rows unchanged.

    If ``output`` has no fact table yet, it is initialized with the snapshot as of ``close``. A trip
    is restated if either its stored or its current date is in the range, so a trip that moves
    across a boundary is neither dropped nor duplicated. Restated rows have ``restated`` set.
    """
    tables = resolve_relations(spark, source)
    path = join_path(tables.output_folder(output), "closed_trips")
    fact_table = MergedTable(spark, path, ["trip_id"], ranged_files=False)
    snapshot_df = tables.extracted(before=close)["fct_trips"]
    fact_table.merge(_CLOSE_LOAD_NUMBER, snapshot_df.withColumn("restated", lit(False)))

    requested_at = col("requested_at")
    in_range = (requested_at >= timestamp_literal(first_day)) & (
        requested_at < timestamp_literal(last_day + timedelta(days=1))
    )
    restated_df = materialize(_current_rows(tables, fact_table.read(), in_range))
    fact_table.merge(
        fact_table.batches()[-1] + 1, restated_df.withColumn("restated", lit(True))
    )
    return fact_table.read()


def _current_rows(
    tables: Relations, stored_df: DataFrame, in_range: Column
) -> DataFrame:
    """Return the current fact rows for trips whose current or stored date is in the range."""
    stored_keys_df = stored_df.filter(in_range).selectExpr(
        "trip_id", "true AS was_in_range"
    )
    raw_keys_df = tables["trips_raw"].filter(in_range).selectExpr("trip_id", "false")
    # Materialize because KeyFilter scans its keys for their size, their ranges and on every use.
    candidates_df = materialize(
        stored_keys_df.union(raw_keys_df)
        .groupBy("trip_id")
        .agg(bool_or("was_in_range").alias("was_in_range"))
    )
    current_df = _filter_to_trips(tables, KeyFilter(candidates_df.select("trip_id")))[
        "fct_trips"
    ]
    return (
        current_df.join(candidates_df.filter("was_in_range"), "trip_id", "left")
        .filter(in_range | col("was_in_range"))
        .drop("was_in_range")
    )


def _filter_changed_since(tables: Relations, close: datetime) -> Relations:
    """Filter the raw tables to trips with new records since ``close``. May return a superset."""
    incremental_tables = tables.extracted(since=close)
    payment_filter = KeyFilter(incremental_tables["payments_raw"].select("payment_id"))
    if not payment_filter.is_small:
        return tables
    changed_dfs = (
        incremental_tables["trips_raw"],
        payment_filter(tables["payments_raw"]),
    )
    return _filter_to_trips(
        tables, KeyFilter(union_all(df.select("trip_id") for df in changed_dfs))
    )


def _filter_to_trips(tables: Relations, trips: KeyFilter) -> Relations:
    """Filter the raw tables to rows that can affect ``trips``, if that requires no shuffle.

    If any version of a payment references one of the trips, all of its versions are kept.
    """
    if not trips.is_small:
        return tables
    payment_filter = KeyFilter(
        materialize(trips(tables["payments_raw"]).select("payment_id"))
    )
    return Relations(
        tables.spark,
        trips_raw=trips(tables["trips_raw"]),
        payments_raw=payment_filter(tables["payments_raw"]),
    )
