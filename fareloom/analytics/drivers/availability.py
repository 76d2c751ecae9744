"""Driver availability and utilization, derived from driver status events.

Events are ordered by event time, no matter how late they arrive. If a driver has several events
with the same timestamp, the one with the highest id takes precedence.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, least

from fareloom.functions.money import safe_divide, sum_or_zero
from fareloom.functions.times import DAY, HOUR, SECOND, elapsed
from fareloom.operators.rows import latest_per_key, split_periods, union_all
from fareloom.operators.sequences import (
    LastNonNull,
    Next,
    RunningTotal,
    collapse_runs,
    build_sequences,
    join_as_of,
)
from fareloom.plans.relations import Relations, Source, resolve_relations
from fareloom.plans.terms import has, is_completed_with_duration
from fareloom.warehouse.history import get_driver_versions

# An online status expires after this long if the driver sends no further events.
ONLINE_TIMEOUT = 12 * HOUR


def _valid_status_events(tables: Relations) -> DataFrame:
    is_valid = has("driver_id", "driver_status", "event_timestamp")
    return tables["stg_driver_status_events"].filter(is_valid)


def _events_with_online_expiry(tables: Relations) -> DataFrame:
    """Return each event's ``start`` and its ``online_until`` expiry, ignoring later events."""
    return _valid_status_events(tables).selectExpr(
        "driver_id",
        "unix_micros(event_timestamp) AS start",
        "event_id AS record_id",
        f"start + if(driver_status = 'online', {ONLINE_TIMEOUT}, 0) AS online_until",
    )


def online_periods(tables: Relations) -> DataFrame:
    """Return each driver's online intervals as ``[start, end)``, in epoch microseconds."""
    event_sequences = build_sequences(
        _events_with_online_expiry(tables), ["driver_id"], ["start", "record_id"]
    )
    return (
        event_sequences.scan(next_start=Next("start"))
        .rows.selectExpr("driver_id", "start", "least(next_start, online_until) AS end")
        .filter("start < end")
    )


def driver_status_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse each driver's consecutive events with the same status into one interval.

    A driver's last interval is open-ended.
    """
    events = latest_per_key(
        _valid_status_events(resolve_relations(spark, source)),
        ["driver_id", "event_timestamp"],
        ["event_id"],
    )
    return collapse_runs(
        events, "driver_id", "event_timestamp", ["driver_status"]
    ).select(
        "driver_id",
        "started_at",
        "ended_at",
        "driver_status",
        elapsed("started_at", "ended_at", SECOND).alias("duration_seconds"),
        col("row_count").alias("event_count"),
    )


def driver_daily_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each driver's online time per UTC day and the share of it spent on trips.

    Status events, pickups and drop-offs are unioned into one timeline per driver. State is constant
    between consecutive events, so overlapping trips are not double-counted and no range join
    between trips and online intervals is needed.
    """
    tables = resolve_relations(spark, source)
    trip_events = (
        tables["stg_trips"]
        .filter(is_completed_with_duration() & has("driver_id"))
        .selectExpr(
            "driver_id",
            "trip_id AS record_id",
            "stack(2, unix_micros(picked_up_at), 1, unix_micros(dropped_off_at), -1)"
            " AS (start, ride_change)",
        )
    )
    timeline = build_sequences(
        union_all([_events_with_online_expiry(tables), trip_events]),
        ["driver_id"],
        ["start", "record_id"],
    ).scan(
        rides=RunningTotal("ride_change"),
        timeout=LastNonNull("online_until"),
        next_start=Next("start"),
    )
    online_intervals = timeline.rows.filter(has("timeout")).withColumn(
        "end", least("next_start", "timeout")
    )

    duration_micros = col("end") - col("start")
    return (
        split_periods(online_intervals, DAY)
        .groupBy("driver_id", expr("date_from_unix_date(int(slot)) AS work_date"))
        .agg(
            (sum_or_zero(duration_micros) / SECOND).alias("online_seconds"),
            (sum_or_zero(duration_micros, where=col("rides") > 0) / SECOND).alias(
                "busy_seconds"
            ),
        )
        .withColumn("utilization", safe_divide("busy_seconds", "online_seconds"))
    )


def trip_driver_state(spark: SparkSession, source: Source) -> DataFrame:
    """Join each trip to its driver's account status, rating and availability as of request time.

    ``eligible`` is true only if the driver was both active and online.
    """
    tables = resolve_relations(spark, source)
    trips = tables["stg_trips"].select("trip_id", "driver_id", "requested_at")
    account_versions = get_driver_versions(tables["drivers_raw"]).selectExpr(
        "driver_id",
        "updated_at AS since",
        "0L AS rank",
        "struct(driver_status, rating) AS value",
    )
    status_events = _valid_status_events(tables).selectExpr(
        "driver_id",
        "event_timestamp AS since",
        "event_id AS rank",
        "struct(driver_status, event_timestamp) AS value",
    )
    return join_as_of(
        trips.filter(has("driver_id", "requested_at")),
        key="driver_id",
        time="requested_at",
        row_id="trip_id",
        account=account_versions,
        report=status_events,
    ).selectExpr(
        "trip_id",
        "driver_id",
        "account.driver_status AS account_status",
        "account.rating",
        "report.driver_status AS availability",
        "report.event_timestamp AS availability_at",
        "account_status <=> 'active' AND availability <=> 'online' AS eligible",
    )
