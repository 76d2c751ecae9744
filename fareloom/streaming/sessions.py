"""Sessionize each rider's booking requests by inactivity gap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    count_if,
    explode,
    sequence,
    session_window,
    unix_micros,
)

from fareloom.functions.times import DAY, MINUTE, SECOND, period_number
from fareloom.operators.joins import KeyFilter, join_lookup
from fareloom.plans.relations import Source
from fareloom.plans.staging import stg_trips
from fareloom.plans.terms import has, is_cancelled, is_completed
from fareloom.sources.schemas import TRIPS
from fareloom.streaming.backlog import OrderedJob
from fareloom.streaming.runner import (
    STREAM_TIME,
    TriggerConfig,
    is_on_time,
    with_watermark,
)

# A longer gap between two requests starts a new session.
SESSION_GAP = 30 * MINUTE


def stream_rider_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Group each rider's requests into sessions to show retries after cancellations.

    Loads must arrive in extraction order. A session is written once, when no on-time request can
    still extend it; the result also includes sessions that are still open.

    A booking desk's session may never end, so only session bounds are kept in state. Distinct
    trips are counted from the job's stored requests when the session is written.
    """
    job = OrderedJob(spark, source, output, "rider_sessions", pace)
    requests = job.in_extraction_order(
        _select_on_time_requests(job.read(TRIPS)), sorted_by=["rider_id"]
    )
    sessions = (
        with_watermark(requests, "requested_at")
        .groupBy(
            "rider_id", session_window(STREAM_TIME, f"{SESSION_GAP // SECOND} seconds")
        )
        .agg(
            F.min("requested_at").alias("session_start"),
            F.max("requested_at").alias("session_end"),
        )
    )
    return job.run_until_final(
        "sessions",
        sessions,
        finish=lambda bounds_df: _with_trip_counts(
            bounds_df.drop("session_window"), job
        ),
        from_state=lambda state_df: state_df.select("value.*").toDF(*sessions.columns),
    )


def _select_on_time_requests(trips_raw: DataFrame) -> DataFrame:
    return (
        stg_trips.clean(trips_raw)
        .filter(is_on_time("requested_at") & has("rider_id"))
        .select("rider_id", "trip_id", "trip_status", "requested_at", "ingested_at")
    )


def _read_session_requests(sessions: DataFrame, job: OrderedJob) -> DataFrame:
    """Read a superset of the stored requests that fall within ``sessions``.

    Sessions finalized together have similar end times. Only the few that started over a day before
    the earliest end need a longer lookback, which reads only the data pages for their riders.
    """
    bound_exprs = ("min(session_start)", "min(session_end)", "max(session_end)")
    bounds_df = sessions.selectExpr(
        *(f"nvl(unix_micros({expr}), 0)" for expr in bound_exprs)
    )
    min_start, min_end, max_end = bounds_df.first()
    cutoff = max(min_start, min_end - DAY)

    def read_requests_between(start: int, end: int) -> DataFrame:
        return job.taken_since(start).filter(
            unix_micros("requested_at").between(start, end)
        )

    if min_start == cutoff:
        return read_requests_between(cutoff, max_end)
    long_session_filter = KeyFilter(
        sessions.filter(unix_micros("session_start") < cutoff).select("rider_id")
    )
    return read_requests_between(cutoff, max_end).union(
        long_session_filter(read_requests_between(min_start, cutoff - 1))
    )


def _with_trip_counts(sessions: DataFrame, job: OrderedJob) -> DataFrame:
    """Count the requested, cancelled and completed trips in each session.

    Requests are joined to sessions on rider and day. A rider can have fewer than fifty sessions
    per day, which bounds the join fan-out.
    """
    requests = _read_session_requests(sessions, job)
    days = sequence(
        period_number("session_start", DAY), period_number("session_end", DAY)
    )

    session_keys = ["rider_id", "session_start", "session_end"]
    return (
        join_lookup(
            requests.withColumn("day", period_number("requested_at", DAY)),
            sessions.withColumn("day", explode(days)),
            ["rider_id", "day"],
            "inner",
        )
        .filter("requested_at BETWEEN session_start AND session_end")
        .groupBy(*session_keys, "trip_id")
        .agg(
            bool_or(is_cancelled()).alias("cancelled"),
            bool_or(is_completed()).alias("completed"),
        )
        .groupBy(*session_keys)
        .agg(
            count("*").alias("requests"),
            count_if("cancelled").alias("cancelled_trips"),
            count_if("completed").alias("completed_trips"),
        )
    )
