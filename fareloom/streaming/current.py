"""Streaming jobs that keep tables consistent with the batch warehouse as rows arrive.

These jobs never drop late data, and their results do not depend on arrival order or micro-batch
boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from fareloom.incremental.merges import MergedTable
from fareloom.incremental.tables import (
    PaymentTotals,
    StagedRecords,
    TripFact,
    fact_deltas,
)
from fareloom.operators.rows import union_all
from fareloom.plans.relations import Source
from fareloom.plans.staging import (
    INGESTION_ORDER,
    stg_driver_status_events,
    stg_payments,
    stg_trips,
)
from fareloom.plans.terms import has
from fareloom.sources.schemas import MESSAGE_ID, PAYMENTS, STATUS_EVENTS, TRIPS
from fareloom.streaming.runner import TriggerConfig, StreamJob


def stream_stg_trips(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert incoming trip versions into a stored table of current, cleaned trips."""
    job = StreamJob(spark, source, output, "current_trips", pace)
    trips = StagedRecords(spark, job.folder, "stg_trips")
    job.run(
        stg_trips.clean(job.read(TRIPS)),
        lambda batch_df, batch_id: trips.apply(batch_id, batch_df),
    )
    return trips.read().drop(MESSAGE_ID)


def stream_trip_payments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally maintain each trip's payment totals and double-charge flags.

    A correction retracts the previous version's contribution, so totals can decrease, a flag can
    be cleared, and a trip's row is deleted once all of its payments have been reassigned.
    """
    job = StreamJob(spark, source, output, "trip_payments", pace)
    totals = PaymentTotals(spark, job.folder)
    job.run(
        stg_payments.clean(job.read(PAYMENTS)),
        lambda batch_df, batch_id: totals.apply(batch_id, batch_df),
    )
    return totals.read()


def stream_city_revenue(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain daily trip counts and revenue per city from the trip and payment streams.

    A payment may arrive before its trip. A correction can move a trip and its revenue to another
    city or day, and a group's row is deleted once it has no trips left.
    """
    job = StreamJob(spark, source, output, "city_revenue", pace)
    group_keys = ["city_id", "date_key"]
    trip_columns = [
        "trip_id",
        "city_id",
        "requested_at",
        "trip_status",
        *stg_trips.version_order,
    ]
    totals = MergedTable(spark, job.path("daily_totals"), group_keys)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        # Use the micro-batch's own session, since a SQL plan cannot mix DataFrames across sessions.
        fact = TripFact(
            batch_df.sparkSession,
            job.folder,
            [*trip_columns, "date_key", "net_revenue"],
        )
        trips_df, payments_df = (
            batch_df.filter(has(c)).select(f"{c}.*") for c in ("trip", "payment")
        )
        fact.apply(batch_id, trips_df, payments_df)
        totals.accumulate(
            batch_id,
            fact_deltas(fact.changes(batch_id), group_keys),
            remove_at_zero="trips",
        )

    input_streams = [
        stg_trips.clean(job.read(TRIPS)).select(struct(*trip_columns).alias("trip")),
        stg_payments.clean(job.read(PAYMENTS)).select(struct("*").alias("payment")),
    ]
    job.run(union_all(input_streams), update_totals)
    return totals.read()


def stream_driver_presence(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each driver's latest reported status and last online timestamp.

    Every version of an event counts as a report. A late event never overwrites a newer status.
    """
    job = StreamJob(spark, source, output, "driver_presence", pace)
    presence = MergedTable(spark, job.path("presence"), ["driver_id"])
    status_report = struct(
        "event_timestamp", "event_id", *INGESTION_ORDER, "driver_status"
    )
    latest_status_df = (
        stg_driver_status_events.clean(job.read(STATUS_EVENTS))
        .filter(has("driver_id", "driver_status", "event_timestamp"))
        .groupBy("driver_id")
        .agg(
            F.max(status_report).alias("report"),
            expr(
                "max(if(driver_status = 'online', event_timestamp, NULL)) AS last_online_at"
            ),
        )
        .selectExpr(
            "driver_id",
            "report.driver_status",
            "report.event_id",
            "report.event_timestamp AS reported_at",
            "last_online_at",
        )
    )
    job.run_stateful(
        latest_status_df,
        lambda batch_df, batch_id: presence.merge(batch_id, batch_df),
        "update",
    )
    return presence.read()
