"""Exact distinct counts in event-time windows, updated with every micro-batch.

Loads must arrive in extraction order. Every on-time version of a record counts and none is
retracted. The state holds one small row per window and counted ID until the watermark passes it,
so a hot city or provider key is spread across all state partitions.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, when

from fareloom.functions.times import add_micros
from fareloom.incremental.merges import SIGN, MergedTable
from fareloom.plans.relations import Source
from fareloom.plans.staging import stg_payments
from fareloom.plans.terms import has, is_payment_failure, is_outage, is_payment_success
from fareloom.sources.schemas import PAYMENTS, EXTRACTED_AT, TRIPS
from fareloom.streaming.backlog import OrderedJob
from fareloom.streaming.runner import (
    STREAM_TIME,
    STREAM_TIME_OFFSET,
    TriggerConfig,
    is_on_time,
    with_watermark,
)

_QUARTER_HOUR_MINUTES = 15


def _count_in_windows(
    job: OrderedJob,
    rows: DataFrame,
    key: str,
    event_time: str,
    minutes: int,
    counted: Sequence[str],
    maxima: Sequence[str] = (),
    on_changes: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Maintain distinct counts of ``counted`` and maximums of ``maxima`` per key and window.

    Windows slide every 15 minutes. Grouping by ID deduplicates like ``dropDuplicates``, but also
    does so before the shuffle. An ID is new to its window if all its rows so far arrived in the
    same batch, and new IDs increment the stored counts. ``on_changes`` then receives the batch's
    signed changes to those counts.
    """
    window = F.window(
        STREAM_TIME, f"{minutes} minutes", f"{_QUARTER_HOUR_MINUTES} minutes"
    )
    windows_per_row = math.ceil(minutes / _QUARTER_HOUR_MINUTES)
    ids = (
        job.in_extraction_order(rows, groups_per_row=windows_per_row * len(counted))
        .unpivot([key, event_time, *maxima], list(counted), "counter", "id")
        .filter(has("id"))
        # In a stream this is the micro-batch timestamp, which stays the same on replay.
        .withColumn("batch_time", current_timestamp())
    )
    distinct_ids = (
        with_watermark(ids, event_time)
        .groupBy(window, key, "counter", "id")
        .agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            *(F.max(name).alias(name) for name in maxima),
        )
        .withColumn("window_start", add_micros("window.start", -STREAM_TIME_OFFSET))
        .drop("window", "id")
    )
    totals = MergedTable(job.spark, job.path("windows"), [key, "window_start"])

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark runs empty batches to advance the watermark. Batch 0 must still create the table.
        if batch_id > 0 and batch_df.isEmpty():
            return
        deltas = batch_df.groupBy(key, "window_start").agg(
            *(
                expr(f"count_if(is_new AND counter = '{name}') AS {name}")
                for name in counted
            ),
            *(F.max(name).alias(name) for name in maxima),
        )
        totals.accumulate(batch_id, deltas, maxima)
        if on_changes:
            on_changes(totals.changes(batch_id), batch_id)

    job.run_stateful(distinct_ids, merge_batch, "update")
    return totals.read()


def stream_city_demand(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Compute each city's request count, rider count and maximum surge in 15-minute windows.

    Rows that are late or lack a trip or city ID are quarantined unchanged in ``set_aside``.
    """
    job = OrderedJob(spark, source, output, "city_demand", pace)
    is_valid = is_on_time("requested_at", EXTRACTED_AT) & has(
        "trip_id", "city_id", "requested_at"
    )
    job.also_append("set_aside", job.read(TRIPS).filter(~is_valid))
    requests = (
        job.read(TRIPS)
        .filter(is_valid)
        .selectExpr(
            "city_id",
            "requested_at",
            "trip_id AS requests",
            "rider_id AS riders",
            "surge_multiplier AS max_surge",
            f"{EXTRACTED_AT} AS ingested_at",
        )
    )
    return _count_in_windows(
        job,
        requests,
        key="city_id",
        event_time="requested_at",
        minutes=_QUARTER_HOUR_MINUTES,
        counted=["requests", "riders"],
        maxima=["max_surge"],
    )


def stream_provider_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    min_failures: int = 3,
) -> DataFrame:
    """Monitor each provider's payment failures in one-hour windows sliding every 15 minutes.

    A window raises an alert once ``min_failures`` payments, and at least half of all, have failed.
    Each alert that a batch raises, or that later successes clear, is appended to ``alert_log``.
    """
    job = OrderedJob(spark, source, output, "provider_alerts", pace)
    attempts = (
        stg_payments.clean(job.read(PAYMENTS))
        .filter(
            is_on_time("created_at")
            & has("payment_provider")
            & (is_payment_success() | is_payment_failure())
        )
        .select(
            "payment_provider",
            "created_at",
            "ingested_at",
            col("payment_id").alias("attempts"),
            when(is_payment_failure(), col("payment_id")).alias("failures"),
        )
    )

    def log_alerts(changes: DataFrame, batch_id: int) -> None:
        alert_transitions = (
            changes.filter(is_outage(min_failures))
            .groupBy("payment_provider", "window_start")
            .agg(F.sum(SIGN).alias("change"))
            .filter("change != 0")
            .selectExpr(
                "* EXCEPT (change)", "change > 0 AS alert", f"{batch_id} AS batch"
            )
        )
        job.append_once("alert_log", batch_id, alert_transitions)

    window_counts = _count_in_windows(
        job,
        attempts,
        key="payment_provider",
        event_time="created_at",
        minutes=60,
        counted=["attempts", "failures"],
        on_changes=log_alerts,
    )
    return window_counts.withColumn("alert", is_outage(min_failures))
