"""Alerts for completed card and wallet trips that were not paid in time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, window

from fareloom.functions.times import HOUR, SECOND, add_micros
from fareloom.operators.rows import union_all
from fareloom.plans.relations import Source
from fareloom.plans.staging import stg_payments, stg_trips
from fareloom.plans.terms import has, is_completed, is_payment_success
from fareloom.sources.schemas import PAYMENTS, TRIPS
from fareloom.streaming.backlog import OrderedJob
from fareloom.streaming.runner import (
    STREAM_TIME,
    TriggerConfig,
    is_on_time,
    with_watermark,
)

# A drop-off counts as paid if a payment succeeds within this interval before or after it.
PAYMENT_GRACE_PERIOD = HOUR


def stream_unpaid_trips(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Alert on each card or wallet drop-off with no successful payment within an hour of it.

    Loads must arrive in extraction order. An alert is written once, when no on-time payment can
    still arrive; the result also includes provisional alerts for drop-offs that are unpaid so far.

    A payment covers a two-hour interval, which overlaps the end of one two-hour window and the
    start of the next. Only the earliest interval start and latest interval end are needed per trip
    and window. Unlike a stream-stream join, this keeps state small and fixed in size, and it is
    aggregated before the shuffle however many payments a trip has.
    """
    job = OrderedJob(spark, source, output, "unpaid_trips", pace)
    drop_offs = (
        stg_trips.clean(job.read(TRIPS))
        .filter(is_on_time("dropped_off_at") & is_completed())
        .filter("payment_method IN ('card', 'wallet')")
        .select("trip_id", "dropped_off_at", "ingested_at")
    )
    successful_payments = (
        stg_payments.clean(job.read(PAYMENTS))
        .filter(is_on_time("created_at") & is_payment_success() & has("trip_id"))
        .select("trip_id", "created_at", "ingested_at")
    )
    events = job.in_extraction_order(
        union_all([drop_offs, successful_payments]), groups_per_row=2
    )
    payment_bounds = (
        events.filter(has("created_at"))
        .withColumns(
            {
                "early": add_micros("created_at", -PAYMENT_GRACE_PERIOD),
                "late": add_micros("created_at", PAYMENT_GRACE_PERIOD),
            }
        )
        .selectExpr(
            "trip_id", "stack(2, early, NULL, NULL, late) AS (paid_from, paid_until)"
        )
    )
    # Each stream has its own watermark, so a window closes only once the slower one passes it.
    watermarked_streams = [
        with_watermark(events.filter(has("dropped_off_at")), "dropped_off_at"),
        with_watermark(
            payment_bounds,
            coalesce("paid_from", "paid_until"),
            slack=2 * PAYMENT_GRACE_PERIOD,
        ),
    ]
    tumbling_window = window(
        STREAM_TIME, f"{2 * PAYMENT_GRACE_PERIOD // SECOND} seconds"
    )
    groups = (
        union_all(watermarked_streams)
        .groupBy(tumbling_window, "trip_id", "dropped_off_at")
        .agg(
            F.min("paid_from").alias("paid_from"),
            F.max("paid_until").alias("paid_until"),
        )
    )

    return job.run_until_final(
        "alerts",
        groups,
        finish=_find_unpaid_trips,
        from_state=lambda state_df: state_df.select("key.*", "value.*").toDF(
            *groups.columns
        ),
    )


def _find_unpaid_trips(groups: DataFrame) -> DataFrame:
    """Return the drop-offs not covered by a payment interval in their window.

    All groups in a window are finalized together.
    """
    drop_offs = groups.filter(has("dropped_off_at")).drop("paid_from", "paid_until")
    payment_bounds = groups.filter("dropped_off_at IS NULL").drop("dropped_off_at")
    return (
        drop_offs.join(payment_bounds, ["trip_id", "window"], "left")
        .filter(
            "(dropped_off_at >= paid_from OR dropped_off_at <= paid_until) IS NOT TRUE"
        )
        .select(
            "trip_id",
            "dropped_off_at",
            add_micros("dropped_off_at", PAYMENT_GRACE_PERIOD).alias("due_at"),
        )
    )
