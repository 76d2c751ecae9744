"""Append feed messages to the raw layer with exactly-once semantics.

Each run is a numbered load with its own folder in each raw table, in ``quarantine`` and in
``receipts``. Receipts are written last and are the only record of progress: a message with a
receipt is never reprocessed, and a load interrupted before committing its receipts is retried
under the same number, overwriting its partial output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fareloom.concurrency import run_concurrently
from fareloom.operators.rows import union_all
from fareloom.plans.relations import Source, resolve_relations
from fareloom.sources.feed import LANDED, decode_messages, deduplicate_messages
from fareloom.sources.schemas import FEED, MESSAGE_ID, RAW_TABLES, EXTRACTED_AT
from fareloom.storage import (
    list_committed_numbers,
    join_path,
    materialize,
    numbered_folder,
    release,
    store_table,
)

QUARANTINE = "quarantine"
RECEIPTS = "receipts"
_LOAD_PREFIX = "load"
_RECEIPT_COLUMNS = ("message_id", "source_table", "emitted_at", "outcome", "record_id")


def land_raw(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Land pending feed messages in six typed raw tables and return each message's receipt.

    Invalid messages go to the ``quarantine`` table with their payload and rejection reason.
    """
    relations = resolve_relations(spark, source)
    return land_feed(relations[FEED.name], relations.output_folder(output))


def land_feed(feed_df: DataFrame, target: str) -> DataFrame:
    """Land messages that have no receipt in ``target`` and return all receipts for ``feed_df``."""
    spark = feed_df.sparkSession
    loads = list_committed_numbers(spark, join_path(target, RECEIPTS), _LOAD_PREFIX)
    pending_df = deduplicate_messages(feed_df)
    receipt_dfs = []
    if loads:
        # The receipts table grows without bound, so scan only the feed's message ID range.
        id_range = feed_df.selectExpr(
            "nvl(min(message_id), 0)", "nvl(max(message_id), 0)"
        ).first()
        processed_df = _read_receipts(spark, target, loads).filter(
            col("message_id").between(*id_range)
        )
        receipt_dfs.append(processed_df.join(pending_df, "message_id", "left_semi"))
        pending_df = pending_df.join(processed_df, "message_id", "left_anti")

    payload_if_rejected = when(col("outcome") != LANDED, col("payload"))
    decoded_df = materialize(
        decode_messages(pending_df).withColumn("payload", payload_if_rejected)
    )
    if not loads or not decoded_df.isEmpty():
        load_id = max(loads, default=0) + 1
        _write_load(decoded_df, target, load_id)
        receipt_dfs.append(_read_receipts(spark, target, [load_id]))
    release(decoded_df)
    return union_all(receipt_dfs)


def _load_folder(target: str, table: str, load_id: int) -> str:
    return numbered_folder(join_path(target, table), _LOAD_PREFIX, load_id)


def _read_receipts(spark: SparkSession, target: str, loads: list[int]) -> DataFrame:
    return spark.read.parquet(
        *(_load_folder(target, RECEIPTS, load_id) for load_id in loads)
    )


def _select_landed_rows(decoded_df: DataFrame, table: str) -> DataFrame:
    if table == QUARANTINE:
        rejected_df = decoded_df.filter(f"outcome != '{LANDED}'")
        return rejected_df.selectExpr(*FEED.columns, "outcome AS reason")
    return decoded_df.filter(
        f"outcome = '{LANDED}' AND source_table = '{table}'"
    ).selectExpr(
        *RAW_TABLES[table].record_columns,
        f"emitted_at AS {EXTRACTED_AT}",
        f"message_id AS {MESSAGE_ID}",
    )


def _write_load(decoded_df: DataFrame, target: str, load_id: int) -> None:
    run_concurrently(
        decoded_df.sparkSession,
        [*RAW_TABLES, QUARANTINE],
        lambda table: store_table(
            _select_landed_rows(decoded_df, table), _load_folder(target, table, load_id)
        ),
    )
    store_table(
        decoded_df.select(*_RECEIPT_COLUMNS), _load_folder(target, RECEIPTS, load_id)
    )
