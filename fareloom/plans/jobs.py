"""Jobs that each build a single warehouse relation directly from the raw tables.

Staging and intermediate relations are not persisted. Each mart overwrites the folder of the same
name under ``output``, and the returned DataFrame reads from that folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fareloom.plans.relations import Source, resolve_relations
from fareloom.session import bounded_tasks
from fareloom.storage import join_path, store_table


def stg_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version of each city, cleaned."""
    return resolve_relations(spark, source)["stg_cities"]


def stg_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version of each driver, cleaned."""
    return resolve_relations(spark, source)["stg_drivers"]


def stg_driver_status_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version of each driver availability event, cleaned."""
    return resolve_relations(spark, source)["stg_driver_status_events"]


def stg_riders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version of each rider, cleaned."""
    return resolve_relations(spark, source)["stg_riders"]


def stg_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version of each trip, with columns renamed and cleaned."""
    return resolve_relations(spark, source)["stg_trips"]


def stg_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version of each payment attempt, with columns renamed and cleaned."""
    return resolve_relations(spark, source)["stg_payments"]


def int_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate payment attempts per trip, with flags for retries and duplicate charges."""
    return resolve_relations(spark, source)["int_payments"]


def int_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Return every trip with its payment totals, duration, net revenue and fraud indicators."""
    return resolve_relations(spark, source)["int_trips"]


def int_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Return every driver with their lifetime number of completed trips."""
    return resolve_relations(spark, source)["int_drivers"]


def int_riders(spark: SparkSession, source: Source) -> DataFrame:
    """Return every rider with their lifetime value from completed trips."""
    return resolve_relations(spark, source)["int_riders"]


def fct_trips(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write the trip fact table, with revenue and fraud indicators for each trip."""
    return _build_mart(spark, source, "fct_trips", output, partition_by)


def dim_city(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the city dimension."""
    return _build_mart(spark, source, "dim_city", output)


def dim_driver(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the driver dimension, with current attributes and lifetime trips."""
    return _build_mart(spark, source, "dim_driver", output)


def dim_rider(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the rider dimension, with referral code, signup date and lifetime value."""
    return _build_mart(spark, source, "dim_rider", output)


def store_mart(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Fully overwrite the mart at ``path``.

    Unpartitioned files are sorted by the date key, which lets date filters skip most pages and
    needs no shuffle. Partitioning adds a shuffle and pays off once a day's trips fill whole files.
    """
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    elif "date_key" in rows.columns:
        rows = rows.sortWithinPartitions("date_key")
    return store_table(rows, path, partition_by)


def _build_mart(
    spark: SparkSession,
    source: Source,
    name: str,
    output: str | None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    relations = resolve_relations(spark, source)
    mart = relations[name]
    with bounded_tasks(mart.sparkSession, [mart]):
        return store_mart(
            mart, join_path(relations.output_folder(output), name), partition_by
        )
