"""Publish the warehouse as of an earlier period close, then bring it up to date.

The results show what has been ingested since the close and how much of each mart it restates. Both
jobs use dedicated replay namespaces by default to avoid modifying the live warehouse.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from fareloom import periods
from fareloom.concurrency import run_concurrently
from fareloom.functions.money import sum_or_zero
from fareloom.operators.rows import union_all
from fareloom.plans.relations import LAYERS, Relations, Source, resolve_relations
from fareloom.sources.schemas import RAW_TABLES
from fareloom.storage import join_path, materialize, store_table
from fareloom.warehouse.build import define_views
from fareloom.warehouse.catalog import VIEWS, Namespaces, Warehouse

_REPLAY_NAMESPACES = {layer: f"replay_{layer}" for layer in LAYERS}


def publish_view(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    close: datetime = periods.PREVIOUS_CLOSE,
    namespaces: Namespaces | None = None,
) -> DataFrame:
    """Count rows in the ten views as of ``close`` and again after appending newer raw records.

    The views are published once. They are not materialized, so they reflect raw layer appends.
    """
    tables = resolve_relations(spark, source)
    folder = tables.output_folder(output)
    raw_path = join_path(folder, "replayed_raw")
    snapshot_tables = tables.extracted(before=close)
    incremental_tables = tables.extracted(since=close)

    run_concurrently(
        spark,
        RAW_TABLES,
        lambda name: store_table(snapshot_tables[name], join_path(raw_path, name)),
    )
    warehouse = define_views(
        spark, (raw_path,), folder, {**_REPLAY_NAMESPACES, **(namespaces or {})}
    )
    counts_before = materialize(count_relation_rows(warehouse, VIEWS, "rows_before"))

    run_concurrently(
        spark,
        RAW_TABLES,
        lambda name: incremental_tables[name].write.parquet(
            join_path(raw_path, name), mode="append"
        ),
    )
    warehouse.refresh_raw()
    return counts_before.join(
        count_relation_rows(warehouse, VIEWS, "rows_after"), "relation"
    )


def count_relation_rows(
    tables: Relations, names: Sequence[str], count_column: str
) -> DataFrame:
    """Return one row per named ``relation``, with its row count in ``count_column``."""
    return union_all(
        tables[name].selectExpr(f"'{name}' AS relation", f"count(1) AS {count_column}")
        for name in names
    )


def publish_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    close: datetime = periods.PREVIOUS_CLOSE,
    namespaces: Namespaces | None = None,
) -> DataFrame:
    """Write the five marts as of ``close``, replace them with current ones and compare the two."""
    tables = resolve_relations(spark, source)
    folder = tables.output_folder(output)
    warehouse = Warehouse(spark, {**_REPLAY_NAMESPACES, **(namespaces or {})})
    warehouse.create_namespaces(folder)

    marts_at_close = warehouse.publish_marts(
        folder, tables.extracted(before=close)
    ).marts()
    warehouse.publish_marts(folder, tables)
    return union_all(
        _compare_relation(name, marts_at_close[name], warehouse[name])
        for name in LAYERS["marts"]
    )


def _compare_relation(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    combined_df = before.selectExpr("*", "false AS _new").union(
        after.selectExpr("*", "true AS _new")
    )
    occurrences = combined_df.groupBy(*after.columns).agg(
        expr("count_if(NOT _new) AS _before"), expr("count_if(_new) AS _after")
    )
    return occurrences.select(
        lit(name).alias("relation"),
        sum_or_zero("_before").alias("rows_before"),
        sum_or_zero("_after").alias("rows_after"),
        sum_or_zero("_after", where=col("_before") > 0).alias("rows_unchanged"),
    )
