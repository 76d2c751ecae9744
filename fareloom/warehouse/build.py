"""Full refresh: build ten views and the materialized star schema from six raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fareloom.functions.money import MONEY_TYPE
from fareloom.operators.rows import union_all
from fareloom.plans.relations import (
    LARGE_STAGING,
    LAYER_OF,
    LAYERS,
    Source,
    resolve_relations,
)
from fareloom.warehouse.catalog import VIEWS, Namespaces, Warehouse

# Measures whose control totals must reconcile at each step from payments to dimensions.
_CONTROL_MEASURES = {
    "int_payments": "successful_payment_amount",
    "int_trips": "net_revenue",
    "fct_trips": "net_revenue",
    "int_drivers": "driver_lifetime_trips",
    "dim_driver": "driver_lifetime_trips",
    "int_riders": "rider_lifetime_value",
    "dim_rider": "rider_lifetime_value",
}


def build_warehouse(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    namespaces: Namespaces | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Publish all fifteen relations and return their row counts and control totals.

    Everything is derived from the raw layer alone, so reruns are safe, even after an interruption.
    Readers see the previous marts until all five new ones are written. Use
    ``partition_by=["date_key"]`` for a large fact table.
    """
    tables = resolve_relations(spark, source)
    folder = tables.output_folder(output)
    warehouse = define_views(spark, tables.locations, folder, namespaces)
    warehouse.publish_marts(folder, partition_by=partition_by)
    return build_inventory(warehouse)


def define_views(
    spark: SparkSession,
    locations: Sequence[str],
    folder: str,
    namespaces: Namespaces | None,
) -> Warehouse:
    """Publish the raw layer at ``locations`` and the ten views over it. No rows are read."""
    if not locations:
        raise ValueError(
            "Views need raw tables that are stored in a folder or a catalog."
        )
    warehouse = Warehouse(spark, namespaces)
    warehouse.create_namespaces(folder)
    warehouse.publish_raw(locations)
    warehouse.publish_views()
    return warehouse


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total of each published view and mart.

    The two large staging views are read once and reused by their downstream views.
    """
    published = warehouse.sharing(*LARGE_STAGING)

    def summarize_relation(name: str) -> DataFrame:
        measure = _CONTROL_MEASURES.get(name)
        control_total = f"nvl(sum({measure}), 0)" if measure else "NULL"
        return published[name].selectExpr(
            f"'{name}' AS relation",
            f"'{LAYER_OF[name]}' AS layer",
            f"'{'view' if name in VIEWS else 'table'}' AS materialization",
            "count(1) AS row_count",
            f"CAST({control_total} AS {MONEY_TYPE}) AS control_total",
        )

    return union_all(summarize_relation(name) for name in (*VIEWS, *LAYERS["marts"]))
