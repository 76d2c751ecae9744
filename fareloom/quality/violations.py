"""List the records and values that fail data quality checks, and quarantine invalid trips."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, when

from fareloom.operators.joins import join_lookup
from fareloom.operators.rows import union_all
from fareloom.plans.marts import FACT_COLUMNS, FACT_DIMENSIONS
from fareloom.plans.relations import LAYER_OF, Relations, Source, resolve_relations
from fareloom.plans.staging import STAGING
from fareloom.quality.checks import AcceptedValues, Check, NotNull, Unique
from fareloom.quality.suite import PAYMENT_METHODS, STAGING_CHECKS, TRIP_STATUSES
from fareloom.storage import exists, join_path, store_table

# Each foreign key, listed at the most downstream layer that contains it.
_FOREIGN_KEYS = {
    "fct_trips": FACT_DIMENSIONS,
    "stg_payments": {"trip_id": "stg_trips"},
    "stg_driver_status_events": {"driver_id": "stg_drivers"},
}


def _filter_staging_checks(kind: type[Check], layer: str) -> list[Check]:
    return [
        c
        for c in STAGING_CHECKS
        if isinstance(c, kind) and LAYER_OF[c.relation] == layer
    ]


def _find_invalid_values(
    tables: Relations, checks: list[Check], name: str
) -> DataFrame:
    return union_all(
        check.violations(tables).selectExpr(
            f"'{check.relation}' AS relation",
            f"'{check.column}' AS column_name",
            f"{check.column} AS {name}",
            "n_records",
        )
        for check in checks
    )


def _find_invalid_cells(
    rows: DataFrame, relation: str, failure_conditions: Mapping[str, str]
) -> DataFrame:
    """Return one row per record and column that matches its failure condition, in a single pass."""
    stack_args = ", ".join(
        f"'{column}', {condition}" for column, condition in failure_conditions.items()
    )
    return (
        rows.filter(" OR ".join(failure_conditions.values()))
        .selectExpr(
            f"'{relation}' AS relation",
            f"stack({len(failure_conditions)}, {stack_args}) AS (column_name, is_faulty)",
            f"{rows.columns[0]} AS record_id",
            *failure_conditions,
        )
        .filter("is_faulty")
    )


def _with_parent_exists_flags(
    rows: DataFrame, tables: Relations, parents: Mapping[str, str]
) -> DataFrame:
    """Add ``known_<key>`` for each foreign key: true if it exists in the parent, otherwise null."""
    for key, parent in parents.items():
        rows = join_lookup(
            rows, tables[parent].selectExpr(key, f"true AS known_{key}"), [key]
        )
    return rows


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row for each null in a required column of a staged record."""
    tables = resolve_relations(spark, source)
    null_conditions = {}
    for check in _filter_staging_checks(NotNull, "staging"):
        if check.column != STAGING[check.relation].raw.key:
            null_conditions.setdefault(check.relation, {})[
                check.column
            ] = f"{check.column} IS NULL"
    return union_all(
        _find_invalid_cells(tables[name], name, null_conditions[name]).select(
            "relation", "column_name", "record_id"
        )
        for name in null_conditions
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate trip and payment ids in the raw layer, with row counts."""
    checks = _filter_staging_checks(Unique, "raw")
    return _find_invalid_values(
        resolve_relations(spark, source), checks, "repeated_value"
    )


def check_accepted_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return invalid statuses, payment methods and providers in staging, with row counts."""
    checks = _filter_staging_checks(AcceptedValues, "staging")
    return _find_invalid_values(resolve_relations(spark, source), checks, "bad_value")


def check_relationships(spark: SparkSession, source: Source) -> DataFrame:
    """Return orphaned trips, payments and events, with one row per unmatched foreign key."""
    tables = resolve_relations(spark, source)

    def find_orphans(name: str, parents: Mapping[str, str]) -> DataFrame:
        orphan_conditions = {
            key: f"({key} IS NOT NULL AND known_{key} IS NULL)" for key in parents
        }
        when_clauses = " ".join(f"WHEN '{key}' THEN {key}" for key in parents)
        flagged_df = _with_parent_exists_flags(tables[name], tables, parents)
        return _find_invalid_cells(flagged_df, name, orphan_conditions).selectExpr(
            "relation",
            "column_name",
            "record_id",
            f"CASE column_name {when_clauses} END AS missing_value",
        )

    return union_all(
        find_orphans(name, parents) for name, parents in _FOREIGN_KEYS.items()
    )


def quarantine_trips(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split the fact table into valid trips and quarantined trips with their failure reasons.

    A single write overwrites both partitions of ``screened_trips``, ``destination=clean`` and
    ``destination=quarantine``, so each trip always appears exactly once across them. A partition
    with no rows is still written as an empty table.
    """
    tables = resolve_relations(spark, source)
    status = col("trip_status")
    method = col("payment_method")
    failure_conditions = {
        "rider": isnull("known_rider_id"),
        "driver": isnull("known_driver_id"),
        "city": isnull("known_city_id"),
        "date": isnull("known_date_key"),
        "status": status.isNull() | ~status.isin(*TRIP_STATUSES),
        "method": ~method.isin(*PAYMENT_METHODS),
        "corporate": isnull("corporate_trip_flag"),
        "surge": isnull("surge_multiplier"),
    }
    reasons = concat_ws(
        ",", *(when(condition, rule) for rule, condition in failure_conditions.items())
    )
    screened_df = (
        _with_parent_exists_flags(tables["fct_trips"], tables, FACT_DIMENSIONS)
        .select(*FACT_COLUMNS, reasons.alias("reasons"))
        .selectExpr("*", "if(reasons = '', 'clean', 'quarantine') AS destination")
    )
    path = join_path(tables.output_folder(output), "screened_trips")
    stored_df = store_table(screened_df, path, partition_by=["destination"])
    for partition_path in (
        join_path(path, f"destination={name}") for name in ("clean", "quarantine")
    ):
        if not exists(spark, partition_path):
            store_table(stored_df.drop("destination").limit(0), partition_path)
    return stored_df.select("trip_id", "destination", "reasons", "net_revenue")
