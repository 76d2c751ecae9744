"""Jobs that maintain persisted tables incrementally.

Rerunning a job with the same output brings it up to date with the raw layer.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import filterfalse, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareloom import periods
from fareloom.incremental.deliveries import iter_load_batches
from fareloom.incremental.merges import SIGN, MergedTable
from fareloom.incremental.tables import DriverHistory, TripFact, fact_deltas
from fareloom.operators.rows import union_all
from fareloom.plans.relations import Relations, Source, resolve_relations
from fareloom.plans.staging import INGESTION_ORDER, stg_payments, stg_trips
from fareloom.plans.terms import is_completed, explode_by_account
from fareloom.storage import join_path

_ACCOUNT_KEYS = ("account_type", "account_id")


def _merge_loads(
    fact: TripFact, tables: Relations, folder: str, boundaries: Sequence[datetime]
) -> list[int]:
    """Merge pending loads into the fact table and return all applied load numbers."""
    initial_periods = list(pairwise([None, *boundaries, None]))
    for load_number, batch in iter_load_batches(
        tables, ["trips_raw", "payments_raw"], folder, initial_periods
    ):
        if not fact.has(load_number):
            trips = batch["trips_raw"]
            payments = batch["payments_raw"]
            fact.apply(
                load_number, stg_trips.clean(trips), stg_payments.clean(payments)
            )
    return fact.batches()


def fct_trips_incremental(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    boundaries: Sequence[datetime] = periods.LOAD_BOUNDARIES,
) -> DataFrame:
    """Merge each load into the trip fact table and return it with ``last_changed_load``.

    Loads already applied to ``output`` are skipped, and an interrupted load is resumed.
    """
    tables = resolve_relations(spark, source)
    folder = join_path(tables.output_folder(output), "incremental_fact")
    fact = TripFact(spark, folder)
    _merge_loads(fact, tables, folder, boundaries)
    return fact.read().drop(*INGESTION_ORDER)


def lifetime_metrics_incremental(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    boundaries: Sequence[datetime] = periods.LOAD_BOUNDARIES,
) -> DataFrame:
    """Update rider and driver lifetime totals and return the totals changed by each load.

    Totals are adjusted by the difference between the fact rows a load adds and those it retracts,
    so an account's earlier trips are never rescanned and a correction can decrease a total.
    """
    tables = resolve_relations(spark, source)
    folder = join_path(tables.output_folder(output), "lifetime_metrics")
    fact = TripFact(
        spark, folder, ["rider_id", "driver_id", "trip_status", "net_revenue"]
    )
    totals = MergedTable(spark, join_path(folder, "totals"), _ACCOUNT_KEYS)

    for load_number in filterfalse(
        totals.has, _merge_loads(fact, tables, folder, boundaries)
    ):
        completed = explode_by_account(fact.changes(load_number).filter(is_completed()))
        totals.accumulate(
            load_number, fact_deltas(completed, _ACCOUNT_KEYS).drop("trips")
        )

    return union_all(
        totals.changes(load_number)
        .filter(col(SIGN) > 0)
        .selectExpr(f"{load_number} AS load_number", f"* EXCEPT ({SIGN})")
        for load_number in totals.batches()
    )


def driver_history_incremental(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    delayed_from: datetime = periods.PREVIOUS_QUARTER_START,
    delayed_until: datetime = periods.YEAR_START,
) -> DataFrame:
    """Update the driver history and return it with each period's ``last_changed_load``.

    Rows extracted in ``[delayed_from, delayed_until)`` form the last load of the initial backfill.
    Like any late-arriving version, they can split, shift, delete or renumber existing periods.
    """
    tables = resolve_relations(spark, source)
    folder = join_path(tables.output_folder(output), "incremental_driver_history")
    history = DriverHistory(spark, folder)
    initial_periods = [
        (None, delayed_from),
        (delayed_until, None),
        (delayed_from, delayed_until),
    ]
    for load_number, batch in iter_load_batches(
        tables, ["drivers_raw"], folder, initial_periods
    ):
        if not history.has(load_number):
            history.apply(load_number, batch["drivers_raw"])
    return history.read()
