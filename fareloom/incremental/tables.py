"""Incremental tables for staged records, payment totals, trip facts and driver history.

Each load contains cleaned record versions (see :meth:`Staging.clean`) and may arrive out of order.
Affected rows are recomputed with the same plans as the full build, so the results always match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from fareloom.functions.money import sum_or_zero
from fareloom.incremental.merges import SIGN, MergedTable
from fareloom.operators.joins import KeyFilter
from fareloom.operators.rows import latest_per_key
from fareloom.plans.intermediate import int_payments, int_trips
from fareloom.plans.marts import FACT_COLUMNS, with_date_key
from fareloom.plans.staging import INGESTION_ORDER, STAGING, stg_trips
from fareloom.plans.terms import is_completed
from fareloom.storage import join_path, materialize, release
from fareloom.warehouse.history import build_driver_periods, get_driver_versions

LAST_CHANGED = "last_changed_load"


def _pick_greater_row(order_by: Sequence[str]) -> Column:
    """Build a merge expression that picks the greater of ``old`` and ``new`` by ``order_by``."""
    new, old = (
        struct(*(f"{side}.{column}" for column in order_by)) for side in ("new", "old")
    )
    return when(isnull("old") | (new > old), col("new")).otherwise(col("old"))


def _update_last_changed(load_number: int, ignoring: Sequence[str] = ()) -> Column:
    """Build a merge expression that takes ``new`` but preserves ``LAST_CHANGED`` if unchanged."""
    old, new = (
        col(side).dropFields(*ignoring, LAST_CHANGED) for side in ("old", "new")
    )
    last_changed = when(old.eqNullSafe(new), col(f"old.{LAST_CHANGED}")).otherwise(
        load_number
    )
    return col("new").withField(LAST_CHANGED, last_changed)


class StagedRecords(MergedTable):
    """A staging relation, stored under its name in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        super().__init__(spark, join_path(folder, name), [STAGING[name].raw.key])
        self._order = STAGING[name].version_order

    def apply(self, load_number: int, versions: DataFrame) -> None:
        """Upsert versions that are newer than the stored ones. Nulls sort lowest."""
        self.merge(
            load_number,
            latest_per_key(versions, self.keys, self._order),
            KeyFilter(versions.select(*self.keys)),
            _pick_greater_row(self._order),
        )


class _TripPayments:
    """Staged payments, plus a narrow projection clustered by ``trip_id``."""

    _SUMMED = (
        "payment_id",
        "trip_id",
        "payment_status",
        "payment_amount",
        "payment_fee",
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._by_id = StagedRecords(spark, folder, "stg_payments")
        path = join_path(folder, "payments_by_trip")
        self._by_trip = MergedTable(spark, path, self._by_id.keys, sorted_by="trip_id")

    def apply(self, load_number: int, payments: DataFrame) -> DataFrame:
        """Apply a load and return each ``trip_id`` with an added, removed or updated payment."""
        self._by_id.apply(load_number, payments)
        changes = self._by_id.changes(load_number)
        self._by_trip.record(load_number, changes.select(*self._SUMMED, SIGN))
        return changes.select("trip_id")

    def totals(self, trip_filter: KeyFilter | None) -> DataFrame:
        """Compute ``int_payments`` for the matching trips, or for all trips if the filter is None."""
        return int_payments(self._by_trip.read(only=trip_filter))


class PaymentTotals(MergedTable):
    """The ``int_payments`` table, stored in ``folder`` alongside the payments it aggregates."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, join_path(folder, "int_payments"), ["trip_id"])
        self._payments = _TripPayments(spark, folder)

    def apply(self, load_number: int, payments: DataFrame) -> None:
        """Recompute totals for trips with a payment added, removed or updated by this load."""
        affected_ids = self._payments.apply(load_number, payments)
        trip_filter = KeyFilter(affected_ids) if self.exists else None
        self.merge(load_number, self._payments.totals(trip_filter), trip_filter)


class TripFact(MergedTable):
    """The ``fct_trips`` table, stored in ``folder`` alongside its source payments.

    Each row also has ``LAST_CHANGED`` and the ``INGESTION_ORDER`` columns. The latter let the fact
    table track current trip versions itself. A job may store a subset of ``columns``, provided it
    includes the trip columns they are derived from.
    """

    def __init__(
        self, spark: SparkSession, folder: str, columns: Sequence[str] = FACT_COLUMNS
    ):
        super().__init__(spark, join_path(folder, "fct_trips"), ["trip_id"])
        self._payments = _TripPayments(spark, folder)
        self._columns = list(
            dict.fromkeys([*self.keys, *columns, *stg_trips.version_order])
        )

    def apply(self, load_number: int, trips: DataFrame, payments: DataFrame) -> None:
        """Rebuild the trips affected by this load, directly or through a payment.

        A reassigned payment affects both its old and new trip. A payment that arrives before its
        trip is retained in the payments table. The fact table is written last, so its committed
        batches identify the completed loads.
        """
        if self.has(load_number):
            return
        if self.exists:
            # A merge reads its load several times, and each read could scan the whole raw layer.
            trips = materialize(trips)
            payments = materialize(payments)
        payment_trip_ids = self._payments.apply(load_number, payments)
        versions = _to_staging_schema(trips)
        trip_filter = None
        existing = None
        if self.exists:
            trip_filter = KeyFilter(trips.select("trip_id").union(payment_trip_ids))
            existing = materialize(self.read(only=trip_filter))
            versions = versions.union(_to_staging_schema(existing))

        latest_trips = latest_per_key(versions, self.keys, stg_trips.version_order)
        rebuilt = with_date_key(
            int_trips(latest_trips, self._payments.totals(trip_filter))
        )
        self.merge(
            load_number,
            rebuilt.select(*self._columns, lit(load_number).alias(LAST_CHANGED)),
            merged=_update_last_changed(load_number, ignoring=INGESTION_ORDER),
            current=existing,
        )
        if existing:
            release(existing, trips, payments)


class DriverHistory(MergedTable):
    """``driver_history`` with ``LAST_CHANGED``, stored in ``folder`` alongside all driver versions.

    No-op versions are retained because a late-arriving earlier version can make them real changes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        history_path, versions_path = (
            join_path(folder, name) for name in ("history", "versions")
        )
        super().__init__(spark, history_path, ["version_number", "driver_id"])
        self._versions = MergedTable(spark, versions_path, ["updated_at", "driver_id"])

    def apply(self, load_number: int, drivers_raw: DataFrame) -> None:
        """Rebuild the validity periods of drivers with a new or updated version in this load."""
        self._versions.merge(
            load_number,
            get_driver_versions(drivers_raw),
            merged=_pick_greater_row(INGESTION_ORDER),
        )
        affected_ids = self._versions.changes(load_number).select("driver_id")
        driver_filter = KeyFilter(affected_ids) if self.exists else None
        rebuilt = build_driver_periods(self._versions.read(only=driver_filter))
        updates = rebuilt.withColumn(LAST_CHANGED, lit(load_number))
        self.merge(
            load_number, updates, driver_filter, _update_last_changed(load_number)
        )


def _to_staging_schema(trips: DataFrame) -> DataFrame:
    """Project trip versions or fact rows to the ``stg_trips`` schema; missing columns are null."""
    renamed = trips.withColumnRenamed("corporate_trip_flag", "is_corporate_trip")
    select_exprs = (
        c if c in renamed.columns else f"NULL AS {c}" for c in stg_trips.columns
    )
    return renamed.selectExpr(*select_exprs, *INGESTION_ORDER)


def fact_deltas(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum signed fact changes into ``trips``, ``completed_trips`` and ``net_revenue`` deltas."""
    return changes.groupBy(*keys).agg(
        sum_or_zero(SIGN).alias("trips"),
        sum_or_zero(SIGN, where=is_completed()).alias("completed_trips"),
        sum_or_zero(expr(f"if({SIGN} > 0, net_revenue, -net_revenue)")).alias(
            "net_revenue"
        ),
    )
