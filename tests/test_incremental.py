"""Tests for incremental loads: idempotency, failure recovery, late data and corrections."""

import random
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from fareloom.incremental import merges
from fareloom.incremental.loads import (
    driver_history_incremental,
    fct_trips_incremental,
    lifetime_metrics_incremental,
)
from fareloom.incremental.merges import SIGN, MergedTable
from fareloom.incremental.restatement import fct_trips_backfill, fct_trips_changes
from fareloom.incremental.tables import TripFact
from fareloom.operators.joins import KeyFilter
from fareloom.plans.staging import stg_payments, stg_trips
from fareloom.sources.schemas import MESSAGE_ID, EXTRACTED_AT
from fareloom.storage import get_checkpoint_folder
from tests.samples import (
    add_file,
    at,
    driver,
    make_in_memory_relations,
    payment,
    trip,
    write_tables,
)
from tests.support import (
    Interrupted,
    assert_same_rows,
    run_reference_sql,
    inject_failure,
    values,
    collect_task_metrics,
)

SECOND_LOAD = "2025-03-01T00:00"
THIRD_LOAD = "2025-03-25T00:00"
KEY_VALUE_SCHEMA = "key long, value long"


def inject_write_failure(monkeypatch, folder):
    inject_failure(
        monkeypatch, merges, "store_table", lambda _, path, options: folder in path
    )


def test_merged_table_matches_reference_dict_across_snapshots(spark, output):
    rng, expected = random.Random(5), {}
    for batch in range(6):
        affected_keys = rng.sample([None, 1, 2, 3, 4, 5], 4)
        upserts = {key: rng.choice([None, 7]) for key in affected_keys[:3]}
        table = MergedTable(spark, output, ["key"], snapshot_every=2)
        key_filter = KeyFilter(
            spark.createDataFrame([(key,) for key in affected_keys], "key long")
        )
        table.merge(
            batch,
            spark.createDataFrame(list(upserts.items()), KEY_VALUE_SCHEMA),
            key_filter,
        )

        before = set(expected.items())
        expected.pop(affected_keys[3], None)
        expected.update(upserts)
        after = set(expected.items())
        assert Counter(values(table.read(), "key", "value")) == Counter(after)
        assert Counter(values(table.changes(batch), "key", "value", SIGN)) == Counter(
            (*row, 1 if row in after else -1) for row in before ^ after
        )
    assert len(list(Path(output).glob("snapshot-*"))) == 2


def test_replayed_and_partially_written_batches_are_ignored(spark, output):
    table = MergedTable(spark, output, ["key"])
    deltas = spark.createDataFrame([(1, 5)], KEY_VALUE_SCHEMA)
    for batch in (1, 3, 3, 1):
        table.accumulate(batch, deltas)
    partial_batch_dir = Path(output, "changes-00000004")
    partial_batch_dir.mkdir()
    (partial_batch_dir / "part-0.parquet").write_text(
        "made-up remains of an interrupted write"
    )

    assert values(table.read(), "key", "value") == [(1, 10)]
    assert values(table.changes(3), SIGN, "value") == [(-1, 5), (1, 10)]
    with pytest.raises(ValueError, match="cannot follow"):
        table.accumulate(2, deltas)
    table.accumulate(
        4, spark.createDataFrame([(1, -10)], KEY_VALUE_SCHEMA), remove_at_zero="value"
    )
    assert table.read().isEmpty()


@pytest.fixture
def corrections(spark):
    """Six trips, one per rider, each covering a different late-arriving data scenario."""
    trips = [
        *(trip(n, rider_id=n, driver_id=None) for n in (1, 2, 3, 5, 6)),
        trip(4, SECOND_LOAD, rider_id=4, driver_id=None),
        trip(5, SECOND_LOAD, rider_id=5, driver_id=None, status=" COMPLETED"),
        trip(
            5, THIRD_LOAD, rider_id=5, status="requested", updated_at="2024-06-01T10:00"
        ),
        trip(6, THIRD_LOAD, rider_id=6, status="cancelled"),
    ]
    payments = [
        payment(10, 1, SECOND_LOAD),
        payment(20, 2),
        payment(20, 3, THIRD_LOAD),
        payment(40, 4),
    ]
    return make_in_memory_relations(spark, trips_raw=trips, payments_raw=payments)


def test_late_and_reassigned_payments_are_applied_after_failure(
    spark, corrections, output, monkeypatch
):
    inject_write_failure(monkeypatch, "fct_trips/changes-00000002")
    with pytest.raises(Interrupted):
        fct_trips_incremental(spark, corrections, output)
    fct_trips_incremental(spark, corrections, output)
    files = set(Path(output).rglob("*.parquet"))

    fact = fct_trips_incremental(spark, corrections, output)
    assert set(Path(output).rglob("*.parquet")) == files
    assert values(
        fact, "trip_id", "trip_status", "net_revenue", "last_changed_load"
    ) == [
        (1, "completed", 19, 2),
        (2, "completed", 0, 3),
        (3, "completed", 19, 3),
        (4, "completed", 19, 2),
        (5, "completed", 0, 1),
        (6, "cancelled", 0, 3),
    ]


def test_corrections_retract_from_lifetime_totals(
    spark, corrections, output, monkeypatch
):
    inject_write_failure(monkeypatch, "totals/changes-00000002")
    with pytest.raises(Interrupted):
        lifetime_metrics_incremental(spark, corrections, output)
    totals = lifetime_metrics_incremental(spark, corrections, output).filter(
        "load_number > 1"
    )
    assert values(
        totals, "load_number", "account_id", "completed_trips", "net_revenue"
    ) == [
        (2, 1, 1, 19),
        (2, 4, 1, 19),
        (3, 2, 1, 0),
        (3, 3, 1, 19),
        (3, 6, 0, 0),
    ]


def test_rerun_catches_up_with_raw_layer(spark, output):
    def run_load(**raw_tables):
        fact = fct_trips_incremental(
            spark, make_in_memory_relations(spark, **raw_tables), output, boundaries=[]
        )
        return values(fact, "trip_id", "net_revenue", "last_changed_load")

    trips = [trip(1), trip(2, THIRD_LOAD)]
    payments = [payment(10, 1)]
    assert run_load(trips_raw=trips, payments_raw=payments) == [(1, 19, 1), (2, 0, 1)]

    # The payments table was lagging, so its new row is older than the latest trip.
    payments.append(payment(20, 2, SECOND_LOAD))
    assert run_load(trips_raw=trips, payments_raw=payments) == [(1, 19, 1), (2, 19, 2)]


def test_rows_arriving_between_failure_and_restart_are_loaded(
    spark, output, monkeypatch
):
    inject_write_failure(monkeypatch, "changes-00000002")
    with pytest.raises(Interrupted):
        fct_trips_incremental(
            spark, make_in_memory_relations(spark, trips_raw=[trip(1)]), output
        )
    fact = fct_trips_incremental(
        spark, make_in_memory_relations(spark, trips_raw=[trip(1), trip(2)]), output
    )
    assert values(fact, "trip_id", "last_changed_load") == [(1, 1), (2, 4)]


def test_highest_message_id_breaks_ties_regardless_of_load_order(spark, output):
    def stage_row(row, table, message_id):
        raw_df = make_in_memory_relations(spark, **{table.raw.name: [row]})[
            table.raw.name
        ]
        return table.clean(
            raw_df.withColumn(MESSAGE_ID, lit(message_id).cast("bigint"))
        )

    fact = TripFact(spark, output)
    for load_number, message_id in enumerate([None, 9, 4]):
        fact.apply(
            load_number,
            stage_row(trip(1, city_id=message_id), stg_trips, message_id),
            stage_row(
                payment(1, 1, fee=str(message_id or 0)), stg_payments, message_id
            ),
        )
    assert values(fact.read(), "city_id", "net_revenue", "last_changed_load") == [
        (9, 11, 1)
    ]


@pytest.mark.parametrize("range_is_small", [True, False])
def test_backfill_restates_trips_moved_into_or_out_of_range(
    spark, output, monkeypatch, range_is_small
):
    monkeypatch.setattr(KeyFilter, "is_small", range_is_small)
    in_range = "2024-06-30T23:59:59.999999"
    out_of_range = "2024-07-01T00:00"
    trips = [
        *(
            trip(1, requested_at=in_range),
            trip(1, SECOND_LOAD, requested_at=out_of_range),
        ),
        *(
            trip(2, requested_at=out_of_range),
            trip(2, SECOND_LOAD, requested_at=in_range),
        ),
        *(trip(3, requested_at=out_of_range), trip(3, SECOND_LOAD, requested_at=None)),
        trip(4, SECOND_LOAD, requested_at=out_of_range),
    ]
    payments = [
        payment(10, 1),
        payment(10, 3, SECOND_LOAD),
        payment(20, 2, SECOND_LOAD),
    ]
    tables = make_in_memory_relations(spark, trips_raw=trips, payments_raw=payments)
    for _ in range(2):
        fact = fct_trips_backfill(
            spark, tables, output, date(2024, 6, 1), date(2024, 6, 30)
        )
        assert values(fact, "trip_id", "date_key", "net_revenue", "restated") == [
            (1, 20240701, 0, True),
            (2, 20240630, 19, True),
            (3, 20240701, 0, False),
        ]


@pytest.fixture
def odd_rows(tmp_path):
    """Synthetic rows with null IDs, dates and strings across all loads, each delivered twice."""
    november = "2024-11-01T00:00"
    trips = [
        *(
            trip(None, extracted_at, requested_at=november)
            for extracted_at in (november, SECOND_LOAD, THIRD_LOAD)
        ),
        *(
            trip(1, requested_at=november),
            trip(1, SECOND_LOAD, requested_at=None, status=None),
        ),
        *(
            trip(2, requested_at=None),
            trip(2, THIRD_LOAD, requested_at=november, vehicle_id=""),
        ),
        *(trip(3, requested_at=november, updated_at=None), trip(3, november)),
        trip(4, SECOND_LOAD, requested_at=november),
    ]
    payments = [
        *(payment(None, 1), payment(None, 2, SECOND_LOAD)),
        *(payment(10, 1), payment(10, None, SECOND_LOAD)),
        *(payment(20, None), payment(20, 2, THIRD_LOAD)),
        *(payment(30, 3, SECOND_LOAD), payment(40, 4, THIRD_LOAD, payment_status=None)),
    ]
    return write_tables(
        tmp_path / "odd", trips_raw=trips * 2, payments_raw=payments * 2
    )


@pytest.mark.parametrize("range_is_small", [True, False])
def test_backfill_handles_nulls_and_duplicates(
    spark, odd_rows, monkeypatch, range_is_small
):
    monkeypatch.setattr(KeyFilter, "is_small", range_is_small)
    assert_same_rows(
        fct_trips_backfill(spark, odd_rows),
        run_reference_sql("fct_trips_backfill", odd_rows),
    )


def test_backfill_computes_affected_ids_and_joins_closed_fact_once(spark, tmp_path):
    """Staging removes the duplicates, so nearly all rows read come from raw table scans."""
    num_duplicates = 20_000
    raw = write_tables(
        tmp_path / "raw",
        trips_raw=[trip(1)] * num_duplicates
        + [trip(2, requested_at="2024-11-01T00:00")],
        payments_raw=[payment(1, 1)] * num_duplicates + [payment(2, 2)],
    )
    metrics = collect_task_metrics(spark, lambda: fct_trips_backfill(spark, raw))
    # Three scans per table: for the closed fact table, the IDs in range, and those IDs' rows.
    assert metrics["read"] // num_duplicates <= 6
    assert metrics["fetched"] <= metrics["shuffled"]


@pytest.mark.parametrize("news_is_small", [True, False])
def test_reports_inserts_and_updates_since_period_close(
    spark, corrections, monkeypatch, news_is_small
):
    monkeypatch.setattr(KeyFilter, "is_small", news_is_small)
    changes = fct_trips_changes(spark, corrections)
    revenue_columns = "net_revenue,successful_payment_amount,successful_payment_fee"
    assert values(changes, *changes.columns) == [
        (1, "updated", revenue_columns, 20240601, 20240601, 19),
        (2, "updated", revenue_columns, 20240601, 20240601, -19),
        (3, "updated", revenue_columns, 20240601, 20240601, 19),
        (4, "inserted", None, None, 20240601, 19),
        (6, "updated", "driver_id,trip_status", 20240601, 20240601, 0),
    ]


def test_late_files_with_old_timestamps_are_merged(spark, tmp_path, output):
    raw = write_tables(
        tmp_path / "raw lake",
        trips_raw=[trip(1, THIRD_LOAD)],
        payments_raw=[payment(1, 1, THIRD_LOAD)],
    )
    for _ in range(2):
        fact = fct_trips_incremental(spark, raw, output, boundaries=[])
        totals = lifetime_metrics_incremental(spark, raw, output, boundaries=[])
        assert_same_rows(
            fact.drop("last_changed_load"), run_reference_sql("fct_trips", raw)
        )
        add_file(raw, "trips_raw", [trip(2)])
        add_file(raw, "payments_raw", [payment(2, 2)])
    rider_totals = totals.filter("account_type = 'rider'")
    assert values(rider_totals, "load_number", "net_revenue") == [(1, 19), (2, 38)]


def test_rows_read_by_small_load_do_not_scale_with_table_size(spark, tmp_path):
    sample = make_in_memory_relations(
        spark, trips_raw=[trip(0)], payments_raw=[payment(0, 0)]
    )

    def make_batch(ids_sql, extracted_at):
        def replicate_sample(name):
            df = sample[name].withColumn("trip_id", expr(f"explode({ids_sql})"))
            return df.withColumn(EXTRACTED_AT, lit(at(extracted_at)))

        # Payment IDs are uncorrelated with trip IDs, so lookups on both keys must be pruned.
        payments = replicate_sample("payments_raw").withColumn(
            "payment_id", xxhash64("trip_id")
        )
        return stg_trips.clean(replicate_sample("trips_raw")), stg_payments.clean(
            payments
        )

    def measure_rows_read(size):
        fact = TripFact(spark, str(tmp_path / str(size)))
        fact.apply(1, *make_batch(f"sequence(1L, {size})", SECOND_LOAD))
        updates = make_batch(f"array(7L, {size // 2}, {size + 1})", THIRD_LOAD)
        return collect_task_metrics(spark, lambda: fact.apply(2, *updates))["read"]

    assert 0 < measure_rows_read(200_000) <= 1.25 * measure_rows_read(20_000) < 10_000


def test_each_load_scans_each_raw_table_once(spark, tmp_path):
    """All loads share a Parquet page, and the first load's duplicates dominate the rows read."""
    num_duplicates = 10_000
    raw = write_tables(
        tmp_path / "raw",
        trips_raw=[trip(2, SECOND_LOAD), trip(3, THIRD_LOAD)]
        + [trip(1)] * num_duplicates,
        payments_raw=[payment(2, 1, SECOND_LOAD), payment(3, 2, THIRD_LOAD)]
        + [payment(1, 1)] * num_duplicates,
    )
    scratch_dir = Path(
        get_checkpoint_folder(spark).removeprefix("file:"), "fareloom-scratch"
    )
    existing_paths = set(scratch_dir.glob("*"))

    assert (
        collect_task_metrics(spark, lambda: fct_trips_incremental(spark, raw))["read"]
        // num_duplicates
        <= 6
    )
    assert set(scratch_dir.iterdir()) == existing_paths


def test_incremental_loads_handle_nulls_and_duplicates(spark, odd_rows):
    fact = fct_trips_incremental(spark, odd_rows)
    assert_same_rows(fact, run_reference_sql("fct_trips_incremental", odd_rows))


def test_snapshot_does_not_rewrite_large_base(spark, output):
    def merge_batch(batch, rows, affected_keys):
        key_filter = KeyFilter(
            spark.createDataFrame([(key,) for key in affected_keys], "key long")
        )
        writer = MergedTable(spark, output, ["key"], snapshot_every=2)
        writer.merge(batch, spark.createDataFrame(rows, KEY_VALUE_SCHEMA), key_filter)

    table = MergedTable(spark, output, ["key"])
    base_df = spark.range(50_000).selectExpr("id AS key", "id AS value")
    MergedTable(spark, output, ["key"]).merge(1, base_df)
    merge_batch(2, [(1, -1), (-5, -5)], [1, 2])
    merge_batch(3, [(1, -2)], [1, -5])
    merge_batch(4, [(3, -3)], [3])

    assert spark.read.parquet(f"{output}/snapshot-00000004").count() == 5
    assert values(table.read().filter("key < 5"), "value") == [(-3,), (-2,), (0,), (4,)]
    old_values_filter = KeyFilter(spark.range(-1, 4).toDF("value"))
    assert values(table.read(only=old_values_filter), "key") == [(0,)]


def test_late_version_splits_shifts_and_removes_validity_periods(
    spark, output, monkeypatch
):
    first_load = "2024-09-30T23:59"
    second_load = "2025-01-01T00:00"
    late_load = "2024-10-01T00:00"

    def make_version(driver_id, extracted_at, month, city_id):
        return driver(
            driver_id,
            extracted_at,
            updated_at=f"2024-{month:02}-01T00:00",
            city_id=city_id,
        )

    drivers = [
        *(
            make_version(1, first_load, 1, 7),
            make_version(1, second_load, 3, 7),
            make_version(1, late_load, 2, 8),
        ),
        *(make_version(2, first_load, 2, 7), make_version(2, late_load, 1, 7)),
        *(
            make_version(3, first_load, 1, 7),
            make_version(3, second_load, 2, 8),
            make_version(3, late_load, 1, 8),
        ),
        *(make_version(4, second_load, 1, None), make_version(4, late_load, 1, 8)),
        make_version(5, first_load, 1, 7),
    ]
    inject_write_failure(monkeypatch, "/history/changes-00000003")
    with pytest.raises(Interrupted):
        driver_history_incremental(
            spark, make_in_memory_relations(spark, drivers_raw=drivers), output
        )
    history = driver_history_incremental(
        spark, make_in_memory_relations(spark, drivers_raw=drivers), output
    )
    with_months = history.selectExpr(
        "*", "month(valid_from) AS since", "month(valid_to) AS until"
    )
    assert values(
        with_months, "driver_id", "since", "until", "city_id", "last_changed_load"
    ) == [
        (1, 1, 2, 7, 3),
        (1, 2, 3, 8, 3),
        (1, 3, None, 7, 3),
        (2, 1, None, 7, 3),
        (3, 1, None, 8, 3),
        (4, 1, None, None, 2),
        (5, 1, None, 7, 1),
    ]


def test_incremental_driver_history_matches_full_refresh(awkward_spark, hostile):
    history = driver_history_incremental(awkward_spark, hostile).drop(
        "last_changed_load"
    )
    assert_same_rows(history, run_reference_sql("driver_history", hostile))
