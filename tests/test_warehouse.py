"""Tests for publishing, the scheduled warehouse run and table maintenance."""

import json
import re
from datetime import date
from pathlib import Path

import pytest

from fareloom import Relations
from fareloom.analytics.revenue.pricing import surge_impact
from fareloom.plans.relations import LAYERS
from fareloom.plans.staging import STAGING
from fareloom.quality.reports import quality_report
from fareloom.warehouse import auditing, releases, run
from fareloom.warehouse.auditing import audited_release
from fareloom.warehouse.build import build_warehouse, define_views, build_inventory
from fareloom.warehouse.catalog import Warehouse
from fareloom.warehouse.compaction import compact_raw
from fareloom.warehouse.erasure import erase_dormant_riders
from fareloom.warehouse.export import export_trips_wide
from fareloom.warehouse.releases import Release
from fareloom.warehouse.run import STAGES, warehouse_run
from tests.samples import (
    add_file,
    city,
    driver,
    make_in_memory_relations,
    make_message,
    payment,
    rider,
    trip,
    write_tables,
)
from tests.support import (
    Interrupted,
    assert_same_rows,
    run_reference_sql,
    get_final_plan,
    inject_failure,
    values,
    single_partition_session,
    collect_task_metrics,
)

EMITTED_AT = "2025-04-11T00:30"


def namespaces(prefix):
    return {layer: f"{prefix}_{layer}" for layer in LAYERS}


def test_namespaces_are_trimmed_unprefixed_and_have_defaults(spark):
    warehouse = Warehouse(spark, {"marts": " finance\n", "staging": None})
    assert warehouse.name_of("fct_trips") == "`finance`.fct_trips"
    assert warehouse.name_of("stg_trips") == "`rides_staging`.stg_trips"
    with pytest.raises(ValueError, match="Unknown layers: mart"):
        Warehouse(spark, {"mart": "finance"})


def test_views_reflect_new_raw_data_but_marts_require_rebuild(spark, tmp_path, output):
    raw_path = write_tables(tmp_path / "raw", trips_raw=[trip(1)])
    build_warehouse(spark, raw_path, output, namespaces("live"))
    warehouse = Warehouse(spark, namespaces("live"))

    add_file(raw_path, "payments_raw", [payment(1, 1)])
    warehouse.refresh_raw()
    assert values(
        spark.sql("SELECT * FROM live_intermediate.int_trips"), "net_revenue"
    ) == [(19,)]
    assert values(surge_impact(spark, warehouse), "net_revenue") == [(0,)]

    build_warehouse(spark, raw_path, output, namespaces("live"))
    assert values(spark.sql("SELECT * FROM live_marts.fct_trips"), "net_revenue") == [
        (19,)
    ]


def test_job_cannot_overwrite_its_published_input_tables(spark, tmp_path, output):
    raw_path = write_tables(tmp_path / "data lake" / "compact")
    warehouse = define_views(spark, [raw_path], output, namespaces("guarded"))
    with pytest.raises(ValueError, match="holds the input"):
        compact_raw(spark, warehouse, str(tmp_path / "data lake"))


def test_date_filter_prunes_fact_table_partitions(spark, tmp_path, output):
    trips = [
        trip(1),
        trip(2, requested_at="2024-06-02T00:00"),
        trip(3, requested_at=None),
    ]
    raw_path = write_tables(tmp_path / "raw", trips_raw=trips)
    build_warehouse(
        spark, raw_path, output, namespaces("daily"), partition_by=["date_key"]
    )

    fact_df = spark.table("daily_marts.fct_trips")
    assert values(fact_df, "trip_id", "date_key") == [
        (1, 20240601),
        (2, 20240602),
        (3, None),
    ]
    single_day_plan = get_final_plan(fact_df.filter("date_key = 20240602"))
    assert re.search(r"PartitionFilters: \[[^\]]*20240602", single_day_plan)


def test_publish_does_not_drop_managed_table_with_same_name(spark, empty, output):
    spark.sql("CREATE NAMESPACE taken_marts")
    spark.range(3).write.saveAsTable("taken_marts.dim_city")
    with pytest.raises(ValueError, match="no external table"):
        define_views(spark, (empty,), output, namespaces("taken")).publish_marts(output)
    assert spark.table("taken_marts.dim_city").count() == 3


@pytest.fixture
def waiting(tmp_path):
    """Write raw tables and a pending feed in which all versions of trip 1 tie on timestamps."""

    def make_trip_version(city_id):
        return {"trip_id": 1, "city_id": city_id, "updated_at": "2024-06-01T10:25:00Z"}

    return write_tables(
        tmp_path / "input",
        trips_raw=[trip(1, EMITTED_AT, city_id=9), trip(2)],
        extract_feed=[
            make_message(-7, "trips_raw", make_trip_version(3), EMITTED_AT),
            make_message(-5, "trips_raw", make_trip_version(2), EMITTED_AT),
            make_message(1, "trips_raw", {"trip_id": 3}, EMITTED_AT),
            make_message(2, "trips_raw", {"trip_id": 4, "city_id": "n/a"}, EMITTED_AT),
            make_message(3, "payments_raw", payment(1, 2, created_at=None), EMITTED_AT),
        ],
    )


def test_run_resumes_after_failure_at_each_stage(spark, waiting, output, monkeypatch):
    input_snapshot = {
        path: path.read_bytes() for path in Path(waiting).rglob("*.parquet")
    }

    def read_outcomes():
        records = [
            json.loads(path.read_text())
            for path in Path(output, "runs").rglob("*.json")
        ]
        return {record["stage"]: record["outcome"] for record in records}

    for i, step in enumerate(["land_feed", "_check_freshness", "_build", "_test"]):
        inject_failure(monkeypatch, run, step, lambda *_: True)
        with pytest.raises(Interrupted):
            warehouse_run(spark, waiting, output, namespaces=namespaces("stopped"))
        assert read_outcomes() == {
            **dict.fromkeys(STAGES[:i], "succeeded"),
            STAGES[i]: "failed",
        }
    mart_files = set(Path(output, "marts").rglob("*.parquet"))

    # Use different namespaces to simulate the empty catalog of a new session.
    fact_df = warehouse_run(spark, waiting, output, namespaces=namespaces("resumed"))
    expected = [(1, 2, 0), (2, 1, 19), (3, None, 0)]
    assert values(fact_df, "trip_id", "city_id", "net_revenue") == expected
    assert read_outcomes() == dict.fromkeys(STAGES, "succeeded")
    assert set(Path(output, "marts").rglob("*.parquet")) == mart_files
    assert spark.read.parquet(f"{output}/reports/quality_report").count() == 85
    freshness_df = spark.read.parquet(f"{output}/reports/source_freshness")
    fresh_tables = values(freshness_df.filter("status = 'pass'"), "table_name")
    assert fresh_tables == [("payments_raw",), ("trips_raw",)]

    rerun_df = warehouse_run(spark, waiting, output, namespaces=namespaces("resumed"))
    assert values(rerun_df, "trip_id", "city_id", "net_revenue") == expected
    assert spark.table("resumed_raw.trips_raw").count() == 5
    assert {
        path: path.read_bytes() for path in Path(waiting).rglob("*.parquet")
    } == input_snapshot


def test_run_checks_built_relations_without_recomputing_them(spark, tmp_path, output):
    num_rows = 5_000
    raw_path = write_tables(
        tmp_path / "raw",
        trips_raw=[trip(i) for i in range(num_rows)],
        payments_raw=[payment(i, i) for i in range(num_rows)],
    )
    metrics = collect_task_metrics(
        spark,
        lambda: warehouse_run(spark, raw_path, output, namespaces=namespaces("few")),
    )
    # Allow two scans of the date dimension, eight of trips and six of payments across all layers.
    assert (
        metrics["read"] - 2 * spark.table("few_marts.dim_date").count()
    ) // num_rows <= 14


def test_run_reports_view_check_failures_for_nulls_and_duplicates(
    spark, hostile, tmp_path
):
    output = str(tmp_path / "run")
    layer_namespaces = namespaces("odd")
    warehouse_run(spark, hostile, output, namespaces=layer_namespaces)
    report_df = spark.read.parquet(f"{output}/reports/quality_report")
    assert not report_df.filter("relation = 'int_trips' AND status = 'fail'").isEmpty()
    assert_same_rows(
        report_df, quality_report(spark, Warehouse(spark, layer_namespaces))
    )


def test_run_resumed_after_build_checks_current_view_data(
    spark, waiting, output, monkeypatch
):
    inject_failure(monkeypatch, run, "_test", lambda *_: True)
    with pytest.raises(Interrupted):
        warehouse_run(spark, waiting, output, namespaces=namespaces("grown"))
    add_file(waiting, "trips_raw", [trip(7, rider_id=None)])
    warehouse_run(spark, waiting, output, namespaces=namespaces("grown"))

    report_df = spark.read.parquet(f"{output}/reports/quality_report")
    rider_checks_df = report_df.filter(
        "column_name = 'rider_id' AND check_name = 'not_null'"
    )
    assert values(rider_checks_df.filter("failures > 0"), "relation", "failures") == [
        ("fct_trips", 2),
        ("int_trips", 3),
        ("stg_trips", 3),
    ]


def test_attach_marts_runs_no_tasks_after_partitioning_change(spark, waiting, output):
    warehouse = define_views(spark, [waiting], output, namespaces("moved"))
    warehouse.publish_marts(output, partition_by=["date_key"])
    warehouse.publish_marts(output)
    assert (
        collect_task_metrics(spark, lambda: warehouse.attach_marts(output))["tasks"]
        == 0
    )
    assert values(warehouse["fct_trips"], "trip_id", "date_key") == [
        (1, 20240601),
        (2, 20240601),
    ]


def test_export_partitions_by_month_and_removes_stale_partitions(spark, output):
    def export_partitions(*trips):
        export_trips_wide(
            spark, make_in_memory_relations(spark, trips_raw=trips), output
        )
        return sorted(
            path.name for path in Path(output, "trips_wide").glob("trip_month=*")
        )

    undated_trip = trip(2, requested_at=None)
    assert export_partitions(trip(1), undated_trip) == [
        "trip_month=2024-06",
        "trip_month=unknown",
    ]
    assert export_partitions(trip(1, requested_at="2024-07-01T00:00")) == [
        "trip_month=2024-07"
    ]


def test_compaction_preserves_raw_rows_and_staging_results(spark, hostile, output):
    compact_raw(spark, hostile, output)
    original = Relations(spark, hostile)
    recombined = Relations(spark, f"{output}/compact", f"{output}/archive")
    for name, staging in STAGING.items():
        assert_same_rows(recombined[staging.raw.name], original[staging.raw.name])
        assert_same_rows(
            Relations(spark, f"{output}/compact")[name],
            run_reference_sql(name, hostile),
        )


def test_compaction_shuffles_each_row_once_plus_marker_overhead(
    spark, tmp_path, output
):
    versions = [
        trip(i, f"2024-06-{day:02}T00:00") for i in range(100) for day in range(1, 21)
    ]
    raw_path = write_tables(tmp_path / "raw", trips_raw=versions)
    assert (
        collect_task_metrics(spark, lambda: compact_raw(spark, raw_path, output))[
            "shuffled"
        ]
        <= 2_000 + 200
    )


def test_failed_build_leaves_all_marts_unchanged(spark, tmp_path, output, monkeypatch):
    def make_raw_records(record_id):
        factories = {"trips": trip, "cities": city, "drivers": driver, "riders": rider}
        return {
            f"{name}_raw": [factory(record_id)] for name, factory in factories.items()
        }

    def count_mart_rows():
        return [spark.table(f"safe_marts.{name}").count() for name in LAYERS["marts"]]

    raw_path = write_tables(tmp_path / "raw", **make_raw_records(1))
    warehouse = define_views(spark, [raw_path], output, namespaces("safe"))
    warehouse.publish_marts(output)
    write_tables(raw_path, **make_raw_records(2))
    warehouse.refresh_raw()
    for mart in ("fct_trips", "dim_rider"):
        inject_failure(
            monkeypatch, releases, "store_mart", lambda _, path, __, m=mart: m in path
        )
        with pytest.raises(Interrupted):
            warehouse.publish_marts(output)
        assert count_mart_rows() == [1, 1, 1, 3652, 1]
    warehouse.publish_marts(output)
    assert count_mart_rows() == [2, 2, 2, 3652, 2]


def test_reports_and_exports_stage_trips_and_payments_once(spark, tmp_path, output):
    """Staging deduplicates the input, so nearly all rows read come from raw table scans."""
    num_rows = 20_000
    raw_path = write_tables(
        tmp_path / "raw",
        trips_raw=[trip(1)] * num_rows,
        payments_raw=[payment(1, 1)] * num_rows,
    )

    def count_scans(job):
        return collect_task_metrics(spark, lambda: job().collect())["read"] // num_rows

    warehouse = define_views(spark, [raw_path], output, namespaces("once"))
    warehouse.publish_marts(output)
    assert count_scans(lambda: build_inventory(warehouse)) == 2
    assert count_scans(lambda: export_trips_wide(spark, raw_path, output)) == 2
    # Quality checks on the raw IDs require one extra scan of each table.
    assert count_scans(lambda: quality_report(spark, raw_path, output)) == 4
    assert (
        count_scans(lambda: quality_report(spark, warehouse, str(tmp_path / "report")))
        == 4
    )


def test_run_scales_quality_check_tasks_with_source_file_size(
    spark, tmp_path, output, monkeypatch
):
    raw_path = write_tables(
        tmp_path / "raw", trips_raw=[trip(i) for i in range(20_000)]
    )
    bytes_per_task = (
        tmp_path / "raw" / "trips_raw" / "part-000.parquet"
    ).stat().st_size // 16
    monkeypatch.setattr("fareloom.quality.checks.INPUT_BYTES_PER_TASK", bytes_per_task)

    def run_pipeline():
        assert (
            warehouse_run(
                spark, raw_path, output, namespaces=namespaces("sized")
            ).count()
            == 20_000
        )

    assert collect_task_metrics(spark, run_pipeline)["most_tasks"] > 32


def test_build_parallelism_scales_with_input_size(spark, tmp_path, output, monkeypatch):
    raw_path = write_tables(tmp_path / "raw", trips_raw=[trip(i) for i in range(5_000)])
    bytes_per_task = (
        tmp_path / "raw" / "trips_raw" / "part-000.parquet"
    ).stat().st_size // 8
    monkeypatch.setattr("fareloom.session.STORED_BYTES_PER_TASK", bytes_per_task)
    session = single_partition_session(spark)
    original_conf = session.conf.getAll

    release = Release.upcoming(session, output)
    release.store(Relations(session, raw_path))

    fact_df = release.marts()["fct_trips"]
    assert fact_df.count() == 5_000 and len(fact_df.inputFiles()) >= 8
    assert session.conf.getAll == original_conf


def test_release_is_blocked_only_above_tolerance_and_not_reevaluated(
    spark, output, monkeypatch
):
    """One of the first 100 trips has an unknown rider, and a second rider is loaded in February."""
    february = "2025-02-01T00:00"
    trips = [trip(i, rider_id=1 if i else 9) for i in range(100)]
    trips.append(trip(100, february, rider_id=2))
    relations = make_in_memory_relations(
        spark,
        trips_raw=trips,
        riders_raw=[rider(1), rider(2, february)],
        drivers_raw=[driver(1)],
        cities_raw=[city(1)],
    )
    inject_failure(
        monkeypatch, auditing, "store_table", lambda _, path: path.endswith("3/audit")
    )
    with pytest.raises(Interrupted):
        audited_release(spark, relations, output)
    assert Release.live(spark, output).marts()["fct_trips"].count() == 100

    # The second release is not re-evaluated, even though it would pass with the new tolerance.
    decisions_df = audited_release(spark, relations, output, tolerance=1)
    actual_df = decisions_df.filter("relation IN ('fct_trips', 'dim_rider')")
    assert values(actual_df, *decisions_df.columns) == [
        (1, "dim_rider", 1, 0, True, 1, 1),
        (1, "fct_trips", 100, 0, True, 1, 100),
        (2, "dim_rider", 1, 0, False, 1, 1),
        (2, "fct_trips", 101, 1, False, 1, 100),
        (3, "dim_rider", 2, 0, True, 3, 2),
        (3, "fct_trips", 101, 0, True, 3, 101),
    ]
    assert spark.read.parquet(Release(spark, output, 2).path("audit")).count() == 18


def test_erasure_unlinks_dormant_riders_and_keeps_their_revenue(spark, output):
    before_cutoff = "2024-03-31T23:59:59.999999"
    cutoff = "2024-04-01T00:00"
    trips = [
        *[trip(1, requested_at=before_cutoff)] * 2,
        trip(None, requested_at=None),
        trip(2, rider_id=2, requested_at=cutoff),
        trip(2, EMITTED_AT, rider_id=2, requested_at=before_cutoff),
        trip(3, rider_id=9, requested_at=before_cutoff),
    ]
    riders = [
        rider(1),
        rider(1, EMITTED_AT),
        rider(2),
        rider(3, signup_date=None),
        rider(None),
    ]
    relations = make_in_memory_relations(
        spark, trips_raw=trips, riders_raw=riders, payments_raw=[payment(1, 1)]
    )
    erased_df = erase_dormant_riders(spark, relations, output)
    assert values(erased_df, *erased_df.columns) == [(1, date(2024, 3, 31), 2, 3, 19)]

    def read_output(table_name, *columns):
        return values(
            spark.read.parquet(f"{output}/erased/{table_name}"), "rider_id", *columns
        )

    assert read_output("riders_raw") == [(2,), (3,), (None,)]
    assert read_output("trips_raw") == [(2,), (2,), (9,), (None,), (None,), (None,)]
    assert read_output("dim_rider") == [(2,), (3,)]
    assert read_output("fct_trips", "net_revenue") == [(2, 0), (9, 0), (None, 19)]
