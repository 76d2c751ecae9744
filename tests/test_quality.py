"""Tests for data quality checks and source freshness, using deliberately invalid rows."""

from collections import Counter
from datetime import timedelta

import pytest

from fareloom import Relations
from fareloom.quality.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    evaluate_checks,
)
from fareloom.quality.freshness import source_freshness
from fareloom.quality.profiles import feed_schema_drift
from fareloom.quality.reconciliation import revenue_reconciliation
from fareloom.quality.reports import assess_quality
from fareloom.quality.suite import ALL_CHECKS
from fareloom.quality.violations import quarantine_trips
from tests.samples import (
    add_file,
    at,
    city,
    driver,
    make_in_memory_relations,
    make_message,
    payment,
    rider,
    trip,
    write_tables,
)
from tests.support import values, single_partition_session, collect_task_metrics

VALID_RAW_TABLES = {
    "cities_raw": [city(1)],
    "drivers_raw": [driver(1)],
    "riders_raw": [rider(1)],
    "trips_raw": [trip(1)],
    "payments_raw": [payment(1, 1)],
}


def test_suite_has_85_distinct_checks():
    check_counts = Counter(
        name for _, _, name in {(c.relation, c.column, c.name) for c in ALL_CHECKS}
    )
    assert check_counts == {
        "not_null": 47,
        "unique": 17,
        "relationships": 16,
        "accepted_values": 5,
    }
    assert len(ALL_CHECKS) == 85


@pytest.mark.parametrize("data_type", ["bigint", "string"])
def test_failure_counts_match_violation_rows(spark, data_type):
    def make_codes_df(*codes):
        df = spark.createDataFrame([(code,) for code in codes], "code long")
        return df.selectExpr(f"CAST(code AS {data_type}) AS code")

    child_df = make_codes_df(1, 2, 2, 3, 3, 3, None, None)
    parent_df = make_codes_df(1, 1, 4, None)
    tables = Relations(spark, child=child_df, parent=parent_df)
    expected = {
        AcceptedValues("child", "code", ("1", "2")): 1,
        NotNull("child", "code"): 2,
        Relationship("child", "code", "parent"): 5,
        Unique("child", "code"): 2,
    }
    assert {check: check.violations(tables).count() for check in expected} == expected
    assert values(
        evaluate_checks(tables, list(expected)), "check_name", "failures"
    ) == [(check.name, failures) for check, failures in expected.items()]


def test_each_relation_is_checked_by_multiple_tasks(spark):
    session, num_ids = spark.newSession(), 20_000
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionNum", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    ids_df = session.range(num_ids, numPartitions=8)
    input_dfs = {
        f"ids_{n}": ids_df.selectExpr(f"id * {n} AS id").distinct() for n in range(2, 6)
    }
    report_df = evaluate_checks(
        Relations(session, **input_dfs), [Unique(name, "id") for name in input_dfs]
    )

    assert (
        collect_task_metrics(session, report_df.collect)["most_shuffled"]
        <= num_ids // 2
    )
    assert values(report_df, "failures") == [(0,)] * len(input_dfs)


def test_check_parallelism_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fareloom.quality.checks.INPUT_BYTES_PER_TASK", 2_000)
    input_dir = tmp_path / "load [1] {a,b} 100%"
    spark.range(20_000).selectExpr("id % 19000 AS id").write.parquet(str(input_dir))
    input_bytes = sum(file.stat().st_size for file in input_dir.glob("*.parquet"))
    tables = Relations(
        spark, ids=spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    )
    report_df = evaluate_checks(tables, [Unique("ids", "id")])

    assert (
        collect_task_metrics(spark, report_df.collect)["most_tasks"]
        >= input_bytes / 2_000
    )
    assert values(report_df, "failures") == [(1_000,)]


def test_assess_quality_passes_only_if_all_checks_pass(spark, output):
    assert assess_quality(
        make_in_memory_relations(spark, **VALID_RAW_TABLES), output
    ).passed

    out_of_range_tables = {
        **VALID_RAW_TABLES,
        "trips_raw": [trip(1, requested_at="2031-01-01T00:00")],
    }
    result = assess_quality(
        make_in_memory_relations(spark, **out_of_range_tables), output
    )
    failed_df = spark.read.parquet(f"{output}/quality_report").filter("status = 'fail'")
    assert not result.passed
    assert values(failed_df, "relation", "column_name", "failures") == [
        ("fct_trips", "date_key", 1)
    ]


def test_staging_and_join_parallelism_scales_with_input_size(
    spark, tmp_path, output, monkeypatch
):
    raw_dir = write_tables(tmp_path / "raw", **VALID_RAW_TABLES)
    num_trips = 10_000
    for start_id in range(2, 7):
        add_file(
            raw_dir,
            "trips_raw",
            [trip(trip_id) for trip_id in range(start_id, num_trips, 5)],
        )
    input_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("raw/trips_raw/*.parquet")
    )
    monkeypatch.setattr("fareloom.session.STORED_BYTES_PER_TASK", input_bytes // 5)
    session = single_partition_session(spark)

    def run_quality_checks():
        assert assess_quality(Relations(session, raw_dir), output).passed

    assert (
        collect_task_metrics(session, run_quality_checks)["most_shuffled"]
        <= num_trips // 2
    )


def test_age_equal_to_freshness_threshold_is_not_a_breach(awkward_spark):
    tables = make_in_memory_relations(
        awkward_spark,
        cities_raw=[city(1, "2024-06-01T11:00")],
        drivers_raw=[driver(None, "2024-06-01T10:59:59.999999")],
        payments_raw=[payment(1, 1, "2024-06-01T10:00")],
        riders_raw=[rider(1, "2024-06-01T09:59:59.999999")],
        trips_raw=[trip(1, "2024-06-01T12:00:01")],
    )

    def get_statuses(**thresholds):
        report_df = source_freshness(
            awkward_spark, tables, at("2024-06-01T12:00"), **thresholds
        )
        return [status for _, status in values(report_df, "table_name", "status")]

    assert get_statuses() == ["pass", "error", "warn", "warn", "error", "pass"]
    lenient_statuses = get_statuses(error_after=timedelta(days=1))
    assert lenient_statuses == ["pass", "error", "warn", "warn", "warn", "pass"]


def test_schema_drift_counts_duplicate_fields_once(spark):
    feed = [
        make_message(1, "trips_raw", '{"tip": 1, "tip": null}'),
        make_message(2, "trips_raw", {"tip": 2}),
    ]
    drift_df = feed_schema_drift(
        spark, make_in_memory_relations(spark, extract_feed=feed * 2)
    )
    actual = values(drift_df, "field_name", "declared", "messages", "null_messages")
    assert actual == [("tip", False, 2, 1)]


def test_corrected_trip_is_removed_from_quarantine(spark, output):
    invalid_tables = {
        **VALID_RAW_TABLES,
        "trips_raw": [trip(1, rider_id=9, payment_method="", surge_multiplier=None)],
    }
    screened_df = quarantine_trips(
        spark, make_in_memory_relations(spark, **invalid_tables), output
    )
    assert values(screened_df, "destination", "reasons") == [
        ("quarantine", "rider,method,surge")
    ]

    screened_df = quarantine_trips(
        spark, make_in_memory_relations(spark, **VALID_RAW_TABLES), output
    )
    assert values(screened_df, "destination", "reasons") == [("clean", "")]
    assert spark.read.parquet(
        f"{output}/screened_trips/destination=quarantine"
    ).isEmpty()


def test_reconciliation_matches_fact_table_and_lifetime_value(spark, hostile):
    tables = Relations(spark, hostile)
    net_by_bucket = dict(
        revenue_reconciliation(spark, tables).groupBy("bucket").sum("net").collect()
    )
    fact_revenue = (
        net_by_bucket["not_completed"]
        + net_by_bucket["unknown_rider"]
        + net_by_bucket["lifetime_value"]
    )
    assert fact_revenue == tables["fct_trips"].selectExpr("sum(net_revenue)").first()[0]
    (lifetime_value,) = (
        tables["dim_rider"].selectExpr("sum(rider_lifetime_value)").first()
    )
    assert net_by_bucket["lifetime_value"] == lifetime_value
