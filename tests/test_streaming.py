"""Tests that streaming jobs match their batch equivalents across files, failures and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fareloom.incremental.merges import MergedTable
from fareloom.jobs import JOBS
from fareloom.sources.schemas import EXTRACTED_AT
from fareloom.streaming.backlog import OrderedJob
from fareloom.streaming.runner import OutOfOrderError, TriggerConfig, StreamJob
from fareloom.streaming.sessions import stream_rider_sessions
from fareloom.streaming.unpaid import stream_unpaid_trips
from fareloom.streaming.windows import stream_city_demand, stream_provider_alerts
from tests.samples import (
    add_file,
    at,
    generate_adversarial_tables,
    make_in_memory_relations,
    payment,
    trip,
)
from tests.support import (
    Interrupted,
    assert_same_rows,
    run_reference_sql,
    inject_failure,
    values,
    collect_task_metrics,
)

STREAMING_SOURCES = ("trips_raw", "payments_raw", "driver_status_events_raw")
ORDER_INDEPENDENT_STREAMS = (
    "stream_stg_trips",
    "stream_trip_payments",
    "stream_city_revenue",
    "stream_driver_presence",
)
ORDER_DEPENDENT_STREAMS = (
    "stream_city_demand",
    "stream_provider_alerts",
    "stream_unpaid_trips",
    "stream_rider_sessions",
)
FILES_PER_TABLE = 3
SMALL_BATCHES = TriggerConfig(files_per_batch=1, rows_per_step=300)


def write_source_files(raw_dir, tables, file_index):
    """Write one third of each source table as a file with a later mtime than the previous ones."""
    for name in STREAMING_SOURCES:
        chunk_size = len(tables[name]) // FILES_PER_TABLE + 1
        add_file(
            raw_dir,
            name,
            tables[name][file_index * chunk_size : (file_index + 1) * chunk_size],
        )
        os.utime(
            Path(raw_dir, name, f"part-{file_index:03d}.parquet"),
            (file_index, file_index),
        )


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    """Map each job name to a future of its input directory and result.

    Each job fails once after writing its second batch but before committing it, then restarts.
    """
    shuffled_tables = generate_adversarial_tables(seed=11, trips=600)
    sorted_tables = {
        name: sorted(shuffled_tables[name], key=lambda row: row[EXTRACTED_AT])
        for name in STREAMING_SOURCES
    }
    root_dir = tmp_path_factory.mktemp("streams")
    failed_job_dirs = set()

    def fail_once(run):
        def run_with_failure(job, stream, process_batch, *args):
            def process_batch_then_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                if batch_id == 1 and job.folder not in failed_job_dirs:
                    failed_job_dirs.add(job.folder)
                    raise Interrupted

            run(job, stream, process_batch_then_fail, *args)

        return run_with_failure

    def run_scenario(name):
        tables = shuffled_tables if name in ORDER_INDEPENDENT_STREAMS else sorted_tables
        raw_dir = str(root_dir / name / "raw")
        output_dir = str(root_dir / name / "output")
        write_source_files(raw_dir, tables, 0)
        write_source_files(raw_dir, tables, 1)
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            JOBS[name](spark, raw_dir, output_dir, SMALL_BATCHES)
        JOBS[name](spark, raw_dir, output_dir, SMALL_BATCHES)
        write_source_files(raw_dir, tables, 2)
        return raw_dir, JOBS[name](spark, raw_dir, output_dir).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(8) as pool:
        for job_class in (StreamJob, OrderedJob):
            patch.setattr(job_class, "run", fail_once(job_class.run))
        return {
            name: pool.submit(run_scenario, name)
            for name in ORDER_INDEPENDENT_STREAMS + ORDER_DEPENDENT_STREAMS
        }


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_STREAMS + ORDER_DEPENDENT_STREAMS)
def test_result_matches_reference_across_batches_and_restarts(interrupted_runs, name):
    raw_dir, result = interrupted_runs[name].result()
    assert_same_rows(result, run_reference_sql(name, raw_dir))


def test_streams_from_catalog_table(spark):
    spark.sql("CREATE NAMESPACE arriving")
    make_in_memory_relations(spark, trips_raw=[trip(1)])["trips_raw"].write.saveAsTable(
        "arriving.trips_raw"
    )
    assert values(JOBS["stream_stg_trips"](spark, "catalog:arriving"), "trip_id") == [
        (1,)
    ]


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path, output):
    def wait_for_commit(batch_id):
        commit_file = Path(
            output, "current_trips", "checkpoints", "main", "commits", str(batch_id)
        )
        deadline = time.monotonic() + 120
        while not commit_file.exists():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.2)

    def append_trip(trip_id):
        trips_df = make_in_memory_relations(spark, trips_raw=[trip(trip_id)])[
            "trips_raw"
        ]
        trips_df.coalesce(1).write.parquet(
            str(tmp_path / "raw" / "trips_raw"), mode="append"
        )

    append_trip(1)
    with ThreadPoolExecutor(1) as pool:
        job = JOBS["stream_stg_trips"]
        trigger = TriggerConfig(interval="1 second")
        job_future = pool.submit(job, spark, tmp_path / "raw", output, trigger)
        try:
            wait_for_commit(0)
            append_trip(2)
            wait_for_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(job_future.result(), "trip_id") == [(1,), (2,)]


def make_trip_request(trip_id, requested_at, extracted_at=None, **fields):
    return trip(
        trip_id, extracted_at or requested_at, requested_at=requested_at, **fields
    )


def test_session_stays_open_for_late_requests_and_is_written_once(
    spark, tmp_path, output
):
    def ingest_and_get_sessions(*new_trips):
        add_file(tmp_path / "raw", "trips_raw", new_trips)
        sessions_df = stream_rider_sessions(spark, tmp_path / "raw", output).filter(
            "rider_id = 1"
        )
        return values(
            sessions_df,
            "session_start",
            "requests",
            "cancelled_trips",
            "completed_trips",
        )

    ten_am = at("2024-06-01T10:00")
    eleven_am = at("2024-06-01T11:00")
    assert ingest_and_get_sessions(
        make_trip_request(1, ten_am), make_trip_request(2, eleven_am)
    ) == [(ten_am, 1, 0, 1), (eleven_am, 1, 0, 1)]

    # This request is exactly one day late and exactly one session gap from both sessions.
    late_request = make_trip_request(
        1, "2024-06-01T10:30", "2024-06-02T10:30", status="cancelled"
    )
    assert ingest_and_get_sessions(
        late_request, make_trip_request(3, "2024-06-05T00:00", rider_id=2)
    ) == [(ten_am, 2, 1, 2)]
    written_df = spark.read.parquet(
        f"{output}/rider_sessions/sessions", recursiveFileLookup=True
    )
    assert values(written_df, "rider_id", "session_end") == [(1, eleven_am)]


def test_unpaid_trips_wait_for_lagging_payment_stream(spark, tmp_path, output):
    raw_dir = tmp_path / "raw"
    week_later = "2024-06-08T10:00"
    add_file(
        raw_dir,
        "trips_raw",
        [trip(1), trip(2), trip(3, week_later, dropoff_at=week_later)],
    )
    add_file(raw_dir, "payments_raw", [])
    assert values(stream_unpaid_trips(spark, raw_dir, output), "trip_id") == [
        (1,),
        (2,),
        (3,),
    ]

    payment_at_deadline = payment(1, 1, created_at="2024-06-01T11:25")
    payment_after_deadline = payment(2, 2, created_at="2024-06-01T11:25:00.000001")
    add_file(raw_dir, "payments_raw", [payment_at_deadline, payment_after_deadline])
    assert values(stream_unpaid_trips(spark, raw_dir, output), "trip_id") == [
        (2,),
        (3,),
    ]


def test_alert_is_logged_when_raised_and_cleared(spark, tmp_path, output):
    for status, payment_ids in [
        ("failed", range(3)),
        ("failed", range(2, 4)),
        ("success", range(4, 9)),
    ]:
        attempts = [
            payment(payment_id, 1, payment_status=status) for payment_id in payment_ids
        ]
        add_file(tmp_path / "raw", "payments_raw", attempts)
        windows_df = stream_provider_alerts(spark, tmp_path / "raw", output)

    assert values(windows_df, "attempts", "failures", "alert") == [(9, 4, False)] * 4
    alert_log_df = spark.read.parquet(
        f"{output}/provider_alerts/alert_log", recursiveFileLookup=True
    )
    assert [alert for _, alert in values(alert_log_df, "batch", "alert")] == [
        True
    ] * 4 + [False] * 4


def test_late_rows_are_quarantined_and_out_of_order_input_raises(
    spark, tmp_path, output
):
    raw_dir = tmp_path / "raw"
    late_request = make_trip_request(2, "2024-06-04T09:59", "2024-06-05T10:00")
    add_file(
        raw_dir,
        "trips_raw",
        [
            make_trip_request(1, "2024-06-05T10:00"),
            late_request,
            trip(3, requested_at=None),
        ],
    )
    assert values(stream_city_demand(spark, raw_dir, output), "requests") == [(1,)]
    assert values(spark.read.parquet(f"{output}/city_demand/set_aside"), "trip_id") == [
        (2,),
        (3,),
    ]

    add_file(raw_dir, "trips_raw", [make_trip_request(4, "2024-06-01T10:00")])
    for _ in range(2):
        with pytest.raises(OutOfOrderError):
            stream_city_demand(spark, raw_dir, output)


@pytest.mark.parametrize("name", ["stream_city_demand", "stream_rider_sessions"])
def test_state_stays_bounded_for_backlog_with_reversed_mtimes(
    spark, tmp_path, output, name
):
    raw_dir = tmp_path / "raw"
    days = (1, 8, 15)
    trips_per_day = 50
    for file_index, day in enumerate(days):
        trip_ids = range(day * trips_per_day, (day + 1) * trips_per_day)
        add_file(
            raw_dir,
            "trips_raw",
            [
                make_trip_request(n, f"2024-06-{day:02}T10:00", rider_id=n)
                for n in trip_ids
            ],
        )
        os.utime(
            raw_dir / "trips_raw" / f"part-{file_index:03d}.parquet",
            (100 - day, 100 - day),
        )
    result_df = JOBS[name](
        spark,
        raw_dir,
        output,
        TriggerConfig(files_per_batch=1, rows_per_step=trips_per_day),
    )
    assert_same_rows(result_df, run_reference_sql(name, raw_dir))

    (checkpoint,) = Path(output).glob("*/checkpoints/main")
    batch_ids = [path.name for path in checkpoint.glob("commits/[0-9]*")]
    state_row_counts = [
        spark.read.load(str(checkpoint), "statestore", batchId=n).count()
        for n in batch_ids
    ]
    assert len(batch_ids) >= len(days) and max(state_row_counts) < min(
        state_row_counts
    ) * len(days)


def get_max_state_rows(spark, output):
    (checkpoint,) = Path(output).glob("*/checkpoints/main")
    batch_ids = [path.name for path in checkpoint.glob("commits/[0-9]*")]
    return max(
        spark.read.load(str(checkpoint), "statestore", batchId=n).count()
        for n in batch_ids
    )


def test_step_size_accounts_for_windows_and_counters_per_row(
    spark, tmp_path, output, monkeypatch
):
    """Each day's ten failures produce 80 groups, filling the eight state partitions."""
    monkeypatch.setattr("fareloom.streaming.backlog.GROUPS_PER_TASK", 10)
    raw_dir = tmp_path / "raw"
    timestamps = [f"2024-06-{day:02}T10:00" for day in (1, 8, 15)] * 10
    failed_payments = [
        payment(n, 1, ts, created_at=ts, payment_status="failed")
        for n, ts in enumerate(timestamps)
    ]
    add_file(raw_dir, "payments_raw", failed_payments)

    result_df = stream_provider_alerts(spark, raw_dir, output)
    assert_same_rows(result_df, run_reference_sql("stream_provider_alerts", raw_dir))
    assert get_max_state_rows(spark, output) == 2 * 80


def test_step_size_uses_checkpoint_state_partition_count(
    spark, tmp_path, output, monkeypatch
):
    """Each day's ten requests produce 20 groups, filling the first run's two state partitions."""
    monkeypatch.setattr("fareloom.streaming.backlog.GROUPS_PER_TASK", 10)
    raw_dir = tmp_path / "raw"
    timestamps = [f"2024-06-{day:02}T10:00" for day in (1, 8, 15)] * 10
    two_partition_session = spark.newSession()
    two_partition_session.conf.set("spark.sql.shuffle.partitions", "2")
    add_file(raw_dir, "trips_raw", [make_trip_request(-1, "2024-05-01T10:00")])
    inject_failure(monkeypatch, MergedTable, "accumulate", lambda *_: True)
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        stream_city_demand(two_partition_session, raw_dir, output)

    add_file(
        raw_dir,
        "trips_raw",
        [make_trip_request(n, ts, rider_id=n) for n, ts in enumerate(timestamps)],
    )
    assert_same_rows(
        stream_city_demand(spark, raw_dir, output),
        run_reference_sql("stream_city_demand", raw_dir),
    )
    assert get_max_state_rows(spark, output) == 2 * 20


def test_single_file_step_is_aggregated_by_multiple_tasks(spark, tmp_path, output):
    """A single task would need 10 MB of memory to aggregate these 60,000 groups."""
    raw_dir, num_requests = tmp_path / "raw", 30_000
    add_file(raw_dir, "trips_raw", [trip(n, rider_id=n) for n in range(num_requests)])

    def run_city_demand():
        demand_df = stream_city_demand(spark, raw_dir, output)
        assert values(demand_df, "requests", "riders") == [(num_requests, num_requests)]

    assert collect_task_metrics(spark, run_city_demand)["most_memory"] < 8_000_000


def test_multi_day_session_is_not_split(spark, tmp_path, output):
    start = at("2024-06-01T00:00")
    gap = timedelta(minutes=30)
    long_session_requests = [make_trip_request(n, start + n * gap) for n in range(200)]
    other_rider_requests = [
        make_trip_request(-n, start + n * 150 * gap, rider_id=2) for n in (1, 3)
    ]
    add_file(
        tmp_path / "raw", "trips_raw", long_session_requests + other_rider_requests
    )
    sessions_df = stream_rider_sessions(
        spark, tmp_path / "raw", output, TriggerConfig(rows_per_step=120)
    )
    assert values(sessions_df, "rider_id", "requests") == [(1, 200), (2, 1), (2, 1)]
