"""Tests for temporary config overrides by jobs that share a Spark session."""

from contextlib import ExitStack

from fareloom.session import bounded_tasks
from tests.support import single_partition_session


def test_overlapping_jobs_keep_task_sizes_and_restore_config(
    spark, output, monkeypatch
):
    monkeypatch.setattr("fareloom.session.STORED_BYTES_PER_TASK", 1_000)
    session = single_partition_session(spark)
    for num_rows in (1_000, 10_000):
        session.range(num_rows).write.parquet(f"{output}/{num_rows}")
    small_df, large_df = (
        session.read.parquet(f"{output}/{num_rows}") for num_rows in (1_000, 10_000)
    )
    original_conf = session.conf.getAll
    other_job = ExitStack()

    def start_other_job_and_yield_input():
        other_job.enter_context(bounded_tasks(session, [small_df]))
        yield large_df

    with other_job, bounded_tasks(session, start_other_job_and_yield_input()):
        both_jobs_conf = session.conf.getAll
        other_job.close()
        single_job_conf = session.conf.getAll

    assert session.conf.getAll == original_conf
    assert single_job_conf == both_jobs_conf != original_conf
