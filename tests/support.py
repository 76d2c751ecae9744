"""Helpers for running SQL definitions in DuckDB and comparing results."""

import json
import math
import tempfile
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fareloom.definitions import sql_definition
from fareloom.sources.schemas import SOURCE_TABLES


def run_sql(query: str, data_dir) -> pa.Table:
    """Run a query in DuckDB over the source tables found in ``data_dir``."""
    with duckdb.connect() as connection:
        for name, table in SOURCE_TABLES.items():
            table_file, table_dir = Path(data_dir, f"{name}.parquet"), Path(
                data_dir, name
            )
            if table_file.exists() or table_dir.exists():
                path_pattern = (
                    table_file
                    if table_file.exists()
                    else table_dir / "**" / "*.parquet"
                )
                columns = ", ".join(table.columns)
                connection.sql(
                    f"CREATE VIEW {name} AS SELECT {columns} FROM '{path_pattern}'"
                )
        return connection.sql(query).to_arrow_table()


def run_reference_sql(name: str, data_dir) -> pa.Table:
    """Run the SQL definition of ``name`` against the tables in ``data_dir``."""
    return run_sql(sql_definition(name), data_dir)


def to_records(data: DataFrame | pa.Table, *sort_columns: str) -> list[dict]:
    """Return rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    table = _to_arrow(data)
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns with nulls last."""
    return [tuple(row.values()) for row in to_records(df.select(*columns), *columns)]


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        (f.name, utc_type if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Only floats have a tolerance."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    sort_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    for actual_row, expected_row in zip(
        to_records(actual, *sort_columns), to_records(expected, *sort_columns)
    ):
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row}\n!=\n{expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


class Interrupted(Exception):
    """Raised to simulate a crash."""


def inject_failure(monkeypatch, module, function_name: str, should_fail) -> None:
    """Patch a function to raise :class:`Interrupted` on the first call matching ``should_fail``."""
    original = getattr(module, function_name)
    raised = []

    def fail_once(*args, **kwargs):
        if not raised and should_fail(*args, **kwargs):
            raised.append(True)
            raise Interrupted
        return original(*args, **kwargs)

    monkeypatch.setattr(module, function_name, fail_once)


def single_partition_session(spark):
    """Create a session with one shuffle partition and a 1 KiB minimum AQE partition size."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_task_metrics(spark, action) -> dict[str, int]:
    """Run ``action`` and return task metrics aggregated from the Spark event log.

    - ``read``: total rows read from files.
    - ``shuffled``: total shuffle rows written.
    - ``fetched``: total shuffle rows read.
    - ``tasks``: total number of tasks.
    - ``most_shuffled``: maximum shuffle rows written by a single task.
    - ``most_memory``: highest peak execution memory of a single task, in bytes.
    - ``most_tasks``: maximum number of tasks in a single stage.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    spark_conf = context.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        spark_conf.set(key, "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        hadoop_conf = context.hadoopConfiguration()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, spark_conf, hadoop_conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    task_end_events = [event for event in events if "Task Metrics" in event]
    task_metrics = [event["Task Metrics"] for event in task_end_events]
    shuffle_write_counts = [
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    ]
    return {
        "read": sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
        "shuffled": sum(shuffle_write_counts),
        "fetched": sum(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
        ),
        "tasks": len(task_metrics),
        "most_shuffled": max(shuffle_write_counts, default=0),
        "most_memory": max(
            (task["Peak Execution Memory"] for task in task_metrics), default=0
        ),
        "most_tasks": max(
            Counter(event["Stage ID"] for event in task_end_events).values(), default=0
        ),
    }
