"""Feed a backlog to a watermarked query in bounded steps, ordered by extraction time.

The watermark advances only between micro-batches, so a backlog processed as one batch would be
held entirely in state. Spark can split batches only by file modification time, which a bulk copy
reorders. An intake query therefore reads all available data and stages it in steps of ascending
extraction time. The stateful query catches up after each step, so its state is bounded by one
step plus the allowed lateness.

A task holds all of its groups for a batch in memory, regardless of the state store backend. Step
size is therefore capped by the total capacity of the state partitions, whatever the backlog size,
and each step is repartitioned to the state partition count before the first aggregation.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from fareloom.functions.times import DAY, EPOCH, HOUR, period_number
from fareloom.plans.relations import Source
from fareloom.storage import (
    SMALL_PAGE_OPTIONS,
    exists,
    list_folder_numbers,
    is_committed,
    join_path,
    make_folder,
    materialize,
    numbered_folder,
    read_json,
    release,
    store_table,
    write_json,
)
from fareloom.streaming.runner import TriggerConfig, StreamJob

# Maximum groups per state partition in one step, unless a single hour exceeds the limit.
GROUPS_PER_TASK = 1_000_000


class OrderedJob(StreamJob):
    """A job whose query reads from :meth:`in_extraction_order` instead of the raw tables."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None,
        name: str,
        trigger: TriggerConfig,
    ):
        super().__init__(
            spark, source, output, name, replace(trigger, files_per_batch=None)
        )
        self._arrivals: DataFrame | None = None
        self._sorted_by: Sequence[str] = ()
        self._groups_per_row = 1

    def in_extraction_order(
        self,
        stream_df: DataFrame,
        sorted_by: Sequence[str] = (),
        groups_per_row: int = 1,
    ) -> DataFrame:
        """Return a stream that replays ``stream_df`` in steps ordered by ``ingested_at``.

        ``groups_per_row`` is the maximum number of state groups that one row can belong to.
        """
        self._arrivals, self._sorted_by, self._groups_per_row = (
            stream_df,
            sorted_by,
            groups_per_row,
        )
        make_folder(self.spark, self.path("steps"))
        reader = self.spark.readStream.schema(stream_df.schema)
        staged_df = reader.parquet(self.path("steps"), recursiveFileLookup=True)
        # Spark sizes input partitions by bytes, so it would otherwise aggregate in too few tasks.
        return staged_df.repartition(self._state_partitions(), *staged_df.columns)

    def taken_since(self, epoch_micros: int) -> DataFrame:
        """Read the staged steps that may contain rows extracted at or after ``epoch_micros``."""
        root = self.path("steps")
        start_day = _date_ordinal(epoch_micros)
        days = (
            day
            for day in list_folder_numbers(self.spark, root, "day")
            if day >= start_day
        )
        folders = (numbered_folder(root, "day", day) for day in days)
        reader = self.spark.read.schema(self._arrivals.schema)
        return reader.parquet(*folders, recursiveFileLookup=True)

    def run(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``handler`` with each micro-batch and its ID. A batch may be replayed on restart."""
        writers, intake_ran = {
            "main": stream_df.writeStream.outputMode(mode).foreachBatch(handler)
        }, False

        def process_intake_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal intake_ran
            intake_ran = True
            for _ in self._store_steps(batch_df, batch_id):
                self._run_queries(writers, interval=None)

        try:
            self._follow_sources(
                "intake", self._arrivals.writeStream, process_intake_batch
            )
        except StreamingQueryException:
            self._refuse_if_incomplete()
            raise
        if not intake_ran and not self._pace.interval:
            # The query may have been stopped manually partway through the last step.
            self._run_queries(writers, interval=None)

    def _store_steps(self, batch_df: DataFrame, batch_id: int) -> Iterator[str]:
        """Write each step and yield its folder. On restart, resume from the last step started."""
        plan_path = f"{numbered_folder(self.path('plans'), 'intake', batch_id)}.json"
        num_partitions = self._state_partitions()
        if (hour_ranges := read_json(self.spark, plan_path)) is None:
            max_rows = min(
                self._pace.rows_per_step,
                num_partitions * GROUPS_PER_TASK // self._groups_per_row,
            )
            write_json(
                self.spark,
                plan_path,
                hour_ranges := _split_hour_ranges(batch_df, max_rows),
            )
        day_folders = (
            numbered_folder(self.path("steps"), "day", _date_ordinal(h * HOUR))
            for _, h in hour_ranges
        )
        step_folders = [
            join_path(path, f"step-{batch_id}-{i}")
            for i, path in enumerate(day_folders)
        ]
        resume_index = max(
            (i for i, path in enumerate(step_folders) if exists(self.spark, path)),
            default=0,
        )

        df = batch_df.withColumn("_hour", period_number("ingested_at", HOUR))
        if len(hour_ranges) > 1:
            # Materialize a sorted copy so each step's scan can skip the other steps' rows.
            partitioned_df = df.repartitionByRange(
                num_partitions * len(hour_ranges), "ingested_at"
            )
            df = materialize(partitioned_df.sortWithinPartitions("ingested_at"))
        for (first_hour, last_hour), folder in zip(
            hour_ranges[resume_index:], step_folders[resume_index:]
        ):
            if not is_committed(self.spark, folder):
                step_df = df.filter(f"_hour BETWEEN {first_hour} AND {last_hour}").drop(
                    "_hour"
                )
                if len(hour_ranges) > 1:
                    # Rebalance: the step spans few partitions, and one task reads each output file.
                    step_df = step_df.repartition(num_partitions)
                if self._sorted_by:
                    step_df = step_df.sortWithinPartitions(*self._sorted_by)
                store_table(step_df, folder, options=SMALL_PAGE_OPTIONS)
            yield folder
        if len(hour_ranges) > 1:
            release(df)


def _date_ordinal(epoch_micros: int) -> int:
    return EPOCH.toordinal() + epoch_micros // DAY


def _split_hour_ranges(batch_df: DataFrame, rows_per_step: int) -> list[list[int]]:
    """Return each step's inclusive hour range. Hours are never split; empty input is one step."""
    hour_ranges, remaining_capacity = [], 0
    for hour, row_count in sorted(
        batch_df.groupBy(period_number("ingested_at", HOUR)).count().collect()
    ):
        if row_count > remaining_capacity:
            hour_ranges.append([hour, hour])
            remaining_capacity = rows_per_step
        hour_ranges[-1][1], remaining_capacity = hour, remaining_capacity - row_count
    return hour_ranges or [[0, 0]]
