"""Read raw tables as streams and run the queries of one streaming job."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import filterfalse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fareloom.functions import ColumnOrName
from fareloom.functions.times import DAY, HOUR, SECOND, micros_between, add_micros
from fareloom.operators.rows import union_all
from fareloom.plans.relations import Source, resolve_relations
from fareloom.session import default_settings
from fareloom.sources.raw import (
    FileSchemaValidator,
    catalog_namespace,
    read_source_stream,
)
from fareloom.sources.schemas import SourceTable
from fareloom.storage import (
    list_committed_numbers,
    exists,
    is_committed,
    join_path,
    numbered_folder,
    read_json,
    store_table,
    write_json,
)

# Maximum delay between event time and extraction for a row to count as on time.
ALLOWED_LATENESS = 24 * HOUR

# The initial watermark is the Unix epoch, so Spark would drop rows at or before it, which is where
# broken clocks put them. Stream time is shifted exactly 2,000 years ahead to avoid this. The shift
# also appears in progress reports.
STREAM_TIME = "stream_time"
STREAM_TIME_OFFSET = 5 * 146_097 * DAY

# Default Spark configuration for streaming queries. Session settings take precedence.
_DEFAULT_SETTINGS = {
    # Keeps state on local disk instead of the heap, so a large backlog cannot exhaust memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Counting state rows would cost a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merges a hot key's rows into sessions within each partition, before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_MIN_STATE_PARTITIONS = 8

_POLL_INTERVAL_SECONDS = 30
_DROPPED_ROWS_FILE = "dropped_rows.json"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming job.

    With an ``interval`` such as ``"1 minute"`` the job runs until stopped; otherwise it processes
    the available data and exits. ``files_per_batch`` limits batch size, reading the oldest files
    first. Watermarked jobs cannot rely on file age, so ``rows_per_step`` limits their batches
    instead. They read fewer rows if that many would overload their state partitions.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    rows_per_step: int = 20_000_000


class OutOfOrderError(RuntimeError):
    """Files arrived so far out of extraction order that finalized results would miss rows."""


def is_on_time(event_time: str, extracted_at: str = "ingested_at") -> Column:
    """Check that a row was extracted at or after ``event_time``, within the allowed lateness."""
    return micros_between(event_time, extracted_at).between(0, ALLOWED_LATENESS)


def with_watermark(
    df: DataFrame, event_time: ColumnOrName, slack: int = 0
) -> DataFrame:
    """Add a watermarked ``STREAM_TIME`` column so Spark can evict state once it is final.

    An on-time row's event time is at most the allowed lateness before its extraction and never
    after it. In extraction order, no row therefore lags the latest event time by more than that.
    ``slack`` extends the watermark delay for event times that the job itself has shifted.
    """
    shifted_df = df.withColumn(STREAM_TIME, add_micros(event_time, STREAM_TIME_OFFSET))
    return shifted_df.withWatermark(
        STREAM_TIME, f"{(ALLOWED_LATENESS + slack) // SECOND + 1} seconds"
    )


class StreamJob:
    """Manage the sources, output folder and queries of one streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None,
        name: str,
        trigger_config: TriggerConfig,
    ):
        self.spark = spark
        self.tables = resolve_relations(spark, source)
        self.folder = join_path(self.tables.output_folder(output), name)
        self._pace = trigger_config
        self._writers: dict[str, DataStreamWriter] = {}
        self._inspectors: dict[tuple[str, str], FileSchemaValidator] = {}

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return join_path(self.folder, name)

    def read(self, table: SourceTable) -> DataFrame:
        """Read a raw table as a stream with its declared schema."""
        if not self.tables.locations:
            raise ValueError(
                "Streams need raw tables that are stored in a folder or a catalog."
            )
        for folder in filterfalse(catalog_namespace, self.tables.locations):
            self._inspectors[folder, table.name] = FileSchemaValidator(
                self.spark, folder, table
            )
        return union_all(
            read_source_stream(self.spark, location, table, self._pace.files_per_batch)
            for location in self.tables.locations
        )

    def also_append(self, name: str, df: DataFrame) -> None:
        """Register a side output that :meth:`run` appends to the table ``name`` exactly once."""
        self._writers[name] = df.writeStream.format("parquet").option(
            "path", self.path(name)
        )

    def append_once(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Idempotently append a batch to the table ``name``, skipping it if already committed."""
        folder = numbered_folder(self.path(name), "batch", batch_id)
        if not is_committed(self.spark, folder):
            store_table(df, folder)

    def run(
        self,
        df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Pass each micro-batch and its ID to ``batch_handler``. A restart may replay a batch."""
        self._follow_sources(
            "main", df.writeStream.outputMode(output_mode), batch_handler
        )

    def _follow_sources(
        self,
        name: str,
        writer: DataStreamWriter,
        batch_handler: Callable[[DataFrame, int], None],
    ) -> None:
        """Run the queries that read the raw tables, validating file schemas before each batch."""

        def validate_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._check_new_files()
            batch_handler(batch_df, batch_id)

        self._refuse_if_incomplete()
        self._check_new_files()
        writers = {
            **self._writers,
            name: writer.foreachBatch(validate_and_process_batch),
        }
        self._run_queries(writers, self._pace.interval)

    def _check_new_files(self) -> None:
        for validator in self._inspectors.values():
            validator.check_new_files()

    def _settings(self) -> dict[str, str]:
        # Every batch commits one state store per partition, so the default of 200 suits few
        # clusters. The partition count is fixed when the checkpoint is created.
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS
        )
        return {
            **_DEFAULT_SETTINGS,
            "spark.sql.shuffle.partitions": str(num_partitions),
        }

    def _state_partitions(self) -> int:
        """Return the main query's state partition count from its checkpoint, or else the config."""
        checkpoint = self._checkpoint("main")
        if exists(self.spark, join_path(checkpoint, "state")):
            if operator := self.spark.read.load(checkpoint, "state-metadata").first():
                return operator.numPartitions
        with default_settings(self.spark, self._settings()):
            return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _run_queries(
        self, writers: dict[str, DataStreamWriter], interval: str | None
    ) -> None:
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        queries = []
        try:
            with default_settings(self.spark, self._settings()):
                for name, writer in writers.items():
                    checkpointed_writer = writer.option(
                        "checkpointLocation", self._checkpoint(name)
                    )
                    queries.append(checkpointed_writer.trigger(**trigger).start())
            self._watch(queries)
        finally:
            for query in queries:
                query.stop()

    def run_stateful(
        self,
        df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        output_mode: str,
    ) -> None:
        """Run a stateful query like :meth:`run`, materializing each micro-batch first.

        Evaluating a batch commits its state, so it is evaluated exactly once, into a table.
        ``batch_handler`` receives that table through the caller's session, because Spark disables
        adaptive query execution, including skew join handling, in a stateful query's own session.
        """

        def materialize_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
            path = self.path("latest_batch")
            schema = store_table(batch_df, path).schema
            batch_handler(self.spark.read.schema(schema).parquet(path), batch_id)

        self.run(df, materialize_and_process_batch, output_mode)

    def run_until_final(
        self,
        name: str,
        aggregated_df: DataFrame,
        finish: Callable[[DataFrame], DataFrame],
        from_state: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Write each group's result once, after the watermark finalizes it.

        ``finish`` transforms aggregated groups into results. Finalized results are appended to the
        table ``name``. Groups still open when the job stops are read from the state store with
        ``from_state`` and stay open for the next run. Their provisional results overwrite the
        table ``open_<name>``. Returns the union of finalized and provisional results.
        """

        def write_batch(finalized_df: DataFrame, batch_id: int) -> None:
            if not finalized_df.isEmpty():
                self.append_once(name, batch_id, finish(finalized_df))

        self.run_stateful(aggregated_df, write_batch, "append")

        state_df = self.spark.read.format("statestore").load(self._checkpoint("main"))
        provisional_df = store_table(
            finish(from_state(state_df)), self.path(f"open_{name}")
        )
        batch_ids = list_committed_numbers(self.spark, self.path(name), "batch")
        if batch_ids and self._was_cut_short(batch_ids[-1]):
            # Skip the interrupted batch: its groups are still in state and would be double-counted.
            batch_ids.pop()
        folders = (
            numbered_folder(self.path(name), "batch", batch_id)
            for batch_id in batch_ids
        )
        return (
            self.spark.read.schema(provisional_df.schema)
            .parquet(*folders)
            .unionByName(provisional_df)
        )

    def _checkpoint(self, name: str) -> str:
        return join_path(self.folder, "checkpoints", name)

    def _was_cut_short(self, batch_id: int) -> bool:
        started, committed = (
            exists(self.spark, join_path(self._checkpoint("main"), log, str(batch_id)))
            for log in ("offsets", "commits")
        )
        return started and not committed

    def _watch(self, queries: list[StreamingQuery]) -> None:
        """Wait for the queries to terminate, raising an error if a watermark drops any rows."""
        running = list(queries)
        while running:
            try:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
                ]
            finally:
                progress_reports = (
                    progress for query in queries for progress in query.recentProgress
                )
                operators = (
                    operator
                    for progress in progress_reports
                    for operator in progress.stateOperators
                )
                if dropped_count := sum(
                    operator.numRowsDroppedByWatermark for operator in operators
                ):
                    write_json(self.spark, self.path(_DROPPED_ROWS_FILE), dropped_count)
                    self._refuse_if_incomplete()

    def _refuse_if_incomplete(self) -> None:
        if dropped_count := read_json(self.spark, self.path(_DROPPED_ROWS_FILE)):
            raise OutOfOrderError(
                f"{dropped_count} rows arrived after their time had been closed. Start again with a new "
                f"output folder, or remove {self.path(_DROPPED_ROWS_FILE)} to go on without them."
            )
