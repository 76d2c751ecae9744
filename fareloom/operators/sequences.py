"""Running totals, lag/lead and as-of joins over sequences of any length.

A window partitioned by rider or driver sends all of that account's rows to one task, and one
account can hold a large share of the table. To avoid this skew, rows are range-partitioned by key
and sort order into blocks of similar size, so a long sequence spans many blocks. Windows run within
each block, and one summary row per block carries state across block boundaries: a distributed
prefix scan.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    last,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import DataType

from fareloom.functions.money import add
from fareloom.operators.joins import join_lookup
from fareloom.operators.rows import union_all
from fareloom.storage import materialize

_BLOCK = "_block"
_POSITION = "_position"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class Scan(ABC):
    """A window function evaluated over a sequence that may span several blocks."""

    column: str

    @abstractmethod
    def summary(self) -> Column:
        """Return the aggregate that summarizes one block's part of a sequence for other blocks."""

    @abstractmethod
    def carry(self, summary: Column, block_window: WindowSpec) -> Column:
        """Return the state carried into a block from the sequence's other block summaries."""

    @abstractmethod
    def result(
        self, carry: Column, row_window: WindowSpec, data_type: DataType
    ) -> Column:
        """Compute a row's value from its block and ``carry``, which is null if there is none."""


class RunningTotal(Scan):
    """The cumulative sum up to and including the current row."""

    def summary(self):
        return F.sum(self.column)

    def carry(self, summary, block_window):
        return F.sum(summary).over(block_window.rowsBetween(_START, -1))

    def result(self, carry, row_window, data_type):
        return add(
            F.sum(self.column).over(row_window.rowsBetween(_START, 0)), carry, data_type
        )


class GrandTotal(Scan):
    """The sum over the whole sequence."""

    def summary(self):
        return F.sum(self.column)

    def carry(self, summary, block_window):
        return F.sum(summary).over(block_window.rowsBetween(_START, _END))

    def result(self, carry, row_window, data_type):
        return coalesce(
            carry, F.sum(self.column).over(row_window.rowsBetween(_START, _END))
        )


class LastNonNull(Scan):
    """The last non-null value up to and including the current row (forward fill)."""

    def summary(self):
        return max_by(self.column, when(isnotnull(self.column), col(_POSITION)))

    def carry(self, summary, block_window):
        return last(summary, ignorenulls=True).over(
            block_window.rowsBetween(_START, -1)
        )

    def result(self, carry, row_window, data_type):
        last_value = last(self.column, ignorenulls=True).over(
            row_window.rowsBetween(_START, 0)
        )
        return coalesce(last_value, carry)


class Lag(Scan):
    """The previous row's value, or null for the first row. The column must not contain nulls."""

    def summary(self):
        return max_by(self.column, _POSITION)

    def carry(self, summary, block_window):
        return lag(summary).over(block_window)

    def result(self, carry, row_window, data_type):
        return coalesce(lag(self.column).over(row_window), carry)


class Next(Scan):
    """The next row's value, or null for the last row. The column must not contain nulls."""

    def summary(self):
        return min_by(self.column, _POSITION)

    def carry(self, summary, block_window):
        return lead(summary).over(block_window)

    def result(self, carry, row_window, data_type):
        return coalesce(lead(self.column).over(row_window), carry)


class Sequences:
    """Rows arranged in one ordered sequence per key. Create with :func:`build_sequences`."""

    def __init__(self, blocks: DataFrame, keys: Sequence[str], partitioned: DataFrame):
        self._blocks = blocks
        self._keys = list(keys)
        # The same rows partitioned by block, which only the window functions need.
        self._placed = partitioned

    @property
    def rows(self) -> DataFrame:
        """The rows with every column computed so far."""
        return self._blocks.drop(_BLOCK, _POSITION)

    def with_column(self, name: str, expr: Column) -> "Sequences":
        """Add a column that depends only on the current row."""
        blocks, partitioned = (
            df.withColumn(name, expr) for df in (self._blocks, self._placed)
        )
        return Sequences(blocks, self._keys, partitioned)

    def scan(self, **scans: Scan) -> "Sequences":
        """Add one column for each :class:`Scan`, named after its keyword argument."""
        partition_cols = [_BLOCK, *self._keys]
        row_window = Window.partitionBy(*partition_cols).orderBy(_POSITION)
        schema = self._blocks.schema
        results = {
            name: scan.result(col(name), row_window, schema[scan.column].dataType)
            for name, scan in scans.items()
        }
        # Safe to broadcast: only a block's first and last key can span other blocks, so there are
        # at most two carries per shuffle partition, regardless of the number of rows and keys.
        carries = broadcast(self._carries(scans))
        scanned = join_lookup(self._placed, carries, partition_cols).withColumns(
            results
        )
        return Sequences(scanned, self._keys, scanned)

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        block_window = Window.partitionBy(*self._keys).orderBy(_BLOCK)
        summaries = self._blocks.groupBy(_BLOCK, *self._keys).agg(
            *(scan.summary().alias(name) for name, scan in scans.items())
        )
        carries = summaries.select(
            _BLOCK,
            *self._keys,
            count("*").over(block_window.rowsBetween(_START, _END)).alias("_blocks"),
            *(
                scan.carry(col(name), block_window).alias(name)
                for name, scan in scans.items()
            ),
        )
        return carries.filter("_blocks > 1").drop("_blocks")


def build_sequences(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Sequences:
    """Sort each key's rows by ``order`` ascending and range-partition them into blocks.

    Tied rows stay in one block, so ``order`` should end with an id as a tiebreaker. Range
    boundaries are sampled, so the blocks are materialized once to keep them stable for later steps.
    """
    index_cols = {
        _BLOCK: spark_partition_id(),
        _POSITION: monotonically_increasing_id(),
    }
    blocks = materialize(df.sort(*keys, *order).withColumns(index_cols))
    partitioned = blocks.repartitionById(max(len(blocks.inputFiles()), 1), _BLOCK)
    return Sequences(blocks, keys, partitioned)


def collapse_runs(
    df: DataFrame, key: str, time: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into one (gaps and islands).

    The comparison is null-safe. A key's times must be distinct and non-null. The result has the
    key, the value columns, ``run`` (numbered from 1), ``row_count``, ``started_at`` and
    ``ended_at``, which is the start of the next run, or null for the last run.
    """
    states = df.select(key, time, struct(*value_cols).alias("state"))
    with_run_ids = (
        build_sequences(states, [key], [time])
        .scan(previous_state=Lag("state"))
        .with_column(
            "starts_run", F.expr("bigint(state IS DISTINCT FROM previous_state)")
        )
        .scan(run=RunningTotal("starts_run"), next_time=Next(time))
    )
    return (
        with_run_ids.rows.select(key, "run", "state.*", time, "next_time")
        .groupBy(key, "run", *value_cols)
        .agg(
            count("*").alias("row_count"),
            F.min(time).alias("started_at"),
            max_by("next_time", time).alias("ended_at"),
        )
    )


def join_as_of(
    df: DataFrame, key: str, time: str, row_id: str, **timelines: DataFrame
) -> DataFrame:
    """Join each row to the latest value at or before its ``time`` in every timeline.

    A timeline has the columns ``key``, ``since``, ``rank`` and ``value``; the highest rank breaks
    ties on ``since``. Each output column is named after its keyword argument and is null if no
    entry is early enough. Rows and entries are unioned into one sequence to avoid join fan-out.
    """
    entries = [
        timeline.selectExpr(
            key, "since AS _time", "false AS _asks", "rank AS _rank", f"value AS {name}"
        )
        for name, timeline in timelines.items()
    ]
    left_rows = df.selectExpr(
        "*", f"{time} AS _time", "true AS _asks", f"{row_id} AS _rank"
    )
    merged = build_sequences(
        union_all([left_rows, *entries]), [key], ["_time", "_asks", "_rank"]
    )
    forward_filled = merged.scan(
        **{f"_latest_{name}": LastNonNull(name) for name in timelines}
    )
    return forward_filled.rows.filter("_asks").selectExpr(
        *df.columns, *(f"_latest_{name} AS {name}" for name in timelines)
    )
