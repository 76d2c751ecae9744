"""Operators for deduplicating, comparing, unioning and exploding rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from fareloom.functions import ColumnOrName
from fareloom.functions.times import floor_div

# Ranges up to the threshold are exploded without a shuffle; longer ones are split into chunks.
_SHORT_RANGE_THRESHOLD = 16
RANGE_CHUNK_SIZE = 65_536


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Each union analyses its whole subplan, so inputs are combined as a balanced tree, not a chain.
    """
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    For limits up to 1,000, Spark also applies the limit to each input partition before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by``. Nulls rank lowest."""
    newest_first = [desc_nulls_last(column) for column in order_by]
    return top_n_per_key(df, keys, newest_first, 1, "_age").drop("_age")


def changed_columns(old: str, new: str, columns: Iterable[str]) -> Column:
    """Return the sorted, comma-separated names of the columns that differ between two rows.

    ``old`` and ``new`` name structs or aliased tables. The comparison is null-safe.
    """
    diff_exprs = (
        f"if({old}.{name} <=> {new}.{name}, NULL, '{name}')" for name in sorted(columns)
    )
    return expr(f"concat_ws(',', {', '.join(diff_exprs)})")


def fill_gaps(totals: DataFrame, key: str, period: str) -> DataFrame:
    """Add a zero-filled row for each missing integer ``period`` between a key's first and last.

    ``totals`` has one row per key and period, such as a day or month, so the size of each window
    partition is bounded by the number of calendar periods.
    """
    next_period = lead(period).over(Window.partitionBy(key).orderBy(period))
    measures = [name for name in totals.columns if name not in (key, period)]
    return (
        totals.withColumn("_missing", coalesce(next_period - col(period) - 1, lit(0)))
        .selectExpr("*", "explode(sequence(0, _missing)) AS _step")
        .selectExpr(
            key,
            f"{period} + _step AS {period}",
            *(f"if(_step = 0, {name}, 0) AS {name}" for name in measures),
        )
    )


def explode_range(
    df: DataFrame,
    first: Column,
    last: Column,
    output_col: str,
    chunk: int = RANGE_CHUNK_SIZE,
) -> DataFrame:
    """Explode each row over the integers ``first`` to ``last`` inclusive, stored in ``output_col``.

    Long ranges are split into chunks and repartitioned before being exploded, which avoids huge
    arrays and straggler tasks. Reads ``df`` twice.
    """
    is_short = last - first < _SHORT_RANGE_THRESHOLD
    short_ranges = df.filter((first <= last) & is_short).withColumn("_chunk", first)
    long_ranges = df.filter(~is_short).withColumn(
        "_chunk", explode(sequence(first, last, lit(chunk)))
    )
    # An explicit count stops Spark from coalescing partitions that are small only until exploded.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_end = when(is_short, last).otherwise(least(col("_chunk") + (chunk - 1), last))
    return (
        short_ranges.union(
            long_ranges.repartition(num_partitions, *long_ranges.columns)
        )
        .withColumn(output_col, explode(sequence("_chunk", chunk_end)))
        .drop("_chunk")
    )


def split_periods(periods: DataFrame, slot_size: int) -> DataFrame:
    """Split periods at every multiple of ``slot_size``, such as day or hour boundaries.

    ``start`` and the exclusive ``end`` are microseconds since the epoch. Each output row has its
    own bounds and a ``slot``, the index of its day or hour. Empty periods are dropped.
    """
    start = col("start")
    end = col("end")
    slot = col("slot")
    slots = sequence(floor_div(start, slot_size), floor_div(end - 1, slot_size))
    return (
        periods.filter(start < end)
        .withColumn("slot", explode(slots))
        .withColumns(
            {
                "start": greatest(start, slot * slot_size),
                "end": least(end, (slot + 1) * slot_size),
            }
        )
    )
