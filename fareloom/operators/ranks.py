"""Exact ranks and percentiles without sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from fareloom.operators.joins import join_lookup
from fareloom.operators.sequences import GrandTotal, RunningTotal, build_sequences


def compute_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the frequency distribution, with one row per group and distinct value.

    ``rows_equal`` counts rows with that value, ``rows_below`` counts rows with a smaller one, and
    ``group_rows`` is the group size. Nulls sort first. Equal values are counted before the shuffle.
    """
    counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("rows_equal"))
    cumulative = build_sequences(counts, group_cols, [value_col]).scan(
        rows_up_to=RunningTotal("rows_equal"), group_rows=GrandTotal("rows_equal")
    )
    return cumulative.rows.withColumn(
        "rows_below", expr("rows_up_to - rows_equal")
    ).drop("rows_up_to")


def percentile(value_col: str, percent: int, where: Column | None = None) -> Column:
    """Aggregate the output of :func:`compute_distribution` to a nearest-rank percentile.

    This is the smallest value with at least ``percent`` % of the group's rows at or below it.
    """
    meets_rank = expr(f"100 * (rows_below + rows_equal) >= {percent} * group_rows")
    return F.min(
        when(meets_rank if where is None else meets_rank & where, col(value_col))
    )


def with_rank_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the three counts from :func:`compute_distribution` to each row. Reads ``df`` twice."""
    return join_lookup(
        df, compute_distribution(df, group_cols, value_col), [*group_cols, value_col]
    )
