"""Column helpers for building document keys and adding results while preserving input columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Return a key that identifies and orders documents, even if ``doc_id`` is null or duplicated.

    The key is never null and is deterministic across task retries. A null id sorts first.
    """
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(text_or_empty()).alias("text_hash")
    )


def covered_length(ranges_col: str) -> Column:
    """Return the total length covered by an array of sorted, half-open ranges that may overlap."""
    return expr(f"""
        aggregate(
            {ranges_col},
            struct(0L AS total, 0L AS reach),
            (so_far, span) -> struct(
                so_far.total + greatest(span.end - greatest(span.start, so_far.reach), 0) AS total,
                greatest(so_far.reach, span.end) AS reach
            )
        ).total
    """)


def pack_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with ``extra_columns``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unpack_row(packed_df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore the columns nested by :func:`pack_row`, overwriting or appending with ``results``."""
    columns = {
        name.lower() if name.lower() in results else name: col("row")[name]
        for name in packed_df.schema["row"].dataType.names
    }
    return packed_df.select(
        *(column.alias(name) for name, column in {**columns, **results}.items())
    )
