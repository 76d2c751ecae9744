"""Exact arithmetic on monetary amounts with nine decimal places.

Spark types the sum or difference of two ``decimal(38,9)`` values as ``decimal(38,8)``, silently
rounding the last digit. Casting the operands to ``decimal(37,9)`` preserves the scale. Amounts too
large for that type are added as integer nano units (billionths) instead.
"""

import operator
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, expr, lit, try_divide, when
from pyspark.sql.types import DataType, DecimalType

from fareloom.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,9)"
_OPERAND_TYPE = "decimal(37,9)"


def _split_amount_sql(amount: str) -> tuple[str, str]:
    """Return SQL for the integer and fractional parts of an amount."""
    return (
        f"CAST({amount} - {amount} % 1 AS decimal(29,0))",
        f"CAST({amount} % 1 AS decimal(9,9))",
    )


def difference_sql(left: str, right: str) -> str:
    """Return SQL for the exact difference of two amounts; null if either operand is null."""
    decimal_diff = " - ".join(
        f"try_cast({term} AS {_OPERAND_TYPE})" for term in (left, right)
    )
    nano_diff = " - ".join(
        f"({integer_part} * 1000000000 + int({fractional_part} * 1000000000))"
        for integer_part, fractional_part in map(_split_amount_sql, (left, right))
    )
    return f"coalesce({decimal_diff}, CAST(concat({nano_diff}, 'E-9') AS {MONEY_TYPE}))"


def net_revenue_sql(amount: str, fee: str) -> str:
    """Return SQL for ``amount`` minus ``fee``, treating nulls as 0."""
    return difference_sql(f"nvl({amount}, 0)", f"nvl({fee}, 0)")


def net_revenue(amount: str, fee: str) -> Column:
    """Return :func:`net_revenue_sql` for two named columns as a Column."""
    return expr(net_revenue_sql(amount, fee))


def subtract(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the exact difference of two amounts, or null if either operand is null."""
    return _combine_exact(operator.sub, as_column(left), as_column(right))


def _combine_exact(
    op: Callable[[Column, Column], Column], left: Column, right: Column
) -> Column:
    nano_units = op(_to_nano_units(left), _to_nano_units(right)).cast("string")
    fallback = concat(nano_units, lit("E-9")).cast(MONEY_TYPE)
    return coalesce(
        op(left.try_cast(_OPERAND_TYPE), right.try_cast(_OPERAND_TYPE)), fallback
    )


def _to_nano_units(amount: Column) -> Column:
    integer_part = (amount - amount % 1).cast("decimal(29,0)")
    fractional_part = (amount % 1).cast("decimal(9,9)")
    return integer_part * 10**9 + (fractional_part * 10**9).cast("int")


def add(left: Column, right: Column, data_type: DataType) -> Column:
    """Return the exact sum of two counts or amounts of ``data_type``, treating nulls as 0."""
    if isinstance(data_type, DecimalType):
        return _combine_exact(operator.add, coalesce_zero(left), coalesce_zero(right))
    return coalesce_zero(left) + coalesce_zero(right)


def exceeds_multiple(amount: str, factor: Fraction, base_amount: str) -> Column:
    """Check whether column ``amount`` exceeds ``factor * base_amount`` using exact arithmetic."""
    integer_diff, fractional_diff = (
        f"({amount_part} * {factor.denominator} - {base_part} * {factor.numerator})"
        for amount_part, base_part in zip(
            _split_amount_sql(amount), _split_amount_sql(base_amount)
        )
    )
    return expr(f"{integer_diff} > floor(-{fractional_diff})")


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0 of the same type."""
    return coalesce(value, lit(0))


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over rows matching ``where``, returning 0 if there are no non-null values."""
    return coalesce_zero(
        F.sum(value if where is None else when(where, as_column(value)))
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
