"""Column expressions for text, money, time and JSON, using only Spark built-in functions.

Functions ending in ``_sql`` return SQL strings for use in catalog view definitions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value
