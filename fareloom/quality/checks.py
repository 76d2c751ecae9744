"""The four data quality check types and their single-pass evaluation.

``violations`` returns the failing rows or values for debugging. :func:`evaluate_checks` only counts
failures, for any number of checks, with one scan per relation and no joins.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull
from pyspark.sql.types import LongType, StructField

from fareloom.functions.text import literal_sql
from fareloom.operators.joins import join_lookup
from fareloom.operators.rows import union_all
from fareloom.plans.relations import Relations
from fareloom.storage import get_input_bytes

# Target on-disk input size per task when aggregating distinct values.
INPUT_BYTES_PER_TASK = 32 * 1024 * 1024

_VALUE_COLUMNS = ("tested", "number", "text")


@dataclass(frozen=True)
class Check(ABC):
    """A data quality check on one column of one relation."""

    name: ClassVar[str]
    relation: str
    column: str

    @abstractmethod
    def violations(self, tables: Relations) -> DataFrame:
        """Return one row per failure. The check passes if the result is empty."""

    @abstractmethod
    def failures_sql(self, count_columns: Mapping[str, str]) -> str:
        """Return a SQL expression for the failure count of one distinct column value.

        The expression can reference the value (``number`` or ``text``), ``is_null`` and the value's
        row count per relation. ``count_columns`` maps each relation to its row count column.
        """

    @property
    def relations_read(self) -> tuple[str, ...]:
        """The relations from which the check reads ``column``."""
        return (self.relation,)

    def _value_counts(self, tables: Relations) -> DataFrame:
        non_null_df = tables[self.relation].filter(isnotnull(self.column))
        return non_null_df.groupBy(self.column).agg(F.count("*").alias("n_records"))


class NotNull(Check):
    """Counts one failure per row where the column is null. Empty strings pass."""

    name = "not_null"

    def violations(self, tables):
        return tables[self.relation].filter(isnull(self.column))

    def failures_sql(self, count_columns):
        return f"if(is_null, {count_columns[self.relation]}, 0)"


class Unique(Check):
    """Counts one failure per duplicated value. Nulls pass."""

    name = "unique"

    def violations(self, tables):
        return self._value_counts(tables).filter("n_records > 1")

    def failures_sql(self, count_columns):
        return f"int(NOT is_null AND {count_columns[self.relation]} > 1)"


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts one failure per distinct value not in ``values``. Nulls pass."""

    name = "accepted_values"
    values: tuple[str, ...]

    def violations(self, tables):
        return self._value_counts(tables).filter(~col(self.column).isin(*self.values))

    def failures_sql(self, count_columns):
        accepted_sql = ", ".join(map(literal_sql, self.values))
        invalid_sql = f"coalesce(text, string(number)) NOT IN ({accepted_sql})"
        return (
            f"int(NOT is_null AND {count_columns[self.relation]} > 0 AND {invalid_sql})"
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Counts one failure per row with no match in the parent's same-named column. Nulls pass."""

    name = "relationships"
    parent: str

    @property
    def relations_read(self):
        return (self.relation, self.parent)

    def violations(self, tables):
        child_df = tables[self.relation].filter(isnotnull(self.column))
        parent_keys_df = tables[self.parent].select(self.column).distinct()
        return join_lookup(child_df, parent_keys_df, [self.column], "left_anti")

    def failures_sql(self, count_columns):
        return f"if(NOT is_null AND {count_columns[self.parent]} = 0, {count_columns[self.relation]}, 0)"


class _ValueCounter:
    """Counts rows per relation for each checked column name and value.

    Column names are encoded as integer ids (``tested``), as are the relations that share a column
    (``slot``). Relations backed by the same DataFrame are counted once, under the first name.
    """

    def __init__(self, tables: Relations, checks: Sequence[Check]):
        relation_names = dict.fromkeys(
            name for check in checks for name in check.relations_read
        )
        canonical_names: dict[DataFrame, str] = {}
        self._counted_as = {
            name: canonical_names.setdefault(tables[name], name)
            for name in relation_names
        }
        self._holders: dict[str, list[str]] = {}
        self._valued: set[tuple[str, str]] = set()
        for check in checks:
            check_relations = dict.fromkeys(
                self._counted_as[name] for name in check.relations_read
            )
            column_relations = self._holders.setdefault(check.column, [])
            column_relations += [
                relation
                for relation in check_relations
                if relation not in column_relations
            ]
            if not isinstance(check, NotNull):
                self._valued |= {
                    (relation, check.column) for relation in check_relations
                }
        self._tested = {
            column: column_id for column_id, column in enumerate(self._holders)
        }

    def count(self, tables: Relations) -> DataFrame:
        relations = {
            name: tables[name] for name in dict.fromkeys(chain(*self._holders.values()))
        }
        slots = range(max(map(len, self._holders.values())))
        num_partitions = _estimate_partitions(tables.spark, relations.values())
        # Spark allocates tasks to union branches by compressed size, so an id-only relation would
        # run in a single task. Repartition each branch before the union to avoid that.
        count_dfs = (
            self._cells(name, df).groupBy(*_VALUE_COLUMNS, "slot").count()
            for name, df in relations.items()
        )
        return (
            union_all(
                count_df.repartition(num_partitions, *_VALUE_COLUMNS)
                for count_df in count_dfs
            )
            .groupBy(*_VALUE_COLUMNS)
            .agg(
                *(
                    expr(f"sum(if(slot = {slot}, count, 0)) AS rows_{slot}")
                    for slot in slots
                )
            )
            .selectExpr("*", "number IS NULL AND text IS NULL AS is_null")
        )

    def failures_sql(self, check: Check) -> str:
        """Return a SQL aggregate over the output of :meth:`count` that totals a check's failures."""
        column_relations = self._holders[check.column]
        count_columns = {
            name: f"rows_{column_relations.index(self._counted_as[name])}"
            for name in check.relations_read
        }
        column_filter = f"tested = {self._tested[check.column]}"
        return (
            f"nvl(sum(if({column_filter}, {check.failures_sql(count_columns)}, 0)), 0)"
        )

    def _cells(self, relation: str, df: DataFrame) -> DataFrame:
        columns = [
            column
            for column, relations in self._holders.items()
            if relation in relations
        ]
        stack_args = ", ".join(
            self._cell_sql(relation, df.schema[column]) for column in columns
        )
        stack_sql = (
            f"stack({len(columns)}, {stack_args}) AS (tested, slot, number, text)"
        )
        return df.selectExpr(stack_sql).filter("tested IS NOT NULL")

    def _cell_sql(self, relation: str, field: StructField) -> str:
        column = field.name
        number_sql = "bigint(NULL)"
        text_sql = "string(NULL)"
        column_id = self._tested[column]
        if (relation, column) not in self._valued:
            # Only not-null checks apply, so a non-nullable column does not need to be evaluated.
            column_id = (
                f"if({column} IS NULL, {column_id}, NULL)"
                if field.nullable
                else "int(NULL)"
            )
        elif field.dataType == LongType():
            number_sql = column
        else:
            text_sql = f"string({column})"
        return f"{column_id}, {self._holders[column].index(relation)}, {number_sql}, {text_sql}"


def _estimate_partitions(spark: SparkSession, relations: Iterable[DataFrame]) -> int:
    """Estimate a partition count that scales with input size, keeping task size bounded.

    Shuffle size is a poor proxy because values take far more space in a hash table. Falls back to
    ``spark.sql.shuffle.partitions`` when there are no input files to measure.
    """
    if input_bytes := get_input_bytes(spark, relations):
        return max(
            spark.sparkContext.defaultParallelism,
            input_bytes // INPUT_BYTES_PER_TASK + 1,
        )
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def evaluate_checks(tables: Relations, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``failures`` count and a pass or fail ``status``.

    Checked columns from all relations are unpivoted and counted by column name and value. This
    co-locates child and parent keys without a join, and partial aggregation reduces a skewed value
    to one count per task before the shuffle.
    """
    counter = _ValueCounter(tables, checks)
    stack_args = ", ".join(
        f"'{check.relation}', '{check.column}', '{check.name}', {counter.failures_sql(check)}"
        for check in checks
    )
    output_columns = "relation, column_name, check_name, failures"
    return (
        counter.count(tables)
        .selectExpr(f"stack({len(checks)}, {stack_args}) AS ({output_columns})")
        .selectExpr("*", "if(failures = 0, 'pass', 'fail') AS status")
    )
