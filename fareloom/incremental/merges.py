"""Merge-on-read upserts for Parquet tables, which have no native MERGE.

Corrections can go back more than a year, so copy-on-write would rewrite nearly every file of a
large table on each load. Instead, each numbered batch writes only its changes to its own folder:
retracted rows with sign -1 and added rows with sign +1. These folders also serve as a change feed
for downstream aggregates. Committed batches are never reapplied and uncommitted folders are
ignored, which makes merges idempotent.

Files are sorted by ID and use small pages, and a merge pushes its load's ID ranges down to the
scan. It therefore reads only the affected pages, regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, first, greatest, lit, max_by, struct, when

from fareloom.functions.money import add
from fareloom.operators.joins import KeyFilter, join_lookup
from fareloom.operators.rows import latest_per_key, top_n_per_key, union_all
from fareloom.storage import (
    SMALL_PAGE_OPTIONS,
    list_committed_numbers,
    is_committed,
    numbered_folder,
    read_json,
    store_table,
    get_stored_bytes,
    write_json,
)

SIGN = "_sign"
_BATCH_COLUMN = "_batch"
_CHANGES, _SNAPSHOT = "changes", "snapshot"

# Identifies one of the table's folders as (kind, batch ID).
_Part = tuple[str, int]


class MergedTable:
    """A merge-on-read table at ``path`` with one row per key. Key matching is null-safe.

    Rows are sorted by ``sorted_by``, which defaults to the last key column. Once a read would span
    more than ``snapshot_every`` folders, the recent ones are compacted into a snapshot. To limit
    write amplification, an older folder is included only if it is not much larger than they are.

    The first batch is range-partitioned by ID, which makes Spark compute it twice and shuffle it.
    With ``ranged_files=False`` it is sorted within partitions instead. An ID range then spans all
    files, which suits bulk merges rather than small, selective ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 48,
        sorted_by: str | None = None,
        ranged_files: bool = True,
    ):
        self._spark = spark
        self._path = path
        self.keys = list(keys)
        self._snapshot_every = snapshot_every
        self._sorted_by = sorted_by or self.keys[-1]
        self._ranged_files = ranged_files
        self._schema = None
        # The table has a single writer, so the folder listing can be cached after its first merge.
        self._written_parts: list[_Part] = []

    @property
    def exists(self) -> bool:
        """Whether any batch has been applied."""
        return bool(self._live_parts())

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been applied."""
        return is_committed(self._spark, self._folder(_CHANGES, batch_id))

    def batches(self) -> list[int]:
        """Return the IDs of all applied batches."""
        return list_committed_numbers(self._spark, self._path, _CHANGES)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows a batch retracted and added, distinguished by the ``SIGN`` column."""
        return self._read([(_CHANGES, batch_id)]).drop(_BATCH_COLUMN)

    def read(self, only: KeyFilter | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by ``only``.

        The filter may use any column. It is applied before versions are resolved, which is safe
        because when a row stops matching, its retraction has the old values and still matches.
        """
        if not (parts := self._live_parts()):
            raise LookupError(f"No batch has been applied to {self._path}.")
        base, *delta_parts = parts
        if only:
            rows = self._current(only(self._read([base, *delta_parts])))
        elif delta_parts:
            changes = self._read(delta_parts)
            retracted_keys = changes.filter(col(SIGN) < 0).select(*self.keys)
            unchanged = join_lookup(
                self._read([base]), retracted_keys, self.keys, "left_anti"
            )
            rows = unchanged.unionByName(self._current(changes))
        else:
            rows = self._read([base])
        return rows.drop(SIGN, _BATCH_COLUMN)

    def merge(
        self,
        batch_id: int,
        rows: DataFrame,
        scope: KeyFilter | None = None,
        merged: Column | None = None,
        current: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` (one per key) and delete keys in ``scope`` that have no incoming row.

        ``merged`` overrides this behavior: it builds each key's row from the ``old`` and ``new``
        structs, which hold the non-key columns and are null if that side has no row. If the rows
        in scope have already been read, pass them as ``current`` instead to avoid a second scan.
        """
        if self.has(batch_id):
            return
        if not (parts := self._live_parts()):
            self.record(batch_id, rows.withColumn(SIGN, lit(1)))
            return
        if current is None:
            existing = (scope or KeyFilter(rows.select(*self.keys)))(self._read(parts))
        else:
            existing = current.withColumns({SIGN: lit(1), _BATCH_COLUMN: lit(batch_id)})
        merged = col("new") if merged is None else merged
        self.record(batch_id, self._differences(existing, rows, merged))

    def record(self, batch_id: int, changes: DataFrame) -> None:
        """Apply rows that already have a ``SIGN`` column, such as another table's change feed."""
        if self.has(batch_id):
            return
        parts = self._live_parts()
        if parts and batch_id < parts[-1][1]:
            raise ValueError(
                f"Batch {batch_id} cannot follow batch {parts[-1][1]} in {self._path}."
            )
        self._write(
            (_CHANGES, batch_id), changes, is_bulk=self._ranged_files and not parts
        )
        self._written_parts = [*parts, (_CHANGES, batch_id)]
        if len(parts) >= self._snapshot_every:
            self._written_parts = self._fold(self._written_parts, batch_id)

    def accumulate(
        self,
        batch_id: int,
        deltas: DataFrame,
        maxima: Sequence[str] = (),
        remove_at_zero: str | None = None,
    ) -> None:
        """Add ``deltas`` to the stored totals; columns in ``maxima`` take the greater value.

        A row is deleted when its ``remove_at_zero`` column reaches 0.
        """

        def combine_field(field) -> Column:
            old = col("old")[field.name]
            new = col("new")[field.name]
            if field.name in maxima:
                return greatest(old, new).alias(field.name)
            return add(old, new, field.dataType).alias(field.name)

        totals = struct(
            *(combine_field(f) for f in deltas.schema if f.name not in self.keys)
        )
        if remove_at_zero:
            totals = when(totals[remove_at_zero] != 0, totals)
        self.merge(batch_id, deltas, merged=totals)

    def _differences(
        self, existing: DataFrame, rows: DataFrame, merged: Column
    ) -> DataFrame:
        """Compute the signed changes from each key's latest stored version to its merged row."""
        value_struct = f"struct({', '.join(name for name in rows.columns if name not in self.keys)})"
        history = existing.selectExpr(
            *self.keys,
            f"if({SIGN} > 0, {value_struct}, NULL) AS old",
            f"struct({_BATCH_COLUMN}, {SIGN}) AS age",
        )
        return (
            union_all([history, rows.selectExpr(*self.keys, f"{value_struct} AS new")])
            .groupBy(*self.keys)
            .agg(
                max_by("old", "age").alias("old"),
                first("new", ignorenulls=True).alias("new"),
            )
            .withColumn("new", merged)
            .filter("old IS DISTINCT FROM new")
            .selectExpr(
                *self.keys, f"explode(map(-1, old, 1, new)) AS ({SIGN}, changed)"
            )
            .filter("changed IS NOT NULL")
            .select(*self.keys, "changed.*", SIGN)
            .select(*rows.columns, SIGN)
        )

    def _current(self, history: DataFrame) -> DataFrame:
        return latest_per_key(history, self.keys, [_BATCH_COLUMN, SIGN]).filter(
            col(SIGN) > 0
        )

    def _fold(self, parts: list[_Part], batch_id: int) -> list[_Part]:
        """Compact the most recent ``parts`` into one snapshot of their net changes."""
        sizes = [get_stored_bytes(self._spark, self._folder(*part)) for part in parts]
        cutoff = len(parts) - 2
        cutoff = next(
            (i for i in range(cutoff) if sizes[i] <= 2 * sum(sizes[i + 1 :])), cutoff
        )
        recent = self._read(parts[cutoff:])
        compacted = self._current(recent)
        if cutoff:
            # If a key's earliest change here is a retraction, it still has a row in an older part.
            earliest = top_n_per_key(
                recent, self.keys, [_BATCH_COLUMN, SIGN], 1, "_age"
            ).drop("_age")
            compacted = compacted.union(earliest.filter(col(SIGN) < 0))
        write_json(self._spark, self._unfolded_list(batch_id), parts[:cutoff])
        self._write((_SNAPSHOT, batch_id), compacted, is_bulk=True)
        return [*parts[:cutoff], (_SNAPSHOT, batch_id)]

    def _live_parts(self) -> list[_Part]:
        """List the parts excluded from the latest snapshot, that snapshot, and later changes."""
        if self._written_parts:
            return self._written_parts
        change_parts = [(_CHANGES, batch_id) for batch_id in self.batches()]
        if not (
            snapshots := list_committed_numbers(self._spark, self._path, _SNAPSHOT)
        ):
            return change_parts
        older_parts = read_json(self._spark, self._unfolded_list(snapshots[-1]))
        newer_parts = (part for part in change_parts if part[1] > snapshots[-1])
        return [
            *map(tuple, older_parts or []),
            (_SNAPSHOT, snapshots[-1]),
            *newer_parts,
        ]

    def _folder(self, kind: str, batch_id: int) -> str:
        return numbered_folder(self._path, kind, batch_id)

    def _unfolded_list(self, snapshot_id: int) -> str:
        return f"{self._folder('unfolded', snapshot_id)}.json"

    def _write(self, part: _Part, signed: DataFrame, is_bulk: bool) -> None:
        """Write a part, sorted globally for bulk writes and within partitions otherwise."""
        batch_df = signed.withColumn(_BATCH_COLUMN, lit(part[1]))
        sorted_df = (batch_df.sort if is_bulk else batch_df.sortWithinPartitions)(
            self._sorted_by
        )
        self._schema = store_table(
            sorted_df, self._folder(*part), options=SMALL_PAGE_OPTIONS
        ).schema

    def _read(self, parts: list[_Part]) -> DataFrame:
        folders = [self._folder(*part) for part in parts]
        self._schema = self._schema or self._spark.read.parquet(folders[0]).schema
        return self._spark.read.schema(self._schema).parquet(*folders)
