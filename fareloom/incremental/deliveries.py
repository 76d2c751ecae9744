"""Read the raw layer incrementally as numbered loads.

The initial backfill is split into loads by extraction time. Each later run adds one load for newly
arrived files, regardless of their row timestamps, so late-arriving data is never missed. A load's
manifest is committed before the load is applied, and merges are idempotent.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame

from fareloom.operators.rows import union_all
from fareloom.plans.relations import Relations
from fareloom.sources.raw import (
    catalog_namespace,
    enforce_schema,
    read_files,
    table_path,
)
from fareloom.sources.schemas import RAW_TABLES
from fareloom.storage import is_committed, join_path, numbered_folder, store_table

# A load's half-open extraction time range, [start, end). None means unbounded.
Period = tuple[datetime | None, datetime | None]

_MANIFEST_SCHEMA = "table_name string, file string, version bigint"


def iter_load_batches(
    tables: Relations,
    table_names: Sequence[str],
    folder: str,
    initial_periods: Sequence[Period],
) -> Iterator[tuple[int, Relations]]:
    """Yield each load's 1-based number and its rows from the raw tables in ``table_names``.

    Together, ``initial_periods`` must cover all time. Rows are resolved lazily, so skipping a
    completed load does not read its data.
    """
    spark = tables.spark

    def manifest_path(load_number: int) -> str:
        return numbered_folder(join_path(folder, "loads"), "contents", load_number)

    def read_manifest(load_number: int) -> DataFrame:
        return spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path(load_number))

    is_first_run = not is_committed(spark, manifest_path(len(initial_periods)))
    if is_first_run:
        store_table(
            _build_manifest(tables, table_names), manifest_path(len(initial_periods))
        )
    # Refresh the file listings so the loads include at least the files in the manifest.
    overrides = {
        name: tables[name] for name in table_names if not _is_file_based(tables, name)
    }
    full_tables = Relations(spark, *tables.locations, **overrides)
    for load_number, period in enumerate(initial_periods, 1):
        yield load_number, full_tables.extracted(*period)
    if is_first_run:
        return

    for load_number in count(len(initial_periods) + 1):
        is_new = not is_committed(spark, manifest_path(load_number))
        if is_new:
            current_manifest = _build_manifest(tables, table_names)
            if current_manifest.subtract(read_manifest(load_number - 1)).isEmpty():
                return
            store_table(current_manifest, manifest_path(load_number))
        yield load_number, _ManifestDiff(
            full_tables, manifest_path(load_number - 1), manifest_path(load_number)
        )
        if is_new:
            return


def _is_file_based(tables: Relations, name: str) -> bool:
    roots = tables.locations
    return (
        bool(roots)
        and not tables.is_given(name)
        and not any(map(catalog_namespace, roots))
    )


def _build_manifest(tables: Relations, names: Sequence[str]) -> DataFrame:
    """Build a manifest with a ``version`` hash per file, or per table if it is not file-based."""

    def fingerprint(name: str) -> DataFrame:
        if not _is_file_based(tables, name):
            digest = "xxhash64(count(1), sum(CAST(xxhash64(*) AS decimal(20,0))))"
            return tables[name].selectExpr(f"'{name}'", "string(NULL)", digest)
        paths = [
            table_path(tables.spark, root, RAW_TABLES[name])
            for root in tables.locations
        ]
        files = tables.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files.selectExpr(
            f"'{name}'", "_metadata.file_path", "xxhash64(length, modificationTime)"
        )

    return union_all(
        fingerprint(name).toDF("table_name", "file", "version") for name in names
    )


class _ManifestDiff(Relations):
    """Raw tables restricted to the files added or modified between two manifests.

    A table that is not file-based is read in full if it changed.
    """

    def __init__(self, full_tables: Relations, before: str, after: str):
        super().__init__(full_tables.spark)
        self._whole = full_tables
        self._manifests = (before, after)

    def _derive(self, name: str) -> DataFrame:
        before, after = map(
            self.spark.read.schema(_MANIFEST_SCHEMA).parquet, self._manifests
        )
        changed_entries = after.subtract(before).filter(f"table_name = '{name}'")
        files = [row.file for row in changed_entries.collect()]
        if not files:
            return self._whole[name].limit(0)
        if None in files:
            return self._whole[name]
        table = RAW_TABLES[name]
        return enforce_schema(
            read_files(self.spark, list(map(unquote, files)), table), table
        )
