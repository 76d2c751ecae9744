"""Versioned releases of the five marts. Readers see one release at a time.

Each release is written to its own directory and published by adding a commit marker file. All five
marts switch atomically, and a failure before the commit leaves the previous release intact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareloom.concurrency import run_concurrently
from fareloom.plans.jobs import store_mart
from fareloom.plans.relations import LAYERS, Relations
from fareloom.session import bounded_tasks
from fareloom.storage import (
    list_committed_numbers,
    join_path,
    mark_committed,
    numbered_folder,
    read_json,
    write_json,
)

_ROOT, _PREFIX = "marts", "release"


class Release:
    """A release under ``folder``, identified by ``number``. It may not have been written yet."""

    def __init__(self, spark: SparkSession, folder: str, number: int):
        self._spark = spark
        self.number = number
        self._folder = numbered_folder(join_path(folder, _ROOT), _PREFIX, number)

    @classmethod
    def live(cls, spark: SparkSession, folder: str) -> "Release | None":
        """Return the latest published release, or ``None`` if there is none."""
        committed_numbers = list_committed_numbers(
            spark, join_path(folder, _ROOT), _PREFIX
        )
        return cls(spark, folder, committed_numbers[-1]) if committed_numbers else None

    @classmethod
    def upcoming(cls, spark: SparkSession, folder: str) -> "Release":
        """Return the next release. Writing it overwrites partial output from a failed attempt."""
        live_release = cls.live(spark, folder)
        return cls(spark, folder, live_release.number + 1 if live_release else 1)

    def path(self, name: str) -> str:
        """Return the path of a mart or metadata file in this release."""
        return join_path(self._folder, name)

    def store(self, tables: Relations, partition_by: Sequence[str] = ()) -> None:
        """Write the marts built from ``tables``, partitioning the fact table by ``partition_by``.

        Lifetime totals are aggregated from the stored fact table, so trips and payments are
        deduplicated and joined only once.
        """
        partition_columns = {
            name: partition_by if name == "fct_trips" else ()
            for name in LAYERS["marts"]
        }

        def write_marts(source_tables: Relations, *names: str) -> dict[str, DataFrame]:
            marts = {name: source_tables[name] for name in names}
            with bounded_tasks(self._spark, marts.values()):
                return run_concurrently(
                    self._spark,
                    names,
                    lambda name: store_mart(
                        marts[name], self.path(name), partition_columns[name]
                    ),
                )

        stored_marts = write_marts(tables, "fct_trips", "dim_city", "dim_date")
        staging_tables = {name: tables[name] for name in ("stg_drivers", "stg_riders")}
        dimension_inputs = Relations(
            self._spark, int_trips=stored_marts["fct_trips"], **staging_tables
        )
        stored_marts |= write_marts(dimension_inputs, "dim_driver", "dim_rider")
        metadata = {
            name: (stored_marts[name].schema.jsonValue(), partition_columns[name])
            for name in partition_columns
        }
        write_json(self._spark, self.path("marts.json"), metadata)

    def publish(self) -> None:
        """Write the commit marker that makes this release live."""
        mark_committed(self._spark, self._folder)

    def shapes(self) -> dict[str, tuple[StructType, list[str]]]:
        """Return the schema and partition columns of each stored mart."""
        metadata = read_json(self._spark, self.path("marts.json")).items()
        return {
            name: (StructType.fromJson(schema), partition_columns)
            for name, (schema, partition_columns) in metadata
        }

    def marts(self) -> Relations:
        """Load the stored marts as a ``source`` snapshot that is unaffected by later releases."""
        stored_marts = {
            name: self._spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
            for name, (schema, _) in self.shapes().items()
        }
        return Relations(self._spark, **stored_marts)
