"""Publish the warehouse's relations to the catalog, with one namespace per layer."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareloom.concurrency import run_concurrently
from fareloom.functions.text import literal_sql
from fareloom.plans.intermediate import INTERMEDIATE_SQL
from fareloom.plans.relations import LAYER_OF, LAYERS, Relations
from fareloom.plans.staging import STAGING
from fareloom.sources.raw import (
    CATALOG_PREFIX,
    catalog_namespace,
    read_as_stored,
    table_path,
    typed_columns_sql,
    add_message_id_field,
)
from fareloom.sources.schemas import MESSAGE_ID, RAW_TABLES, SourceTable, message_id_sql
from fareloom.storage import qualify_path, join_path
from fareloom.warehouse.releases import Release

Namespaces = Mapping[str, str | None]

DEFAULT_NAMESPACES = {layer: f"rides_{layer}" for layer in LAYERS}
VIEWS = (*LAYERS["staging"], *LAYERS["intermediate"])
_MART_INPUTS = ("int_trips", "stg_cities", "stg_drivers", "stg_riders")


class Warehouse(Relations):
    """The published warehouse. Pass it to any job as ``source`` to read the materialized marts.

    ``namespaces`` maps layers to namespace names. Names are trimmed but otherwise used as given;
    layers without a name use their default.
    """

    def __init__(self, spark: SparkSession, namespaces: Namespaces | None = None):
        super().__init__(spark)
        namespaces = namespaces or {}
        if unknown_layers := set(namespaces) - set(LAYERS):
            raise ValueError(f"Unknown layers: {', '.join(sorted(unknown_layers))}.")
        self.namespaces = {
            layer: (namespaces.get(layer) or "").strip() or default
            for layer, default in DEFAULT_NAMESPACES.items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(self.name_of(name))

    def is_given(self, name: str) -> bool:
        """Return True for raw tables and marts, which are read as published rather than derived."""
        return name not in VIEWS

    def output_folder(self, output: str | None) -> str:
        """Return a job output folder that contains neither the raw layer nor the marts."""
        protected_locations = (
            CATALOG_PREFIX + self._quoted(layer) for layer in ("raw", "marts")
        )
        return Relations(self.spark, *protected_locations).output_folder(output)

    def name_of(self, relation: str) -> str:
        """Return the qualified SQL name of a relation."""
        return f"{self._quoted(LAYER_OF[relation])}.{relation}"

    def create_namespaces(self, folder: str) -> None:
        """Create any missing namespaces, with their locations under ``folder``."""
        for layer in LAYERS:
            location_sql = literal_sql(join_path(folder, "namespaces", layer))
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self._quoted(layer)} LOCATION {location_sql}"
            )

    def publish_raw(self, locations: Sequence[str]) -> None:
        """Expose each raw table as one typed view over all ``locations``, without copying data."""

        def publish(name: str) -> None:
            queries = [
                self._attach(RAW_TABLES[name], *indexed_location)
                for indexed_location in enumerate(locations)
            ]
            self._create_view(name, " UNION ALL ".join(queries))

        run_concurrently(self.spark, RAW_TABLES, publish)

    def refresh_raw(self) -> None:
        """Invalidate this session's cached file listings so that views pick up new files."""
        for table in self.spark.sql(f"SHOW TABLES IN {self._quoted('raw')}").collect():
            if table.tableName.startswith(
                tuple(f"{name}_files_" for name in RAW_TABLES)
            ):
                self.spark.catalog.refreshTable(
                    f"{self._quoted('raw')}.{table.tableName}"
                )

    def publish_views(self) -> None:
        """Define the staging and intermediate relations as views over the published raw layer."""
        qualified_names = {name: self.name_of(name) for name in LAYER_OF}
        staging_sql = {
            name: model.sql([*model.raw.columns, MESSAGE_ID])
            for name, model in STAGING.items()
        }
        for name, query in {**staging_sql, **INTERMEDIATE_SQL}.items():
            self._create_view(name, query.format(**qualified_names))

    def publish_marts(
        self,
        folder: str,
        tables: Relations | None = None,
        partition_by: Sequence[str] = (),
        views: Relations | None = None,
    ) -> Release:
        """Write a new :class:`Release` under ``folder``, and only then point the catalog at it.

        The release is built from ``tables`` if given, otherwise from the published views. To reuse
        views already computed with :meth:`sharing`, pass its result as ``views``.
        """
        release = Release.upcoming(self.spark, folder)
        release.store(tables or self._over_views(views or self), partition_by)
        release.publish()
        self.attach_marts(folder)
        return release

    def attach_marts(self, folder: str) -> None:
        """Point the catalog at the live release under ``folder``. No rows are read or written."""
        release = Release.live(self.spark, folder)
        if release is None:
            raise LookupError(f"No marts have been published under {folder}.")
        for name in LAYERS["marts"]:
            self._refuse_unless_external(self.name_of(name))
        for name, (schema, partition_by) in release.shapes().items():
            self._register(self.name_of(name), release.path(name), schema, partition_by)

    def _over_views(self, views: Relations) -> Relations:
        return Relations(self.spark, **{name: views[name] for name in _MART_INPUTS})

    def _quoted(self, layer: str) -> str:
        parts = self.namespaces[layer].replace("`", "``").split(".")
        return ".".join(f"`{part}`" for part in parts)

    def _create_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name_of(name)} AS {query}")

    def _attach(self, table: SourceTable, location_index: int, location: str) -> str:
        """Build the query for one raw table location, registering a folder as an external table."""
        raw_df = read_as_stored(self.spark, location, table)
        schema = raw_df.schema
        if namespace := catalog_namespace(location):
            name = f"{namespace}.{table.name}"
        else:
            name = f"{self.name_of(table.name)}_files_{location_index}"
            schema = add_message_id_field(schema)
            self._register(name, table_path(self.spark, location, table), schema)
        columns = [*typed_columns_sql(raw_df, table), message_id_sql(schema.names)]
        return f"SELECT {', '.join(columns)} FROM {name}"

    def _refuse_unless_external(self, name: str) -> None:
        catalog = self.spark.catalog
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is no external table; it is left as it is."
            )

    def _register(
        self, name: str, path: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Point an external table at ``path``. Only the catalog entry is ever dropped.

        An existing table's location is updated in a single statement, unless its schema changes or
        it has partitions to register, in which case the table is recreated.
        """
        self._refuse_unless_external(name)
        catalog = self.spark.catalog
        location_sql = literal_sql(qualify_path(self.spark, path))
        if catalog.tableExists(name):
            # Unlike listColumns(), this avoids a job per column. Partition columns appear twice.
            column_metadata = self.spark.sql(f"DESCRIBE TABLE {name}").collect()
            existing_columns = [
                (column.col_name, column.data_type) for column in column_metadata
            ]
            expected_columns = [
                (field.name, field.dataType.simpleString()) for field in schema
            ]
            if existing_columns == expected_columns and not partition_by:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location_sql}")
                return
            self.spark.sql(f"DROP TABLE {name}")

        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        layout_clause = "OPTIONS (recursiveFileLookup true)"
        if partition_by:
            layout_clause = f"PARTITIONED BY ({', '.join(partition_by)})"
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {layout_clause} LOCATION {location_sql}"
        )
        if partition_by:
            catalog.recoverPartitions(name)
