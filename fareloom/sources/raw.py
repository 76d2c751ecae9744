"""Read source tables with their declared schemas from a folder or a catalog namespace."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareloom.operators.rows import union_all
from fareloom.sources.footers import read_column_sets
from fareloom.sources.schemas import MESSAGE_ID, SourceTable
from fareloom.storage import exists, join_path

CATALOG_PREFIX = "catalog:"
_LOCATION_PATTERN = re.compile(r"^Location: (.+)$", re.MULTILINE)


class SourceError(ValueError):
    """Raised when a source table is missing or lacks a declared column."""


def catalog_namespace(location: str) -> str | None:
    """Return the namespace of a ``catalog:<namespace>`` location, or None for a folder."""
    return (
        location.removeprefix(CATALOG_PREFIX)
        if location.startswith(CATALOG_PREFIX)
        else None
    )


def resolve_data_folders(spark: SparkSession, location: str) -> list[str]:
    """Return the table folders of a catalog namespace, or ``location`` itself if it is a folder."""
    namespace = catalog_namespace(location)
    if not namespace:
        return [location]
    metadata = spark.sql(f"SHOW TABLE EXTENDED IN {namespace} LIKE '*'").collect()
    return [
        unquote(uri)
        for table in metadata
        for uri in _LOCATION_PATTERN.findall(table.information)
    ]


def table_path(spark: SparkSession, folder: str, table: SourceTable) -> str:
    """Return the path of a table's file or folder: ``<name>.parquet`` or ``<name>``."""
    candidates = (
        join_path(folder, name) for name in (f"{table.name}.parquet", table.name)
    )
    existing_paths = [path for path in candidates if exists(spark, path)]
    if len(existing_paths) != 1:
        quantifier = "more than one" if existing_paths else "no"
        raise SourceError(f"{folder} holds {quantifier} table {table.name}.")
    return existing_paths[0]


def read_as_stored(spark: SparkSession, location: str, table: SourceTable) -> DataFrame:
    """Read a table with the schema it was written with."""
    if namespace := catalog_namespace(location):
        return spark.table(f"{namespace}.{table.name}")
    return read_files(spark, [table_path(spark, location, table)], table)


def read_files(
    spark: SparkSession, paths: Sequence[str], table: SourceTable
) -> DataFrame:
    """Read a table from ``paths``, validating each file's columns if there are multiple files.

    The message ID is read if any file has it, since extracted and landed files can share a folder.
    """
    df = spark.read.parquet(*paths, recursiveFileLookup=True)
    files = df.inputFiles()
    if len(files) < 2 or MESSAGE_ID not in _validate_file_columns(spark, files, table):
        return df
    reader = spark.read.schema(add_message_id_field(df.schema))
    return reader.parquet(*paths, recursiveFileLookup=True)


def add_message_id_field(schema: StructType) -> StructType:
    """Return ``schema`` with the message ID field of landed rows, adding it if missing."""
    if MESSAGE_ID in schema.names:
        return schema
    return StructType(list(schema)).add(MESSAGE_ID, "long")


def _validate_file_columns(
    spark: SparkSession, files: Sequence[str], table: SourceTable
) -> set[str]:
    """Check that every file has the declared columns and return the union of their columns."""
    columns_by_file = read_column_sets(spark, files)
    for file, names in columns_by_file.items():
        if missing := [column for column in table.columns if column not in names]:
            raise SourceError(
                f"{table.name} lacks the columns {', '.join(missing)} in {file}."
            )
    return set().union(*columns_by_file.values())


class FileSchemaValidator:
    """Validates the columns of files arriving in a folder, checking each file once."""

    def __init__(self, spark: SparkSession, folder: str, table: SourceTable):
        self._spark, self._table = spark, table
        self._pattern = _table_glob(folder, table)
        self._checked: set[str] = set()

    def check_new_files(self) -> None:
        """Raise :class:`SourceError` if a new file lacks a declared column."""
        reader = self._spark.read.schema(self._table.ddl)
        files = set(
            reader.parquet(self._pattern, recursiveFileLookup=True).inputFiles()
        )
        _validate_file_columns(self._spark, sorted(files - self._checked), self._table)
        self._checked = files


def _table_glob(folder: str, table: SourceTable) -> str:
    """Return a glob for the table, since a stream cannot read a single-file path directly."""
    return join_path(folder, f"{{{table.name},{table.name}.parquet}}")


def _lossless_cast_sql(column: str, source_type: str, target_type: str) -> str:
    """Build a SQL cast that returns null if the conversion would fail or change the value."""
    if target_type == "timestamp" and source_type in (
        "string",
        "date",
        "timestamp_ntz",
    ):
        # Treat values without a time zone as UTC, regardless of the session time zone.
        candidates = (
            f"concat(string({column}), '{suffix}')"
            for suffix in ("Z", "T00:00:00Z", "")
        )
        return f"coalesce({', '.join(f'try_cast({expr} AS timestamp)' for expr in candidates)})"
    if target_type == "date" and source_type == "timestamp":
        return f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))"
    cast_expr = f"try_cast({column} AS {target_type})"
    if target_type == "bigint" and source_type.startswith(
        ("decimal", "double", "float")
    ):
        return f"if({cast_expr} = {column}, {cast_expr}, NULL)"
    return cast_expr


def _strict_cast_sql(table: SourceTable, column: str, source_type: str) -> str:
    target_type = table.columns[column]
    if source_type == target_type:
        return column
    error_message = f"concat('{table.name}.{column} holds a value that is no {target_type}: ', {column})"
    cast_expr = f"coalesce({_lossless_cast_sql(column, source_type, target_type)}, raise_error({error_message}))"
    return f"if({column} IS NULL, NULL, {cast_expr}) AS {column}"


def typed_columns_sql(df: DataFrame, table: SourceTable) -> list[str]:
    """Build the select expressions that cast ``df`` to the table's declared schema.

    A missing column raises immediately, while a value that cannot be cast fails when it is read.
    Undeclared columns are dropped.
    """
    source_types = {name.lower(): data_type for name, data_type in df.dtypes}
    if missing := [column for column in table.columns if column not in source_types]:
        raise SourceError(f"{table.name} lacks the columns {', '.join(missing)}.")
    return [
        _strict_cast_sql(table, column, source_types[column])
        for column in table.columns
    ]


def enforce_schema(df: DataFrame, table: SourceTable) -> DataFrame:
    """Cast ``df`` to the table's declared schema, preserving the message ID of landed rows."""
    lineage_columns = [MESSAGE_ID] if MESSAGE_ID in df.columns else []
    return df.selectExpr(*typed_columns_sql(df, table), *lineage_columns)


def read_source(
    spark: SparkSession, locations: Sequence[str], table: SourceTable
) -> DataFrame:
    """Union a table's rows across ``locations``, enforcing the schema without further cleaning."""
    if not locations:
        raise SourceError(f"No location was given for {table.name}.")
    return union_all(
        enforce_schema(read_as_stored(spark, location, table), table)
        for location in locations
    )


def read_source_stream(
    spark: SparkSession,
    location: str,
    table: SourceTable,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's existing and future files as a stream with the declared schema."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if namespace := catalog_namespace(location):
        return enforce_schema(reader.table(f"{namespace}.{table.name}"), table)
    # By default, Spark ignores a new file last modified more than a week before the newest one.
    reader = reader.schema(f"{table.ddl}, {MESSAGE_ID} bigint").option(
        "maxFileAge", "36500d"
    )
    return reader.parquet(_table_glob(location, table), recursiveFileLookup=True)
