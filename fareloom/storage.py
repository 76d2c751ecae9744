"""Utilities for Parquet folders and small marker files on any file system that Spark supports."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Small Parquet pages let predicate pushdown on a sorted column skip most rows of a file.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}

_COMMIT_MARKER = "_SUCCESS"

# The scratch folder of each DataFrame returned by materialize(). release() deletes only these.
_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def join_path(root: str, *parts: str) -> str:
    """Join path segments, preserving any URI scheme."""
    return "/".join([str(root).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_input_bytes(spark: SparkSession, tables: Iterable[DataFrame]) -> int:
    """Return the total size of the distinct input files of ``tables`` without opening them."""
    files = {unquote(file) for table in tables for file in table.inputFiles()}
    if not files:
        return 0
    # Escape glob metacharacters, since the reader treats paths as patterns.
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]
    files_df = spark.read.load(escaped_paths, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr("nvl(sum(length), 0)").first()[0]


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the commit marker of a completed write."""
    return exists(spark, join_path(path, _COMMIT_MARKER))


def mark_committed(spark: SparkSession, path: str) -> None:
    """Atomically mark a multi-table folder as complete by writing its commit marker."""
    write_bytes(spark, join_path(path, _COMMIT_MARKER), b"")


def numbered_folder(root: str, prefix: str, number: int) -> str:
    """Return the folder path of a numbered load, batch or version under ``root``."""
    return join_path(root, f"{prefix}-{number:08d}")


def list_folder_numbers(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Return the numbers of all :func:`numbered_folder` folders in ascending order."""
    file_system, pattern = _resolve_hadoop_path(spark, join_path(root, f"{prefix}-*"))
    names = (
        folder.getPath().getName() for folder in file_system.globStatus(pattern) or []
    )
    return sorted(int(name.removeprefix(f"{prefix}-")) for name in names)


def list_committed_numbers(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Return the numbers of committed :func:`numbered_folder` folders in ascending order."""
    file_system, pattern = _resolve_hadoop_path(
        spark, join_path(root, f"{prefix}-*", _COMMIT_MARKER)
    )
    markers = file_system.globStatus(pattern) or []
    names = (marker.getPath().getParent().getName() for marker in markers)
    return sorted(int(name.removeprefix(f"{prefix}-")) for name in names)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small record as a single line of JSON."""
    write_bytes(spark, path, (json.dumps(value) + "\n").encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a record written by :func:`write_json`, or return None if it is missing or truncated."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return json.loads(content) if content.endswith(b"\n") else None


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, where all tasks can access local files."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors, as set by ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint folder or, in local mode only, a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_single_process(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fareloom-"))
    return sc.getCheckpointDir()


def output_folder(
    spark: SparkSession, output: str | None, inputs: Sequence[str] = ()
) -> str:
    """Resolve a job's output folder: ``output``, or a new path under the checkpoint folder.

    Jobs overwrite tables inside their output folder, so it must not be or contain an input.
    """
    if output is None:
        output = join_path(
            get_checkpoint_folder(spark), "fareloom-output", uuid.uuid4().hex
        )
    folder = qualify_path(spark, output)
    for input_path in inputs:
        if join_path(qualify_path(spark, input_path), "").startswith(
            join_path(folder, "")
        ):
            raise ValueError(
                f"The output folder {output} holds the input {input_path}."
            )
    return folder


def store_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str | int] | None = None,
) -> DataFrame:
    """Overwrite the whole table at ``path`` with ``rows`` and return a DataFrame that reads it."""
    (
        rows.write.mode("overwrite")
        .options(**(options or {}))
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(path, partitionBy=list(partition_by) or None)
    )
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the checkpoint folder, to be deleted on application exit."""
    path = join_path(get_checkpoint_folder(spark), "fareloom-scratch", uuid.uuid4().hex)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return qualify_path(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a :func:`scratch_folder` and return a DataFrame that reads it.

    This truncates the lineage, survives executor loss and gives the planner an accurate size.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark)
    rows.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _SCRATCH_FOLDERS[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialize`. They must not be read again."""
    for df in dfs:
        file_system, hadoop_path = _resolve_hadoop_path(
            df.sparkSession, _SCRATCH_FOLDERS.pop(df)
        )
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def replace_materialized(copy: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for the next loop iteration and release any previous ``copy``."""
    materialized_df = materialize(rows)
    if copy is not None:
        release(copy)
    return materialized_df
