"""Utilities for running Python on executors over size-limited Arrow batches."""

import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from typing import Any, ClassVar, Generic, TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fareloom.llm.arrays import SLICE_SIZE, bounded_slices
from fareloom.llm.columns import pack_row, unpack_row, text_or_empty
from fareloom.storage import join_path, scratch_folder, write_bytes

State = TypeVar("State")

_PACKAGE = Path(__file__).resolve().parents[1]
_CONTEXTS_WITH_PACKAGE: WeakSet = WeakSet()
_PACKAGE_UPLOAD_LOCK = Lock()
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_executors(spark: SparkSession) -> None:
    """Distribute the package to executors and limit the Arrow batch size unless already configured.

    Both the JVM and Python buffer a few batches per task, and Spark's default is 64 MB per batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_SIZE * 7 // 8)
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    with _PACKAGE_UPLOAD_LOCK:
        if spark.sparkContext in _CONTEXTS_WITH_PACKAGE or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        path = join_path(
            scratch_folder(spark), f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
        )
        write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)


class WorkerLocalCache(Generic[State]):
    """Cache for an expensive object, built once per Python worker and reused across tasks."""

    _held: ClassVar[dict[str, Any]] = {}
    _was_used: ClassVar[bool] = False

    def __init__(self, factory: Callable[[], State]):
        self._build = factory
        self._job = uuid.uuid4().hex

    def get(self) -> State:
        """Return this worker's instance, building it if needed and evicting any other job's."""
        if self._job not in self._held:
            self._held.clear()
            gc.collect()
            self._held[self._job] = self._build()
        WorkerLocalCache._was_used = True
        return self._held[self._job]

    @classmethod
    def end_task(cls) -> None:
        """Free unused cached state and Arrow memory after a task, since workers are reused."""
        if cls._held and not cls._was_used:
            cls._held.clear()
            gc.collect()
        cls._was_used = False
        pa.default_memory_pool().release_unused()


def add_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    source: Column | None = None,
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``source`` (default: text) without a shuffle.

    ``compute`` receives a few megabytes of complete values at a time and returns one array per
    column.
    """
    configure_executors(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, values in bounded_slices(batch):
                columns = [
                    pa.array(c, field.type) for c, field in zip(compute(values), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
        WorkerLocalCache.end_task()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for filters on its result.
    compute_udf = arrow_udf(compute_columns, result_type).asNondeterministic()
    result = compute_udf(make_valid_utf8(text_or_empty()) if source is None else source)
    return unpack_row(
        pack_row(df, found=result), {n: col("found")[n] for n in result_type.names}
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with a fixed count so AQE won't coalesce small, CPU-heavy tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
