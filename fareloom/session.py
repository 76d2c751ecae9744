"""Spark session setup and tuning. Job results do not depend on any of these settings."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from fareloom.storage import get_input_bytes

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on riders, drivers and cities rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default INT96 encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets published views pick up files that another process has appended to the raw layer.
    "spark.sql.metadataCacheTTLSeconds": "300",
    # Nearly every job starts with the same staging steps; this lets them reuse the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Target on-disk input size per sort or join task. The data is about 10x larger in memory.
STORED_BYTES_PER_TASK = 16 * 1024 * 1024

_SETTINGS_LOCK = RLock()

# Per session: the number of active bounded_tasks() contexts and the original settings to restore.
_ACTIVE_CONTEXTS: Counter[SparkSession] = Counter()
_ORIGINAL_SETTINGS: dict[SparkSession, dict[str, str | None]] = {}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("fareloom").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the session has not set. Holds a lock, so keep the block short."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def bounded_tasks(spark: SparkSession, tables: Iterable[DataFrame]) -> Iterator[None]:
    """Temporarily scale the partition count with the input size of ``tables`` to bound task size.

    AQE coalesces shuffle partitions but never adds any, so their count is raised to fit the input
    files. Scan and coalesced partition sizes are also limited, unless the session already sets them.
    Overlapping contexts in a session share the highest count; the last to exit restores the config.
    """
    size_defaults = {
        "spark.sql.files.maxPartitionBytes": STORED_BYTES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": STORED_BYTES_PER_TASK // 2,
    }
    num_partitions = get_input_bytes(spark, tables) // STORED_BYTES_PER_TASK + 1
    with _SETTINGS_LOCK:
        _ACTIVE_CONTEXTS[spark] += 1
        original_settings = _ORIGINAL_SETTINGS.setdefault(spark, {})
    try:
        with _SETTINGS_LOCK:
            settings = {
                key: size_defaults[key]
                for key in size_defaults
                if spark.conf.get(key, None) is None
            }
            if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
                settings["spark.sql.shuffle.partitions"] = num_partitions
            for key, value in settings.items():
                original_settings.setdefault(key, spark.conf.get(key, None))
                spark.conf.set(key, value)
        yield
    finally:
        with _SETTINGS_LOCK:
            _ACTIVE_CONTEXTS[spark] -= 1
            if not _ACTIVE_CONTEXTS[spark]:
                del _ACTIVE_CONTEXTS[spark], _ORIGINAL_SETTINGS[spark]
                for key, value in original_settings.items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session disables it.

    Spark otherwise keeps shuffle files until garbage collection, so a job that writes in many
    iterations would accumulate the shuffle files of all of them on disk.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key)
