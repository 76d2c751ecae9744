"""Type 2 slowly changing dimension (SCD) for drivers, built from raw record versions."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators.rows import latest_per_key
from fareloom.operators.sequences import collapse_runs
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.staging import INGESTION_ORDER, stg_drivers
from fareloom.plans.terms import has
from fareloom.storage import join_path, store_table

_TRACKED_COLUMNS = ("city_id", "vehicle_id", "driver_status", "rating")


def get_driver_versions(drivers_raw: DataFrame) -> DataFrame:
    """Clean driver records and keep the latest extraction per ``driver_id`` and ``updated_at``."""
    cleaned_df = stg_drivers.clean(drivers_raw).filter(has("updated_at"))
    return latest_per_key(cleaned_df, ["driver_id", "updated_at"], INGESTION_ORDER)


def driver_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write one row per period in which a driver's city, vehicle, status and rating are unchanged.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive. Late-arriving versions are ordered
    by ``updated_at``.
    """
    tables = resolve_relations(spark, source)
    history = build_driver_periods(get_driver_versions(tables["drivers_raw"]))
    return store_table(
        history, join_path(tables.output_folder(output), "driver_history")
    )


def build_driver_periods(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods from the output of :func:`get_driver_versions`."""
    return collapse_runs(
        versions, "driver_id", "updated_at", _TRACKED_COLUMNS
    ).selectExpr(
        "driver_id",
        "run AS version_number",
        *_TRACKED_COLUMNS,
        "started_at AS valid_from",
        "ended_at AS valid_to",
        "ended_at IS NULL AS is_current",
    )
