"""Scheduled pipeline: ingest the feed, check freshness, rebuild the warehouse and validate it."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from fareloom import periods
from fareloom.functions.times import as_utc
from fareloom.plans.relations import LAYERS, Relations, Source, resolve_relations
from fareloom.quality.freshness import source_freshness
from fareloom.quality.reports import assess_quality
from fareloom.sources.landing import land_feed
from fareloom.sources.schemas import FEED
from fareloom.storage import (
    join_path,
    numbered_folder,
    read_json,
    store_table,
    write_json,
)
from fareloom.warehouse.build import define_views
from fareloom.warehouse.catalog import Namespaces, Warehouse
from fareloom.warehouse.releases import Release

STAGES = ("land", "freshness", "build", "test")


class RunLog:
    """Track the stage outcomes of a run in one JSON file per stage.

    Opening the log for a scheduled time resumes its incomplete run, or starts a new run if the
    previous one completed.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime):
        self._spark = spark
        runs_path = join_path(folder, "runs", f"{as_utc(as_of):%Y%m%dT%H%M%S}")
        for run_number in count(1):
            self._folder = numbered_folder(runs_path, "run", run_number)
            if not self.succeeded(STAGES[-1]):
                break

    def succeeded(self, stage: str) -> bool:
        """Return whether the stage has succeeded in this run."""
        record = read_json(self._spark, self._path(stage))
        return record is not None and record["outcome"] == "succeeded"

    def perform(self, stage: str, action: Callable[[], dict]) -> None:
        """Run a stage unless it has already succeeded, and record its result or error."""
        if self.succeeded(stage):
            return
        with self.attempting(stage):
            result = action()
        self._record(stage, outcome="succeeded", findings=result)

    @contextmanager
    def attempting(self, stage: str) -> Iterator[None]:
        """Record any exception in the block as a stage failure, then re-raise it."""
        try:
            yield
        except Exception as error:
            self._record(stage, outcome="failed", error=str(error))
            raise

    def _path(self, stage: str) -> str:
        return join_path(self._folder, f"{stage}.json")

    def _record(self, stage: str, **fields) -> None:
        write_json(self._spark, self._path(stage), {"stage": stage, **fields})


def warehouse_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = periods.RUN_TIME,
    namespaces: Namespaces | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Ingest pending records, check freshness, rebuild and test; return the stored ``fct_trips``.

    The raw layer combines the six input tables with the records ingested under ``output``; the
    input is neither copied nor modified. Stale sources and failed assertions are reported but do
    not fail the run. Retrying an interrupted run resumes from the first incomplete stage.
    """
    tables = resolve_relations(spark, source)
    folder = tables.output_folder(output)
    landing_path = join_path(folder, "raw")
    reports_path = join_path(folder, "reports")
    log = RunLog(spark, folder, as_of)

    log.perform(
        "land",
        lambda: _count_by_status(land_feed(tables[FEED.name], landing_path), "outcome"),
    )
    # Always recreate the views: it is cheap, and a resumed run may have a new catalog.
    warehouse = define_views(
        spark, (*tables.locations, landing_path), folder, namespaces
    )
    if Release.live(spark, folder):
        warehouse.attach_marts(folder)

    log.perform("freshness", lambda: _check_freshness(warehouse, reports_path, as_of))
    if log.succeeded("build"):
        # Raw data may have arrived since the build, so the fact table cannot replace int_trips.
        log.perform("test", lambda: _test(warehouse, reports_path))
    else:
        # Materializing trips too would lose the partitioning that their join needs.
        with log.attempting("build"):
            staged_tables = warehouse.sharing("stg_payments")
        with staged_tables:
            log.perform(
                "build", lambda: _build(warehouse, staged_tables, folder, partition_by)
            )
            log.perform(
                "test",
                lambda: _test(_post_build_relations(staged_tables), reports_path),
            )
    return warehouse["fct_trips"]


def _count_by_status(rows: DataFrame, verdict: str) -> dict[str, int]:
    """Count rows by the low-cardinality status column named by ``verdict``."""
    return dict(rows.groupBy(verdict).count().collect())


def _check_freshness(warehouse: Warehouse, reports_path: str, as_of: datetime) -> dict:
    freshness = source_freshness(warehouse.spark, warehouse, as_of)
    return _count_by_status(
        store_table(freshness, join_path(reports_path, "source_freshness")), "status"
    )


def _build(
    warehouse: Warehouse,
    staged_tables: Relations,
    folder: str,
    partition_by: Sequence[str],
) -> dict:
    warehouse.publish_marts(folder, partition_by=partition_by, views=staged_tables)
    return {"trips": warehouse["fct_trips"].count()}


def _post_build_relations(staged_tables: Relations) -> Relations:
    """Return relations that reuse ``fct_trips`` as ``int_trips``; valid right after a build."""
    tables = {
        name: staged_tables[name]
        for layer in ("raw", "staging", "marts")
        for name in LAYERS[layer]
    }
    return Relations(staged_tables.spark, int_trips=tables["fct_trips"], **tables)


def _test(tables: Relations, reports_path: str) -> dict:
    result = assess_quality(tables, reports_path)
    return {"passed": result.passed, "failed_checks": result.failed_checks}
