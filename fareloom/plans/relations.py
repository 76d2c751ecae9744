"""Look up any source table or warehouse relation by name, as a lazy DataFrame."""

from collections.abc import Callable, Sequence
from datetime import datetime
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fareloom.concurrency import run_concurrently
from fareloom.functions.times import timestamp_literal
from fareloom.plans import intermediate, marts
from fareloom.plans.staging import STAGING
from fareloom.session import bounded_tasks
from fareloom.sources.raw import resolve_data_folders, read_source
from fareloom.sources.schemas import RAW_TABLES, SOURCE_TABLES, EXTRACTED_AT
from fareloom.storage import materialize, output_folder, release

LAYERS = {
    "raw": tuple(RAW_TABLES),
    "staging": tuple(STAGING),
    "intermediate": tuple(intermediate.INTERMEDIATE_SQL),
    "marts": ("dim_city", "dim_driver", "dim_rider", "dim_date", "fct_trips"),
}
LAYER_OF = {name: layer for layer, names in LAYERS.items() for name in names}

# The two relations that are expensive to compute and that nearly all others depend on.
LARGE_STAGING = ("stg_trips", "stg_payments")

# Maps each derived relation to its builder function and input relations.
_DERIVATIONS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    **{name: (staging, (staging.raw.name,)) for name, staging in STAGING.items()},
    "int_payments": (intermediate.int_payments, ("stg_payments",)),
    "int_trips": (intermediate.int_trips, ("stg_trips", "int_payments")),
    "int_drivers": (intermediate.int_drivers, ("stg_drivers", "int_trips")),
    "int_riders": (intermediate.int_riders, ("stg_riders", "int_trips")),
    "dim_city": (marts.dim_city, ("stg_cities",)),
    "dim_driver": (marts.dim_driver, ("int_drivers",)),
    "dim_rider": (marts.dim_rider, ("int_riders",)),
    "fct_trips": (marts.fct_trips, ("int_trips",)),
}


class Relations:
    """Resolves warehouse relations by name from the raw tables in ``locations``.

    Example: ``Relations(spark, folder)["dim_city"]``.

    A DataFrame passed by keyword overrides the relation of that name, for both jobs and downstream
    relations. This lets a job read a persisted fact table instead of recomputing it.
    """

    def __init__(
        self, spark: SparkSession, *locations: str | PathLike, **overrides: DataFrame
    ):
        self.spark = spark
        self.locations = tuple(str(location) for location in locations)
        self._given = frozenset(overrides)
        self._known = dict(overrides)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._known:
            self._known[name] = self._derive(name)
        return self._known[name]

    def _derive(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return read_source(self.spark, self.locations, SOURCE_TABLES[name])
        if name == "dim_date":
            return marts.dim_date(self.spark)
        build, inputs = _DERIVATIONS[name]
        return build(*(self[relation] for relation in inputs))

    def is_given(self, name: str) -> bool:
        """Return whether a relation is overridden rather than read or built from ``locations``."""
        return name in self._given

    def sharing(self, *names: str) -> "SharedRelations":
        """Return the same relations with ``names`` materialized once for downstream reuse."""
        return SharedRelations(self, names)

    def extracted(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> "Relations":
        """Return relations built from the raw rows extracted in ``[since, before)``."""
        extracted_at = col(EXTRACTED_AT)
        start_filter = extracted_at >= timestamp_literal(since) if since else lit(True)
        end_filter = extracted_at < timestamp_literal(before) if before else lit(True)
        return _RelationsSubset(self, start_filter & end_filter)

    def output_folder(self, output: str | None) -> str:
        """Return a job output folder that is guaranteed not to contain these raw tables."""
        input_folders = [
            folder
            for path in self.locations
            for folder in resolve_data_folders(self.spark, path)
        ]
        return output_folder(self.spark, output, input_folders)


class _RelationsSubset(Relations):
    def __init__(self, parent: Relations, condition: Column):
        super().__init__(parent.spark)
        self._whole, self._condition = parent, condition

    def _derive(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self._whole[name].filter(self._condition)
        return super()._derive(name)

    def output_folder(self, output: str | None) -> str:
        return self._whole.output_folder(output)


class SharedRelations(Relations):
    """Relations backed by materialized copies, as returned by :meth:`Relations.sharing`.

    Use as a context manager to release the copies on exit.
    """

    def __init__(self, parent: Relations, names: Sequence[str]):
        plans = {name: parent[name] for name in names if not parent.is_given(name)}
        with bounded_tasks(parent.spark, plans.values()):
            materialized = run_concurrently(
                parent.spark, plans, lambda name: materialize(plans[name])
            )
        super().__init__(parent.spark, **materialized)
        self._whole = parent

    def __enter__(self) -> "SharedRelations":
        return self

    def __exit__(self, *error) -> None:
        release(*(self[name] for name in self._given))

    def _derive(self, name: str) -> DataFrame:
        if self._whole.is_given(name) or not self._rests_on_a_copy(name):
            return self._whole[name]
        return super()._derive(name)

    def _rests_on_a_copy(self, name: str) -> bool:
        _, inputs = _DERIVATIONS.get(name, (None, ()))
        return self.is_given(name) or any(map(self._rests_on_a_copy, inputs))

    def output_folder(self, output: str | None) -> str:
        return self._whole.output_folder(output)


Source = str | PathLike | Relations


def resolve_relations(spark: SparkSession, source: Source) -> Relations:
    """Resolve a job's ``source`` argument to a :class:`Relations` instance."""
    return source if isinstance(source, Relations) else Relations(spark, source)
