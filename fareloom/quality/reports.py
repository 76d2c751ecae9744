"""Run data quality checks for one layer or the whole warehouse and report failure counts."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fareloom.plans.relations import (
    LARGE_STAGING,
    LAYER_OF,
    Relations,
    Source,
    resolve_relations,
)
from fareloom.quality import suite
from fareloom.quality.checks import Check, evaluate_checks
from fareloom.session import bounded_tasks
from fareloom.storage import join_path, materialize, store_table


@dataclass(frozen=True)
class QualityResult:
    """A stored quality report and its number of failed checks."""

    report: DataFrame
    failed_checks: int

    @property
    def passed(self) -> bool:
        """Whether all checks passed."""
        return self.failed_checks == 0


@contextmanager
def _materialized_staging(
    tables: Relations, checks: Sequence[Check]
) -> Iterator[Relations]:
    """Materialize staged trips and payments once, and size tasks by the inputs of ``checks``."""
    relation_names = {name for check in checks for name in check.relations_read}
    with tables.sharing(*LARGE_STAGING) as staged_tables:
        with bounded_tasks(
            tables.spark, (staged_tables[name] for name in relation_names)
        ):
            yield staged_tables


def assess_quality(tables: Relations, output_dir: str) -> QualityResult:
    """Evaluate all checks and write the results to ``quality_report`` under ``output_dir``."""
    layer_map_args = ", ".join(
        f"'{name}', '{layer}'" for name, layer in LAYER_OF.items()
    )
    with _materialized_staging(tables, suite.ALL_CHECKS) as staged_tables:
        results_df = evaluate_checks(staged_tables, suite.ALL_CHECKS)
        with_layer_df = results_df.selectExpr(
            f"map({layer_map_args})[relation] AS layer", "*"
        )
        report_df = store_table(with_layer_df, join_path(output_dir, "quality_report"))
    return QualityResult(report_df, report_df.filter("status = 'fail'").count())


def quality_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write and return the results of all 85 checks, including those that pass."""
    tables = resolve_relations(spark, source)
    return assess_quality(tables, tables.output_folder(output)).report


def quality_staging(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the raw keys and the staging layer before downstream models are built."""
    return evaluate_checks(resolve_relations(spark, source), suite.STAGING_CHECKS)


def quality_intermediate(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the intermediate layer's keys, references to staging and required measures."""
    with _materialized_staging(
        resolve_relations(spark, source), suite.INTERMEDIATE_CHECKS
    ) as staged_tables:
        return materialize(evaluate_checks(staged_tables, suite.INTERMEDIATE_CHECKS))


def quality_marts(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the star schema's primary keys and fact-to-dimension foreign keys."""
    return evaluate_checks(resolve_relations(spark, source), suite.MART_CHECKS)
