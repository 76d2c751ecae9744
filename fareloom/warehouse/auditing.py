"""Write-audit-publish (WAP): validate marts before making them visible to readers."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from fareloom import periods
from fareloom.operators.rows import union_all
from fareloom.plans.relations import LAYERS, Relations, Source, resolve_relations
from fareloom.quality.checks import evaluate_checks
from fareloom.quality.suite import MART_CHECKS
from fareloom.storage import is_committed, store_table
from fareloom.warehouse.releases import Release
from fareloom.warehouse.replay import count_relation_rows

# Maximum fraction of a mart's rows that may fail an assertion without blocking the release.
FAILURE_TOLERANCE = Fraction(1, 100)

_MARTS = LAYERS["marts"]


def audited_release(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tolerance: Fraction = FAILURE_TOLERANCE,
    first_close: datetime = periods.YEAR_START,
    second_close: datetime = periods.PREVIOUS_CLOSE,
) -> DataFrame:
    """Run write-audit-publish on three successive builds, one of them with stale rider data.

    The builds are as of ``first_close``, as of ``second_close`` with rider ingestion stalled
    since the first, and current. This shows whether ``tolerance`` would have blocked the bad build
    and passed the good ones.
    """
    tables = resolve_relations(spark, source)
    folder = tables.output_folder(output)
    first_snapshot, second_snapshot = (
        tables.extracted(before=cutoff) for cutoff in (first_close, second_close)
    )
    stale_raw = {
        name: (first_snapshot if name == "riders_raw" else second_snapshot)[name]
        for name in LAYERS["raw"]
    }
    return union_all(
        write_audit_publish(candidate, folder, number, tolerance)
        for number, candidate in enumerate(
            [first_snapshot, Relations(spark, **stale_raw), tables], 1
        )
    )


def write_audit_publish(
    tables: Relations, folder: str, number: int, tolerance: Fraction = FAILURE_TOLERANCE
) -> DataFrame:
    """Write release ``number`` of the marts, and publish it unless an assertion blocks it.

    An assertion blocks if the fraction of its mart's rows that fail exceeds ``tolerance``. Results
    are stored alongside the marts as ``audit``, even for a rejected release. Returns one row per
    mart with the decision and the resulting live release and row count. Reruns skip completed steps.
    """
    spark = tables.spark
    release = Release(tables.spark, folder, number)
    if not is_committed(spark, release.path("audit")):
        release.store(tables)
        store_table(
            _audit_marts(release.marts(), Fraction(str(tolerance))),
            release.path("audit"),
        )

    if not is_committed(spark, release.path("decision")):
        audit = spark.read.parquet(release.path("audit"))
        if published := audit.filter("blocks").isEmpty():
            release.publish()
        live_release = Release.live(spark, folder)
        decision = audit.groupBy(
            lit(number).alias("release_number"), "relation", "candidate_rows"
        ).agg(
            count_if("blocks").alias("blocking_assertions"),
            lit(published).alias("published"),
            lit(live_release and live_release.number).cast("int").alias("live_release"),
        )
        if live_release:
            decision = decision.join(
                count_relation_rows(live_release.marts(), _MARTS, "live_rows"),
                "relation",
            )
        else:
            decision = decision.withColumn("live_rows", lit(None).cast("bigint"))
        reordered_df = decision.selectExpr(
            "release_number", "* EXCEPT (release_number)"
        )
        store_table(reordered_df, release.path("decision"))
    return spark.read.parquet(release.path("decision"))


def _audit_marts(marts: Relations, tolerance: Fraction) -> DataFrame:
    row_counts = count_relation_rows(marts, _MARTS, "candidate_rows")
    results = evaluate_checks(marts, MART_CHECKS).join(row_counts, "relation")
    scaled_threshold = col("candidate_rows") * tolerance.numerator
    return results.withColumn(
        "blocks", col("failures") * tolerance.denominator > scaled_threshold
    )
