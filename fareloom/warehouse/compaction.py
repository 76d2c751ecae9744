"""Compact the append-only raw layer to the record versions that staging uses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, first, struct, xxhash64

from fareloom.concurrency import run_concurrently
from fareloom.operators.rows import explode_range, latest_per_key, union_all
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.staging import STAGING, StagingModel
from fareloom.plans.terms import has
from fareloom.storage import join_path, materialize, release, store_table

_ROW_OUTCOMES = ("keyless", "copy", "superseded", "kept")


def compact_raw(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split each raw table into ``compact`` and ``archive`` tables and return their row counts.

    The compact tables hold each record's latest version with its raw values, so they produce the
    same staging output as the input. The archive holds every other row with an ``archive_reason``.
    """
    tables = resolve_relations(spark, source)
    folder = tables.output_folder(output)
    summaries = run_concurrently(
        spark,
        STAGING,
        lambda name: _compact_table(
            tables[STAGING[name].raw.name], STAGING[name], folder
        ),
    )
    return union_all(summaries.values())


def _compact_table(raw: DataFrame, staging: StagingModel, folder: str) -> DataFrame:
    name, key = staging.raw.name, staging.raw.key
    versions_df = materialize(
        _versions(raw.filter(has(key)), key, staging.raw_order(raw.columns))
    )
    latest_df = versions_df.filter("wins").select("row.*")
    compacted_df = store_table(latest_df, join_path(folder, "compact", name))

    # Explode duplicate counts back into rows in bounded chunks, excluding the retained row.
    exploded_df = explode_range(
        versions_df, expr("if(wins, 2L, 1L)"), col("copies"), "occurrence"
    )
    removed_df = exploded_df.selectExpr(
        "row.*", "if(occurrence > 1, 'copy', 'superseded') archive_reason"
    )
    null_key_df = raw.filter(~has(key)).selectExpr("*", "'keyless'")
    archive_df = store_table(
        removed_df.union(null_key_df), join_path(folder, "archive", name)
    )
    release(versions_df)

    outcomes_df = compacted_df.selectExpr("'kept' AS fate").union(
        archive_df.select("archive_reason")
    )
    return outcomes_df.selectExpr(
        f"'{name}' AS table_name",
        "count(1) AS input_rows",
        *(
            f"count_if(fate = '{outcome}') AS {outcome}_rows"
            for outcome in _ROW_OUTCOMES
        ),
    )


def _versions(raw: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Return each distinct ``row`` with its count (``copies``) and latest-version flag (``wins``).

    Full rows are shuffled once, by key and version, to avoid skew from records with many versions.
    The latest versions are found from the key and ordering columns alone and are unioned into that
    shuffle as narrow marker rows.
    """
    markers_df = latest_per_key(raw.select(key, *order), [key], order)
    hashed_df = raw.select(
        key, *order, struct("*").alias("row"), xxhash64("*").alias("hash")
    )
    error_message_sql = (
        f"concat('One extraction holds different rows for {key} ', {key})"
    )
    return (
        union_all([hashed_df, markers_df])
        .groupBy(key, *order)
        .agg(
            first("row", ignorenulls=True).alias("row"),
            expr(
                f"if(min(hash) = max(hash), count(row), raise_error({error_message_sql})) AS copies"
            ),
            expr("bool_or(row IS NULL) AS wins"),
        )
        .select("row", "copies", "wins")
    )
