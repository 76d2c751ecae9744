"""Pipeline that filters, deduplicates and tokenizes raw documents for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last return the same columns
as their input. Handling of nulls, duplicate rows and empty tables is defined by each stage's
operator. Columns that a stage does not use pass through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size

from fareloom.llm.bpe import encode_texts
from fareloom.llm.columns import pack_row, unpack_row, text_or_empty
from fareloom.llm.decontamination import find_benchmark_passages
from fareloom.llm.line_dedup import drop_repeated_lines
from fareloom.llm.queries import (
    RANK_FILE,
    TOXICITY_THRESHOLD,
    read_table,
    tokenizer_path,
    toxicity_model,
)
from fareloom.llm.simhash import drop_near_duplicates
from fareloom.llm.toxicity import score_toxicity
from fareloom.storage import materialize, replace_materialized


def _pack_operator_input(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, packing the original row into a struct to avoid name collisions."""
    return pack_row(docs, doc_id=col("doc_id"), text=col("text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely to be toxic. Documents with null or empty text are kept."""
    scored = score_toxicity(_pack_operator_input(docs), toxicity_model(spark, sf_dir))
    return unpack_row(scored.filter(col("score") < TOXICITY_THRESHOLD), {})


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and update ``n_chars``.

    A document is dropped if all of its lines are removed.
    """
    deduplicated = drop_repeated_lines(_pack_operator_input(docs)).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    column_updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = expr("if(n_removed = 0, row.n_chars, length(text))")
    return unpack_row(deduplicated, column_updates)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster.

    Documents are linked when the SimHashes of their three-word shingles differ by at most two bits.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or all of a shorter item."""
    annotated = find_benchmark_passages(
        _pack_operator_input(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unpack_row(annotated.filter("NOT contaminated"), {})


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text)."""
    encoded = encode_texts(
        _pack_operator_input(docs), tokenizer_path(RANK_FILE), with_decoded=True
    )
    return unpack_row(
        encoded,
        {
            "token_ids": col("token_ids"),
            "n_tokens": size("token_ids").cast("long"),
            "round_trip": col("decoded") == text_or_empty().cast("binary"),
        },
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to Parquet."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    docs = materialize(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in middle_stages:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)
