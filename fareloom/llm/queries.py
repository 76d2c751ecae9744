"""Queries that run each operator on a full table and return compact results to audit or compare.

``source`` is a directory containing ``<table>.parquet``.
"""

import os
import zlib
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    lower,
    lpad,
    octet_length,
    sha1,
    sha2,
    size,
)

from fareloom.llm import warc
from fareloom.llm.arrays import flatten_lists
from fareloom.llm.bpe import encode_texts
from fareloom.llm.decontamination import find_benchmark_passages
from fareloom.llm.embedding_dedup import group_similar_vectors
from fareloom.llm.line_dedup import drop_repeated_lines
from fareloom.llm.pii import RECOGNIZERS, find_personal_data
from fareloom.llm.simhash import group_near_duplicates
from fareloom.llm.substring_dedup import remove_repeated_strings
from fareloom.llm.token_files import write_token_files
from fareloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from fareloom.llm.workers import add_computed_columns
from fareloom.storage import join_path, output_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.7
# Default timestamp for WARC records, since the pages table has no capture time.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(join_path(source, f"{name}.parquet"))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(tokenizer_dir, name)


def _list_digest(values: Column) -> Column:
    return sha2(array_join(values, ","), 256)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out a third for testing."""
    train_labels = read_table(spark, source, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, source, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is in the held-out set."""
    scored = score_toxicity(
        read_table(spark, source, "documents"), toxicity_model(spark, source)
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").cast("long").alias("n_passages"),
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove previously seen runs of lines and return each document's text and removal counts."""
    return drop_repeated_lines(read_table(spark, source, "documents")).selectExpr(
        "doc_id", "n_lines", "n_removed", "bigint(size(removed_runs)) AS n_runs", "text"
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest(col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def embedding_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9 and its resulting cluster."""
    return group_similar_vectors(read_table(spark, source, "embeddings"))


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its cluster at Hamming distance <= 2."""
    groups = group_near_duplicates(read_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans."""
    base_spans_sql = "filter(pii_spans, span -> span.base)"
    format_span_sql = "span -> concat_ws(':', span.kind, span.start, span.end)"
    return find_personal_data(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter({base_spans_sql}, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in (
                recognizer.kind for recognizer in RECOGNIZERS if recognizer.base
            )
        ),
        _list_digest(expr(f"transform({base_spans_sql}, {format_span_sql})")).alias(
            "base_sha256"
        ),
        expr(f"array_join(transform(pii_spans, {format_span_sql}), ',') AS spans"),
    )


def archived_pages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    captured_at: datetime = UNKNOWN_CAPTURE_TIME,
) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    output_dir = output_folder(spark, output, [source])
    warc.archive_pages(read_table(spark, source, "pages"), captured_at, output_dir)
    records = warc.read_archive(spark, output_dir).withColumn("sha1", sha1("payload"))
    return records.select(
        warc.header_field("Page-ID").cast("long").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        warc.base32_digest(col("sha1")).alias("payload_digest"),
        warc.header_field("WARC-Type").alias("record_type"),
        warc.header_field("Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def stored_tokens(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and read back each document's location and checksum."""
    files = write_token_files(
        read_table(spark, source, "documents"),
        tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT,
        output_folder(spark, output, [source]),
    )
    with_checksums = add_computed_columns(
        files.documents(), _checksums, "ids_crc32 long", col("token_ids")
    )
    return with_checksums.drop("token_ids")


def _checksums(id_lists: pa.Array) -> list[list[int]]:
    ids, offsets = flatten_lists(id_lists)
    ids = ids.to_numpy().astype("<u4")
    return [[zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)]]


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return the digests of both results."""
    docs = read_table(spark, source, "documents")
    encoded = encode_texts(
        docs, tokenizer_path(RANK_FILE, tokenizer_dir), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _list_digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate 200-byte substrings; return per-document counts and a digest of the rest."""
    return remove_repeated_strings(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
