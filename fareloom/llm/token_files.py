"""Parquet storage for a tokenized corpus, optimized for selective reads.

``<folder>/tokens`` has one file per shard, in ascending ``doc_id`` order, and one row per document.
Token IDs are stored in a list column with dictionary or delta encoding. Row groups and pages are
kept small and have page indexes, so a filter on ``doc_id`` decodes only matching pages, and a query
for lengths never reads the token IDs. ``<folder>/shards`` records each shard's offset in the token
stream.
"""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fareloom.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
)
from fareloom.llm.columns import text_or_empty
from fareloom.llm.word_cache import WordCache
from fareloom.llm.workers import WorkerLocalCache, configure_executors
from fareloom.storage import join_path

_WORDS_PER_CALL = 512
_STORAGE_SCHEMA = "doc_id long, shard_offset long, n_tokens long, token_ids array<int>"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout for token IDs. Smaller pages give cheaper selective reads but larger files."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 1024 * 1024
    page_bytes: int = 256 * 1024
    page_rows: int = 512

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return Parquet writer options. V2 pages delta-encode integers that have no dictionary."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}.")
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 100,
        }


class TokenFiles:
    """Reader for a tokenized corpus written to ``folder`` by :func:`write_token_files`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tokens = spark.read.parquet(join_path(folder, "tokens"))
        self._shards = spark.read.parquet(join_path(folder, "shards"))

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (token stream offset), ``n_tokens`` and ``token_ids``.

        Supports predicate pushdown on ``doc_id`` and column pruning.
        """
        return self._placed(self._tokens)

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the token IDs in ``[start, end)`` of the token stream, one row per document."""
        overlaps_range = (col("start") < end) & (col("start") + col("n_tokens") > start)
        overlaps_range &= lit(start < end)
        first_shard, last_shard, last_shard_start = (
            self._shards.filter(overlaps_range)
            .agg(F.min("shard"), F.max("shard"), F.max("start"))
            .first()
        )
        scan_filter = col("shard").between(lit(first_shard), lit(last_shard)) & (
            (col("shard") < lit(last_shard))
            | (col("shard_offset") < end - (last_shard_start or 0))
        )
        slice_start = greatest("start", lit(start))
        slice_length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
        token_ids = F.slice(
            "token_ids",
            (slice_start - col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        docs = self._placed(self._tokens.filter(scan_filter)).filter(overlaps_range)
        return docs.select(
            "doc_id", slice_start.alias("start"), token_ids.alias("token_ids")
        )

    def _placed(self, tokens: DataFrame) -> DataFrame:
        # Safe to broadcast at any corpus size: two numbers per shuffle partition of the write job.
        shard_starts = broadcast(self._shards.select("shard", "start"))
        return tokens.join(shard_starts, "shard").selectExpr(
            "doc_id", "start + shard_offset AS start", "n_tokens", "token_ids"
        )


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    folder: str,
    layout: StorageLayout = StorageLayout(),
) -> TokenFiles:
    """Tokenize each text, append ``eos_token_id`` and write the token IDs to a new ``folder``.

    Null or empty text yields only the EOS token, and special token strings are encoded as ordinary
    text. All rows are written, including duplicates: null document IDs sort first, and rows with
    the same ID are ordered by a hash of their text. Other columns are ignored. Empty input
    produces valid, empty files.
    """
    spark = docs.sparkSession
    configure_executors(spark)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = WorkerLocalCache(lambda: _text_encoder(tokenizer_json))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for first_row, texts in bounded_slices(batch["text"]):
                token_ids, offsets = flatten_lists(encoder.get()(texts))
                token_ids = np.insert(token_ids.to_numpy(), offsets[1:], eos_token_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(first_row, len(texts)),
                        "shard_offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": unflatten_lists(token_ids, offsets),
                    }
                )
                tokens_written += len(token_ids)

    # Sort before tokenizing: the sort samples its input, so it would otherwise tokenize twice.
    (
        docs.select(
            col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
        )
        .sort("doc_id", xxhash64("text"))
        .mapInArrow(encode_shard, _STORAGE_SCHEMA)
        .withColumn("shard", spark_partition_id())
        .write.options(**layout.writer_options())
        .parquet(join_path(folder, "tokens"))
    )
    _summarize_shards(spark.read.parquet(join_path(folder, "tokens"))).write.parquet(
        join_path(folder, "shards")
    )
    return TokenFiles(spark, folder)


def _summarize_shards(tokens: DataFrame) -> DataFrame:
    shards = tokens.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    return shards.withColumn("start", cumulative_tokens - col("n_tokens"))


def _text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    """Build a text-to-token-ID encoder, using a word cache if that gives identical results."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(texts: list[str]) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    vocabulary = tokenizer.get_vocab()
    if not (
        _splits_at_spaces(tokenizer_json)
        and vocabulary.keys() >= set(ByteLevel.alphabet())
    ):
        return lambda texts: encode(texts.to_pylist())

    # Byte-level tokens use one character per byte, so string length equals byte length.
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_words(words: list[str]) -> pa.Array:
        token_ids = pa.concat_arrays(
            [encode([text]).values for text in _concat_at_safe_boundaries(words)]
        )
        word_offsets = flatten_bytes(pa.array(words))[1]
        return unflatten_lists(
            token_ids,
            np.searchsorted(sizes_to_offsets(token_lengths[token_ids]), word_offsets),
        )

    return WordCache(encode_words).encode


def _concat_at_safe_boundaries(words: list[str]) -> Iterator[str]:
    """Concatenate words into chunks, joining them only at boundaries that no token can span."""
    chunk_starts = [
        i
        for i, word in enumerate(words)
        if i % _WORDS_PER_CALL == 0 or word[0] not in " \n" or not word[1:2].strip()
    ]
    return (
        "".join(words[start:end])
        for start, end in pairwise([*chunk_starts, len(words)])
    )


def _splits_at_spaces(tokenizer_json: str) -> bool:
    """Return whether the tokenizer applies the byte-level split pattern to unmodified text."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(token["special"] for token in config.get("added_tokens", []))
    )
