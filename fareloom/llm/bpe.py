"""Encode, decode and edit text columns with a byte-level BPE vocabulary.

Each worker encodes each distinct word once, using the prefix tables in :class:`Vocabulary`.
"""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fareloom.llm.prefix_bpe import Vocabulary
from fareloom.llm.word_cache import WordCache
from fareloom.llm.workers import WorkerLocalCache, add_computed_columns


def encode_texts(
    docs: DataFrame, rank_file: str, with_decoded: bool = False
) -> DataFrame:
    """Add ``token_ids`` and, if ``with_decoded`` is true, their ``decoded`` bytes.

    ``rank_file`` is read on the driver. No special tokens are used. Null or empty text produces no
    token IDs. Rows, including duplicates, are encoded independently without a shuffle. Texts and
    words have no length limit. Other columns pass through, and empty input gives an empty result.
    """
    ranks = Path(rank_file).read_bytes()

    def load_tokenizer() -> tuple[Vocabulary, WordCache]:
        vocabulary = Vocabulary(ranks)
        return vocabulary, WordCache(vocabulary.encode_all)

    worker_state = WorkerLocalCache(load_tokenizer)

    def encode(texts: pa.Array) -> list[pa.Array]:
        vocabulary, cache = worker_state.get()
        token_ids = cache.encode(texts)
        return (
            [token_ids, vocabulary.decode_all(token_ids)]
            if with_decoded
            else [token_ids]
        )

    return add_computed_columns(
        docs, encode, "token_ids array<int>" + ", decoded binary" * with_decoded
    )


def decode_tokens(df: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``. Nulls produce no bytes; unknown IDs raise an error."""
    vocabulary = _per_worker_vocabulary(rank_file)
    return add_computed_columns(
        df,
        lambda id_lists: [vocabulary.get().decode_all(id_lists)],
        "decoded binary",
        expr("coalesce(token_ids, array())"),
    )


def apply_edits(df: DataFrame, rank_file: str) -> DataFrame:
    """Update ``token_ids`` by replacing the characters ``edit_start:edit_end`` with ``edit_text``.

    The result matches re-encoding the edited text from scratch. A null start appends, a null end
    inserts, and null text deletes. Out-of-range positions are clamped to the text bounds.
    """
    vocabulary = _per_worker_vocabulary(rank_file)
    edits = expr(
        "struct(array_compact(coalesce(token_ids, array())) AS ids, edit_start AS start,"
        " edit_end AS end, coalesce(edit_text, '') AS new)"
    )
    return add_computed_columns(
        df,
        lambda batch: [[vocabulary.get().edit(**edit) for edit in batch.to_pylist()]],
        "token_ids array<int>",
        edits,
    )


def _per_worker_vocabulary(rank_file: str) -> WorkerLocalCache[Vocabulary]:
    ranks = Path(rank_file).read_bytes()
    return WorkerLocalCache(lambda: Vocabulary(ranks))
