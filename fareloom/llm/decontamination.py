"""Detect benchmark contamination in training documents.

Words are encoded with the benchmark vocabulary, and a Wu-Manber search matches every benchmark
window (word n-gram) against each document. The corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    expr,
    size,
    sort_array,
)

from fareloom.llm.arrays import (
    unflatten_lists,
    distinct_pairs,
    expand_ranges,
    merge_ranges,
)
from fareloom.llm.columns import covered_length, pack_row, unpack_row
from fareloom.llm.words import split_words
from fareloom.llm.workers import add_computed_columns
from fareloom.llm.wu_manber import WuManber
from fareloom.operators.sequences import RunningTotal, build_sequences
from fareloom.storage import materialize, replace_materialized

# Maximum benchmark text per broadcast. The search tables are about twenty times this size.
BLOCK_BYTES = 4 * 1024 * 1024

_SPANS_TYPE = "array<struct<start: long, end: long>>"


def find_benchmark_passages(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag document spans that match ``window`` consecutive words of a benchmark item.

    ``benchmark_df`` has columns ``item_id`` and ``text``. An item shorter than ``window`` is
    matched whole, and an item without words is ignored. Words are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lowercased. Item ids are cast to strings, with null as the
    empty string, and rows that share an id count as one item. A benchmark larger than
    ``block_bytes`` is split into blocks, each of which takes one pass over the corpus.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (sorted ranges of word indices, which can overlap
    after multiple passes), the sorted matching ``item_ids``, and ``contaminated``. Null text has
    no words. Rows are searched independently, so ids and duplicates do not affect the result.
    Long texts are not truncated, and an empty benchmark matches nothing. Other columns pass
    through, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    results_df = pack_row(
        docs_df,
        hit_spans=array().cast(_SPANS_TYPE),
        item_ids=array().cast("array<string>"),
    )
    materialized_df = None
    for block_idx, items in enumerate(
        _iter_benchmark_blocks(benchmark_df, block_bytes)
    ):
        if block_idx:
            results_df = materialized_df = replace_materialized(
                materialized_df, results_df
            )
        results_df = _search_block(results_df, _ItemIndex(items, window))
    return unpack_row(
        results_df,
        {
            "n_words": col("n_words"),
            "n_hit": covered_length("hit_spans"),
            "hit_spans": col("hit_spans"),
            "item_ids": sort_array("item_ids"),
            "contaminated": size("hit_spans") > 0,
        },
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield benchmark items in blocks that exceed ``block_bytes`` by less than one item."""
    items_df = (
        benchmark_df.selectExpr(
            "coalesce(string(item_id), '') AS item_id",
            "make_valid_utf8(string(text)) AS text",
        )
        .filter("text != ''")
        .withColumn("size", expr("bigint(octet_length(item_id) + octet_length(text))"))
    )
    total_bytes = items_df.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items_df.toArrow()
        return
    cumulative_df = materialize(
        build_sequences(items_df, [], ["item_id"]).scan(end=RunningTotal("size")).rows
    )
    for block_idx in range(math.ceil(total_bytes / block_bytes)):
        yield cumulative_df.filter(
            f"(end - 1) DIV {block_bytes} = {block_idx}"
        ).toArrow()


def _search_block(results_df: DataFrame, index: "_ItemIndex") -> DataFrame:
    broadcast_index = results_df.sparkSession.sparkContext.broadcast(index)
    searched_df = add_computed_columns(
        results_df.withColumn("text", col("row.text")),
        lambda texts: broadcast_index.value.search(texts),
        f"n_words long, new_spans {_SPANS_TYPE}, new_items array<string>",
    )
    return searched_df.select(
        "row",
        "n_words",
        sort_array(concat("hit_spans", "new_spans")).alias("hit_spans"),
        array_union("item_ids", "new_items").alias("item_ids"),
    )


class _WindowIndex(NamedTuple):
    """Inverted index of the distinct windows of one length.

    The items containing window ``n`` are ``items[bounds[n]:bounds[n + 1]]``.
    """

    matcher: WuManber
    items: np.ndarray
    bounds: np.ndarray


class _ItemIndex:
    """Search tables per window length, so short items do not limit shifts for longer patterns."""

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = items["item_id"].combine_chunks()
        words = split_words(pc.ascii_lower(items["text"].combine_chunks()))
        encoded = words.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        token_ids = encoded.indices.to_numpy()

        lengths = np.minimum(np.diff(words.bounds), window)
        self._windows = []
        for length in np.unique(lengths[lengths > 0]):
            selected_items = np.flatnonzero(lengths == length)
            item_starts = words.bounds[selected_items]
            item_ends = words.bounds[selected_items + 1]
            item_idx, starts = expand_ranges(item_starts, item_ends - length + 1)
            windows = sliding_window_view(token_ids, length)[starts]
            patterns, pattern_idx = np.unique(windows, axis=0, return_inverse=True)
            pattern_idx, item_idx = distinct_pairs(
                pattern_idx, selected_items[item_idx]
            )
            offsets = np.searchsorted(pattern_idx, np.arange(len(patterns) + 1))
            self._windows.append(_WindowIndex(WuManber(patterns), item_idx, offsets))

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return the word count, matched spans and matched item ids for each text."""
        words = split_words(pc.ascii_lower(texts))
        token_ids = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        matches = [(np.zeros(0, np.int64),) * 4]
        for matcher, items, offsets in self._windows:
            starts, patterns = matcher.search(token_ids)
            rows = words.text_of(starts)
            ends = starts + matcher.length
            in_bounds = ends <= words.bounds[rows + 1]
            rows, patterns = distinct_pairs(rows[in_bounds], patterns[in_bounds])
            match_idx, posting_idx = expand_ranges(
                offsets[patterns], offsets[patterns + 1]
            )
            matches.append(
                (
                    starts[in_bounds],
                    ends[in_bounds],
                    rows[match_idx],
                    items[posting_idx],
                )
            )
        starts, ends, rows, items = map(np.concatenate, zip(*matches))

        starts, ends = merge_ranges(starts, ends, touching=False)
        text_starts = words.bounds[words.text_of(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        rows, items = distinct_pairs(rows, items)
        return (
            np.diff(words.bounds),
            unflatten_lists(spans, np.searchsorted(starts, words.bounds)),
            unflatten_lists(
                self._item_ids.take(items), np.searchsorted(rows, range(len(texts) + 1))
            ),
        )
