"""Exact substring deduplication: remove long byte strings that occur more than once in the corpus.

Duplicates are found with a Burrows-Wheeler transform (BWT) and its longest common prefix (LCP)
array: adjacent rows whose common prefix covers a full window are occurrences of that window.
Column-wise construction takes one pass over a collection per symbol of its longest string, so it
runs on many small collections of short strings instead of one collection of full texts. Texts are
split into fragments such that equal windows have equal anchors, and all fragments with the same
anchor go to the same collection, so no duplicate is missed.
"""

import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from io import BytesIO
from typing import BinaryIO
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    expr,
    sort_array,
    struct,
)

from fareloom.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    unflatten_bytes,
    unflatten_lists,
    expand_ranges,
    flatten_bytes,
    flatten_lists,
    merge_ranges,
)
from fareloom.llm.bwt import build_transform, suffix_positions
from fareloom.llm.columns import document_key, pack_row, unpack_row, text_or_empty
from fareloom.llm.fragments import split_into_fragments
from fareloom.llm.workers import (
    add_computed_columns,
    configure_executors,
    repartition_for_compute,
)
from fareloom.operators.joins import join_lookup
from fareloom.operators.rows import union_all
from fareloom.session import prompt_shuffle_cleanup
from fareloom.storage import materialize, release, scratch_folder, replace_materialized

# Target collection size. A collection ends at the first anchor boundary after this many bytes.
COLLECTION_BYTES = 48 * 1024
# Maximum number of distinct fragments per anchor in a collection.
ANCHOR_LIMIT = 1024
# Anchor sizes as fractions of the window. Fragments of an anchor over the limit are split again at
# the next ratio. At the last ratio, each anchor identifies a single window.
_ANCHOR_SIZE_RATIOS = (0.16, 0.64, 0.92, 1.0)
_SYMBOL_BYTES = 8
# Smaller than the default slice size because overlapping fragments expand the data.
_BYTES_PER_SLICE = 512 * 1024

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_DIGEST_SQL = "unhex(left(sha2(content, 256), 32))"
_FRAGMENT_COLUMNS = ["key", "start", "anchor", "content"]

Batches = Iterator[pa.RecordBatch]


def remove_repeated_strings(
    docs: DataFrame, window: int = 200, anchor_limit: int = ANCHOR_LIMIT
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once.

    All occurrences are removed, including the first. They may be in the same document and may
    overlap, but never cross document boundaries. Adds ``removed_spans``, the maximal UTF-8 byte
    ranges, and ``kept_bytes``, which is binary because a span boundary can fall inside a character.

    Null text is treated as empty. Each row is a separate document regardless of ``doc_id``, so
    identical rows count as duplicates of each other. Texts shorter than the window are unchanged,
    and long texts are searched in full. Other columns pass through, and empty input produces empty
    output.
    """
    if window < 1:
        raise ValueError("A window needs at least one byte.")
    spark = docs.sparkSession
    configure_executors(spark)
    packed_df = pack_row(
        docs, key=document_key(), content=text_or_empty().cast("binary")
    )
    min_size, *larger_sizes = sorted(
        {max(round(window * ratio), 1) for ratio in _ANCHOR_SIZE_RATIOS}
    )
    with prompt_shuffle_cleanup(spark):
        shared_df = _shared_fragments(packed_df.drop("row"), window, min_size)
        fragments_df, materialized_dfs = _split_skewed_anchors(
            shared_df, window, larger_sizes, anchor_limit
        )
        spans_df = _DuplicateSearch(window, scratch_folder(spark)).repeated_spans(
            fragments_df
        )
    release(*materialized_dfs)

    deduplicated_df = add_computed_columns(
        packed_df.join(spans_df, "key", "left"),
        _remove_spans,
        f"removed_spans {_SPANS_TYPE}, kept_bytes binary",
        struct("content", "spans"),
    )
    return unpack_row(
        deduplicated_df, {name: col(name) for name in ("removed_spans", "kept_bytes")}
    )


def _shared_fragments(texts_df: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return the fragments whose anchor occurs more than once, without copying the others."""
    locations_df = materialize(
        texts_df.mapInArrow(
            lambda batches: _locate_fragments(batches, window, anchor_bytes),
            f"{_key_column_ddl(texts_df)}, start long, length long, anchor long, recurs boolean",
        )
    )
    anchors_df = locations_df.groupBy("anchor").agg(
        expr("count(1) > 1 OR bool_or(recurs) AS is_shared")
    )
    candidates_df = replace_materialized(
        locations_df,
        join_lookup(
            locations_df, anchors_df.filter("is_shared"), ["anchor"], "left_semi"
        )
        .groupBy("key")
        .agg(
            sort_array(collect_set(struct("start", "length", "anchor"))).alias("sites")
        ),
    )
    return replace_materialized(
        candidates_df,
        _as_fragments(texts_df.join(candidates_df, "key"), _extract_fragments),
    )


def _split_skewed_anchors(
    fragments_df: DataFrame, window: int, anchor_sizes: list[int], limit: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Re-split the fragments of skewed anchors so that no anchor exceeds ``limit``.

    Returns fragments covering the same windows, and the materialized DataFrames they depend on.
    """
    balanced_dfs = []
    materialized_dfs = [fragments_df]
    for anchor_bytes in anchor_sizes:
        counts_df = fragments_df.groupBy("anchor").agg(
            count_distinct("digest").alias("size")
        )
        materialized_dfs.append(
            skewed_df := materialize(counts_df.filter(col("size") > limit))
        )
        if skewed_df.isEmpty():
            break
        balanced_dfs.append(
            join_lookup(fragments_df, skewed_df, ["anchor"], "left_anti")
        )
        split_fn = partial(_resplit_fragments, window=window, anchor_bytes=anchor_bytes)
        resplit_df = _as_fragments(
            join_lookup(fragments_df, skewed_df, ["anchor"], "left_semi"), split_fn
        )
        materialized_dfs.append(fragments_df := materialize(resplit_df))
    return union_all([*balanced_dfs, fragments_df]), materialized_dfs


def _key_column_ddl(rows: DataFrame) -> str:
    return f"key {rows.schema['key'].dataType.simpleString()}"


def _as_fragments(rows: DataFrame, split_fn: Callable[[Batches], Batches]) -> DataFrame:
    schema = f"{_key_column_ddl(rows)}, start long, anchor long, content binary"
    return rows.mapInArrow(split_fn, schema).withColumn("digest", expr(_DIGEST_SQL))


@dataclass(frozen=True)
class _DuplicateSearch:
    window: int
    work_folder: str

    def repeated_spans(self, fragments_df: DataFrame) -> DataFrame:
        """Return the duplicate ``spans`` for each document ``key``. Spans may overlap."""
        distinct_df = fragments_df.groupBy("anchor", "digest", "content").count()
        matches_df = materialize(
            repartition_for_compute(distinct_df, "anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(self._search_collections, "digest binary, first long, end long")
        )
        span = expr("struct(start + first AS start, start + end AS end)")
        matches_by_doc = fragments_df.join(matches_df, "digest").groupBy("key")
        return replace_materialized(
            matches_df, matches_by_doc.agg(collect_set(span).alias("spans"))
        )

    def _search_collections(self, batches: Batches) -> Batches:
        for collection in _rebatch_by_anchor(batches):
            data, offsets = flatten_bytes(collection["content"])
            starts = self._repeated_windows(
                data, offsets, collection["count"].to_numpy()
            )
            starts, ends = merge_ranges(starts, starts + self.window, touching=False)
            rows = np.searchsorted(offsets, starts, "right") - 1
            yield pa.record_batch(
                [
                    collection["digest"].take(rows),
                    starts - offsets[rows],
                    ends - offsets[rows],
                ],
                ["digest", "first", "end"],
            )

    def _repeated_windows(
        self, data: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the start offsets of duplicate windows, weighting fragments by ``counts``.

        Packing several bytes into a symbol reduces the number of passes by the same factor. Each
        fragment is added once per alignment, so that every byte still starts one suffix.
        """
        width = max(
            size for size in range(1, _SYMBOL_BYTES + 1) if self.window % size == 0
        )
        string_starts = (offsets[:-1, None] + np.arange(width)).ravel()
        lengths = (np.repeat(offsets[1:], width) - string_starts) // width
        string_ids, positions = expand_ranges(0 * lengths, lengths)
        starts = string_starts[string_ids] + positions * width
        symbol_offsets = sizes_to_offsets(lengths)

        symbols = _symbols_at(data, starts, width)
        depth = self.window // width
        transform = build_transform(symbols, symbol_offsets, depth, self._open_file)
        suffixes = suffix_positions(transform, symbol_offsets)

        # Adjacent rows whose LCP covers a full window are occurrences of the same window.
        intervals = np.cumsum(transform.lcp[len(lengths) :] < depth)
        full_window_rows = np.flatnonzero(
            (positions + depth <= lengths[string_ids])[suffixes]
        )
        suffixes = suffixes[full_window_rows]
        intervals = intervals[full_window_rows]
        occurrences = np.bincount(intervals, counts[string_ids[suffixes] // width])
        return np.sort(starts[suffixes[occurrences[intervals] > 1]])

    def _open_file(self) -> BinaryIO:
        """Open a temporary file in the shared folder if it is mounted, otherwise in memory.

        An object store would need a request per pass, and a collection easily fits in memory.
        """
        folder_url = urlparse(self.work_folder)
        return (
            tempfile.TemporaryFile(dir=folder_url.path)
            if folder_url.scheme == "file"
            else BytesIO()
        )


def _symbols_at(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Dictionary-encode the ``width`` bytes at each of ``starts`` in the smallest dtype that fits."""
    padded = np.append(data, np.zeros(_SYMBOL_BYTES, np.uint8))
    words = np.ndarray(len(data), "<u8", padded, strides=(1,)) << 8 * (
        _SYMBOL_BYTES - width
    )
    encoded = pa.array(words[starts]).dictionary_encode()
    return encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )


def _locate_fragments(batches: Batches, window: int, anchor_bytes: int) -> Batches:
    for batch in batches:
        for first_row, texts in bounded_slices(batch["content"]):
            rows, *locations = split_into_fragments(texts, window, anchor_bytes)
            names = ["key", "start", "length", "anchor", "recurs"]
            yield pa.record_batch(
                [batch["key"].take(first_row + rows), *locations], names
            )


def _extract_fragments(batches: Batches) -> Batches:
    for batch in batches:
        for first_row, texts in bounded_slices(batch["content"], _BYTES_PER_SLICE):
            locations, list_offsets = flatten_lists(
                batch["sites"].slice(first_row, len(texts))
            )
            starts, lengths, anchors = (
                field.to_numpy() for field in locations.flatten()
            )
            rows = np.repeat(np.arange(len(texts)), np.diff(list_offsets))
            keys = batch["key"].take(first_row + rows)
            fragments = _extract_substrings(texts, rows, starts, lengths)
            yield pa.record_batch([keys, starts, anchors, fragments], _FRAGMENT_COLUMNS)


def _resplit_fragments(batches: Batches, window: int, anchor_bytes: int) -> Batches:
    for batch in batches:
        for first_row, texts in bounded_slices(batch["content"], _BYTES_PER_SLICE):
            rows, starts, lengths, anchors, _ = split_into_fragments(
                texts, window, anchor_bytes
            )
            keys = batch["key"].take(first_row + rows)
            fragments = _extract_substrings(texts, rows, starts, lengths)
            parent_starts = batch["start"].take(first_row + rows).to_numpy()
            yield pa.record_batch(
                [keys, parent_starts + starts, anchors, fragments], _FRAGMENT_COLUMNS
            )


def _extract_substrings(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    content = data.tobytes()
    byte_ranges = zip((offsets[rows] + starts).tolist(), lengths.tolist())
    return pa.array(
        [content[start : start + length] for start, length in byte_ranges], pa.binary()
    )


def _rebatch_by_anchor(batches: Batches) -> Batches:
    """Rebatch fragments so that no anchor spans two batches. Input must be sorted by anchor."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        anchors, (_, offsets), start = (
            buffer["anchor"].to_numpy(),
            flatten_bytes(buffer["content"]),
            0,
        )
        while (
            min_end := np.searchsorted(offsets, offsets[start] + COLLECTION_BYTES)
        ) < len(anchors):
            end = int(np.searchsorted(anchors, anchors[min_end - 1], "right"))
            if end == len(anchors):
                break
            yield buffer[start:end]
            start = end
        buffer = buffer[start:]
    if buffer:
        yield buffer


def _remove_spans(rows: pa.StructArray) -> tuple[pa.Array, pa.Array]:
    """Return each document's merged spans and the bytes that remain after removing them."""
    data, offsets = flatten_bytes(rows.field("content"))
    spans, list_offsets = flatten_lists(rows.field("spans"))
    doc_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
    starts, ends = (field.to_numpy() for field in spans.flatten())
    # Add a one-byte gap between documents so that their spans are not merged.
    gaps = np.repeat(np.arange(len(rows)), np.diff(list_offsets))
    starts, ends = merge_ranges(starts + doc_starts + gaps, ends + doc_starts + gaps)
    padded_offsets = offsets + np.arange(len(offsets))
    list_offsets = np.searchsorted(starts, padded_offsets)
    doc_indices = np.repeat(np.arange(len(rows)), np.diff(list_offsets))

    boundaries = np.r_[
        0, np.stack([starts - doc_indices, ends - doc_indices], 1).ravel(), len(data)
    ]
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    merged_spans = [
        starts - padded_offsets[doc_indices],
        ends - padded_offsets[doc_indices],
    ]
    return (
        unflatten_lists(
            pa.StructArray.from_arrays(merged_spans, ["start", "end"]), list_offsets
        ),
        unflatten_bytes(
            data[keep_mask], offsets - sizes_to_offsets(ends - starts)[list_offsets]
        ),
    )
