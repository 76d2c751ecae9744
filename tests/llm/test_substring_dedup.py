"""Test the column-wise BWT, fragment splitting and substring deduplication against brute force."""

import random
import re
from collections import Counter
from os.path import commonprefix
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm.arrays import sizes_to_offsets
from fareloom.llm.bwt import build_transform, suffix_positions
from fareloom.llm.fragments import split_into_fragments
from fareloom.llm.substring_dedup import ANCHOR_LIMIT, remove_repeated_strings
from tests.llm.corpus import (
    check_and_collect,
    documents,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)

BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from([0, 0, 1, 255]), max_size=24).map(bytes),
    min_size=1,
    max_size=5,
)


@settings(deadline=None, max_examples=200)
@given(BYTE_STRING_LISTS, st.integers(1, 6))
def test_bwt_matches_naive_suffix_sort(strings, max_lcp):
    symbols = np.frombuffer(b"".join(strings), np.uint8)
    offsets = sizes_to_offsets(list(map(len, strings)))
    transform = build_transform(symbols, offsets, max_lcp, TemporaryFile)
    entries = [(s[i:], s[i - 1] if i else 0) for s in strings for i in range(len(s))]
    rows = [entries[position] for position in suffix_positions(transform, offsets)]

    suffixes = sorted(suffix for suffix, _ in entries)
    assert sorted(rows) == sorted(entries)
    assert rows == list(zip(suffixes, transform.symbols[len(strings) :]))
    assert list(transform.lcp[len(strings) :]) == [
        min(len(commonprefix(pair)), max_lcp)
        for pair in zip([b"", *suffixes], suffixes)
    ]


@settings(deadline=None, max_examples=300)
@given(BYTE_STRING_LISTS, st.integers(1, 10), st.integers(0, 6))
def test_identical_windows_share_fragment_anchor(strings, anchor_bytes, extra_bytes):
    window = anchor_bytes + extra_bytes
    positions = []
    anchors = {}
    fragments = split_into_fragments(
        pa.array(strings, pa.binary()), window, anchor_bytes
    )
    for row, start, length, anchor, may_repeat in zip(*fragments):
        starts = range(start, start + length - window + 1)
        windows = [strings[row][i : i + window] for i in starts]
        assert all(anchors.setdefault(content, anchor) == anchor for content in windows)
        assert may_repeat or len(set(windows)) == len(windows)
        positions += [(row, i) for i in starts]
    assert positions == [
        (row, i) for row, s in enumerate(strings) for i in range(len(s) - window + 1)
    ]


def reference_substring_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        spans = [
            dict(start=run.start(), end=run.end())
            for run in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


@pytest.mark.parametrize(("window", "anchor_limit"), [(200, ANCHOR_LIMIT), (26, 3)])
def test_deduplicated_documents_match_brute_force(session, window, anchor_limit):
    rng = random.Random(13)
    passage = "".join(rng.choices("abcdefgh", k=2 * window))
    long_text = generate_text(rng, 15_000)
    texts = [
        long_text,
        f"{long_text[:30_000]}!{long_text[30_000:50_000]}",
        *(f"{i}{passage[i : i + window - i % 2]}{i}" for i in range(20)),
        f"<{passage[window:-1]}é",
        f">{passage[window:-1]}è",
        "z" * (window + 1),
        "y" * window,
        "abc" * 500,
    ]
    rows = [*with_edge_case_rows(texts), *[(None, generate_text(rng, 90))] * 2]
    deduplicated_df = remove_repeated_strings(
        documents(session, rows), window, anchor_limit
    )
    actual = check_and_collect(deduplicated_df, "doc_id", "removed_spans", "kept_bytes")
    assert actual == sort_rows(reference_substring_dedup(rows, window))


def test_empty_input(session):
    assert remove_repeated_strings(documents(session, [])).collect() == []
