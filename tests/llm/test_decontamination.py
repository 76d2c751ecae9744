"""Test Wu-Manber search against a brute-force sliding-window comparison."""

import random
import re

import numpy as np
import pytest

from fareloom.llm.decontamination import BLOCK_BYTES, find_benchmark_passages
from fareloom.llm.wu_manber import WuManber
from tests.llm.corpus import (
    check_and_collect,
    documents,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize("length", [1, 2, 3, 10])
def test_search_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    patterns = np.unique(rng.integers(0, 2, (30, length)), axis=0)
    text = rng.integers(-1, 2, 30_000)
    pattern_indices = {tuple(pattern): i for i, pattern in enumerate(patterns)}
    windows = (tuple(text[i : i + length]) for i in range(len(text)))
    expected = [
        (i, pattern_indices[window])
        for i, window in enumerate(windows)
        if window in pattern_indices
    ]
    assert expected and sorted(zip(*WuManber(patterns).search(text))) == expected


def test_shift_table_skips_most_positions_in_unrelated_text():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 1000, (500, 10)))
    assert len(matcher.stops(rng.integers(0, 1000, 100_000))) < 500


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 200])
def test_contamination_matches_brute_force(session, block_bytes):
    rng = random.Random(6)
    item_words = generate_text(rng, 30).split()
    items = [
        (2, " ".join(item_words)),
        (10, " ".join(item_words[5:20])),
        (3, "Short, item"),
        (None, "ok"),
    ]
    items += [(4, None), (5, "?!"), (3, "ÉCHO"), (3, "short item")]
    texts = [
        f"{generate_text(rng, 20_000)} {'; '.join(item_words[2:18]).replace('k', 'K')} short-ITEM",
        " ".join(item_words[:9]),
        " ".join(item_words[9:]),
        "écho short",
        "item ÉCHO",
    ]
    rows = with_edge_case_rows(texts)
    result = find_benchmark_passages(
        documents(session, rows),
        session.createDataFrame(items, ITEM_SCHEMA),
        block_bytes=block_bytes,
    )
    assert check_and_collect(
        result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == sort_rows(
        (doc_id, *reference_contamination(text, items)) for doc_id, text in rows
    )


def test_empty_benchmark_or_corpus(session):
    empty_items = session.createDataFrame([], ITEM_SCHEMA)
    result = find_benchmark_passages(documents(session, [(1, "a b")]), empty_items)
    assert check_and_collect(result, "n_words", "contaminated") == [(2, False)]
    assert find_benchmark_passages(documents(session, []), empty_items).collect() == []
