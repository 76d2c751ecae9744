"""Test that prefix dynamic programming produces the same token ids as standard BPE."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm.bpe import apply_edits, decode_tokens, encode_texts
from fareloom.llm.prefix_bpe import START, Vocabulary
from fareloom.llm.word_cache import NEW_BYTES_PER_CALL, WordCache
from tests.llm.corpus import (
    check_and_collect,
    documents,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)

TEXTS = st.text(
    st.sampled_from([*"   \n\t'sthe1.é乗🚕\0", "\N{NO-BREAK SPACE}"]), max_size=30
)


@pytest.fixture(scope="module")
def vocabulary(rank_file):
    return Vocabulary(Path(rank_file).read_bytes())


def test_encoding_matches_reference_and_round_trips(session, rank_file, expected_ids):
    long_texts = [
        generate_text(random.Random(1), 900_000),
        "a" * 5_001,
        "=" * 3_000 + " " * 999 + "x",
    ]
    rows = with_edge_case_rows(long_texts)
    decoded_df = decode_tokens(
        encode_texts(documents(session, rows), rank_file), rank_file
    )
    assert check_and_collect(decoded_df, "doc_id", "token_ids", "decoded") == sort_rows(
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_word_cache_handles_mixed_whitespace(vocabulary, expected_ids, texts):
    cache = WordCache(vocabulary.encode_all, capacity=3)
    for _ in range(2):
        assert cache.encode(pa.array(texts)).to_pylist() == list(
            map(expected_ids, texts)
        )


def test_word_cache_encodes_misses_in_bounded_batches(vocabulary, expected_ids):
    texts = [" ".join(f"w{i}" for i in range(offset, 60_000, 3)) for offset in range(3)]
    batch_sizes = []

    def encode_words(words):
        batch_sizes.append(sum(map(len, words)))
        return vocabulary.encode_all(words)

    ids = WordCache(encode_words).encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert max(batch_sizes) <= NEW_BYTES_PER_CALL < sum(batch_sizes)


def test_word_cache_encodes_word_once_regardless_of_suffix(vocabulary, expected_ids):
    suffixes = ["", ".", ",", "'s", "\nNext", ".\nThen"]
    encoded_words = []

    def encode_words(words):
        encoded_words.extend(words)
        return vocabulary.encode_all(words)

    cache = WordCache(encode_words)
    for text in (f"a ride{suffix} café{suffix}" for suffix in suffixes):
        assert cache.encode(pa.array([text])).to_pylist() == [expected_ids(text)]
    assert [word for word in encoded_words if "ride" in word or "café" in word] == [
        " ride",
        " café",
    ]


def test_word_cache_handles_hash_collisions(vocabulary, expected_ids, monkeypatch):
    monkeypatch.setattr(
        "fareloom.llm.word_cache._hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    cache = WordCache(vocabulary.encode_all, capacity=5)
    for text in ["one two three", "three two one", "", "one four two"] * 2:
        assert cache.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_append_preserves_existing_prefix_table_entries(vocabulary, expected_ids):
    piece = b"internationalizationsaaaaaaaaathethe" * 4
    prefix_table = [START]
    for end in range(1, len(piece) + 1):
        previous_table = list(prefix_table)
        assert vocabulary.extend(prefix_table, piece[:end])[:-1] == previous_table
        token_ends = vocabulary.read_back(
            np.array(prefix_table[1:]), np.array([0, end])
        )
        assert [prefix_table[offset + 1] for offset in token_ends] == expected_ids(
            piece[:end].decode()
        )


@settings(deadline=None, max_examples=500)
@given(TEXTS, st.integers(0, 31), st.integers(0, 5), TEXTS)
def test_incremental_edit_matches_full_encoding(
    vocabulary, expected_ids, text, start, length, replacement
):
    edited_ids = vocabulary.edit(
        expected_ids(text), start, start + length, replacement[:4]
    )
    assert edited_ids == expected_ids(
        text[:start] + replacement[:4] + text[start + length :]
    )


def test_null_edit_fields_append_insert_and_delete(session, rank_file, expected_ids):
    ids = expected_ids("one two three")
    edits = session.createDataFrame(
        [
            (ids, None, None, "s"),
            (ids, 4, None, "or "),
            (ids, 3, 7, None),
            (None, -2, 9, "new"),
        ],
        "token_ids array<int>, edit_start int, edit_end int, edit_text string",
    )
    expected = ["one two threes", "one or two three", "one three", "new"]
    edited_rows = apply_edits(edits.coalesce(1), rank_file).collect()
    assert [row.token_ids for row in edited_rows] == list(map(expected_ids, expected))


def test_decode_skips_null_ids_and_raises_on_unknown_ids(vocabulary, expected_ids):
    assert vocabulary.decode_all(
        pa.array([[None, *expected_ids("a")]])
    ).to_pylist() == [b"a"]
    with pytest.raises(IndexError):
        vocabulary.decode_all(pa.array([[60_000]]))


def test_empty_input(session, rank_file):
    assert encode_texts(documents(session, []), rank_file).collect() == []
