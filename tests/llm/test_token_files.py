"""Test token file round trips, selective reads and Parquet layout."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fareloom.llm.queries import TOKENIZER_FILE, tokenizer_path
from fareloom.llm.token_files import StorageLayout, write_token_files
from tests.llm.corpus import documents, sort_rows, generate_text, with_edge_case_rows
from tests.support import get_final_plan

EOS_TOKEN_ID = 2


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_stream_contains_all_documents_in_id_order(session, output, name):
    rng = random.Random(2)
    whitespace_texts = [
        "".join(rng.choices("   \n'sé1\N{EM SPACE}\x1c", k=40)) for _ in range(200)
    ]
    rows = with_edge_case_rows([generate_text(rng, 30_000), *whitespace_texts])
    rng.shuffle(rows)
    files = write_token_files(
        documents(session, rows), tokenizer_path(name), EOS_TOKEN_ID, output
    )

    stored_rows = files.documents().orderBy("start").collect()
    ids, texts = zip(*rows)
    assert sort_rows((row.doc_id, row.token_ids) for row in stored_rows) == sort_rows(
        zip(ids, reference_token_ids(name, texts))
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id in ids if doc_id is not None),
    ]
    stream = []
    for row in stored_rows:
        assert (row.start, row.n_tokens) == (len(stream), len(row.token_ids))
        stream += row.token_ids

    for start, end in [(3, len(stream) - 3), (len(stream), len(stream) + 5)]:
        chunks = files.token_range(start, end).orderBy("start").collect()
        assert [token for chunk in chunks for token in chunk.token_ids] == stream[
            start:end
        ]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_writes_configured_storage_layout(session, output, encoding, stored_as):
    rng = random.Random(3)
    docs_df = documents(
        session, [(doc_id, generate_text(rng, 200)) for doc_id in range(900)]
    )
    layout = StorageLayout(encoding, row_group_bytes=32_768, page_rows=16)
    files = write_token_files(
        docs_df, tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID, output, layout
    )

    footer = pq.read_metadata(min(Path(output, "tokens").glob("*.parquet")))
    assert footer.num_row_groups > 1
    assert stored_as in footer.row_group(0).column(3).encodings
    assert footer.row_group(0).column(0).has_column_index
    assert footer.row_group(0).column(3).has_offset_index

    plan = get_final_plan(
        files.documents().filter("doc_id = 5").select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,5)" in plan and "token_ids" not in plan


def test_punctuation_and_newlines_next_to_letters_match_reference_tokenizer(
    session, output
):
    rng = random.Random(4)
    parts = [
        *" \n\n\r\t\0.,'-_1é×÷ŗɿ—",
        "'s",
        "'ll",
        "the",
        "...",
        "\N{NO-BREAK SPACE}",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(5_000)]
    docs_df = documents(session, list(enumerate(texts)))
    files = write_token_files(
        docs_df, tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID, output
    )

    stored_rows = files.documents().orderBy("doc_id").collect()
    assert [row.token_ids for row in stored_rows] == reference_token_ids(
        TOKENIZER_FILE, texts
    )


def test_empty_input(session, output):
    files = write_token_files(
        documents(session, []), tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID, output
    )
    assert files.documents().collect() == []
