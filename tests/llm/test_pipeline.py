"""Test that every pipeline stage is applied. The corpus and its toxic term are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import check_and_collect, documents, generate_text

BOILERPLATE_LINE = "This line ends many documents."


@pytest.fixture(scope="module")
def corpus(session, tmp_path_factory):
    rng = random.Random(16)
    folder = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_text(rng, 25)
    texts = [
        generate_text(rng, 60) + " zorfel zorfel" * (doc_id % 4 == 3)
        for doc_id in range(200)
    ]
    texts += [
        f"{generate_text(rng, 60)}\n{BOILERPLATE_LINE}",
        f"{(deduped_text := generate_text(rng, 60))}\n{BOILERPLATE_LINE}",
        texts[0],
        texts[1].replace(" ", "  "),
        f"{generate_text(rng, 60)} {benchmark_text}",
        None,
        "",
    ]
    docs = documents(session, [*enumerate(texts), (2, texts[2])])
    tables = {
        "documents": docs.selectExpr(
            "*", "bigint(length(text)) AS n_chars", "'mine' AS score"
        ),
        "labels": session.range(200).selectExpr(
            "id AS doc_id", "int(id % 4 = 3) AS toxic"
        ),
        "benchmark": session.createDataFrame(
            [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    expected_texts = {doc_id: texts[doc_id] for doc_id in range(201) if doc_id % 4 != 3}
    return str(folder), expected_texts | {201: deduped_text, 205: None}


def test_tokenizes_only_clean_deduplicated_documents(session, corpus, expected_ids):
    folder, expected_texts = corpus
    result = corpus_pipeline.run(session, folder)
    actual = check_and_collect(
        result, "doc_id", "text", "n_chars", "score", "token_ids", "round_trip"
    )
    assert sorted(actual) == [
        (doc_id, text, text and len(text), "mine", expected_ids(text), True)
        for doc_id, text in sorted(expected_texts.items())
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_schema_on_empty_input(session, corpus, name, stage):
    folder, _ = corpus
    docs = session.read.parquet(f"{folder}/documents.parquet").limit(0)
    result = stage(session, docs, folder)
    added_columns = (
        ["token_ids", "n_tokens", "round_trip"] if name == "byte_bpe" else []
    )
    assert result.drop(*added_columns).dtypes == docs.dtypes and result.collect() == []
