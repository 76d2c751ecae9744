"""Test maximal segments and toxicity scoring on held-out texts. The insults are made-up words."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm.segments import maximal_segments
from fareloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    check_and_collect,
    documents,
    generate_text,
    with_edge_case_rows,
)

INSULTS = ["grubnik", "grubniks", "zorfel", "émblat"]
LABEL_SCHEMA = "doc_id long, toxic int"


def reference_maximal_segments(scores, start, end):
    """Find the shortest maximum-sum segment, then recurse on either side of it."""
    ranges = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        ranges, key=lambda r: (sum(scores[r[0] : r[1]]), r[0] - r[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = a, b, sum(scores[a:b])
    return [
        *reference_maximal_segments(scores, start, a),
        best,
        *reference_maximal_segments(scores, b, end),
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(session):
    rng = random.Random(9)
    texts = [
        f"{generate_text(rng, 40)} {' '.join(rng.sample(INSULTS, 2 * (doc_id % 5 == 0)))} {generate_text(rng, 40)}"
        for doc_id in range(400)
    ]
    # Fifty duplicates of one toxic text must not cause its benign topic word to be learned as toxic.
    texts += [f"grubnik walrus walrus {generate_text(rng, 30)}"] * 50
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(450)]
    labels += [(0, 0), (1, None), (None, 1), (450, 0), (451, 0), (9_999, 1)]
    return fit_toxicity(
        documents(session, with_edge_case_rows(texts)),
        session.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_detects_toxic_passages_in_long_text_without_false_positives(session, model):
    rng = random.Random(10)
    toxic_text = f"İ {generate_text(rng, 40_000)} “Zorfel, ÉMBLAT!” {generate_text(rng, 40_000)} grubnikish ka zorfel"
    rows = with_edge_case_rows([toxic_text, generate_text(rng, 80_000), "walrus " * 9])
    scored_rows = check_and_collect(
        score_toxicity(documents(session, rows), model), "text", "score", "passages"
    )
    assert len(scored_rows) == len(rows)
    for text, score, passages in scored_rows:
        excerpts = [text[passage["start"] : passage["end"]] for passage in passages]
        assert excerpts == (
            ["Zorfel, ÉMBLAT", "grubnikish ka zorfel"] if text == toxic_text else []
        )
        assert 0.9 < score <= 1 if text == toxic_text else 0 <= score < 0.1


def test_passage_surprise_decreases_with_document_length(session, model):
    docs_df = documents(
        session,
        [
            (word_count, "zorfel grubnik" + " ka" * word_count)
            for word_count in (8, 998)
        ],
    )
    short_doc, long_doc = score_toxicity(docs_df, model).orderBy("doc_id").collect()
    difference = short_doc.passages[0].surprise - long_doc.passages[0].surprise
    assert difference == pytest.approx(np.log(100), 0.01)


def test_empty_training_set_gives_neutral_score(session):
    empty_model = fit_toxicity(
        documents(session, []), session.createDataFrame([], LABEL_SCHEMA)
    )
    scored_df = score_toxicity(documents(session, [(1, "zorfel")]), empty_model)
    assert check_and_collect(scored_df, "score") == [(0.5,)]
    assert score_toxicity(documents(session, []), empty_model).collect() == []
