"""Test the full-table jobs against reference implementations on a realistic corpus."""

import base64
import math
import zlib
from hashlib import sha1, sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from fareloom.llm import queries
from fareloom.llm.__main__ import main
from tests.llm import test_decontamination, test_substring_dedup
from tests.llm.corpus import documents, sort_rows, reference_component_ids
from tests.llm.test_pii import reference_base_spans
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_token_files import reference_token_ids


def table(folder, name, *columns):
    rows = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns)).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def digest(parts):
    return sha256(",".join(map(str, parts)).encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(realistic):
    return table(realistic, "documents", "doc_id", "text")


@pytest.fixture
def run(session, realistic):
    return lambda job: sorted(map(tuple, job(session, realistic).collect()))


def test_toxicity_meets_f1_threshold_on_held_out_labels(run, realistic, docs):
    labels = dict(table(realistic, "labels", "doc_id", "toxic"))
    scored_rows = run(queries.toxicity_scores)
    assert [row[:2] for row in scored_rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id, _ in docs
    ]
    y_true, y_pred = np.array(
        [(labels[row[0]], row[3]) for row in scored_rows if row[1] and row[0] in labels]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.8


def test_benchmark_overlap(run, realistic, docs):
    items = table(realistic, "benchmark", "item_id", "text")
    overlap_rows = run(queries.benchmark_overlap)
    texts = dict(docs)
    contaminated_rows = [row for row in overlap_rows if row[-1]]
    assert contaminated_rows and len(overlap_rows) == len(docs)
    for doc_id, *result in contaminated_rows + overlap_rows[:50]:
        num_words, num_matched, item_ids, is_contaminated = (
            test_decontamination.reference_contamination(texts[doc_id], items)
        )
        assert result == [
            num_words,
            num_matched,
            len(item_ids),
            digest(item_ids),
            is_contaminated,
        ]


def test_simhash_groups(run, docs):
    ids = [doc_id for doc_id, _ in docs]
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    component_ids = reference_component_ids(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    )
    assert run(queries.simhash_groups) == list(
        zip(ids, map("{:016x}".format, fingerprints), component_ids)
    )


def test_personal_data_spans(run, docs):
    for (doc_id, text), row in zip(docs, run(queries.personal_data_spans), strict=True):
        spans = [":".join(map(str, span)) for span in reference_base_spans(text)]
        counts = map("".join(spans).count, ("email", "ip", "card", "phone"))
        assert row[:-1] == (doc_id, *counts, digest(spans))
        assert set(spans) <= set(row[-1].split(","))


def test_archived_pages(run, realistic):
    first_id_by_html, expected = {}, []
    for page_id, html in table(realistic, "pages", "page_id", "html"):
        payload_digest = base64.b32encode(sha1(html.encode()).digest()).decode()
        record_type = "revisit" if html in first_id_by_html else "response"
        expected.append(
            (
                page_id,
                len(html.encode()),
                payload_digest,
                record_type,
                first_id_by_html.get(html),
            )
        )
        first_id_by_html.setdefault(html, page_id)
    assert run(queries.archived_pages) == expected


def test_stored_tokens(run, docs):
    encoded_docs = reference_token_ids(
        queries.TOKENIZER_FILE, [text for _, text in docs]
    )
    assert run(queries.stored_tokens) == [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, _), ids, offset in zip(
            docs, encoded_docs, accumulate(map(len, encoded_docs), initial=0)
        )
    ]


def test_bpe_round_trip(run, docs, expected_ids):
    assert run(queries.bpe_round_trip) == [
        (doc_id, len(ids := expected_ids(text)), digest(ids), digest([text]))
        for doc_id, text in docs
    ]


def test_deduplicated_bytes(run, docs):
    expected = test_substring_dedup.reference_substring_dedup(docs, 200)
    assert run(queries.deduplicated_bytes) == [
        (
            doc_id,
            num_bytes := len(text.encode()),
            num_bytes - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, deduped_bytes) in zip(docs, expected)
    ]


def test_deduplicated_lines_with_edge_case_rows(session, output):
    footer = "Terms of use\nPrivacy policy"
    rows = [(1, f"first\n{footer}"), *[(2, f"{footer}\nsecond\n{footer}\n")] * 2]
    rows += [(3, "Terms of use"), (None, "no id"), (4, None), (5, "")]
    documents(session, rows).write.parquet(f"{output}/documents.parquet")
    assert sort_rows(
        queries.deduplicated_lines(session, output).collect()
    ) == sort_rows(
        [
            (1, 3, 0, 0, f"first\n{footer}"),
            *[(2, 6, 4, 2, "second\n")] * 2,
            (3, 1, 0, 0, "Terms of use"),
            (None, 1, 0, 0, "no id"),
            (4, 0, 0, 0, None),
            (5, 0, 0, 0, ""),
        ]
    )


def test_embedding_groups_are_transitive_across_labels(session, output):
    # Adjacent vectors are 0.4 radians apart (cosine similarity 0.92); the last gap is 0.5 (0.88).
    angles = [0.0, 0.4, 0.8, 1.3]
    rows = [
        (i, [math.cos(angle), math.sin(angle)], i) for i, angle in enumerate(angles)
    ]
    rows += [(4, None, 0), (5, [0.0, 0.0], None)]
    vectors = session.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"
    )
    vectors.coalesce(2).write.parquet(f"{output}/embeddings.parquet")
    groups = queries.embedding_groups(session, output).drop("audited_recall")
    assert sort_rows(groups.collect()) == [
        (0, 1, 0, True),
        (1, 2, 0, False),
        (2, 1, 0, False),
        *((vec_id, 0, vec_id, True) for vec_id in (3, 4, 5)),
    ]


def test_cli_writes_output(session, realistic, docs, output):
    main(["personal_data_spans", realistic, output], session)
    assert pq.read_table(output).num_rows == len(docs)
