"""Test HNSW search and duplicate grouping against brute-force pairwise cosine similarity."""

import numpy as np

from fareloom.llm.embedding_dedup import (
    BEAM_WIDTHS,
    tune_beam_width,
    group_similar_vectors,
)
from fareloom.llm.hnsw import NO_NODE, Graph
from tests.llm.corpus import sort_rows, reference_component_ids

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def run_embedding_dedup(spark, rows, **options):
    vectors = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(2)
    result = group_similar_vectors(
        vectors.selectExpr("*", "1 AS vector", "2 AS node"), **options
    )
    return sort_rows(result.select(*COLUMNS).collect())


def test_tuning_widens_beam_on_low_recall_and_falls_back_to_full_scan():
    vectors = l2_normalize(
        np.random.default_rng(14).standard_normal((1500, 48))
    ).astype(np.float32)
    graph = Graph.build(vectors)
    assert [len(layer) for layer in graph.layers] == [5, 93, 1500]
    assert tune_beam_width(graph, vectors, 0.9, 0.98)[0] == BEAM_WIDTHS[0]

    graph.layers[-1][:, 6:] = NO_NODE
    beam_width, recall = tune_beam_width(graph, vectors, 0.9, 0.9)
    assert beam_width > BEAM_WIDTHS[0] and 0.9 <= recall <= 1

    graph.layers[-1][:] = NO_NODE
    assert tune_beam_width(graph, vectors, 0.9, 0.9) == (None, 1.0)


def test_edges_and_components_across_shards_match_brute_force(session):
    rng = np.random.default_rng(15)
    base_vectors = l2_normalize(rng.standard_normal((700, 32)))
    near_threshold = base_vectors[:150] + 0.085 * rng.standard_normal((150, 32))
    dense_cluster = base_vectors[0] + 0.01 * rng.standard_normal((400, 32))
    vectors = np.vstack(
        [
            base_vectors,
            near_threshold,
            dense_cluster,
            dense_cluster[:5],
            3 * base_vectors[-5:],
        ]
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    ids = rng.permutation(len(vectors)).tolist()
    component_ids = reference_component_ids(ids, lambda i, j: adjacency[i, j])

    assert run_embedding_dedup(
        session, list(zip(ids, vectors.tolist())), shard_rows=450
    ) == sort_rows(
        (vec_id, int(row.sum()) - 1, component_id, vec_id == component_id)
        for vec_id, row, component_id in zip(ids, adjacency, component_ids)
    )


def test_edge_case_vectors(session):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
        *[(22, [2.0])] * 2,
    ]
    rows += [(23, [1.0, 1.0, 0.0]), (24, [-2.0]), *enumerate(invalid_vectors)]
    expected = [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    expected += [(22, 1, 22, True)] * 2
    expected += [
        (vec_id, 0, vec_id, True) for vec_id in (23, 24, *range(len(invalid_vectors)))
    ]
    assert run_embedding_dedup(session, rows) == sort_rows(expected)


def test_empty_input(session):
    assert run_embedding_dedup(session, []) == []
