"""Find near-duplicate embeddings by cosine similarity, using one HNSW graph per shard.

Distinct vectors are hash-partitioned into shards, which also spreads out dense clusters. Each
shard's graph is queried with its own vectors and those of all earlier shards, so each pair is
considered once. A task increases its beam width until it meets the recall target against brute
force, then verifies candidates in double precision. It returns link counts and a spanning forest
rather than the individual pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
)

from fareloom.llm.arrays import sizes_to_offsets, unflatten_lists, flatten_lists
from fareloom.llm.hnsw import (
    MAX_LINKS,
    QUERY_BLOCK_SIZE,
    Graph,
    layer_sizes,
    paired_dot_products,
)
from fareloom.llm.workers import configure_executors, repartition_for_compute
from fareloom.operators.graphs import connected_components
from fareloom.operators.joins import join_lookup
from fareloom.storage import materialize, release, replace_materialized

SHARD_ROWS = 16_384
# Beam widths to try in order. If none meets the recall target, fall back to an exact scan.
BEAM_WIDTHS = (32, 64, 128, 256, 512)

# Also traverse vectors this far below the threshold, since their neighbours may be matches.
_SEARCH_MARGIN = 0.02
_VALID_VECTOR_SQL = """
    exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))
"""


def group_similar_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    min_recall: float = 0.99,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Cluster ``vec_id, embedding`` rows by linking pairs with cosine similarity >= ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links``, ``component_id`` (the smallest id
    in its connected component), ``kept`` (whether the row has that id) and ``audited_recall`` (the
    lowest measured recall of the searches involving it).

    Rows with identical valid vectors always link, including duplicate rows. A vector that is null,
    empty or zero, or contains a null or non-finite value, has no links, and vectors of different
    dimensions never link. A row with a null id can connect other rows but is never kept. Other
    columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    configure_executors(embeddings_df.sparkSession)
    vectors_df = embeddings_df.select(
        "vec_id", col("embedding").cast("array<double>").alias("vector")
    )
    distinct_df = materialize(
        vectors_df.filter(_VALID_VECTOR_SQL)
        .groupBy("vector")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    index_df = materialize(_build_index(distinct_df, shard_rows))
    results_df = replace_materialized(
        index_df, _search_shards(index_df, threshold, min_recall)
    )

    edges_df = results_df.filter("node != root").selectExpr("node AS a", "root AS b")
    node_stats_df = results_df.groupBy("node").agg(
        F.sum("links").alias("links"), F.min("recall").alias("audited_recall")
    )
    members_df = materialize(
        distinct_df.join(node_stats_df, "node")
        .join(connected_components(edges_df), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    release(distinct_df, results_df)
    min_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("smallest")
    )
    return join_lookup(
        vectors_df, join_lookup(members_df, min_ids_df, ["component"]), ["vector"]
    ).selectExpr(
        "vec_id",
        "nvl(links + copies - 1, 0) AS n_links",
        "nvl(smallest, vec_id) AS component_id",
        "(vec_id = nvl(smallest, vec_id)) IS TRUE AS kept",
        "audited_recall",
    )


def _build_index(distinct_df: DataFrame, shard_rows: int) -> DataFrame:
    """Add each vector's ``shard``, its ``slot`` in that shard and its ``links`` in all layers."""
    vectors_df = distinct_df.select(
        "node", "copies", "vector", F.size("vector").alias("dimensions")
    )
    shard_counts_df = vectors_df.groupBy("dimensions").agg(
        ceil(count("*") / shard_rows).alias("shards")
    )
    sharded_df = join_lookup(vectors_df, shard_counts_df, ["dimensions"]).selectExpr(
        "*", "xxhash64(vector) AS hash", "pmod(xxhash64(vector), shards) AS shard"
    )
    keys = ("dimensions", "shard")
    schema = f"{sharded_df.schema.toNullable().toDDL()}, slot long, links array<int>"
    return (
        repartition_for_compute(sharded_df, *keys)
        .groupBy(*keys)
        .applyInArrow(_index_shard, schema)
    )


def _index_shard(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by([("hash", "ascending"), ("node", "ascending")])
    layers = Graph.build(_l2_normalize(_to_scaled_matrix(shard))).layers[::-1]
    source_nodes = np.concatenate([np.arange(len(links)) for links in layers])
    links = np.concatenate(layers)[np.argsort(source_nodes, kind="stable")].ravel()
    links_by_node = unflatten_lists(
        links, sizes_to_offsets(np.bincount(source_nodes)) * MAX_LINKS
    )
    return shard.append_column("slot", [np.arange(len(shard))]).append_column(
        "links", links_by_node
    )


def _load_graph(shard: pa.Table, vectors: np.ndarray) -> Graph:
    links, offsets = flatten_lists(shard["links"].combine_chunks())
    adjacency = links.to_numpy().reshape(-1, MAX_LINKS)
    base_rows = offsets // MAX_LINKS
    sizes = layer_sizes(len(shard))[::-1]
    return Graph(
        vectors,
        [adjacency[base_rows[:size] + level] for level, size in enumerate(sizes)][::-1],
    )


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors, each scaled exactly by a power of two so squaring cannot overflow."""
    vectors = pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _search_shards(
    index_df: DataFrame, threshold: float, min_recall: float
) -> DataFrame:
    """Return the ``links`` count, union-find ``root`` and ``recall`` per ``node`` and shard pair."""
    shard_pairs_df = index_df.withColumn(
        "other", expr("explode(sequence(0, shards - 1))")
    ).selectExpr(
        "dimensions",
        "least(shard, other) AS asking",
        "greatest(shard, other) AS searched",
        "node",
        "copies",
        "vector",
        "slot",
        "if(shard >= other, links, NULL) AS links",
    )

    def search_shard_pair(table: pa.Table) -> pa.Table:
        return _link_shards(table.sort_by("slot"), threshold, min_recall)

    keys = ("dimensions", "asking", "searched")
    schema = "node long, links long, root long, recall double"
    return (
        repartition_for_compute(shard_pairs_df, *keys)
        .groupBy(*keys)
        .applyInArrow(search_shard_pair, schema)
    )


def _link_shards(table: pa.Table, threshold: float, min_recall: float) -> pa.Table:
    """Query the indexed rows (non-null ``links``) with the rest, or self-join if there are none."""
    indexed_rows = table.filter(table["links"].is_valid())
    query_rows = table.filter(table["links"].is_null())
    table = pa.concat_tables([indexed_rows, query_rows])
    vectors = _to_scaled_matrix(table)
    copies = table["copies"].to_numpy()
    normalized = _l2_normalize(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    graph = _load_graph(indexed_rows, normalized[: len(indexed_rows)])
    query_start = len(indexed_rows) if len(query_rows) else 0
    beam_width, recall = tune_beam_width(
        graph, normalized[query_start:], threshold, min_recall
    )

    link_counts = np.zeros(len(table), np.int64)
    roots = np.arange(len(table))
    for start in range(query_start, len(table), QUERY_BLOCK_SIZE):
        for query_idx, b in _find_candidate_pairs(
            graph, normalized[start : start + QUERY_BLOCK_SIZE], threshold, beam_width
        ):
            a = start + query_idx
            cosine = paired_dot_products(vectors, vectors, a, b) / (norms[a] * norms[b])
            is_match = (a > b) & (cosine >= threshold)
            a, b = a[is_match], b[is_match]
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            _union_pairs(roots, a, b)
    nodes = table["node"].to_numpy()
    return pa.table(
        {
            "node": nodes,
            "links": link_counts,
            "root": nodes[roots],
            "recall": np.full(len(table), recall),
        }
    )


def _find_candidate_pairs(
    graph: Graph, queries: np.ndarray, threshold: float, beam_width: int | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    min_similarity = threshold - _SEARCH_MARGIN
    if beam_width is None:
        yield np.nonzero(queries @ graph.vectors.T >= min_similarity)
    else:
        yield from graph.within(queries, min_similarity, beam_width)


def tune_beam_width(
    graph: Graph, queries: np.ndarray, threshold: float, min_recall: float
) -> tuple[int | None, float]:
    """Return the smallest beam width that meets ``min_recall`` against brute force, and its recall.

    Recall is measured on two samples. The first uses real queries. Since few of those may have a
    match, the second uses indexed vectors perturbed to just above the similarity threshold.
    Returns ``(None, 1.0)`` if an exact scan is required.
    """
    rng = np.random.default_rng(0)
    query_sample, index_sample = (
        vectors[rng.permutation(len(vectors))[:QUERY_BLOCK_SIZE]]
        for vectors in (queries, graph.vectors)
    )
    noise = _l2_normalize(rng.standard_normal(index_sample.shape))
    noise -= index_sample * (noise * index_sample).sum(1, keepdims=True)
    samples = [
        query_sample,
        _l2_normalize(index_sample + 0.99 * np.tan(np.arccos(threshold)) * noise),
    ]
    ground_truths = [sample @ graph.vectors.T >= threshold for sample in samples]

    def measure_recall(
        sample: np.ndarray, ground_truth: np.ndarray, beam_width: int
    ) -> float:
        if not ground_truth.any():
            return 1.0
        hits = sum(
            ground_truth[pairs].sum()
            for pairs in _find_candidate_pairs(graph, sample, threshold, beam_width)
        )
        return float(hits / ground_truth.sum())

    for beam_width in BEAM_WIDTHS:
        recall = min(
            measure_recall(*eval_set, beam_width)
            for eval_set in zip(samples, ground_truths)
        )
        if recall >= min_recall:
            return beam_width, recall
    return None, 1.0


def _union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge each pair's sets in place, using union-find with full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
