"""Hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Vectors must be L2-normalized and in random order, so each layer can be a prefix of the layer
below. Inserts and searches are batched, with each hop vectorized across the batch.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from fareloom.llm.arrays import expand_ranges

# Links created per inserted node, and the maximum degree once later inserts add reverse links.
LINKS_PER_INSERT = 16
MAX_LINKS = 2 * LINKS_PER_INSERT
EF_CONSTRUCTION = 48
QUERY_BLOCK_SIZE = 256
NO_NODE = -1

_PAIRS_PER_STEP = 8192


def layer_sizes(num_nodes: int) -> list[int]:
    """Return the number of nodes in each layer, from top to bottom."""
    return (
        [*layer_sizes(num_nodes // LINKS_PER_INSERT), num_nodes]
        if num_nodes >= 2 * LINKS_PER_INSERT
        else [num_nodes]
    )


class Graph:
    """HNSW graph. ``layers`` runs top to bottom, with one -1-padded adjacency row per node."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Insert the vectors in order, initializing each layer with the links of the one above."""
        graph, num_inserted = cls(vectors, []), 1
        for size in layer_sizes(len(vectors)):
            links = np.full((size, MAX_LINKS), NO_NODE, np.int32)
            if graph.layers:
                links[:num_inserted] = graph.layers[-1]
            graph.layers.append(links)
            while num_inserted < size:
                nodes = np.arange(
                    num_inserted,
                    min(num_inserted + min(num_inserted, QUERY_BLOCK_SIZE), size),
                )
                graph._insert(nodes, links)
                num_inserted += len(nodes)
        return graph

    def _insert(self, nodes: np.ndarray, links: np.ndarray) -> None:
        # Compare nodes within the batch directly, since they are not yet reachable in the graph.
        batch_similarity = self.vectors[nodes] @ self.vectors[nodes].T
        np.fill_diagonal(batch_similarity, -np.inf)
        batch_candidates = nodes[
            np.argsort(-batch_similarity, 1)[:, : min(LINKS_PER_INSERT, len(nodes) - 1)]
        ]
        graph_candidates, _ = self.nearest(self.vectors[nodes], EF_CONSTRUCTION)
        neighbours = self._choose(
            nodes, np.hstack([graph_candidates, batch_candidates]), LINKS_PER_INSERT
        )
        links[nodes, :LINKS_PER_INSERT] = neighbours

        is_mutual = (links[neighbours] == nodes[:, None, None]).any(2)
        sources, slots = np.nonzero((neighbours != NO_NODE) & ~is_mutual)
        order = np.argsort(neighbours[sources, slots], kind="stable")
        targets, counts = np.unique(neighbours[sources, slots], return_counts=True)
        rows, slot_offsets = expand_ranges(0 * counts, counts)
        degrees = (links[targets] != NO_NODE).sum(1)
        padding = np.full((len(targets), counts.max(initial=0)), NO_NODE)
        candidates = np.hstack([links[targets], padding])
        candidates[rows, degrees[rows] + slot_offsets] = nodes[sources[order]]
        links[targets] = candidates[:, :MAX_LINKS]
        rows_to_prune = np.flatnonzero(degrees + counts > MAX_LINKS)
        for start in range(0, len(rows_to_prune), QUERY_BLOCK_SIZE):
            batch = rows_to_prune[start : start + QUERY_BLOCK_SIZE]
            links[targets[batch]] = self._choose(
                targets[batch], candidates[batch], MAX_LINKS
            )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select up to ``count`` neighbours per node using the HNSW diversity heuristic.

        Prefer candidates closer to the node than to any already selected neighbour, then fill the
        remaining slots by similarity. This preserves links that leave a dense cluster, whose
        members would otherwise take every slot.
        """
        similarity = self._similarity(self.vectors[nodes], candidates)
        order = np.argsort(-similarity, 1)
        candidates, similarity = (
            np.take_along_axis(a, order, 1) for a in (candidates, similarity)
        )
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) >= similarity[:, None, :]
        is_diverse = candidates != NO_NODE
        for i in range(candidates.shape[1] - 1):
            is_diverse[:, i + 1 :] &= ~(
                dominates[:, i, i + 1 :] & is_diverse[:, i, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(~is_diverse, 1, kind="stable")[:, :count], 1
        )

    def _similarity(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = (self.vectors.take(nodes, 0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, products)

    def nearest(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``beam_width`` approximate nearest neighbours and their similarities per query."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for links in self.layers[:-1]:
            entry_points, _ = self._search_layer(links, queries, entry_points, 1)
        return self._search_layer(self.layers[-1], queries, entry_points, beam_width)

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.hstack(
            [entry_points, np.full((len(queries), beam_width - 1), NO_NODE, np.int32)]
        )
        similarity = self._similarity(queries, nodes)
        in_frontier = nodes != NO_NODE
        # The extra column is a sentinel, indexed by the NO_NODE (-1) padding.
        visited = np.zeros((len(queries), len(links) + 1), bool)
        np.put_along_axis(visited, entry_points, True, 1)
        while len(active := np.flatnonzero(in_frontier.any(1))):
            best = in_frontier[active].argmax(1)
            in_frontier[active, best] = False
            neighbours = links[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = NO_NODE
            visited[active[:, None], neighbours] = True

            scores = np.hstack(
                [similarity[active], self._similarity(queries[active], neighbours)]
            )
            top_idx = np.argsort(-scores, 1)[:, :beam_width]
            top_idx += np.arange(len(active))[:, None] * scores.shape[1]
            similarity[active] = scores.take(top_idx)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_idx)
            in_frontier[active] = np.hstack(
                [in_frontier[active], neighbours != NO_NODE]
            ).take(top_idx)
        return nodes, similarity

    def within(
        self, queries: np.ndarray, min_similarity: float, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of distinct (query, node) pairs that meet ``min_similarity``.

        The range search expands every match, so the beam width does not limit the result count.
        """
        nodes, similarity = self.nearest(queries, beam_width)
        query_idx, slots = np.nonzero(similarity >= min_similarity)
        size = len(self.vectors)
        frontier = query_idx * size + nodes[query_idx, slots]
        visited = np.zeros(len(queries) * size, bool)
        visited[frontier] = True
        while len(frontier):
            query_idx, matches = np.divmod(frontier[:_PAIRS_PER_STEP], size)
            yield query_idx, matches
            offsets, neighbours = self._two_way_links
            pair_idx, link_idx = expand_ranges(offsets[matches], offsets[matches + 1])
            candidates = query_idx[pair_idx] * size + neighbours[link_idx]
            candidates = np.unique(candidates[~visited[candidates]])
            visited[candidates] = True
            is_match = (
                paired_dot_products(queries, self.vectors, *np.divmod(candidates, size))
                >= min_similarity
            )
            frontier = np.concatenate(
                [frontier[_PAIRS_PER_STEP:], candidates[is_match]]
            )

    @cached_property
    def _two_way_links(self) -> tuple[np.ndarray, np.ndarray]:
        """The bottom layer as an undirected graph in CSR form: offsets and neighbour ids."""
        links = self.layers[-1].astype(np.int64)
        sources, slots = np.nonzero(links != NO_NODE)
        targets, size = links[sources, slots], len(links)
        pairs = np.union1d(sources * size + targets, targets * size + sources)
        return np.searchsorted(pairs, np.arange(size + 1) * size), pairs % size


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows, in batches to limit memory use."""
    products = np.empty(len(left_rows), left.dtype)
    for start in range(0, len(products), _PAIRS_PER_STEP):
        batch = slice(start, start + _PAIRS_PER_STEP)
        products[batch] = np.einsum(
            "ij,ij->i", left[left_rows[batch]], right[right_rows[batch]]
        )
    return products
