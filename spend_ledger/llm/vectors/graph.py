"""Single-layer proximity graph (Vamana) for one shard, using greedy search and robust pruning (Subramanya et al., 2019).

Searches are batched and advance in lockstep, so each step is a few vectorised array operations.
"""

from collections.abc import Iterator

import numpy as np

from spend_ledger.llm.vectors.geometry import pair_cosines

# Prune an edge if a selected neighbour is closer to its target by this factor. The second pass keeps longer edges.
_ALPHAS = (1.0, 1.2)
_CANDIDATES_PER_EDGE = 3
_SEARCHES_PER_CHUNK = 256


class FlatGraph:
    """Unit vectors and their out-neighbour lists. Unused slots are padded with the node's own index."""

    def __init__(
        self, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray, beam: int
    ):
        self.points = vectors.astype(np.float32)
        self.beam = beam
        self.rows = np.arange(len(vectors))
        self.edges = _to_padded_matrix(self.rows, sources, targets)
        self.medoid = int(np.argmax(self.points @ self.points.mean(axis=0)))

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "FlatGraph":
        """Initialise arbitrary edges, then run two passes that link each node to nodes visited while searching for it."""
        sources = np.arange(len(vectors)).repeat(degree)
        offsets = np.tile(np.minimum(np.arange(degree) + 1, len(vectors)), len(vectors))
        graph = cls(
            vectors,
            sources,
            (sources * (degree if len(vectors) > degree else 1) + offsets)
            % len(vectors),
            beam,
        )
        for alpha in _ALPHAS:
            for nodes in _iter_chunks(graph.rows):
                _, visited = graph._greedy_search(nodes)
                np.put_along_axis(visited, graph.edges[nodes], True, axis=1)
                graph._prune(nodes, visited, alpha)
            adjacency = graph._adjacency()
            for nodes in _iter_chunks(graph.rows):
                graph._prune(nodes, adjacency[nodes], alpha)
        return graph

    def range_search(self, min_cosine: float) -> np.ndarray:
        """Search for every point and return a cosine similarity matrix, with -inf for pairs not evaluated.

        Each query starts with a greedy search from the medoid, then expands every point with a similarity of
        at least `min_cosine`, including itself, until no more are found. The expansion treats edges as
        undirected, because in a group of near-duplicates all edges point to a few central nodes.
        """
        cosines = np.vstack(
            [self._greedy_search(nodes)[0] for nodes in _iter_chunks(self.rows)]
        )
        np.fill_diagonal(cosines, 1)
        adjacency = self._adjacency().astype(np.float32)
        queries = self.rows
        frontier = cosines >= min_cosine
        while len(queries):
            discovered = (frontier.astype(np.float32) @ adjacency > 0) & np.isneginf(
                cosines[queries]
            )
            rows, cols = np.nonzero(discovered)
            cosines[queries[rows], cols] = pair_cosines(
                self.points, queries[rows], cols
            )
            frontier = discovered & (cosines[queries] >= min_cosine)
            queries = queries[frontier.any(axis=1)]
            frontier = frontier[frontier.any(axis=1)]
        return cosines

    def _greedy_search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search from the medoid, repeatedly expanding the best unexpanded node in each query's beam.

        Returns the cosine similarities computed for each query and a mask of the expanded nodes.
        """
        cosines = np.full((len(queries), len(self.rows)), -np.inf, np.float32)
        cosines[:, self.medoid] = self.points[queries] @ self.points[self.medoid]
        expanded = np.zeros(cosines.shape, bool)
        query_rows = np.arange(len(queries))[:, None]
        beam_nodes = np.full((len(queries), 1), self.medoid)
        scores = cosines[query_rows, beam_nodes]
        while (unexpanded := ~expanded[query_rows, beam_nodes]).any():
            is_active = unexpanded.any(axis=1)
            query_rows = query_rows[is_active]
            beam_nodes = beam_nodes[is_active]
            scores = scores[is_active]
            current = np.take_along_axis(
                beam_nodes, unexpanded[is_active].argmax(axis=1, keepdims=True), axis=1
            )
            expanded[query_rows, current] = True
            neighbours = self.edges[current[:, 0]]
            neighbour_scores = (
                self.points[neighbours]
                @ self.points[queries[query_rows[:, 0]], :, None]
            )[:, :, 0]
            new_scores = np.where(
                np.isneginf(cosines[query_rows, neighbours]), neighbour_scores, -np.inf
            )
            cosines[query_rows, neighbours] = neighbour_scores
            beam_nodes = np.hstack([beam_nodes, neighbours])
            scores = np.hstack([scores, new_scores])
            order = np.argsort(-scores, axis=1, kind="stable")[:, : self.beam]
            beam_nodes = np.take_along_axis(beam_nodes, order, axis=1)
            scores = np.take_along_axis(scores, order, axis=1)
        return cosines, expanded

    def _prune(self, nodes: np.ndarray, is_candidate: np.ndarray, alpha: float) -> None:
        """Link each node to its nearest candidates, skipping those closer to a selected neighbour by a factor of `alpha`."""
        batch_rows = np.arange(len(nodes))
        is_candidate[batch_rows, nodes] = False
        rows, cols = np.nonzero(is_candidate)
        nearest_first = np.lexsort(
            (-pair_cosines(self.points, nodes[rows], cols), rows)
        )
        candidates = _to_padded_matrix(nodes, rows, cols[nearest_first])[
            :, : _CANDIDATES_PER_EDGE * self.edges.shape[1]
        ]
        vectors = self.points[candidates]
        is_eligible = candidates != nodes[:, None]

        def half_squared_distances(origins: np.ndarray) -> np.ndarray:
            return 1 - (vectors @ self.points[origins, :, None])[:, :, 0]

        node_distances = half_squared_distances(nodes)
        for slot in range(self.edges.shape[1]):
            nearest = is_eligible.argmax(axis=1)
            self.edges[nodes, slot] = selected = np.where(
                is_eligible[batch_rows, nearest], candidates[batch_rows, nearest], nodes
            )
            is_eligible[batch_rows, nearest] = False
            is_eligible &= alpha**2 * half_squared_distances(selected) >= node_distances

    def _adjacency(self) -> np.ndarray:
        """Return the undirected boolean adjacency matrix."""
        adjacency = np.zeros((len(self.rows), len(self.rows)), bool)
        np.put_along_axis(adjacency, self.edges, True, axis=1)
        return adjacency | adjacency.T


def _to_padded_matrix(
    padding: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Group `values` into a matrix by row index, padding each row with its `padding` value. `rows` must be sorted."""
    cols = np.arange(len(rows)) - rows.searchsorted(rows)
    matrix = np.repeat(padding[:, None], cols.max(initial=0) + 1, axis=1)
    matrix[rows, cols] = values
    return matrix


def _iter_chunks(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _SEARCHES_PER_CHUNK]
        for start in range(0, len(rows), _SEARCHES_PER_CHUNK)
    )
