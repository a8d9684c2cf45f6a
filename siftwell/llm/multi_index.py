"""Inverted multi-index (Babenko and Lempitsky, 2012) for maximum inner product search."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from siftwell.llm.arrays import concat_ranges, run_offsets

_KMEANS_PASSES = 15
_MAX_SCORES = 1 << 20


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) * len(centroids) // _MAX_SCORES + 1)
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm with the first points as initial centroids. Assumes the points are shuffled."""
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_PASSES):
        assignments = _nearest_centroid(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Two codebooks of equal size, one for each half of a vector. A cell pairs one centroid from each."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        return cls(
            *(
                _kmeans(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.array_split(vectors, 2, axis=1)
        return _nearest_centroid(first, self.first) * len(
            self.second
        ) + _nearest_centroid(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending distance to the query: the negative inner product, summed over both halves.

        Uses the multi-sequence algorithm. With each half's centroids sorted, the next cell is always adjacent to a
        visited one, so a heap with at most one cell per row finds it without a full scan.
        """
        split = self.first.shape[1]
        first_dists = -(self.first @ query[:split])
        second_dists = -(self.second @ query[split:])
        rows = first_dists.argsort(kind="stable")
        columns = second_dists.argsort(kind="stable")
        row_dists = first_dists[rows].tolist()
        column_dists = second_dists[columns].tolist()
        row_offsets = (rows * len(columns)).tolist()
        column_offsets = columns.tolist()
        last_index = len(columns) - 1
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, row, column = heap[0]
            yield row_offsets[row] + column_offsets[column]
            if column < last_index:
                heapq.heapreplace(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            else:
                heapq.heappop(heap)
            if column == 0 and row < last_index:
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))

    def nearest_cells(
        self, query: np.ndarray, cell_sizes: list[int], num_candidates: int
    ) -> list[int]:
        """Return the nearest non-empty cells, stopping once they contain at least ``num_candidates`` entries."""
        cells = []
        for cell in self.traverse(query):
            if cell_sizes[cell]:
                cells.append(cell)
                num_candidates -= cell_sizes[cell]
                if num_candidates <= 0:
                    break
        return cells


@dataclass(frozen=True)
class Vectors:
    ids: np.ndarray
    values: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> "Vectors":
        return Vectors(self.ids[rows], self.values[rows])


def rerank(
    queries: Vectors,
    probe_queries: np.ndarray,
    probe_cells: np.ndarray,
    entries: Vectors,
    cells: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top k entries in its probed cells, as query indices, entry indices and exact inner products.

    Query ``probe_queries[i]`` probes cell ``probe_cells[i]``. Entries with the query's own id are excluded. Matrix
    multiplication produces a shortlist, which is rescored in a fixed order so that identical vectors tie exactly.
    """
    rows = _prune_duplicate_vectors(entries, k)
    rows = rows[np.argsort(cells[rows], kind="stable")]
    probe_order = np.argsort(probe_cells, kind="stable")
    probe_queries = probe_queries[probe_order]
    probe_cells = probe_cells[probe_order]
    tolerance = (
        1e-12
        * np.abs(queries.values).sum(axis=1)
        * np.abs(entries.values).max(initial=0)
    )

    top_scores = np.full((len(queries.ids), k), np.finfo(float).min / 2)
    shortlist = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for start, end in pairwise(run_offsets(cells[rows])):
        cell_entries = rows[start:end]
        cell = cells[rows[start]]
        cell_queries = probe_queries[
            slice(
                *np.searchsorted(
                    probe_cells, np.array([cell, cell + 1], probe_cells.dtype)
                )
            )
        ]
        for chunk in np.array_split(
            cell_queries, len(cell_queries) * len(cell_entries) // _MAX_SCORES + 1
        ):
            scores = queries.values[chunk] @ entries.values[cell_entries].T
            scores[queries.ids[chunk, None] == entries.ids[cell_entries]] = -np.inf
            top_scores[chunk] = np.partition(
                np.hstack([top_scores[chunk], scores]), -k, axis=1
            )[:, -k:]
            query_idx, entry_idx = np.nonzero(
                scores >= (top_scores[chunk, 0] - tolerance[chunk])[:, None]
            )
            shortlist.append(
                (
                    chunk[query_idx],
                    cell_entries[entry_idx],
                    scores[query_idx, entry_idx],
                )
            )

    query_idx, entry_idx, approx_scores = map(np.concatenate, zip(*shortlist))
    meets_cutoff = approx_scores >= top_scores[query_idx, 0] - tolerance[query_idx]
    query_idx = query_idx[meets_cutoff]
    entry_idx = entry_idx[meets_cutoff]
    exact_scores = np.zeros(len(query_idx))
    for query_component, entry_component in zip(queries.values.T, entries.values.T):
        exact_scores += query_component[query_idx] * entry_component[entry_idx]
    order = np.lexsort((entries.ids[entry_idx], -exact_scores, query_idx))
    top_k = order[concat_ranges(0, np.diff(run_offsets(query_idx[order]))) < k]
    return query_idx[top_k], entry_idx[top_k], exact_scores[top_k]


def _prune_duplicate_vectors(entries: Vectors, k: int) -> np.ndarray:
    """Return the row indices of the k + 1 smallest ids for each distinct vector.

    Ties go to the smaller id, so other duplicates cannot reach the top k. The extra row allows for a self-match.
    """
    if not len(entries.ids):
        return np.empty(0, int)
    _, group_ids = np.unique(
        entries.values.view(f"V{entries.values[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((entries.ids, group_ids))
    return order[concat_ranges(0, np.diff(run_offsets(group_ids[order]))) <= k]
