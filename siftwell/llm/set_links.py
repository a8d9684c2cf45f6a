"""Exact Jaccard verification of shingle sets that share a signature within a single task."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siftwell.llm.arrays import (
    from_packed,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
)
from siftwell.llm.partenum import PartEnum, ShingleSets

_SKETCH_WORDS = 16


class Tile:
    """A bounded batch of shingle sets, built from rows with ``node``, ``shingles`` and ``signatures`` columns.

    Probe rows (``seeks`` is true) must come first. They are compared with the non-probe rows, or with each other if
    every row is a probe.
    """

    def __init__(self, rows: pa.Table, scheme: PartEnum):
        self._rows, self._scheme = rows, scheme
        self._sets = ShingleSets(*from_packed(rows["shingles"], np.uint64))
        self._sizes = self._sets.sizes
        unique_hashes, self._shingles = np.unique(
            self._sets.hashes, return_inverse=True
        )
        self._marks = np.zeros(len(unique_hashes), bool)

        signature_counts = pc.list_value_length(rows["signatures"]).to_numpy()
        _, self._signatures, posting_counts = np.unique(
            pc.list_flatten(rows["signatures"]).to_numpy(),
            return_inverse=True,
            return_counts=True,
        )
        self._signature_offsets = lengths_to_offsets(signature_counts)
        self._holder_offsets = lengths_to_offsets(posting_counts)
        self._holders = np.repeat(np.arange(len(rows)), signature_counts)[
            np.argsort(self._signatures)
        ]

    def pairs(self) -> tuple[pa.Array, pa.Array, list[float]]:
        """Return all pairs of similar nodes with their Jaccard similarity."""
        left, right, similarities = [], [], []
        for probe, matches, scores in self._upward_links():
            left += [probe] * len(matches)
            right += matches.tolist()
            similarities += scores.tolist()
        nodes = self._rows["node"].combine_chunks()
        return (
            nodes.take(np.array(left, int)),
            nodes.take(np.array(right, int)),
            similarities,
        )

    def link_counts(self) -> tuple[pa.Array, np.ndarray]:
        """Return each matched node with the total ``n_rows`` of its matches, without materializing the pairs."""
        row_counts = self._rows["n_rows"].to_numpy()
        match_counts = np.zeros_like(row_counts)
        for probe, matches, _ in self._upward_links():
            match_counts[probe] += row_counts[matches].sum()
            match_counts[matches] += row_counts[probe]
        return (
            self._rows["node"].combine_chunks().filter(match_counts > 0),
            match_counts[match_counts > 0],
        )

    def spanning_links(self) -> tuple[pa.Array, pa.Array]:
        """Return edges from each ``component`` to the minimum component ID reachable through similar sets.

        Already connected sets are not compared, so comparisons are roughly linear in a near-duplicate cluster's size.
        """
        components = pc.unique(self._rows["component"]).sort()
        initial_labels = pc.index_in(self._rows["component"], components).to_numpy()
        labels = initial_labels.copy()
        for probe, candidates in self._candidates():
            matches, _ = self._verified(
                probe, candidates[labels[candidates] != labels[probe]]
            )
            if len(matches):
                merge_mask = np.zeros(len(components), bool)
                merge_mask[labels[matches]] = merge_mask[labels[probe]] = True
                labels[merge_mask[labels]] = merge_mask.argmax()
        roots = np.arange(len(components))
        roots[initial_labels] = labels
        non_roots = np.flatnonzero(roots != np.arange(len(components)))
        return components.take(non_roots), components.take(roots[non_roots])

    def _upward_links(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each probe's matches with a higher node ID, so sets that probe each other's tiles are paired once."""
        ranks = pc.rank(self._rows["node"].combine_chunks()).to_numpy()
        for probe, candidates in self._candidates():
            yield probe, *self._verified(
                probe, candidates[ranks[candidates] > ranks[probe]]
            )

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        num_probes = pc.sum(self._rows["seeks"]).as_py()
        for probe in range(num_probes):
            first_candidate = num_probes if num_probes < len(self._sizes) else probe + 1
            signatures = self._signatures[
                self._signature_offsets[probe] : self._signature_offsets[probe + 1]
            ]
            starts = self._holder_offsets[signatures]
            shares_signature = np.zeros(len(self._sizes), bool)
            shares_signature[
                self._holders[
                    concat_ranges(starts, self._holder_offsets[signatures + 1] - starts)
                ]
            ] = True
            yield probe, np.flatnonzero(
                shares_signature[first_candidate:]
            ) + first_candidate

    @cached_property
    def _sketches(self) -> np.ndarray:
        """XOR bitmap sketch of each set.

        Each shingle flips one bit, so Hamming distance is a lower bound on the size of the symmetric difference.
        """
        hashes = self._sets.hashes
        offsets = np.repeat(np.arange(len(self._sizes)) * _SKETCH_WORDS, self._sizes)
        sketches = np.zeros(len(self._sizes) * _SKETCH_WORDS, np.uint64)
        np.bitwise_xor.at(
            sketches,
            offsets + (hashes >> 6).view(np.int64) % _SKETCH_WORDS,
            np.uint64(1) << (hashes & 63),
        )
        return sketches.reshape(-1, _SKETCH_WORDS)

    def _verified(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if not len(candidates):
            return candidates, np.empty(0)
        max_distances = self._scheme.max_differences(
            self._sizes[candidates] + self._sizes[probe]
        )
        lower_bounds = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[probe]
        ).sum(axis=1, dtype=np.int64)
        candidates = candidates[lower_bounds <= max_distances]
        max_distances = max_distances[lower_bounds <= max_distances]

        sizes = self._sizes[candidates]
        offsets = self._sets.offsets
        probe_shingles = self._shingles[offsets[probe] : offsets[probe + 1]]
        self._marks[probe_shingles] = True
        intersection = list_sums(
            self._marks[self._shingles[concat_ranges(offsets[candidates], sizes)]],
            lengths_to_offsets(sizes),
        )
        self._marks[probe_shingles] = False
        union = sizes + len(probe_shingles) - intersection
        is_match = union - intersection <= max_distances
        return candidates[is_match], (intersection / union)[is_match]
