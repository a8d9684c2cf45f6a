"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Sets with a high Jaccard similarity have similar sizes and differ in few elements. Within each size band, shingles are
hashed into groups of three partitions. Each pair of partitions in a group produces a signature: the hash of the set's
shingles in those partitions. One differing shingle changes two of a group's signatures, and it takes a second to
change the third. There are about twice as many groups as this pigeonhole argument requires, which allows prefix
filtering: a set emits only its rarest signatures, just enough that the allowed differences cannot change them all.
Similar sets still share one of these, while frequent boilerplate signatures no longer pair up unrelated sets.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations, pairwise

import numpy as np

from siftwell.llm.arrays import (
    GOLDEN_GAMMA,
    ngram_hashes,
    list_sums,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from siftwell.llm.text import split_words

_PARTITIONS = 3
_SUBSETS = list(combinations(range(_PARTITIONS), _PARTITIONS - 1))
# Additional differing shingles needed to change a group's first, second and third signature, in any order.
_SPOILING_COST = np.array([1, 0, 1])
_SPARE_GROUPS = 4
_LARGEST_SET = 1 << 31


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle hashes of each text in a block, in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __getitem__(self, number: int) -> np.ndarray:
        return self.hashes[self.offsets[number] : self.offsets[number + 1]]

    def key(self, number: int) -> bytes:
        """Return a 128-bit fingerprint that is identical for equal sets."""
        return hashlib.sha256(self[number]).digest()[:16]


def shingle_sets(texts: list[bytes], width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles. A shorter text has one shingle, or none if it has no words."""
    words = split_words(texts)
    padded_starts = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(padded_starts[-1], np.uint64)
    padded[concat_ranges(padded_starts[:-1], words.counts)] = words.hashes
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = ngram_hashes(padded, width)[concat_ranges(padded_starts[:-1], counts)]

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = np.ones(len(hashes) + 1, bool)
    is_distinct[1:-1] = hashes[1:] != hashes[:-1]
    is_distinct[offsets] = True
    distinct_idx = np.flatnonzero(is_distinct[:-1])
    return ShingleSets(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))


@dataclass(frozen=True)
class Signatures:
    """One row of signatures per group. Entry i is a (set, band) pair with rows ``offsets[i]`` to ``offsets[i + 1]``."""

    values: np.ndarray
    filled: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    max_differences: np.ndarray

    def rarest(
        self, get_frequencies: Callable[[np.ndarray], np.ndarray]
    ) -> dict[int, np.ndarray]:
        """Return each set's prefix signatures that also occur in another set. Most sets have none.

        All sets use the same ordering: by frequency, then by value, with signatures of empty subsets last. The first
        signature shared by two similar sets is in both prefixes, since all earlier ones in either set are mismatches.
        """
        frequencies = np.full(self.values.shape, np.iinfo(np.int64).max)
        frequencies[self.filled] = get_frequencies(self.values[self.filled])
        min_differences = lengths_to_offsets(_SPOILING_COST)[
            sum(column == 1 for column in frequencies.T)
        ]

        prefixes: dict[int, list[np.ndarray]] = {}
        for entry in np.flatnonzero(
            list_sums(min_differences, self.offsets) <= self.max_differences
        ):
            rows = slice(self.offsets[entry], self.offsets[entry + 1])
            values = self.values[rows].ravel()
            counts = frequencies[rows].ravel()
            order = np.lexsort((values, counts))
            cost = np.empty(len(order), np.int64)
            cost[
                np.argsort(order // len(_SUBSETS), kind="stable").reshape(
                    -1, len(_SUBSETS)
                )
            ] = _SPOILING_COST
            prefix = order[np.cumsum(cost) - cost <= self.max_differences[entry]]
            prefixes.setdefault(int(self.owners[entry]), []).append(
                values[prefix[counts[prefix] > 1]]
            )
        return {set_idx: np.concatenate(parts) for set_idx, parts in prefixes.items()}


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for a given Jaccard similarity threshold."""

    threshold: Fraction

    @cached_property
    def _band_limits(self) -> np.ndarray:
        """The maximum set size in each band. Similar sets fall in the same band or in adjacent bands."""
        limits = [1]
        while limits[-1] * self.threshold < _LARGEST_SET:
            limits.append(int((limits[-1] + 1) / self.threshold**2) + limits[-1] // 64)
        return np.array(limits)

    def max_differences(self, total_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference of two similar sets, given their combined size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_sizes * (denominator - numerator) // (denominator + numerator)

    def signatures(self, sets: ShingleSets) -> Signatures:
        """Compute the signatures of each set.

        Pairs are matched in the larger set's band, so a set near its band's upper limit is also assigned to the next.
        """
        sizes = sets.sizes
        max_match_sizes = sizes * self.threshold.denominator // self.threshold.numerator
        base_bands, upper_bands = np.searchsorted(
            self._band_limits, [sizes, max_match_sizes]
        )
        non_empty = np.flatnonzero(sizes)
        replicated = np.flatnonzero(upper_bands > base_bands)
        set_idx = np.append(non_empty, replicated)
        bands = np.append(base_bands[non_empty], upper_bands[replicated])
        limits = self._band_limits[bands]
        sizes = sizes[set_idx]
        num_groups = self.max_differences(2 * limits) + _SPARE_GROUPS
        offsets = lengths_to_offsets(num_groups)

        # The hashes are sorted and range-partitioned, so each partition's sum is a difference of prefix sums.
        shingles = sets.hashes[concat_ranges(sets.offsets[set_idx], sizes)]
        partition = (shingles >> 33).view(np.int64) * np.repeat(
            num_groups * _PARTITIONS, sizes
        ) >> 31
        partition += np.repeat(offsets[:-1] * _PARTITIONS, sizes)
        prefix_sums = np.append(np.uint64(0), np.cumsum(shingles))
        partition_sizes = np.bincount(partition, minlength=offsets[-1] * _PARTITIONS)
        partition_sums = np.diff(
            prefix_sums[lengths_to_offsets(partition_sizes)]
        ).reshape(-1, _PARTITIONS)

        subset_sums = np.column_stack(
            [sum(partition_sums[:, member] for member in subset) for subset in _SUBSETS]
        )
        salts = (
            concat_ranges(bands << 40, num_groups * len(_SUBSETS))
            .view(np.uint64)
            .reshape(subset_sums.shape)
        )
        max_differences = self.max_differences(
            sizes + np.minimum(max_match_sizes[set_idx], limits)
        )
        return Signatures(
            mix64(subset_sums + salts * GOLDEN_GAMMA),
            subset_sums != 0,
            offsets,
            set_idx,
            max_differences,
        )
