"""Distributed exchange clustering (Martin, Liermann and Ney, 1998; Uszkoreit and Brants, 2008).

Each unit (a word or a suffix bucket of rare words) is reassigned to the class that maximises the likelihood of the
class bigram model. Each shard of units works on its own copy of the class counts, so the result does not depend on
which task processes it. Only a third of the shards are updated per step, after which the counts are recomputed, so
that concurrent updates rarely cancel each other's gains.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.llm.arrays import from_packed, run_offsets, sum_by_key, to_packed
from siftwell.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    materialize_and_free_shuffle,
    shuffle_partitions,
)

# The id of the text boundary unit, and of the class reserved for it.
BOUNDARY = 0
UNIT_BITS = 16

_UNIT_MASK = (1 << UNIT_BITS) - 1
_STEPS_PER_SWEEP = 3
_BUCKET_TOKENS = 2_000_000
_SHARD_TOKENS = 200_000
# At this cap, each shard has at most 43 units and therefore 45 MB of counts, regardless of corpus size.
_MAX_SHARDS = 1536
_SLICE_TOKENS = 1 << 18
# Knuth's multiplier and its inverse. Hashed bigrams are evenly distributed, so one sort both counts and buckets them.
_HASH_MULTIPLIER = np.uint32(2654435761)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 1 << 32))


def count_bigrams(
    texts: DataFrame,
    encode_batch: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    num_tokens: int,
) -> DataFrame:
    """Count unit bigrams and materialize one row per shard with its units' successor and predecessor counts.

    Counts are aggregated per batch, then per bigram bucket, and only then partitioned by unit. This limits skew: even
    the most frequent word sends at most one count per neighbour to a task.
    """
    num_buckets = max(
        math.ceil(num_tokens / _BUCKET_TOKENS), shuffle_partitions(texts.sparkSession)
    )
    num_shards = min(
        max(math.ceil(num_tokens / _SHARD_TOKENS), _STEPS_PER_SWEEP), _MAX_SHARDS
    )

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        keys = np.concatenate(
            [
                (stream[:-1] << UNIT_BITS | stream[1:]).astype(np.uint32)
                for stream in encode_batch(batch)
            ]
        )
        keys *= _HASH_MULTIPLIER
        keys.sort()
        # Start each slice at the beginning of a run of equal keys, so that no bigram is emitted twice.
        for key_slice in np.split(
            keys, np.unique(np.searchsorted(keys, keys[::_SLICE_TOKENS]))[1:]
        ):
            offsets = run_offsets(key_slice)
            unique_keys = key_slice[offsets[:-1]]
            yield _pack_bigrams(
                unique_keys.astype(np.int64) * num_buckets >> 32,
                unique_keys * _HASH_MULTIPLIER_INVERSE,
                np.diff(offsets),
            )

    def aggregate_bucket(bucket: pa.Table) -> Columns:
        pairs, counts = sum_by_key(*_unpack_bigrams(bucket["pairs"], bucket["counts"]))
        sides = [
            partition_by_shard(0, pairs, counts),
            partition_by_shard(1, pairs << UNIT_BITS | pairs >> UNIT_BITS, counts),
        ]
        return [pa.concat_arrays(column) for column in zip(*sides)]

    def partition_by_shard(side: int, pairs: np.ndarray, counts: np.ndarray) -> Columns:
        shard_ids = ((pairs >> UNIT_BITS) % num_shards).astype(np.int16)
        order = np.argsort(shard_ids, kind="stable")
        shard_ids, *packed = _pack_bigrams(
            shard_ids[order], pairs[order], counts[order]
        )
        return pa.array(shard_ids), pa.repeat(side, len(shard_ids)), *packed

    def merge_shard(shard: pa.Table) -> Columns:
        sides = [
            shard.filter(shard["side"].to_numpy() == side_id) for side_id in range(2)
        ]
        packed = [
            [b"".join(side[column].to_pylist())]
            for side in sides
            for column in ("pairs", "counts")
        ]
        return [shard["shard"][0].as_py() % _STEPS_PER_SWEEP], *packed

    partial_counts = map_batches(
        texts, count_batch, "bucket int, pairs binary, counts binary"
    )
    total_counts = map_groups(
        partial_counts,
        ["bucket"],
        aggregate_bucket,
        "shard int, side int, pairs binary, counts binary",
    )
    schema = "turn int, successors binary, successor_counts binary, predecessors binary, predecessor_counts binary"
    return materialize_and_free_shuffle(
        map_groups(total_counts, ["shard"], merge_shard, schema)
    )


def cluster_units(
    bigrams: DataFrame, num_units: int, num_classes: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class and the class bigram counts from the step with the highest log likelihood."""
    class_of = np.append(
        BOUNDARY, 1 + np.arange(num_units - 1) % (num_classes - 1)
    ).astype(np.int16)
    history = [(class_of, _count_class_bigrams(bigrams, class_of, num_classes))]
    for step in range(sweeps * _STEPS_PER_SWEEP):
        class_of, counts = history[-1]
        active_shards = bigrams.filter(f"turn = {step % _STEPS_PER_SWEEP}")
        moves = map_batches(
            active_shards,
            partial(_propose_moves, class_of, counts),
            "unit int, target int",
        ).toArrow()
        if len(moves):
            class_of = class_of.copy()
            class_of[moves["unit"].to_numpy()] = moves["target"].to_numpy()
            history.append(
                (class_of, _count_class_bigrams(bigrams, class_of, num_classes))
            )
    return max(history, key=lambda state: log_likelihood(state[1]))


def log_likelihood(counts: np.ndarray) -> float:
    """Return the class-dependent part of the training log likelihood."""
    return _x_log_x(counts).sum() - 2 * _x_log_x(counts.sum(axis=1)).sum()


def insertion_gains(
    counts: np.ndarray,
    class_totals: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the log likelihood gain from inserting an unassigned unit into each class.

    ``next_counts`` and ``prev_counts`` hold how often each class follows and precedes the unit, and ``self_count`` is
    how often the unit follows itself.
    """
    gains = -2 * (
        _x_log_x(class_totals + next_counts.sum() + self_count) - _x_log_x(class_totals)
    )
    for matrix, delta in ((counts, next_counts), (counts.T, prev_counts)):
        affected = matrix[:, delta > 0]
        gains += (_x_log_x(affected + delta[delta > 0]) - _x_log_x(affected)).sum(
            axis=1
        )
    # Correct for double counting: a class's diagonal entry is in both its row and its column, but is updated only once.
    diagonal = counts.diagonal()
    correction = (
        _x_log_x(diagonal + next_counts)
        + _x_log_x(diagonal + prev_counts)
        - _x_log_x(diagonal)
    )
    return (
        gains - correction + _x_log_x(diagonal + next_counts + prev_counts + self_count)
    )


def reassignment_gains(
    counts: np.ndarray,
    current_classes: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Compute ``insertion_gains`` for many words, one row each, as if only that word were removed from its class."""
    is_member = current_classes[:, None] == np.arange(len(counts))
    word_totals = next_counts.sum(axis=1, keepdims=True) + self_counts
    class_totals = counts.sum(axis=1) - is_member * word_totals
    gains = -2 * (_x_log_x(class_totals + word_totals) - _x_log_x(class_totals))
    for matrix, delta, opposite_delta in (
        (counts.T, next_counts, prev_counts),
        (counts, prev_counts, next_counts),
    ):
        word, neighbour = np.nonzero(delta)
        affected = matrix[neighbour]
        increments = delta[word, neighbour]
        affected[np.arange(len(word)), current_classes[word]] -= increments
        is_same_class = neighbour == current_classes[word]
        affected[is_same_class] -= (opposite_delta + is_member * self_counts)[
            word[is_same_class]
        ]
        run_starts = run_offsets(word)[:-1]
        gains[word[run_starts]] += np.add.reduceat(
            _x_log_x(affected + increments[:, None]) - _x_log_x(affected), run_starts
        )
    diagonal = counts.diagonal() - is_member * (next_counts + prev_counts + self_counts)
    correction = (
        _x_log_x(diagonal + next_counts)
        + _x_log_x(diagonal + prev_counts)
        - _x_log_x(diagonal)
    )
    return (
        gains
        - correction
        + _x_log_x(diagonal + next_counts + prev_counts + self_counts)
    )


def best_classes(
    counts: np.ndarray,
    current_classes: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the class that maximises each word's ``reassignment_gains``, keeping the current class on ties."""
    gains = reassignment_gains(
        counts, current_classes, next_counts, prev_counts, self_counts
    )
    gains[:, BOUNDARY] = -np.inf
    gains[np.arange(len(current_classes)), current_classes] += 1e-6
    return gains.argmax(axis=1)


def sum_class_bigrams(partial_counts: DataFrame, num_classes: int) -> np.ndarray:
    """Sum the partial ``bigrams`` counts per ``class_pair`` into a matrix indexed by previous and next class."""
    totals = (
        partial_counts.groupBy("class_pair")
        .agg(F.sum("bigrams").alias("bigrams"))
        .toArrow()
    )
    counts = np.zeros((num_classes, num_classes))
    counts.flat[totals["class_pair"].to_numpy()] = totals["bigrams"].to_numpy()
    return counts


def _x_log_x(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.maximum(values, 1))


def _pack_bigrams(
    partition_ids: np.ndarray, pairs: np.ndarray, counts: np.ndarray
) -> Columns:
    """Pack bigrams and their counts into one row per run of equal partition ids."""
    offsets = run_offsets(partition_ids)
    return (
        partition_ids[offsets[:-1]],
        to_packed(pairs, offsets),
        to_packed(counts.astype(np.float32), offsets),
    )


def _unpack_bigrams(pairs: pa.Array, counts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return from_packed(pairs, np.uint32)[0], from_packed(counts, np.float32)[0].astype(
        float
    )


def _count_class_bigrams(
    bigrams: DataFrame, class_of: np.ndarray, num_classes: int
) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        totals = np.zeros(num_classes * num_classes)
        row_offsets = class_of.astype(np.int64) * num_classes
        for shard in range(len(batch)):
            pairs, counts = _unpack_bigrams(*batch.slice(shard, 1).columns)
            totals += np.bincount(
                row_offsets[pairs >> UNIT_BITS] + class_of[pairs & _UNIT_MASK],
                counts,
                len(totals),
            )
        yield np.flatnonzero(totals), totals[totals > 0]

    partial_counts = map_batches(
        bigrams.select("successors", "successor_counts"),
        count_batch,
        "class_pair int, bigrams double",
    )
    return sum_class_bigrams(partial_counts, num_classes)


def _iter_context_counts(
    shard: pa.RecordBatch, class_of: np.ndarray, num_classes: int
) -> Iterator[tuple]:
    """Iterate over a shard's units with their successor and predecessor class counts and self-transition count."""
    context_counts = []
    for side in ("successor", "predecessor"):
        pairs, counts = _unpack_bigrams(shard[f"{side}s"], shard[f"{side}_counts"])
        unit_ids = pairs >> UNIT_BITS
        neighbour_ids = pairs & _UNIT_MASK
        # Texts begin and end with the boundary, so both sides have the same units.
        is_present = np.bincount(unit_ids) > 0
        column = np.where(
            unit_ids == neighbour_ids, num_classes, class_of[neighbour_ids]
        )
        flat_indices = (np.cumsum(is_present) - 1)[unit_ids] * (
            num_classes + 1
        ) + column
        context_counts.append(
            np.bincount(
                flat_indices, counts, is_present.sum() * (num_classes + 1)
            ).reshape(-1, num_classes + 1)
        )
    next_counts, prev_counts = context_counts
    return zip(
        np.flatnonzero(is_present).tolist(),
        next_counts[:, :-1],
        prev_counts[:, :-1],
        next_counts[:, -1],
    )


def _propose_moves(
    class_of: np.ndarray, counts: np.ndarray, batch: pa.RecordBatch
) -> Iterator[Columns]:
    for shard in range(len(batch)):
        yield _reassign_units(batch.slice(shard, 1), class_of.copy(), counts.copy())


def _reassign_units(
    shard: pa.RecordBatch, class_of: np.ndarray, counts: np.ndarray
) -> Columns:
    """Greedily assign each unit in the shard to its best class. Return the moved units and their new classes."""
    class_totals = counts.sum(axis=1)

    def update_counts(
        class_id: int,
        next_counts: np.ndarray,
        prev_counts: np.ndarray,
        self_count: float,
    ) -> None:
        counts[class_id] += next_counts
        counts[:, class_id] += prev_counts
        counts[class_id, class_id] += self_count
        class_totals[class_id] += next_counts.sum() + self_count

    moved_units = []
    for unit, next_counts, prev_counts, self_count in _iter_context_counts(
        shard, class_of, len(counts)
    ):
        if unit == BOUNDARY:
            continue
        update_counts(class_of[unit], -next_counts, -prev_counts, -self_count)
        gains = insertion_gains(
            counts, class_totals, next_counts, prev_counts, self_count
        )
        gains[BOUNDARY] = -np.inf
        if gains.max() > gains[class_of[unit]] + 1e-6:
            class_of[unit] = gains.argmax()
            moved_units.append(unit)
        update_counts(class_of[unit], next_counts, prev_counts, self_count)
    return moved_units, class_of[moved_units]
