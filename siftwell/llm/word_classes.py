"""Distributed exchange clustering pass for a vocabulary that is too large to broadcast.

Each word is reassigned to the class that best fits its contexts. Each input row is a text with its packed token classes
(``classes``), rare word hashes (``rare``) and rare word positions (``places``). All words are reassigned against the
same class counts, so the result does not depend on partitioning.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from siftwell.functions.sql import aliased_columns
from siftwell.llm.arrays import from_packed, run_offsets, to_packed
from siftwell.llm.exchange import BOUNDARY, best_classes, sum_class_bigrams
from siftwell.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    materialize_and_free_shuffle,
    shuffle_partitions,
)
from siftwell.operators.joins import lookup

_BUCKET_TOKENS = 250_000
_SLICE_BYTES = 1 << 18
_PROFILE_CELLS = 1 << 14
_CONTEXT = np.dtype(
    [
        ("word", "i8"),
        ("current", "i2"),
        ("before", "i2"),
        ("after", "i2"),
        ("count", "i4"),
    ]
)


def class_dtype(num_classes: int) -> np.dtype:
    """Return the dtype used to pack a text's class IDs."""
    return np.min_scalar_type(num_classes)


def reassign_rare_words(
    texts: DataFrame, bigram_counts: np.ndarray, num_rare_tokens: int
) -> DataFrame:
    """Return each rare ``word`` with its ``occurrences`` and best ``word_class``, given the class bigram counts."""
    num_classes = len(bigram_counts)
    num_buckets = max(
        math.ceil(num_rare_tokens / _BUCKET_TOKENS),
        shuffle_partitions(texts.sparkSession),
    )

    def bucket_contexts(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in _slice_batch(batch):
            contexts = _count_contexts(chunk, num_classes)
            bucket_ids = contexts["word"] % num_buckets
            order = np.argsort(bucket_ids)
            offsets = run_offsets(bucket_ids[order])
            yield bucket_ids[order[offsets[:-1]]], to_packed(contexts[order], offsets)

    def reassign_bucket(bucket: pa.Table) -> Columns:
        contexts = from_packed(bucket["contexts"], _CONTEXT)[0]
        contexts = contexts[np.argsort(contexts["word"])]
        words_per_chunk = _PROFILE_CELLS // num_classes + 1
        chunks = np.split(
            contexts, run_offsets(contexts["word"])[words_per_chunk:-1:words_per_chunk]
        )
        return [
            np.concatenate(column)
            for column in zip(
                *(_reassign_words(chunk, bigram_counts) for chunk in chunks)
            )
        ]

    bucketed = map_batches(
        texts.select("classes", "rare", "places"),
        bucket_contexts,
        "bucket int, contexts binary",
    )
    return map_groups(
        bucketed,
        ["bucket"],
        reassign_bucket,
        "word long, occurrences long, word_class int",
    )


def join_vocabulary(
    texts: DataFrame, vocabulary: DataFrame, num_classes: int
) -> DataFrame:
    """Replace each text's rare words with aggregates of their vocabulary entries, or nulls if none match.

    ``rare_known`` is the match count, ``rare_score`` is the sum of log10(occurrences + 1), and ``moves`` encodes the
    positions and classes for ``class_streams``. ``texts`` must be materialised and have a unique ``row_no``.
    """
    rare_words = texts.selectExpr(
        "row_no", "inline(arrays_zip(rare, places)) AS (word, place)"
    )
    matched = lookup(
        rare_words,
        vocabulary,
        ["word"],
        sample_from=texts.selectExpr("explode(rare) AS word"),
    )
    matched = matched.selectExpr(
        "row_no", "occurrences", f"bigint(place) * {num_classes} + word_class AS move"
    )
    # The join spreads a text's words across partitions, so map-side aggregation would add a sort for no benefit.
    by_text = matched.repartition("row_no").groupBy("row_no")
    aggregates = aliased_columns(
        rare_known="count(*)",
        rare_score="sum(log10(occurrences + 1))",
        moves="collect_list(move)",
    )
    return texts.drop("rare", "places").join(by_text.agg(*aggregates), "row_no", "left")


def class_streams(
    texts: pa.RecordBatch, num_classes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the class stream and text offsets for each chunk of texts.

    A stream is a boundary marker followed by every token's class, with the reassignments in ``moves`` applied.
    """
    for chunk in _slice_batch(texts):
        stream, offsets = _build_class_stream(chunk, num_classes)
        moves, text_idx = _flatten_lists(chunk["moves"])
        stream[1 + offsets[text_idx] + moves // num_classes] = moves % num_classes
        yield stream, offsets


def count_class_bigrams(
    texts: DataFrame, vocabulary: DataFrame, num_classes: int
) -> np.ndarray:
    """Count class bigrams, using the vocabulary's class assignments for rare words."""

    def count_bigrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        counts = np.zeros(num_classes * num_classes)
        for stream, _ in class_streams(batch, num_classes):
            counts += np.bincount(
                stream[:-1] * num_classes + stream[1:], minlength=len(counts)
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    joined = join_vocabulary(texts, vocabulary, num_classes).select("classes", "moves")
    return sum_class_bigrams(
        materialize_and_free_shuffle(
            map_batches(joined, count_bigrams, "class_pair int, bigrams double")
        ),
        num_classes,
    )


def _slice_batch(texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    cumulative_bytes = np.cumsum(pc.binary_length(texts["classes"]).to_numpy())
    return (
        texts[start:end]
        for start, end in pairwise(run_offsets(cumulative_bytes // _SLICE_BYTES))
    )


def _build_class_stream(
    texts: pa.RecordBatch, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    token_classes, offsets = from_packed(texts["classes"], class_dtype(num_classes))
    return np.insert(token_classes.astype(np.int64), 0, BOUNDARY), offsets


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened list values and the row index of each value."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), np.repeat(np.arange(len(lists)), lengths)


def _count_contexts(texts: pa.RecordBatch, num_classes: int) -> np.ndarray:
    """Count each rare word's occurrences per (previous class, next class) context.

    An adjacent occurrence of the same word gets the sentinel class ``num_classes``.
    """
    stream, offsets = _build_class_stream(texts, num_classes)
    words, text_idx = _flatten_lists(texts["rare"])
    positions = 1 + offsets[text_idx] + _flatten_lists(texts["places"])[0]
    prev_class = stream[positions - 1]
    next_class = stream[positions + 1]
    repeat_idx = np.flatnonzero((np.diff(positions) == 1) & (words[:-1] == words[1:]))
    next_class[repeat_idx] = prev_class[repeat_idx + 1] = num_classes

    keys = (pd.factorize(words)[0] * (num_classes + 1) + prev_class) * (
        num_classes + 1
    ) + next_class
    _, first_idx, counts = np.unique(keys, return_index=True, return_counts=True)
    return np.rec.fromarrays(
        [
            words[first_idx],
            stream[positions[first_idx]],
            prev_class[first_idx],
            next_class[first_idx],
            counts,
        ],
        _CONTEXT,
    )


def _reassign_words(contexts: np.ndarray, bigram_counts: np.ndarray) -> Columns:
    """Return each distinct word with its occurrence count and best class. ``contexts`` must be sorted by word."""
    offsets = run_offsets(contexts["word"])
    width = len(bigram_counts) + 1
    words = contexts[offsets[:-1]]
    row_starts = np.repeat(np.arange(len(words)) * width, np.diff(offsets))
    next_counts, prev_counts = (
        np.bincount(
            row_starts + contexts[side], contexts["count"], len(words) * width
        ).reshape(-1, width)
        for side in ("after", "before")
    )
    new_classes = best_classes(
        bigram_counts,
        words["current"],
        next_counts[:, :-1],
        prev_counts[:, :-1],
        next_counts[:, -1:],
    )
    return words["word"], next_counts.sum(axis=1).astype(np.int64), new_classes
