"""A class-based bigram language model (Brown et al., 1992) for perplexity scoring.

A word's probability is P(class | previous class) * P(word | class). Every word in the corpus has an exact count and a
class assigned from its own context. Frequent words are clustered first, with rare words grouped into suffix buckets.
Each rare word is then reassigned from its bucket's class to its own best class. Only out-of-vocabulary words fall
back to the class of their suffix. Words are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.sql import literal, aliased_columns, quote
from siftwell.llm.arrays import list_sums, to_lists, to_packed
from siftwell.llm.exchange import BOUNDARY, UNIT_BITS, cluster_units, count_bigrams
from siftwell.llm.tasks import (
    Columns,
    map_batches,
    materialize_and_free_shuffle,
    repartition_if_small,
    string_column,
    with_text_columns,
)
from siftwell.llm.text import Words, blocks, slice_hashes, split_words
from siftwell.llm.word_classes import (
    class_streams,
    class_dtype,
    count_class_bigrams,
    reassign_rare_words,
    join_vocabulary,
)
from siftwell.session import materialize, scratch_scope, staged

_SUFFIX_BYTES = 3
_SUFFIX_BUCKETS = 2047
_FIRST_WORD_ID = 1 + _SUFFIX_BUCKETS
_MIN_CLUSTERED_COUNT = 20


@dataclass(frozen=True)
class UnitEncoder:
    """Assigns ids to the clustering units: the text boundary, rare-word suffix buckets and frequent words."""

    frequent: pd.Index

    def __len__(self) -> int:
        return _FIRST_WORD_ID + len(self.frequent)

    def stream(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's unit ids, with a boundary before and after each text, and the indices of its rare words."""
        unit_ids = (
            self.frequent.get_indexer(words.hashes.view(np.int64)) + _FIRST_WORD_ID
        )
        rare_indices = np.flatnonzero(unit_ids < _FIRST_WORD_ID)
        unit_ids[rare_indices] = _get_suffix_buckets(words, rare_indices)
        return np.insert(unit_ids, words.offsets, BOUNDARY), rare_indices


@dataclass(frozen=True)
class ClassTables:
    """Fixed-size lookup tables that are broadcast to every task.

    ``unit_counts`` is 0 for suffix buckets; the counts and classes of their words are stored in the vocabulary.
    """

    units: UnitEncoder
    unit_counts: np.ndarray
    class_of: np.ndarray

    def scan(self, texts: list[bytes]) -> Columns:
        """Return each text's partial sums (without rare-word counts), unit classes, rare words and their positions."""
        words = split_words(texts)
        stream, rare_indices = self.units.stream(words)
        offsets = words.offsets + np.arange(len(texts) + 1)
        rare_offsets = np.searchsorted(rare_indices, words.offsets)
        tokens = stream[1:]
        rare_positions = rare_indices - np.repeat(
            words.offsets[:-1], np.diff(rare_offsets)
        )
        return (
            np.diff(offsets),
            list_sums((self.unit_counts > 0)[tokens], offsets),
            list_sums(np.log10(self.unit_counts + 1)[tokens], offsets),
            to_packed(self.class_of[tokens], offsets),
            to_lists(words.hashes[rare_indices].view(np.int64), rare_offsets),
            to_lists(rare_positions.astype(np.int32), rare_offsets),
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``vocabulary`` is a materialized table of ``word``, ``occurrences`` and ``word_class``.

    Only the vocabulary grows with the corpus. ``log_transitions`` holds log10 probabilities, indexed by previous and
    next class. A word with count c has probability (c + 1) / ``class_mass`` within its class.
    """

    tables: ClassTables
    vocabulary: DataFrame
    log_transitions: np.ndarray
    class_mass: np.ndarray
    tokens: int
    distinct_tokens: int


def train_class_model(
    documents: DataFrame,
    text_column: str = "text",
    classes: int = 64,
    clustered_words: int = 30_000,
    sweeps: int = 3,
) -> ClassModel:
    """Train the model on all words of all texts. Duplicate rows are counted each time they occur.

    Words are split on ASCII whitespace, with A to Z lowercased. Every text, even a null or empty one, gets an extra
    end-of-text token. Transitions and emissions use add-one smoothing, reserving mass for one unseen word per class.
    The result is independent of row order and partitioning.

    At most ``clustered_words`` frequent words are broadcast and clustered over ``sweeps`` sweeps. All other words are
    then assigned to those classes in one distributed pass, and the transitions are recounted.
    """
    if classes < 2 or _FIRST_WORD_ID + clustered_words > 1 << UNIT_BITS:
        raise ValueError(
            f"there must be two classes, and at most {(1 << UNIT_BITS) - _FIRST_WORD_ID} clustered words"
        )
    texts = documents.select(string_column(text_column).alias("text"))
    num_texts = texts.count()
    texts = repartition_if_small(texts)
    partial_counts = map_batches(
        texts, _count_words, "word long, family int, occurrences long"
    )
    vocabulary = materialize_and_free_shuffle(
        partial_counts.groupBy("word").agg(
            *aliased_columns(family="min(family)", occurrences="sum(occurrences)")
        )
    )

    frequent_words = _get_most_frequent_words(vocabulary, clustered_words)
    encoder = UnitEncoder(pd.Index(frequent_words["word"].to_numpy()))
    unit_counts = np.concatenate(
        [
            [num_texts],
            np.zeros(_SUFFIX_BUCKETS, np.int64),
            frequent_words["occurrences"].to_numpy(),
        ]
    )
    total_occurrences, vocab_size = vocabulary.selectExpr(
        "coalesce(sum(occurrences), 0)", "count(*)"
    ).first()
    num_tokens = total_occurrences + num_texts

    def encode_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            encoder.stream(split_words(block))[0] for block in blocks(batch["text"])
        )

    with scratch_scope():
        class_of, counts = cluster_units(
            count_bigrams(texts, encode_batch, num_tokens),
            len(encoder),
            classes,
            sweeps,
        )
    tables = ClassTables(encoder, unit_counts, class_of.astype(class_dtype(classes)))
    frequent_vocab = frequent_words.drop_columns("family").append_column(
        "word_class", [class_of[_FIRST_WORD_ID:].astype(np.int32)]
    )
    with staged(_tokenize_texts(texts, tables)) as tokenized:
        rare_vocab = reassign_rare_words(
            tokenized, counts, num_tokens - int(unit_counts.sum())
        )
        vocabulary = materialize_and_free_shuffle(
            rare_vocab.unionByName(
                documents.sparkSession.createDataFrame(frequent_vocab)
            )
        )
        counts = count_class_bigrams(tokenized, vocabulary, classes)

    class_mass = np.ones(classes)
    class_mass[BOUNDARY] += num_texts
    for word_class, mass in (
        vocabulary.groupBy("word_class").agg(F.expr("sum(occurrences + 1)")).collect()
    ):
        class_mass[word_class] += mass
    log_transitions = np.log10((counts + 1) / (counts + 1).sum(axis=1, keepdims=True))
    return ClassModel(
        tables,
        vocabulary,
        log_transitions,
        class_mass,
        num_tokens,
        vocab_size + (num_texts > 0),
    )


def score_texts(
    documents: DataFrame,
    model: ClassModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity``.

    ``n_known`` counts the tokens seen in training. ``score`` is the log10 probability of the whole text, and
    ``unigram_score`` is the same under an add-one unigram model. A null or empty text has only its end-of-text token.
    Every row gets a result, including duplicates and rows with a null id, even if the model was trained on an empty
    corpus. Other columns are ignored. Empty input returns no rows.
    """
    transition_scores = model.log_transitions - np.log10(model.class_mass)

    def compute_class_scores(classes: pa.Array, moves: pa.Array) -> pa.Array:
        streams = class_streams(
            pa.record_batch({"classes": classes, "moves": moves}),
            len(transition_scores),
        )
        sums = [
            list_sums(transition_scores[stream[:-1], stream[1:]], offsets)
            for stream, offsets in streams
        ]
        return pa.array(np.concatenate(sums))

    texts = repartition_if_small(
        documents.select(
            F.col(quote(id_column)).alias("id"),
            string_column(text_column).alias("text"),
        )
    )
    tokenized = materialize(_tokenize_texts(texts, model.tables))
    log_mass = literal(math.log10(model.tokens + model.distinct_tokens + 1))
    return (
        join_vocabulary(tokenized, model.vocabulary, len(transition_scores))
        # Wrap the UDF in explode so that it is evaluated only once, although two columns use its result.
        .withColumn(
            "class_score",
            F.explode(
                F.array(F.arrow_udf(compute_class_scores, "double")("classes", "moves"))
            ),
        )
        .withColumn("count_score", F.expr("count_score + coalesce(rare_score, 0)"))
        .selectExpr(
            f"id AS {quote(id_column)}",
            "n_tokens",
            "n_known + coalesce(rare_known, 0) AS n_known",
            f"count_score - n_tokens * {log_mass} AS unigram_score",
            "count_score + class_score AS score",
            "pow(10, -(count_score + class_score) / n_tokens) AS perplexity",
        )
    )


def _tokenize_texts(texts: DataFrame, tables: ClassTables) -> DataFrame:
    broadcast_tables = texts.sparkSession.sparkContext.broadcast(tables)
    schema = "n_tokens long, n_known long, count_score double, classes binary, rare array<long>, places array<int>"
    tokenized = with_text_columns(
        texts, "text", lambda block: broadcast_tables.value.scan(block), schema
    )
    return tokenized.drop("text").withColumn("row_no", F.monotonically_increasing_id())


def _get_most_frequent_words(vocabulary: DataFrame, max_words: int) -> pa.Table:
    """Return the top words, prefiltering by a count histogram to avoid merging every partition's top-k in one task."""
    candidates = vocabulary.where(f"occurrences >= {_MIN_CLUSTERED_COUNT}")
    histogram = candidates.groupBy(F.floor(4 * F.log2("occurrences"))).agg(
        *aliased_columns(least="min(occurrences)", words="count(*)")
    )
    min_count, num_words = _MIN_CLUSTERED_COUNT, 0
    for bucket in sorted(histogram.collect(), reverse=True):
        if num_words < max_words:
            min_count = bucket.least
            num_words = num_words + bucket.words
    return (
        candidates.where(f"occurrences >= {min_count}")
        .orderBy(F.desc("occurrences"), "word")
        .limit(max_words)
        .toArrow()
    )


def _get_suffix_buckets(words: Words, indices: np.ndarray) -> np.ndarray:
    ends = words.ends[indices]
    suffix_hashes = slice_hashes(
        words.data, np.maximum(words.starts[indices], ends - _SUFFIX_BYTES), ends
    )
    return 1 + (suffix_hashes % _SUFFIX_BUCKETS).astype(np.int32)


def _count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield word counts per block. Map-side aggregation is left to Spark, which unlike Python can spill to disk."""
    for words in map(split_words, blocks(batch["text"])):
        codes, unique_hashes = pd.factorize(words.hashes.view(np.int64))
        example_indices = np.empty(len(unique_hashes), np.int64)
        example_indices[codes] = np.arange(len(codes))
        yield unique_hashes, _get_suffix_buckets(words, example_indices), np.bincount(
            codes
        )
