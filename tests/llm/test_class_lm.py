"""Test the class-based language model against reference counts computed in plain Python."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from siftwell.llm import queries
from siftwell.llm.class_lm import score_texts, train_class_model
from siftwell.llm.exchange import (
    UNIT_BITS,
    count_bigrams,
    insertion_gains,
    log_likelihood,
    reassignment_gains,
)
from siftwell.llm.text import split_words
from siftwell.session import clone_session
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, tokenize

BOUNDARY_TOKEN = " "


def get_word_classes(model, text):
    words = split_words([(text or "").encode()])
    unit_classes = model.tables.class_of[model.tables.units.stream(words)[0]].tolist()
    class_by_word = dict(model.vocabulary.select("word", "word_class").collect())
    return [
        class_by_word.get(word, unit_class)
        for word, unit_class in zip(
            [BOUNDARY_TOKEN, *words.hashes.view(np.int64).tolist(), BOUNDARY_TOKEN],
            unit_classes,
        )
    ]


def test_sample_corpus_counts_are_exact_and_class_model_outperforms_unigrams(
    spark, corpus_dir, corpus
):
    tokens_by_doc = {
        doc_id: [*tokenize(text), BOUNDARY_TOKEN]
        for doc_id, text in corpus.text.items()
    }
    held_out = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if doc_id not in held_out
        for token in tokens
    )
    total = counts.total()

    def unigram_score(tokens):
        return sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )

    actual = collect_rows(queries.language_model_scores(spark, corpus_dir))
    expected = [
        (
            i,
            i in held_out,
            len(t),
            sum(map(counts.__contains__, t)),
            total,
            unigram_score(t),
        )
        for i, t in tokens_by_doc.items()
    ]
    assert_rows_equal([row[:6] for row in actual], expected)
    assert np.mean([row[6] > row[5] for row in actual if row[1]]) >= 0.95


def test_successor_and_predecessor_counts_are_exact_for_long_skewed_stream(spark):
    stream = np.concatenate(
        [
            np.random.default_rng(1).choice([0, 1, 5, 300, 65_535], 300_000),
            np.full(600_000, 5),
        ]
    )
    shards = count_bigrams(
        spark.range(2, numPartitions=2), lambda batch: [stream], 2 * len(stream)
    ).collect()
    expected = Counter(pairwise(stream.tolist()))
    for direction, step in (("successor", 1), ("predecessor", -1)):
        pairs = np.frombuffer(
            b"".join(shard[f"{direction}s"] for shard in shards), np.uint32
        ).tolist()
        counts = np.frombuffer(
            b"".join(shard[f"{direction}_counts"] for shard in shards), np.float32
        ).tolist()
        actual = [
            (divmod(pair, 1 << UNIT_BITS)[::step], count)
            for pair, count in zip(pairs, counts)
        ]
        assert sorted(actual) == sorted((expected + expected).items())


def test_insertion_gains_match_log_likelihood_change():
    rng = np.random.default_rng(0)
    stream = rng.integers(0, 8, 500)
    bigrams = np.zeros((8, 8))
    np.add.at(bigrams, (stream, np.roll(stream, -1)), 1)
    membership = np.eye(3)[[0, 0, 1, 2, 0, 1, 2, 2]]
    likelihoods = []
    for target in range(3):
        membership[0] = np.eye(3)[target]
        likelihoods.append(log_likelihood(membership.T @ bigrams @ membership))
    membership[0] = 0
    remaining_counts = (
        membership.T @ bigrams @ membership,
        bigrams.sum(axis=1) @ membership,
    )
    gains = insertion_gains(
        *remaining_counts,
        bigrams[0] @ membership,
        bigrams[:, 0] @ membership,
        bigrams[0, 0],
    )
    assert np.diff(gains) == pytest.approx(np.diff(likelihoods))


def test_reassignment_gains_match_log_likelihood_change_of_single_word_moves():
    stream = np.random.default_rng(0).integers(0, 20, 90)
    bigrams = np.zeros((20, 20))
    np.add.at(bigrams, (stream, np.roll(stream, -1)), 1)
    classes = np.arange(20) % 4
    self_counts = bigrams.diagonal()
    membership = np.eye(4)[classes]
    off_diagonal = bigrams - np.diag(self_counts)
    gains = reassignment_gains(
        membership.T @ bigrams @ membership,
        classes,
        off_diagonal @ membership,
        off_diagonal.T @ membership,
        self_counts[:, None],
    )
    for word, target in np.ndindex(gains.shape):
        reassigned = membership.copy()
        reassigned[word] = np.eye(4)[target]
        delta = log_likelihood(reassigned.T @ bigrams @ reassigned) - log_likelihood(
            membership.T @ bigrams @ membership
        )
        assert gains[word, target] - gains[word, classes[word]] == pytest.approx(
            delta, abs=1e-9
        )


def test_rare_words_with_same_suffix_are_classified_by_context(spark, no_broadcast):
    pos_groups = [
        ["a", "the", "my", "no"],
        ["cat", "dog", "fox", "owl"],
        ["runs", "eats", "naps", "sings"],
    ]
    rng = random.Random(4)
    texts = [
        " ".join(rng.choice(group) for group in pos_groups * 3) for _ in range(200)
    ]
    texts += ["the duckling naps", "a cat sleeping"] * 30 + [
        "my starling sings",
        "no owl hooting",
    ]
    model = train_class_model(
        make_documents(spark, enumerate(texts)), classes=4, clustered_words=12
    )

    eval_texts = [
        "the duckling sleeping",
        "the sleeping duckling",
        "the starling hooting",
        "the hooting starling",
    ]
    scores = dict(
        score_texts(make_documents(spark, enumerate(eval_texts)), model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores[0] > scores[1] + 3 and scores[2] > scores[3] + 3
    assert get_word_classes(
        model, "duckling starling sleeping hooting"
    ) == get_word_classes(model, "cat cat runs runs")


def test_exchange_algorithm_clusters_words_by_part_of_speech(spark):
    pos_groups = [
        ["a", "the", "my", "no"],
        ["cat", "dog", "fox", "owl"],
        ["runs", "eats", "naps", "sings"],
    ]
    rng = random.Random(4)
    texts = [
        " ".join(rng.choice(group) for group in pos_groups * 3) for _ in range(200)
    ]
    model = train_class_model(make_documents(spark, enumerate(texts)), classes=4)
    group_classes = [
        set(get_word_classes(model, " ".join(group))[1:-1]) for group in pos_groups
    ]
    assert sorted(map(sorted, group_classes)) == [[1], [2], [3]]


def test_edge_case_scores_match_reference_class_probabilities(spark):
    training_rows = [*EDGE_CASE_ROWS, (1, "the row " * 30)]
    eval_rows = [*training_rows, (2, "the unseen row")]
    model = train_class_model(
        make_documents(spark, training_rows), classes=5, clustered_words=50, sweeps=1
    )

    word_counts = Counter(word for _, text in training_rows for word in tokenize(text))
    transition_counts = Counter(
        pair
        for _, text in training_rows
        for pair in pairwise(get_word_classes(model, text))
    )
    class_totals = Counter()
    for word, word_class in zip(
        word_counts, get_word_classes(model, " ".join(word_counts))[1:]
    ):
        class_totals[word_class] += word_counts[word] + 1
    outgoing_totals = {
        src: sum(transition_counts[src, dst] + 1 for dst in range(5))
        for src in range(5)
    }

    def compute_scores(text):
        classes = get_word_classes(model, text)
        score = sum(
            math.log10((transition_counts[pair] + 1) / outgoing_totals[pair[0]])
            for pair in pairwise(classes)
        )
        score += sum(
            math.log10((word_counts[word] + 1) / (class_totals[c] + 1))
            for word, c in zip(tokenize(text), classes[1:])
        )
        return score, 10 ** (-score / (len(classes) - 1))

    actual_df = score_texts(make_documents(spark, eval_rows), model).select(
        "doc_id", "score", "perplexity"
    )
    assert_rows_equal(
        actual_df, [(doc_id, *compute_scores(text)) for doc_id, text in eval_rows]
    )


def test_model_trained_on_empty_input_scores_texts(spark):
    model = train_class_model(make_documents(spark, []), classes=10, sweeps=1)
    assert score_texts(make_documents(spark, []), model).collect() == []
    assert_rows_equal(
        score_texts(make_documents(spark, [(1, "word")]), model),
        [(1, 2, 0, 0.0, -2.0, 10.0)],
    )


def test_classes_are_independent_of_row_order_and_partitioning(spark, corpus_dir):
    def train_classes(session, num_partitions):
        docs_df = session.read.parquet(f"{corpus_dir}/documents.parquet").repartition(
            num_partitions
        )
        model = train_class_model(
            docs_df.union(docs_df).union(docs_df), classes=8, sweeps=1
        )
        return np.append(
            model.tables.class_of,
            model.vocabulary.toArrow().sort_by("word")["word_class"],
        )

    cloned_session = clone_session(
        spark,
        {"spark.sql.shuffle.partitions": 13, "spark.sql.adaptive.enabled": "false"},
    )
    assert (train_classes(spark, 1) == train_classes(cloned_session, 5)).all()
