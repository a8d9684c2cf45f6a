"""Test language identification on held-out documents and against a reference naive Bayes implementation."""

import math
import zlib
from collections import Counter

import pytest

from siftwell.llm import queries
from siftwell.llm.language import identify_language, train_language_model
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents

SCHEMA = "doc_id long, text string, lang string"
# Synthetic test sentences.
TRAINING_ROWS = [
    (1, "the cat and the hat", "en"),
    (2, "this is that", "en"),
    (3, "die Katze und der Bär", "de"),
]


def extract_char_ngrams(text):
    padded = f" {text.lower()} "
    return [
        padded[start : start + size]
        for size in (1, 2, 3, 4)
        for start in range(len(padded) - size + 1)
    ]


def test_identifies_language_of_held_out_documents(spark, corpus_dir, corpus):
    predictions = (
        queries.document_languages(spark, corpus_dir)
        .toPandas()
        .set_index("doc_id")
        .join(corpus)
    )
    assert len(predictions) == len(corpus) and predictions.score.between(0, 1).all()
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.index
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98


def test_posterior_matches_reference_naive_bayes(spark):
    model = train_language_model(
        make_documents(
            spark, [*TRAINING_ROWS, (4, None, "fr"), (5, "unlabelled", None)], SCHEMA
        )
    )
    ngram_counts = {"de": Counter(), "en": Counter()}
    for _, text, language in TRAINING_ROWS:
        ngram_counts[language].update(extract_char_ngrams(text))
    vocab = set(ngram_counts["de"] + ngram_counts["en"])
    likelihoods = {
        lang: math.prod(
            (counts[g] + 0.1) / (counts.total() + 0.1 * len(vocab))
            for g in extract_char_ngrams("e n")
            if g in vocab
        )
        for lang, counts in ngram_counts.items()
    }
    weights = {"de": likelihoods["de"], "en": 2 * likelihoods["en"]}
    languages, scores = model.predict([b"die", b"E, 12 n!", b"the"])
    assert languages == ["de", max(weights, key=weights.get), "en"]
    assert scores[1] == pytest.approx(
        max(weights.values()) / sum(weights.values()), rel=1e-4
    )


def test_prediction_uses_full_text(spark):
    model = train_language_model(make_documents(spark, TRAINING_ROWS, SCHEMA))
    assert model.predict([b"the cat " * 5000 + "der Bär ".encode() * 50_000])[0] == [
        "de"
    ]


def test_returns_prediction_for_every_edge_case_row(spark):
    model = train_language_model(
        make_documents(spark, [(1, "same", "b"), (2, "same", "a")], SCHEMA)
    )
    rows = [*EDGE_CASE_ROWS, (907, "12 + 3 😀")]
    actual_df = identify_language(make_documents(spark, rows), model).select(
        "doc_id", "lang_pred", "lang_score"
    )
    assert_rows_equal(
        actual_df,
        [
            (i, "a", 0.5) if any(map(str.isalpha, text or "")) else (i, "und", 0.0)
            for i, text in rows
        ],
    )


def test_empty_model_predicts_undetermined_and_max_languages_is_enforced(spark):
    empty_df = make_documents(spark, [], SCHEMA)
    model = train_language_model(empty_df)
    assert identify_language(empty_df, model).collect() == []
    assert collect_rows(
        identify_language(make_documents(spark, [(1, "word")]), model).select(
            "lang_pred"
        )
    ) == [("und",)]
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(
            make_documents(spark, TRAINING_ROWS, SCHEMA), max_languages=1
        )
