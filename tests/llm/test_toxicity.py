"""Tests for lexicon matching and training. The insults and their obfuscated variants are synthetic test data."""

import math

import pandas as pd
import pytest

from siftwell.llm import queries
from siftwell.llm.lexicon import NormalisedTexts, Lexicon
from siftwell.llm.toxicity import STARTER_LEXICON, learn_lexicon, score_toxicity
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text

LEXICON = Lexicon(
    {"idiot": 4, "loser": 2, "ass": 1, "shut up": 1, "scum*": 3, "bête": 1},
    ["idiot proof", "soap scum"],
)


def logistic(log_odds):
    return 1 / (1 + math.exp(-log_odds))


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("IDIOT!! @idiot", ["idiot", "idiot"]),
        ("1d10t and 1o$er, a$$", ["idiot", "loser", "ass"]),
        ("іdіоt ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭 ídíót id​iot", ["idiot"] * 5),
        ("Shut,\n  up", ["shut up"]),
        ("scumbags", ["scum*"]),
        ("BÊTE bête bete", ["bête"] * 2),
        ("idiotic closer classic 455", []),
        ("An idiot-proof cure for S0AP SCUM, idiot", ["idiot"]),
        ("idiot proofreader", ["idiot"]),
    ],
)
def test_matches_obfuscated_terms_but_not_substrings_or_allowlisted_phrases(
    text, terms
):
    doc_indices, term_indices = LEXICON.matches(
        NormalisedTexts([b"shut", text.encode(), b"up"])
    )
    assert [list(LEXICON.weights)[index] for index in term_indices] == terms and (
        doc_indices == 1
    ).all()


def test_scores_use_term_weights_and_text_length_and_handle_edge_cases(spark):
    rows = [(1, "idiot loser loser"), (2, "so " * 99_999 + "idiot"), *EDGE_CASE_ROWS]
    scored_df = score_toxicity(make_documents(spark, rows), LEXICON).select(
        "doc_id", "toxicity", "toxic_terms"
    )
    toxic_rows = [
        (1, logistic(-4 + 8 / 1.03), ["idiot", "loser"]),
        (2, logistic(-4 + 4 / 1001), ["idiot"]),
    ]
    assert_rows_equal(
        scored_df,
        [*toxic_rows, *[(doc_id, logistic(-4), []) for doc_id, _ in EDGE_CASE_ROWS]],
    )
    assert score_toxicity(make_documents(spark, []), LEXICON).collect() == []
    assert (
        score_toxicity(make_documents(spark, rows[:1]), Lexicon({})).first().toxic_terms
        == []
    )


def test_learns_only_predictive_terms(spark):
    texts = [
        f"{generate_text(30, doc_id, 40)} {'grobnak grobnak' * (doc_id % 5 == 0)}"
        for doc_id in range(200)
    ]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)),
        (0, 0),
        (900, 1),
        (903, None),
        (None, 1),
    ]
    documents_df = make_documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    lexicon = learn_lexicon(
        documents_df,
        make_df(spark, "doc_id long, toxic int", labels),
        start=Lexicon({}),
    )
    assert list(lexicon.weights) == ["grobnak"]


def test_training_without_labels_returns_starter_lexicon(spark):
    assert (
        learn_lexicon(
            make_documents(spark, EDGE_CASE_ROWS[:4]),
            make_df(spark, "doc_id long, toxic int", []),
        )
        == STARTER_LEXICON
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    scores = queries.document_toxicity(spark, str(data_dir)).toPandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(data_dir / "labels.parquet")
    )
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.01
