"""Tests for the CRF tagger and secret scanning. All credentials here are fake and grant no access."""

import hashlib
import inspect
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from siftwell.llm import queries
from siftwell.llm.crf import IMPOSSIBLE_SCORE, INSIDE, OUTSIDE, TAGS, LinearChainCRF
from siftwell.llm.secret_examples import synthesize_example
from siftwell.llm.secret_scan import (
    CRF_KIND,
    find_secrets,
    redact_secrets,
    scan_secrets,
    train_secret_tagger,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
HEX = "0123456789abcdef" * 2


@pytest.fixture(scope="module")
def tagger(spark, corpus_dir):
    return train_secret_tagger(
        spark.read.parquet(f"{corpus_dir}/documents.parquet").filter("doc_id % 2 = 0")
    )


def find_pattern_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def make_random_chain(rng, length):
    transitions = rng.normal(size=(3, 3))
    transitions[OUTSIDE, INSIDE] = IMPOSSIBLE_SCORE
    return LinearChainCRF(np.empty((0, 2)), transitions), rng.normal(-2, 3, (length, 2))


def compute_path_scores(model, emissions):
    scores = np.pad(emissions, ((0, 0), (1, 0)))
    return {
        path: scores[range(len(path)), path].sum()
        + sum(model.transitions[step] for step in pairwise((0, *path, 0)))
        for path in product(TAGS, repeat=len(emissions))
    }


def test_decoding_and_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    for _ in range(60):
        model, emissions = make_random_chain(rng, 5)
        scores = compute_path_scores(model, emissions)
        assert tuple(model.decode(emissions)) == max(scores, key=scores.get)
        expected = sum(
            np.exp(score) * np.eye(3)[list(path)] for path, score in scores.items()
        )
        marginals, _ = model.marginals(
            np.vstack([emissions, [IMPOSSIBLE_SCORE] * 2])[:, None]
        )
        assert np.allclose(marginals[:-1, 0], expected / expected[0].sum())


def test_pruned_decoding_matches_full_viterbi():
    rng = np.random.default_rng(1)
    for _ in range(30):
        model, emissions = make_random_chain(rng, 400)
        assert model.decode(emissions).tolist() == model.viterbi(emissions)


def test_sample_corpus_spans_match_regexes_without_false_positives(
    spark, corpus_dir, corpus
):
    expected = []
    for doc_id, text in corpus.text.items():
        spans = find_pattern_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_rows_equal(queries.document_secrets(spark, corpus_dir), expected)


def test_pattern_spans_use_code_point_offsets_and_exclude_near_misses(tagger):
    text = f"é😀 ApiKey' : \"{HEX}\" token=short ſecret=abcdefg AKIA{'Z' * 15} xAKIA{'Z' * 16} g{HEX[:23]} g{HEX[:24]}"
    (detected,) = find_secrets([text.encode()], tagger)
    assert [span for span in detected if span.kind != CRF_KIND] == find_pattern_spans(
        text
    )
    assert [span[0] for span in find_pattern_spans(text)] == [
        "assign",
        "hex",
        "access",
        "hex",
    ]


@pytest.mark.parametrize(
    ("before", "secret", "after"),
    [
        (
            "Größe: send Authorization: Bearer ",
            "q8Zr4Lm2Xv9Tb7Kd1Wc5Hn3Ys6Pf0Gj",
            " with it",
        ),
        ("git clone with ", "ghp_Zk3Vb8Qw1Ex6Rt9Yu2Io5Pa7Sd4Fg0Hj3Kl", " today"),
        ("host: db\nuser: app\npwd=", "Harbour2031x", "\nport: 5432"),
    ],
)
def test_tagger_detects_secrets_missed_by_patterns(tagger, before, secret, after):
    detected = find_secrets([b"pwd=", (before + secret + after).encode(), b""], tagger)
    assert detected == [[], [(CRF_KIND, len(before), len(before + secret))], []]


def test_source_code_produces_few_false_positives(tagger):
    sources = [
        inspect.getsource(module).encode() for module in (hashlib, inspect, random, re)
    ]
    assert sum(map(len, find_secrets(sources, tagger))) <= 2


def test_precision_and_recall_on_held_out_examples(tagger, corpus):
    rng = random.Random(99)
    clean_texts = [
        text[:200]
        for text in corpus.text[corpus.index % 2 == 1]
        if not find_pattern_spans(text)
    ]
    examples = [synthesize_example(text, [], rng) for text in clean_texts]
    detected = find_secrets([text.encode() for text, _ in examples], tagger)
    expected = {
        (n, offset)
        for n, (_, spans) in enumerate(examples)
        for span in spans
        for offset in range(*span)
    }
    predicted = {
        (n, offset)
        for n, spans in enumerate(detected)
        for span in spans
        for offset in range(*span[1:])
    }
    assert len(expected & predicted) >= 0.97 * max(len(expected), len(predicted))


def test_redaction_replaces_secrets_and_preserves_edge_case_rows(spark, tagger):
    prefix = "é " * 300_000
    documents_df = make_documents(
        spark, [(1, f'{prefix}token = "{HEX}" and AKIA{"Z7" * 8}'), *EDGE_CASE_ROWS]
    )
    redacted_df = redact_secrets(documents_df, tagger)
    assert redacted_df.columns == documents_df.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [(1, f'{prefix}[REDACTED]" and [REDACTED]'), *EDGE_CASE_ROWS],
    )


def test_redacts_every_secret_in_long_text(spark, tagger):
    redacted_df = redact_secrets(
        make_documents(spark, [(1, f"café {HEX}\n" * 50_000)]), tagger
    )
    assert_rows_equal(redacted_df.select("text"), [("café [REDACTED]\n" * 50_000,)])


def test_training_and_scanning_handle_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert (
        scan_secrets(empty_df, train_secret_tagger(empty_df, examples=200)).collect()
        == []
    )
