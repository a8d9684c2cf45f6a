"""Test winnowing-based decontamination against a brute-force sliding-window search."""

import hashlib
import random
from collections import defaultdict

import pandas as pd
import pytest

from siftwell.llm import queries
from siftwell.llm.decontamination import drop_contaminated, find_contamination, winnow
from siftwell.llm.text import split_words
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, tokenize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(rows, items, window_size=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text, WORD_PATTERN)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            ngram_index[tuple(words[start : start + window_size])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids - {None})


def test_sample_corpus_contamination_matches_brute_force(spark, corpus_dir, corpus):
    items = pd.read_parquet(f"{corpus_dir}/benchmark.parquet").itertuples(index=False)
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force_contamination(
            corpus.text.items(), items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, corpus_dir), expected)


@pytest.mark.parametrize(("vocabulary", "shortest"), [(2, 7), (6, 1)])
def test_finds_all_matches_for_repetitive_texts_and_short_items(
    spark, no_broadcast, vocabulary, shortest
):
    rng = random.Random(vocabulary)
    items = [
        (size, generate_text(size, -size, vocabulary)) for size in range(shortest, 20)
    ] + [(99, "w0 " * 12)]
    rows = [
        (seed, generate_text(rng.randint(0, 60), seed, vocabulary))
        for seed in range(100, 400)
    ] + [(1, "w0 " * 40)]
    actual_df = find_contamination(
        make_documents(spark, rows), make_df(spark, ITEM_SCHEMA, items)
    )
    assert_rows_equal(
        actual_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        list(brute_force_contamination(rows, items)),
    )


def test_winnowing_selects_about_40_percent_of_ngrams():
    positions, _ = winnow(split_words([generate_text(10_000, 1).encode()]), 10)
    assert 3800 < len(positions) < 4200


def test_drops_ten_word_overlap_but_keeps_nine_word_overlap_and_edge_case_rows(spark):
    item_words = generate_text(15, 7).split()
    items_df = make_df(
        spark,
        ITEM_SCHEMA,
        [*[(1, " ".join(item_words))] * 2, (2, None), (3, "?!"), (None, "Orphan item")],
    )
    contaminated_rows = [
        (1, "so: " + ", ".join(item_words[2:12]).upper()),
        (2, "an orphan-item"),
    ]
    clean_rows = [
        (1, " ".join(item_words[:9])),
        (3, " ".join(item_words[9:])),
        *EDGE_CASE_ROWS,
    ]
    docs_df = make_documents(spark, [*contaminated_rows, *clean_rows])

    actual_df = find_contamination(docs_df, items_df)
    assert_rows_equal(
        actual_df.select("doc_id", "n_words"),
        [
            (i, len(tokenize(text, WORD_PATTERN)))
            for i, text in [*contaminated_rows, *clean_rows]
        ],
    )
    hits_df = actual_df.where("n_hit > 0").selectExpr(
        "doc_id", "inline(spans)", "item_ids"
    )
    assert_rows_equal(hits_df, [(1, 1, 11, [1]), (2, 1, 3, [])])
    assert_rows_equal(
        drop_contaminated(docs_df, items_df), make_documents(spark, clean_rows)
    )


def test_empty_inputs_have_no_contamination(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "word")])
        ).collect()
        == []
    )
    assert (
        find_contamination(
            make_documents(spark, [(1, "word")]), make_df(spark, ITEM_SCHEMA, [])
        )
        .first()
        .n_hit
        == 0
    )
