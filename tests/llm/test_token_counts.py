"""Tests that the transducer's token counts match the reference tokenizer libraries."""

import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from siftwell.llm import queries
from siftwell.llm.byte_level import read_byte_vocabulary
from siftwell.llm.token_counts import TokenCounter, compose_prefixes, count_tokens
from siftwell.llm.transducer import Transducer, Vocabulary, read_vocabulary
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=queries.default_tokenizer())


@pytest.fixture(scope="module")
def counter():
    """Return a counter whose short chunks often contain no reset, so entry states must be found by composition."""
    return TokenCounter(read_vocabulary(queries.default_tokenizer()), chunk_symbols=5)


def counts(counter, texts):
    return counter.count([text.encode() for text in texts]).tolist()


def test_document_token_counts_match_sentencepiece(spark, corpus_dir, corpus, library):
    token_counts = corpus.text.map(lambda text: len(library.encode(text)))
    expected = zip(
        corpus.index,
        corpus.text.str.encode("utf-8").map(len),
        token_counts,
        token_counts > 4096,
    )
    assert_rows_equal(queries.token_counts(spark, corpus_dir), list(expected))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text() | st.text("ab ▁=-\nthe", max_size=80), min_size=1, max_size=5)
)
def test_arbitrary_text_token_counts_match_sentencepiece(counter, library, texts):
    assert counts(counter, texts) == [len(pieces) for pieces in library.encode(texts)]


def test_long_runs_without_reset_match_sentencepiece(library):
    texts = ["a" * 5001, "x" + " " * 4999 + "y", "ab" * 3000, "=" * 2_200_003]
    counter = TokenCounter(read_vocabulary(queries.default_tokenizer()))
    assert counts(counter, texts) == [len(pieces) for pieces in library.encode(texts)]


def test_evicting_compiled_states_preserves_counts(library):
    vocabulary = read_vocabulary(queries.default_tokenizer())
    rng = random.Random(1)
    counter = TokenCounter(vocabulary)
    pieces = list(vocabulary.ranks)
    counter.transducer = Transducer(vocabulary, max_states=10)
    for _ in range(5):
        text = "".join(rng.choices(pieces, k=300)).replace("▁", "")
        assert counts(counter, [text]) == [len(library.encode(text))]


def test_prefix_scan_matches_sequential_composition():
    exits, tokens = np.random.default_rng(0).integers(0, 4, (2, 37, 4))
    prefix_exits, prefix_tokens = compose_prefixes(exits, tokens)
    states, totals = np.arange(4), np.zeros(4)
    for chunk in range(37):
        states, totals = exits[chunk, states], totals + tokens[chunk, states]
        assert (prefix_exits[chunk] == states).all() and (
            prefix_tokens[chunk] == totals
        ).all()


def test_rejects_vocabulary_with_out_of_order_merges():
    with pytest.raises(ValueError, match="ranked before"):
        Vocabulary({"abc": 1, "ab": 2, "a": 3, "b": 4, "c": 5, "▁": 6})


def test_count_tokens_handles_edge_case_rows_and_empty_input(spark, library):
    counts_df = count_tokens(
        make_documents(spark, EDGE_CASE_ROWS), queries.default_tokenizer()
    )
    expected = [
        (doc_id, len(library.encode(text or "")), "extra")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens", "`dotted.name`"), expected)
    assert (
        count_tokens(make_documents(spark, []), queries.default_tokenizer()).collect()
        == []
    )


def get_tokenizer_path(name):
    return str(Path(queries.default_tokenizer()).with_name(name))


def count_byte_level_tokens(texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_byte_level_counts_match_reference_on_corpus_and_edge_case_rows(spark, corpus):
    rows = [*corpus.text.items(), *EDGE_CASE_ROWS]
    counts_df = count_tokens(
        make_documents(spark, rows), get_tokenizer_path("byte_bpe_50k.json")
    )
    ids, texts = zip(*rows)
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        list(zip(ids, count_byte_level_tokens(texts))),
    )


@pytest.mark.parametrize("chunk_symbols", [5, 256])
def test_byte_level_pretokenization_and_added_tokens_match_reference(chunk_symbols):
    parts = [
        *"aeT09 \n\t=-'é日😀ÿþ\x00\x1c\x85\xa0\xad",
        "  ",
        "'ll",
        " the",
        "=" * 70,
        "<|endoftext|>",
        "<|end",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)]
    counter = TokenCounter(
        read_byte_vocabulary(get_tokenizer_path("byte_bpe_50k.json")), chunk_symbols
    )
    assert counts(counter, texts) == count_byte_level_tokens(texts)


def test_rejects_tokenizer_with_normalisation():
    with pytest.raises(ValueError, match="without normalisation"):
        read_byte_vocabulary(get_tokenizer_path("word_bpe_49k.json"))
