"""Test bucket boundaries against exhaustive search, and check batch plan invariants."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftwell.llm import queries
from siftwell.llm.packing import optimal_boundaries, plan_batches
from tests.builders import make_df
from tests.comparison import assert_rows_equal


def count_padded_tokens(histogram, boundaries):
    return sum(
        count * min(limit for limit in boundaries if limit >= length)
        for length, count in histogram.items()
    )


def assert_valid_batch_plan(plan, batch_tokens):
    plan = plan.dropna(subset="batch_id")
    boundaries = sorted(set(plan.padded_length))
    assert plan.padded_length.sum() == count_padded_tokens(
        Counter(plan.n_tokens), boundaries
    )
    assert sorted(set(plan.batch_id)) == list(range(plan.batch_id.nunique()))
    last_batch_ids = set(plan.groupby("bucket").batch_id.max())
    for batch_id, batch in plan.groupby("batch_id"):
        (length,) = set(batch.padded_length)
        assert sorted(batch.slot) == list(range(len(batch)))
        assert len(batch) == batch_tokens // length or (
            batch_id in last_batch_ids and len(batch) * length < batch_tokens
        )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 9) | st.just(10**15), min_size=1
    ),
    st.integers(1, 3),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidate_splits = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    boundaries = optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, [*splits, max_length])
        for splits in candidate_splits
    )


def test_every_corpus_token_is_assigned_to_one_batch(spark, corpus_dir):
    plan = queries.training_batches(spark, corpus_dir).toPandas()
    assert_valid_batch_plan(plan, 65_536)
    token_counts_df = queries.token_counts(spark, corpus_dir).select(
        "doc_id", "n_tokens"
    )
    assert_rows_equal(
        token_counts_df, list(plan.groupby("doc_id").n_tokens.sum().items())
    )


def test_splits_long_documents_and_retains_empty_documents(spark):
    rows = [(1, 25, "x"), (2, 10, "x"), (3, 0, "x"), (4, None, "x"), (None, 5, "x")]
    plan_df = plan_batches(
        make_df(spark, "doc_id long, n_tokens int, bucket string", rows), 10, 2, 20
    )
    expected = [
        (1, 0, 0, 10, 10),
        (1, 1, 10, 10, 10),
        (1, 2, 20, 5, 5),
        (2, 0, 0, 10, 10),
        (None, 0, 0, 5, 5),
    ]
    actual_df = plan_df.select(
        "doc_id", "part", "first_token", "n_tokens", "padded_length"
    )
    assert_rows_equal(actual_df, [*expected, (3, 0, 0, 0, None), (4, 0, 0, 0, None)])


def test_duplicate_rows_get_distinct_slots_regardless_of_partitioning(spark):
    rng = random.Random(2)
    rows = [(doc_id, rng.randint(1, 90)) for doc_id in range(600)] + [(7, 33)] * 300
    lengths_df = make_df(spark, "doc_id long, n_tokens long", rows)
    plan_df = plan_batches(lengths_df, 64, 5, 256)
    assert_valid_batch_plan(plan_df.toPandas(), 256)
    assert_rows_equal(plan_df, plan_batches(lengths_df.repartition(7), 64, 5, 256))


def test_empty_input_gives_empty_plan_and_batch_tokens_below_max_length_raises(spark):
    empty_df = make_df(spark, "doc_id long, n_tokens long", [])
    assert plan_batches(empty_df).collect() == []
    with pytest.raises(ValueError, match="batch"):
        plan_batches(empty_df, max_length=10, batch_tokens=9)
