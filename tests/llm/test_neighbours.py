"""Test approximate nearest neighbour search against brute-force k-NN."""

import math

import numpy as np
import pandas as pd
import pytest

from siftwell.llm import queries
from siftwell.llm.multi_index import Codebooks
from siftwell.llm.neighbours import NeighbourIndex
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import make_documents

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors, query_ids, k):
    vectors = np.asarray(vectors, np.float32).astype(float)
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1).tolist()
        nearest_ids = sorted(
            set(range(len(vectors))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids[:k], start=1)
        )


def recall(actual, expected):
    expected_pairs = {
        (query_id, neighbour_id) for query_id, _, neighbour_id, _ in expected
    }
    return len(expected_pairs & {(row[0], row[2]) for row in actual}) / len(
        expected_pairs
    )


def test_cells_are_traversed_by_descending_inner_product():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(200, 7)), 9)
    query = rng.normal(size=7)
    inner_products = np.add.outer(
        codebooks.first @ query[:4], codebooks.second @ query[4:]
    ).ravel()
    assert list(codebooks.traverse(query)) == np.argsort(-inner_products).tolist()


def test_sample_queries_reach_90_percent_recall(spark, corpus_dir):
    vectors = np.stack(
        pd.read_parquet(f"{corpus_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    )
    actual = collect_rows(queries.nearest_neighbours(spark, corpus_dir))
    query_ids = range(0, len(vectors), 20)
    assert sorted(row[:2] for row in actual) == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 21)
    ]
    assert recall(actual, brute_force_knn(vectors, query_ids, 20)) >= 0.9


def test_clustered_vectors_with_varying_norms_need_few_candidates(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 12))[rng.integers(30, size=3000)]
    vectors = (centres + rng.normal(size=(3000, 12)) / 4) * rng.uniform(
        0.5, 2, (3000, 1)
    )
    vectors_df = make_documents(spark, enumerate(vectors.tolist()), SCHEMA)
    index = NeighbourIndex(vectors_df, sample_rows=1000, shard_rows=500)
    num_candidates = index.calibrate(vectors_df.where("vec_id % 20 = 1"), 10).candidates
    actual = collect_rows(
        index.search(vectors_df.where("vec_id % 20 = 0"), 10, num_candidates)
    )
    assert (
        num_candidates < 600
        and recall(actual, brute_force_knn(vectors, range(0, 3000, 20), 10)) >= 0.9
    )


def test_heavily_duplicated_query_finds_neighbours_outside_its_cell(spark):
    rng = np.random.default_rng(3)
    vectors = (
        4 * rng.normal(size=(12, 12))[rng.integers(12, size=3000)]
        + rng.normal(size=(3000, 12)) / 4
    )
    vectors[:, 0] = 0
    vectors[::3] = 3 * np.eye(12)[0]
    vectors[1:31:3, 0] = 3.5
    vectors_df = make_documents(spark, enumerate(vectors.tolist()), SCHEMA)
    index = NeighbourIndex(vectors_df)
    queries_df = vectors_df.where("vec_id % 10 = 0")
    calibration = index.calibrate(queries_df, 10)
    actual = collect_rows(index.search(queries_df, 10, calibration.candidates))
    actual_recall = recall(actual, brute_force_knn(vectors, range(0, 3000, 10), 10))
    assert (
        calibration.recall == pytest.approx(actual_recall, abs=0.05)
        and actual_recall >= 0.9
    )


def test_calibration_detects_low_recall_and_increases_candidates(spark):
    vectors = np.random.default_rng(4).normal(size=(1000, 16))
    vectors_df = make_documents(spark, enumerate(vectors.tolist()), SCHEMA)
    index = NeighbourIndex(vectors_df)
    queries_df = vectors_df.where("vec_id % 5 = 0")
    adjusted = index.calibrate(queries_df, 10, recall=0.5)
    actual = collect_rows(index.search(queries_df, 10, adjusted.candidates))
    assert recall(actual, brute_force_knn(vectors, range(0, 1000, 5), 10)) >= 0.9
    unadjusted = index.calibrate(queries_df, 10, recall=0.5, least_recall=0)
    assert (
        unadjusted.recall < 0.9 <= adjusted.recall
        and unadjusted.candidates < adjusted.candidates < 1000
    )


def test_probing_all_cells_is_exact_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 5))
    vectors[::3] = vectors[0]
    vectors_df = make_documents(spark, enumerate(vectors.tolist()), SCHEMA)
    actual_df = NeighbourIndex(vectors_df, shard_rows=40).search(
        vectors_df.where("vec_id < 30"), 7, 300, block_queries=8
    )
    assert_rows_equal(actual_df, list(brute_force_knn(vectors, range(30), 7)))


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=3),
    ]
    vectors_df = make_documents(spark, rows, SCHEMA)
    index = NeighbourIndex(vectors_df)
    assert_rows_equal(
        index.search(vectors_df, 20, index.calibrate(vectors_df, 20).candidates),
        [(1, 1, 2, -2.0), (2, 1, 1, -2.0)],
    )


def test_empty_or_single_vector_input_has_no_neighbours(spark):
    for rows in ([], [(0, [1.0])]):
        vectors_df = make_documents(spark, rows, SCHEMA)
        index = NeighbourIndex(vectors_df)
        assert (
            index.search(
                vectors_df, 3, index.calibrate(vectors_df, 3).candidates
            ).collect()
            == []
        )
