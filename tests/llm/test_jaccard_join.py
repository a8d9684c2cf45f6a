"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from siftwell.llm import queries
from siftwell.llm.jaccard_join import JaccardJoin
from siftwell.llm.partenum import PartEnum, shingle_sets
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, tokenize


def shingles(text, width=5):
    words = tokenize(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def find_similar_pairs(sets, threshold=Fraction(4, 5)):
    inverted_index = defaultdict(list)
    for index, shingle_set in enumerate(sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(index)
    overlaps = Counter(
        pair for indices in inverted_index.values() for pair in combinations(indices, 2)
    )
    similarity = {
        (a, b): Fraction(count, len(sets[a]) + len(sets[b]) - count)
        for (a, b), count in overlaps.items()
    }
    return {pair: value for pair, value in similarity.items() if value >= threshold}


def components(rows):
    sets = [shingles(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for left, right in find_similar_pairs(sets):
        for index in (merged := groups[left] | groups[right]):
            groups[index] = merged
    ids_per_group = [{rows[index][0] for index in group} - {None} for group in groups]
    return [
        (doc_id, len(shingle_set), min(member_ids, default=None))
        for (doc_id, _), shingle_set, member_ids in zip(rows, sets, ids_per_group)
    ]


def generate_near_duplicates(count, seed, num_words=70):
    """Generate texts by making small edits to earlier ones, giving direct matches, transitive matches and non-matches."""
    rng = random.Random(seed)
    texts = [generate_text(num_words, seed).split()]
    while len(texts) < count:
        words = list(rng.choice(texts))
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 4)] = generate_text(
            rng.randint(0, 4), rng.random(), 20
        ).split()
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(19, 20), Fraction(1)]
)
@pytest.mark.parametrize("width", [1, 5])
def test_similar_sets_always_share_a_signature(threshold, width):
    texts = [
        text
        for num_words in (2, 6, 13, 30, 55, 90, 200)
        for text in generate_near_duplicates(60, num_words, num_words)
    ]
    signatures = PartEnum(threshold).signatures(
        shingle_sets([text.encode() for text in texts], width)
    )
    counts = Counter(signatures.values.ravel().tolist())
    selected_signatures = signatures.rarest(
        lambda values: np.array([counts[value] for value in values.tolist()])
    )
    similar_pairs = find_similar_pairs(
        [shingles(text, width) for text in texts], threshold
    )
    assert similar_pairs and all(
        set(selected_signatures[left]) & set(selected_signatures[right])
        for left, right in similar_pairs
    )


def test_shared_boilerplate_produces_no_candidates():
    texts = [
        f"{generate_text(60, 0)} {generate_text(140, seed)}".encode()
        for seed in range(1, 200)
    ]
    signatures = PartEnum(Fraction(4, 5)).signatures(shingle_sets(texts, 5))
    counts = Counter(signatures.values.ravel().tolist())
    assert (
        signatures.rarest(
            lambda values: np.array([counts[value] for value in values.tolist()])
        )
        == {}
    )


def test_sample_corpus_components_match_brute_force(spark, corpus_dir, corpus):
    assert_rows_equal(
        queries.near_duplicate_components(spark, corpus_dir),
        components(list(corpus.text.items())),
    )


def test_components_stay_connected_when_split_across_tiles(spark, no_broadcast):
    texts = [
        *generate_near_duplicates(150, 1),
        *generate_near_duplicates(20, 2),
        *[generate_text(70, 1)] * 80,
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows_equal(
        JaccardJoin(tile_shingles=1500).components(make_documents(spark, rows)),
        components(rows),
    )


def test_pairs_match_brute_force_over_distinct_shingle_sets(spark):
    texts = list(
        {
            frozenset(shingles(text)): text for text in generate_near_duplicates(80, 3)
        }.values()
    )
    expected = [
        (*pair, float(similarity))
        for pair, similarity in find_similar_pairs(list(map(shingles, texts))).items()
    ]
    docs_df = make_documents(spark, [*enumerate(texts), (999, texts[0].upper())])
    assert_rows_equal(JaccardJoin(tile_shingles=1500).pairs(docs_df), expected)


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    rows = [
        (1, generate_text(44, 1)),
        (2, generate_text(54, 1)),
        (3, generate_text(43, 2)),
        (4, generate_text(53, 2)),
    ]
    rows += [(5, "No ID  at\nall"), *EDGE_CASE_ROWS]
    expected = components(rows)
    assert [row[2] for row in expected[:5]] == [1, 1, 3, 4, 5]
    docs_df = make_documents(spark, rows)
    assert_rows_equal(JaccardJoin().components(docs_df), expected)

    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        set(rows) - {rows[1], (None, "no id at all")},
    )


def test_empty_input_has_no_components(spark):
    assert JaccardJoin().components(make_documents(spark, [])).collect() == []
    assert JaccardJoin().link_counts(make_documents(spark, [])).collect() == []


def test_links_are_counted_once_across_tiles_and_duplicates(spark):
    texts = generate_near_duplicates(80, 4)
    rows = [*enumerate(texts + texts[:10] * 3), *EDGE_CASE_ROWS]
    sets = [shingles(text) for _, text in rows]
    link_counts = Counter(index for pair in find_similar_pairs(sets) for index in pair)

    def get_set_id(doc_id, shingle_set):
        matching_ids = {
            other_id
            for (other_id, _), other_set in zip(rows, sets)
            if shingle_set and other_set == shingle_set
        }
        return min(matching_ids - {None}, default=doc_id)

    expected = [
        (doc_id, get_set_id(doc_id, sets[index]), link_counts[index])
        for index, (doc_id, _) in enumerate(rows)
    ]
    assert_rows_equal(
        JaccardJoin(tile_shingles=1500).link_counts(make_documents(spark, rows)),
        expected,
    )
