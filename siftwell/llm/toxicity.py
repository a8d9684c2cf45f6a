"""Score toxicity by weighted lexicon term density, and train a lexicon from labelled documents."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.sql import aliased_columns, quote
from siftwell.llm.arrays import lengths_to_offsets, sum_by_key, to_lists
from siftwell.llm.lexicon import STEM_WILDCARD, NormalisedTexts, Lexicon
from siftwell.llm.tasks import (
    Columns,
    bounded_sample,
    map_batches,
    repartition_if_small,
    string_column,
    with_text_columns,
)
from siftwell.llm.text import blocks
from siftwell.operators.frames import union_all
from siftwell.operators.ordered import first_per_key
from siftwell.session import staged

# Seed lexicon of common abusive English terms, with exceptions for benign phrases. Less ambiguous terms weigh more.
STARTER_LEXICON = Lexicon(
    {
        **dict.fromkeys(
            [
                "asshole*",
                "bitch*",
                "dickhead*",
                "go to hell",
                "kill yourself",
                "motherfuck*",
            ],
            6.0,
        ),
        **dict.fromkeys(
            [
                "bastard*",
                "cretin*",
                "dumbass*",
                "fuck*",
                "idiot*",
                "imbecile*",
                "moron*",
                "scum*",
            ],
            4.0,
        ),
        **dict.fromkeys(
            ["dumb", "jerk", "loser", "losers", "shit", "shut up", "stupid"], 2.0
        ),
    },
    (
        "dumb luck",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "soap scum",
        "take out the trash",
        "trash can",
    ),
)

_BASE_LOG_ODDS = -4.0
_PIVOT_WORDS = 100
_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_TOXIC_TEXTS = 2
_SWEEPS = 10
_STEPS_PER_WEIGHT = 30


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon = STARTER_LEXICON, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the distinct ``toxic_terms`` matched in the full text.

    The weights of all matches are summed, divided by 1 + words / 100, and passed through the logistic function. Null
    texts, empty texts and texts with no matches score 0.018. All rows are preserved, including duplicates, and existing
    columns with the same names are overwritten. Empty input returns no rows.
    """
    broadcast_lexicon = documents.sparkSession.sparkContext.broadcast(lexicon)

    def score_texts(texts: list[bytes]) -> Columns:
        weights = broadcast_lexicon.value.weights
        text_idx, term_idx, density = _compute_term_densities(
            broadcast_lexicon.value, texts
        )
        raw_scores = np.bincount(
            text_idx,
            np.fromiter(weights.values(), float)[term_idx] * density,
            len(texts),
        )
        terms = pa.array(weights.keys(), pa.string()).take(term_idx)
        return _logistic(_BASE_LOG_ODDS + raw_scores), to_lists(
            terms, np.searchsorted(text_idx, range(len(texts) + 1))
        )

    return with_text_columns(
        repartition_if_small(documents),
        text_column,
        score_texts,
        "toxicity double, toxic_terms array<string>",
    )


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    start: Lexicon = STARTER_LEXICON,
    examples_per_label: int = 10_000,
    max_terms: int = 2000,
    penalty: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> Lexicon:
    """Extend ``start`` with up to ``max_terms`` words and stems that predict label 1, and refit its weights.

    Trains on the full text of at most ``examples_per_label`` sampled documents per label. The sample is deduplicated by
    text, and conflicting labels resolve to toxic. Null labels are ignored; without labels, the lexicon is unchanged.
    ``penalty`` is the L1 penalty on weight changes, so words that only co-occur with abuse end at 0 and are dropped.
    """
    doc_id = F.col(quote(id_column)).alias("id")
    binary_labels = labels.select(
        doc_id, (F.col(quote(label_column)).cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = union_all(
        bounded_sample(binary_labels.filter(condition), examples_per_label)
        for condition in ("toxic", "NOT toxic")
    )
    texts = documents.select(doc_id, string_column(text_column).alias("text")).join(
        F.broadcast(sampled_labels), "id"
    )
    texts = first_per_key(
        texts.selectExpr("*", "xxhash64(text) AS example"),
        ["id"],
        ["toxic DESC", "example"],
    )

    with staged(
        first_per_key(texts.drop("id"), ["example"], ["toxic DESC"])
    ) as examples:
        examples = repartition_if_small(examples)
        new_terms = {
            term: 0.0
            for term in _select_candidate_terms(examples, max_terms)
            if term not in start.weights
        }
        candidates = Lexicon(dict(start.weights) | new_terms, start.exceptions)
        weights = _fit_term_weights(
            _build_term_matrix(examples, candidates),
            np.array(list(candidates.weights.values())),
            penalty,
        )
    positive_weights = {
        term: weight
        for term, weight in zip(candidates.weights, weights.round(2).tolist())
        if weight > 0
    }
    return Lexicon(positive_weights, start.exceptions)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_term_densities(
    lexicon: Lexicon, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term index and length-normalised count of each matching (text, term) pair."""
    normalised = NormalisedTexts(texts)
    text_idx, term_idx = lexicon.matches(normalised)
    pair_keys, occurrences = sum_by_key(
        text_idx << 32 | term_idx, np.ones(len(text_idx))
    )
    text_idx, term_idx = np.divmod(pair_keys, 1 << 32)
    return (
        text_idx,
        term_idx,
        occurrences / (1 + normalised.word_counts()[text_idx] / _PIVOT_WORDS),
    )


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems overrepresented in toxic texts, most statistically significant first."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Iterator[Columns]:
        for label in (False, True):
            doc_freq: Counter[str] = Counter()
            for block in blocks(
                batch["text"].filter(np.array(batch["toxic"]) == label)
            ):
                for words in map(set, NormalisedTexts(block).words()):
                    stems = {
                        word[:length]
                        for length in _STEM_LENGTHS
                        for word in words
                        if len(word) >= length
                    }
                    doc_freq.update(words)
                    doc_freq.update([stem + STEM_WILDCARD for stem in stems])
            yield list(doc_freq), list(doc_freq.values()), np.full(len(doc_freq), label)

    toxic_rate = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if toxic_rate in (None, 0, 1):
        return []
    partial_counts = map_batches(
        examples, count_doc_frequencies, "term string, texts long, toxic boolean"
    )
    term_counts = partial_counts.groupBy("term").agg(
        *aliased_columns(texts="sum(texts)", toxic="sum(if(toxic, texts, 0))")
    )
    candidates = term_counts.filter(
        f"toxic >= {_MIN_TOXIC_TEXTS} AND toxic / texts > {4 * toxic_rate / (1 + 3 * toxic_rate)}"
    )
    significance = F.expr(f"(toxic - texts * {toxic_rate}) / sqrt(texts)")
    # Break ties by length: among terms that always co-occur, the first gets all the weight and should be the most specific.
    longest_first = F.length(F.replace("term", F.lit(STEM_WILDCARD))).desc()
    return [
        row.term
        for row in candidates.orderBy(significance.desc(), longest_first, "term").take(
            max_terms
        )
    ]


def _build_term_matrix(examples: DataFrame, candidates: Lexicon) -> pa.Table:
    """Build a sparse document-term matrix of densities for the sample, sorted by term."""

    def match_terms(batch: pa.RecordBatch) -> Iterator[Columns]:
        offset = 0
        for block in blocks(batch["text"]):
            text_idx, term_idx, density = _compute_term_densities(candidates, block)
            yield batch["example"].take(offset + text_idx), batch["toxic"].take(
                offset + text_idx
            ), term_idx, density
            offset += len(block)

    matches = map_batches(
        examples, match_terms, "example long, toxic boolean, term int, density double"
    ).toArrow()
    return matches.sort_by([("term", "ascending"), ("example", "ascending")])


def _fit_term_weights(
    term_matrix: pa.Table, start: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a non-negative logistic regression by coordinate descent, with an L1 penalty centred on ``start``."""
    _, text_idx = np.unique(term_matrix["example"].to_numpy(), return_inverse=True)
    term_idx, density, labels = (
        term_matrix[column].to_numpy() for column in ("term", "density", "toxic")
    )
    offsets = lengths_to_offsets(np.bincount(term_idx, minlength=len(start)))
    weights = start.copy()
    log_odds = _BASE_LOG_ODDS + np.bincount(text_idx, weights[term_idx] * density)

    def update_weight(index: int) -> float:
        rows = slice(offsets[index], offsets[index + 1])
        probs = _logistic(log_odds[text_idx[rows]])
        curvature = density[rows] ** 2 @ (probs * (1 - probs)) + 1e-9
        scaled_delta = (weights[index] - start[index]) * curvature + density[rows] @ (
            labels[rows] - probs
        )
        target = (
            start[index]
            + np.sign(scaled_delta) * max(abs(scaled_delta) - penalty, 0) / curvature
        )
        step = min(max(target - weights[index], -1.0, -weights[index]), 1.0)
        weights[index] += step
        log_odds[text_idx[rows]] += step * density[rows]
        return abs(step)

    for index in np.tile(np.flatnonzero(np.diff(offsets)), _SWEEPS):
        for _ in range(_STEPS_PER_WEIGHT):
            if update_weight(index) < 1e-4:
                break
    return weights
