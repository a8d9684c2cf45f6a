"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.llm.arrays import list_sums
from siftwell.llm.tasks import (
    Columns,
    map_batches,
    repartition_if_small,
    string_column,
    with_text_columns,
)
from siftwell.llm.text import SPACE, blocks, code_points, collapsed_space_indices

UNDETERMINED = "und"

_MAX_NGRAM_SIZE = 4
_FEATURE_BITS = 18
# Extra zero-weight column for n-grams that would cross the boundary between two texts.
_UNUSED_FEATURE = 1 << _FEATURE_BITS
# Knuth's multiplier for hashing 32-bit values.
_HASH_MULTIPLIER = np.uint32(2654435761)
# Unicode has no letters above its first four planes.
_LETTER_RANGE = 0x40000


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and a row of hashed n-gram log probabilities for each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Return the most likely language of each text and its posterior probability.

        The n-grams of each order and the text offsets form a sparse count matrix in CSR format, so multiplying it by
        the model weights reduces to a gather and a per-row sum.
        """
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        points, offsets, has_letter = _normalise_texts(texts)
        scores = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        for features in _extract_ngram_features(points, offsets):
            for score, weights in zip(scores, self.log_probabilities):
                score += list_sums(weights.take(features), offsets)
        best_indices = np.where(has_letter, scores.argmax(axis=0), -1)
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        labels = [*self.languages, UNDETERMINED]
        return [labels[index] for index in best_indices], posterior * has_letter


def train_language_model(
    documents: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model on the n-gram counts of all labelled texts, without truncation.

    Rows with a null label or text are ignored, and duplicate rows are counted once per occurrence. The model takes
    1 MiB per language regardless of corpus size. More than ``max_languages`` distinct labels raises ``ValueError``,
    which bounds the broadcast size.
    """
    labelled = documents.select(
        string_column(label_column).alias("lang"),
        string_column(text_column).alias("text"),
    ).dropna()
    label_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(label_counts) > max_languages:
        raise ValueError(f"{label_column} has more than {max_languages} values")
    languages = list(label_counts)

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        for language in pc.unique(batch["lang"]).to_pylist():
            feature_counts = np.zeros(_UNUSED_FEATURE + 1, np.int64)
            for block in blocks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for features in _extract_ngram_features(*_normalise_texts(block)[:2]):
                    feature_counts += np.bincount(
                        features, minlength=len(feature_counts)
                    )
            seen_features = np.flatnonzero(feature_counts[:_UNUSED_FEATURE])
            yield languages.index(language) * len(
                feature_counts
            ) + seen_features, feature_counts[seen_features]

    partial_counts = map_batches(
        repartition_if_small(labelled), count_ngrams, "cell int, grams long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("grams").alias("grams")).toArrow()
    counts = np.zeros((len(languages), _UNUSED_FEATURE + 1), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["grams"].to_numpy()

    # Out-of-vocabulary n-grams get zero weight; otherwise they would favour the language with the least training text.
    in_vocabulary = counts.any(axis=0)
    smoothed = counts[:, in_vocabulary] + smoothing
    counts[:, in_vocabulary] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True, dtype=np.float64)
    )
    class_sizes = np.array(list(label_counts.values()), float)
    return LanguageModel(languages, np.log(class_sizes / class_sizes.sum()), counts)


def identify_language(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``lang_score``, its posterior probability.

    Texts that are null or have no letters are labelled ``und`` with a score of 0, as is every text if the model had no
    training data. Ties are broken by language name in ascending order. All rows are kept, including duplicates, and
    existing columns with the same names are overwritten. Empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        repartition_if_small(documents),
        text_column,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, lang_score double",
    )


@cache
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """Build lowercase and is-letter lookup tables indexed by code point.

    The lowercase table maps everything other than letters and marks to a space.
    """
    categories = np.array(
        [unicodedata.category(chr(point))[0] for point in range(_LETTER_RANGE)]
    )
    letters_and_marks = np.flatnonzero((categories == "L") | (categories == "M"))
    lowercase_table = np.full(_LETTER_RANGE, SPACE, np.uint32)
    lowercase_table[letters_and_marks] = [
        ord(chr(point).lower()[0]) for point in letters_and_marks.tolist()
    ]
    return lowercase_table, categories == "L"


def _normalise_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise texts to lowercase words delimited by single spaces.

    Return the code points, the text offsets and a mask of the texts that contain a letter.
    """
    lowercase_table, is_letter = _alphabet()
    points, offsets = code_points(texts)
    points = lowercase_table.take(points, mode="clip")
    has_letter = np.logical_or.reduceat(is_letter.take(points), offsets[:-1])
    keep_indices = collapsed_space_indices(points, offsets)
    return points.take(keep_indices), np.searchsorted(keep_indices, offsets), has_letter


def _extract_ngram_features(
    points: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one array per n-gram order, holding the hashed n-gram that starts at each position."""
    hashes = np.zeros_like(points)
    for shift in range(_MAX_NGRAM_SIZE):
        hashes[: max(len(points) - shift, 0)] += points[shift:]
        hashes *= _HASH_MULTIPLIER
        features = (hashes >> 32 - _FEATURE_BITS).astype(np.intp)
        for distance_from_end in range(1, shift + 1):
            features[np.maximum(offsets[1:] - distance_from_end, 0)] = _UNUSED_FEATURE
        yield features
