"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of words, only the n-gram with the minimum hash is kept as a fingerprint. The selection depends only on
the words in the window, so two texts that share a window share a fingerprint. Texts are joined on their fingerprints,
and each match is extended in both directions to check whether it covers a full window.
"""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.sql import aliased_columns, quote
from siftwell.llm.arrays import ngram_hashes, lengths_to_offsets, to_lists
from siftwell.llm.tasks import (
    Columns,
    map_batches,
    repartition_if_small,
    string_column,
    with_text_columns,
)
from siftwell.llm.text import Words, split_words
from siftwell.operators.frames import union_all
from siftwell.operators.joins import lookup, with_reliable_size_estimate
from siftwell.session import materialize

_SEPARATORS = "".join(
    sorted(set(map(chr, range(128))) - set(string.ascii_letters + string.digits))
)
_NGRAMS_PER_WINDOW = 4
_SEED_FIELDS = ["fingerprint", "span", "position", "before", "after"]
_SEEDS_SCHEMA = (
    "n_words long, "
    "seeds array<struct<fingerprint: long, span: int, position: long, before: array<long>, after: array<long>>>"
)
_BLOOM_BITS_PER_FINGERPRINT = 4096
_MAX_BLOOM_BITS = 1 << 30


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the passages that each document shares with a benchmark table of ``item_id`` and ``text``.

    Words are split on non-alphanumeric ASCII characters, with A to Z lowercased. A shared passage is ``window``
    consecutive words of an item, or all words of a shorter item. There are no false negatives.

    The result has the id, ``text_md5``, ``n_words``, ``spans`` (merged passages as zero-based word positions, end
    exclusive), ``n_hit`` (the number of words in them) and the sorted ``item_ids`` of the matched items. A null or
    empty text has no words and matches nothing. Every row gets a result, including duplicates and rows with a null id.
    Duplicate items count once; an item with a null id produces spans but is not listed. Other columns are ignored.
    Empty input returns no rows, and an empty benchmark produces no matches.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    benchmark_seeds = materialize(_extract_benchmark_seeds(benchmark, window))
    texts = documents.select(
        F.col(quote(id_column)).alias("id"), string_column(text_column).alias("text")
    )
    document_seeds = materialize(_extract_document_seeds(texts, benchmark_seeds))

    seeds = document_seeds.selectExpr("row_no", "inline(seeds)")
    # Items built from one template share contexts, so compare each context once and join the item ids back afterwards.
    contexts = benchmark_seeds.selectExpr(
        "fingerprint", "span", "context", "before AS item_before", "after AS item_after"
    )
    matches = materialize(
        _extend_matches(
            lookup(
                seeds,
                with_reliable_size_estimate(contexts.distinct()),
                ["fingerprint", "span"],
            )
        )
    )
    context_items = benchmark_seeds.select("context", "item_id")
    matched_items = lookup(
        matches.select("row_no", "context").distinct(),
        context_items,
        ["context"],
        sample_from=matches,
    )

    return (
        union_all(
            [
                document_seeds.drop("seeds"),
                _merge_spans(matches),
                matched_items.drop("context"),
            ]
        )
        .groupBy("row_no")
        .agg(
            *[
                F.first(column, ignorenulls=True).alias(column)
                for column in ("id", "text_md5", "n_words")
            ],
            *aliased_columns(
                spans="sort_array(collect_list(passage))",
                n_hit="coalesce(sum(passage.end - passage.start), 0)",
                item_ids="sort_array(collect_set(item_id))",
            ),
        )
        .drop("row_no")
        .withColumnRenamed("id", id_column)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, that share no passage with the benchmark. Matching is by text, so no id is needed."""
    texts = documents.select(
        F.lit(0).alias("doc_id"), string_column(text_column).alias("text")
    )
    contaminated_hashes = materialize(
        find_contamination(texts, benchmark, window)
        .filter("n_hit > 0")
        .select("text_md5")
        .distinct()
    )
    keyed_documents = documents.select(
        _digest(string_column(text_column)).alias("text_md5"),
        F.struct("*").alias("document"),
    )
    return lookup(
        keyed_documents, contaminated_hashes, ["text_md5"], "left_anti"
    ).select("document.*")


def winnow(words: Words, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of n-grams with the minimum hash in some window, taking the rightmost on ties."""
    ngram_size = _ngram_size(span)
    hashes = ngram_hashes(words.hashes, ngram_size)
    num_windows = max(len(words.hashes) - span + 1, 0)
    min_hashes = hashes[:num_windows].copy()
    min_offsets = np.zeros(num_windows, np.int64)
    for shift in range(1, span - ngram_size + 1):
        shifted_hashes = hashes[shift : shift + num_windows]
        np.maximum(min_offsets, (shifted_hashes <= min_hashes) * shift, out=min_offsets)
        np.minimum(min_hashes, shifted_hashes, out=min_hashes)
    starts = np.arange(num_windows)
    within_one_text = (
        starts + span <= np.repeat(words.offsets[1:], words.counts)[:num_windows]
    )
    is_selected = np.zeros(len(hashes), bool)
    is_selected[(starts + min_offsets)[within_one_text]] = True
    positions = np.flatnonzero(is_selected)
    return positions, hashes[positions]


def _ngram_size(span: int) -> int:
    """Return the n-gram size for a window, with a lower bound because short n-grams would match too often."""
    return max(span - _NGRAMS_PER_WINDOW + 1, min(span, 5))


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _build_seed_columns(
    words: Words, fingerprints_by_span: Iterable[tuple[int, np.ndarray, np.ndarray]]
) -> Columns:
    """Return each text's word count and seeds.

    A seed is a fingerprint plus the context words that a window around it may cover, nearest first and padded with 0.
    """
    seed_arrays, text_index_arrays = [], []
    for span, positions, fingerprints in fingerprints_by_span:
        ngram_size = _ngram_size(span)
        text_indices = np.searchsorted(words.offsets, positions, side="right") - 1
        steps = np.arange(span - ngram_size)
        contexts = []
        for indices in (
            positions[:, None] - 1 - steps,
            positions[:, None] + ngram_size + steps,
        ):
            in_bounds = (indices >= words.offsets[text_indices, None]) & (
                indices < words.offsets[text_indices + 1, None]
            )
            hashes = words.hashes.take(indices, mode="clip").view(np.int64) * in_bounds
            contexts.append(
                to_lists(hashes.ravel(), np.arange(len(positions) + 1) * len(steps))
            )
        columns = [
            fingerprints.view(np.int64),
            np.full(len(text_indices), span, np.int32),
            positions - words.offsets[text_indices],
        ]
        seed_arrays.append(pa.StructArray.from_arrays(columns + contexts, _SEED_FIELDS))
        text_index_arrays.append(text_indices)
    if not seed_arrays:
        return words.counts, [[]] * len(words.counts)
    text_indices = np.concatenate(text_index_arrays)
    seeds_by_text = pa.concat_arrays(seed_arrays).take(
        np.argsort(text_indices, kind="stable")
    )
    return words.counts, to_lists(
        seeds_by_text,
        lengths_to_offsets(np.bincount(text_indices, minlength=len(words.counts))),
    )


def _extract_benchmark_seeds(benchmark: DataFrame, window: int) -> DataFrame:
    def iter_fingerprints(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        spans = np.repeat(np.minimum(words.counts, window), words.counts)
        for span in np.unique(spans).tolist():
            positions, hashes = winnow(words, span)
            matches_span = spans[positions] == span
            yield span, positions[matches_span], hashes[matches_span]

    def extract_seeds(texts: list[bytes]) -> Columns:
        words = split_words(texts, _SEPARATORS)
        return _build_seed_columns(words, iter_fingerprints(words))

    seeds = with_text_columns(
        benchmark.select("item_id", "text"), "text", extract_seeds, _SEEDS_SCHEMA
    )
    return (
        seeds.selectExpr("item_id", "inline(seeds)")
        .selectExpr(
            "* EXCEPT (position)",
            "xxhash64(fingerprint, span, before, after) AS context",
        )
        .distinct()
    )


def _extract_document_seeds(texts: DataFrame, benchmark_seeds: DataFrame) -> DataFrame:
    """Extract each text's fingerprints, dropping map-side those that fail the benchmark's Bloom filter."""
    counts_by_span = dict(benchmark_seeds.groupBy("span").count().collect())
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_seeds, sum(counts_by_span.values()))
    )

    def iter_fingerprints(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for span in counts_by_span:
            positions, hashes = winnow(words, span)
            cells, bits = _bloom_positions(hashes, len(bloom_filter.value))
            is_candidate = bloom_filter.value[cells] & bits == bits
            yield span, positions[is_candidate], hashes[is_candidate]

    def extract_seeds(block: list[bytes]) -> Columns:
        words = split_words(block, _SEPARATORS)
        return _build_seed_columns(words, iter_fingerprints(words))

    return with_text_columns(
        repartition_if_small(texts), "text", extract_seeds, _SEEDS_SCHEMA
    ).select(
        F.monotonically_increasing_id().alias("row_no"),
        "id",
        _digest("text").alias("text_md5"),
        "n_words",
        "seeds",
    )


def _bloom_positions(
    fingerprints: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each fingerprint's 64-bit cell and a mask of the three bits it sets there."""
    one = np.uint64(1)
    bits = (
        one << (fingerprints & 63)
        | one << (fingerprints >> 6 & 63)
        | one << (fingerprints >> 12 & 63)
    )
    return ((fingerprints >> 18) % num_cells).view(np.int64), bits


def _build_bloom_filter(
    benchmark_seeds: DataFrame, num_fingerprints: int
) -> np.ndarray:
    """Build a Bloom filter of at most 128 MiB. An oversized benchmark only sends more false positives to the join."""
    num_cells = (
        min(_BLOOM_BITS_PER_FINGERPRINT * (num_fingerprints + 1), _MAX_BLOOM_BITS) // 64
    )

    def compute_positions(batch: pa.RecordBatch) -> Iterator[Columns]:
        cells, bits = _bloom_positions(
            batch["fingerprint"].to_numpy().view(np.uint64), num_cells
        )
        yield cells, bits.view(np.int64)

    positions = map_batches(
        benchmark_seeds.select("fingerprint"), compute_positions, "cell int, bits long"
    )
    cell_masks = positions.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(num_cells, np.uint64)
    bloom_filter[cell_masks["cell"].to_numpy()] = (
        cell_masks["bits"].to_numpy().view(np.uint64)
    )
    return bloom_filter


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend each matched n-gram while the context words match, and keep those that cover a full window."""

    def match_length_sql(side: str) -> str:
        word_matches = f"zip_with({side}, item_{side}, (ours, theirs) -> ours = theirs AND ours != 0)"
        return f"array_position(array_append({word_matches}, false), false) - 1"

    return (
        matches.selectExpr(
            "*",
            f"{match_length_sql('before')} AS leftward",
            f"{match_length_sql('after')} AS rightward",
        )
        .filter("leftward + rightward >= size(after)")
        .selectExpr(
            "row_no",
            "context",
            "position - leftward AS start",
            "position + span - size(after) + rightward AS end",
        )
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each run of overlapping or adjacent matches into one ``passage``."""
    window_prefix = (
        "PARTITION BY row_no ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        matches.select("row_no", "start", "end")
        .distinct()
        .selectExpr(
            "*",
            f"start > coalesce(max(end) OVER ({window_prefix} 1 PRECEDING), -1) AS opens",
        )
        .selectExpr("*", f"count_if(opens) OVER ({window_prefix} CURRENT ROW) AS run")
        .groupBy("row_no", "run")
        .agg(
            *aliased_columns(
                passage="named_struct('start', min(start), 'end', max(end))"
            )
        )
        .drop("run")
    )
