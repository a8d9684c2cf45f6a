"""Detect and redact credentials, using regexes for high-confidence matches and a CRF tagger for the rest."""

import random
import re
from collections.abc import Iterator
from itertools import chain, cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from siftwell.functions.sql import quote
from siftwell.llm.crf import (
    BEGIN,
    IMPOSSIBLE_SCORE,
    INSIDE,
    OUTSIDE,
    LinearChainCRF,
    fit_crf,
    tagged_spans,
)
from siftwell.llm.secret_examples import synthesize_example
from siftwell.llm.secret_features import FEATURE_COUNT, Tokens
from siftwell.llm.tasks import (
    Columns,
    bounded_sample,
    map_batches,
    repartition_if_small,
    string_column,
    with_text_columns,
)
from siftwell.llm.text import blocks, decode

# Maps each secret kind to (regex, capture group, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
CRF_KIND = "crf"
_KINDS = [*PATTERNS, CRF_KIND]
# A fast single-pass prefilter that lets most texts skip the three full patterns.
_PREFILTER_PATTERN = r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{24}"
_MIN_TAGGED_CHARACTERS = 6
_EXCERPT_CHARACTERS = 240


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def train_secret_tagger(
    df: DataFrame, text_column: str = "text", examples: int = 4000
) -> LinearChainCRF:
    """Train the tagger on ``examples`` short examples built from a sample of at most that many documents.

    Corpora have no secret labels, so each example is an excerpt labelled by regex matches and augmented with
    synthetic credentials and hard negatives. If the input is empty, the tagger is trained on synthetic data only.
    """

    def extract_excerpts(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield [
            [
                _extract_excerpt(decode(text))
                for text in chain.from_iterable(blocks(batch["text"]))
            ]
        ]

    sample_df = bounded_sample(
        df.select(string_column(text_column).alias("text")), examples
    )
    excerpts = sorted(
        map_batches(sample_df, extract_excerpts, "excerpt string")
        .toArrow()["excerpt"]
        .to_pylist()
    )
    rng = random.Random(0)
    labelled_examples = [
        synthesize_example(
            excerpt,
            [
                match.span(PATTERNS[kind][1])
                for kind, match in _find_pattern_matches(excerpt)
            ],
            rng,
        )
        for excerpt in islice(cycle(excerpts or [""]), examples)
    ]

    tokens = Tokens([text.encode() for text, _ in labelled_examples])
    tags = np.full(len(tokens.starts), OUTSIDE)
    for text_start, (text, spans) in zip(tokens.text_starts, labelled_examples):
        for start, end in spans:
            first_token = np.searchsorted(
                tokens.ends, text_start + len(text[:start].encode()), side="right"
            )
            tags[
                first_token : np.searchsorted(
                    tokens.starts, text_start + len(text[:end].encode())
                )
            ] = INSIDE
            tags[first_token] = BEGIN
    return fit_crf(tokens.features(), tags, tokens.firsts, tokens.counts, FEATURE_COUNT)


def scan_secrets(
    df: DataFrame, tagger: LinearChainCRF, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of each secret in the full text.

    Offsets are in code points. Regex matches are always reported, even if they overlap. Tagger spans are added as
    ``crf`` if they have at least six alphanumeric characters and are not contained in a regex match. Spans are sorted
    by start, then kind. Null or empty text has no spans. All rows are preserved, including duplicates, and an existing
    ``secrets`` column is replaced. Empty input returns no rows.
    """
    tagger_bc = df.sparkSession.sparkContext.broadcast(tagger)
    schema = "secrets array<struct<kind: string, start: int, end: int>>"
    return with_text_columns(
        repartition_if_small(df),
        text_column,
        lambda texts: [find_secrets(texts, tagger_bc.value)],
        schema,
    )


def redact_secrets(
    df: DataFrame,
    tagger: LinearChainCRF,
    text_column: str = "text",
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``marker``. Rows, columns and nulls are preserved."""
    tagger_bc = df.sparkSession.sparkContext.broadcast(tagger)

    def redact(texts: list[bytes]) -> Columns:
        spans_by_text = find_secrets(texts, tagger_bc.value)
        return [
            [
                marker.join(_split_around_spans(decode(text), spans)) if spans else None
                for text, spans in zip(texts, spans_by_text)
            ]
        ]

    nested_df = df.selectExpr(f"{quote(text_column)} AS text", "struct(*) AS document")
    column_exprs = {column: f"document.{quote(column)}" for column in df.columns}
    column_exprs[text_column] = "coalesce(redacted, text)"
    redacted_df = with_text_columns(
        repartition_if_small(nested_df), "text", redact, "redacted string"
    )
    return redacted_df.selectExpr(
        *(f"{expr} AS {quote(name)}" for name, expr in column_exprs.items())
    )


def find_secrets(block: list[bytes], tagger: LinearChainCRF) -> list[list[Span]]:
    """Return the secret spans for each text in a block."""
    texts = list(map(decode, block))
    spans_by_text: list[list[Span]] = [[] for _ in texts]
    for text_idx in np.flatnonzero(
        pc.match_substring_regex(pa.array(texts, pa.large_string()), _PREFILTER_PATTERN)
    ):
        spans_by_text[text_idx] = [
            Span(kind, *match.span())
            for kind, match in _find_pattern_matches(texts[text_idx])
        ]
    for text_idx, span in _predict_spans([text.encode() for text in texts], tagger):
        if (
            sum(map(str.isalnum, texts[text_idx][span.start : span.end]))
            >= _MIN_TAGGED_CHARACTERS
        ):
            spans_by_text[text_idx].append(span)
    return [list(_sort_and_deduplicate_spans(spans)) for spans in spans_by_text]


def _split_around_spans(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the substrings before, between and after the spans, merging spans that overlap."""
    cursor = 0
    for span in spans:
        if span.start >= cursor:
            yield text[cursor : span.start]
        cursor = max(cursor, span.end)
    yield text[cursor:]


def _sort_and_deduplicate_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in sorted(spans, key=lambda span: (span.start, _KINDS.index(span.kind))):
        if span.kind != CRF_KIND or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _find_pattern_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, group, min_length) in PATTERNS.items():
        yield from (
            (kind, match)
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )


def _predict_spans(
    texts: list[bytes], tagger: LinearChainCRF
) -> Iterator[tuple[int, Span]]:
    tokens = Tokens(texts)
    emissions = tagger.emissions(tokens.features())
    emissions[tokens.fences] = IMPOSSIBLE_SCORE
    first_tokens, last_tokens = tagged_spans(tagger.decode(emissions))
    text_indices = np.searchsorted(tokens.firsts, first_tokens, side="right") - 1
    for text_idx in np.unique(text_indices).tolist():
        span_slice = slice(*np.searchsorted(text_indices, [text_idx, text_idx + 1]))
        byte_spans = (
            np.column_stack(
                [
                    tokens.starts[first_tokens[span_slice]],
                    tokens.ends[last_tokens[span_slice]],
                ]
            )
            - tokens.text_starts[text_idx]
        )
        continuation_offsets = np.flatnonzero(
            np.frombuffer(texts[text_idx], np.uint8) >> 6 == 0b10
        )
        for start, end in (
            byte_spans - np.searchsorted(continuation_offsets, byte_spans)
        ).tolist():
            yield text_idx, Span(CRF_KIND, start, end)


def _extract_excerpt(text: str) -> str:
    """Return a short excerpt of whole words around the first regex match, or around the midpoint if there is none."""
    centre = next(
        (match.end() for _, match in _find_pattern_matches(text)), len(text) // 2
    )
    start = max(centre - _EXCERPT_CHARACTERS // 2, 0)
    return (
        f" {text} "[start : start + _EXCERPT_CHARACTERS]
        .partition(" ")[2]
        .rpartition(" ")[0]
    )
