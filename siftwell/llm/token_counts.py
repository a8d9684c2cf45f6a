"""Compute exact token counts with a finite-state transducer, without materializing the tokens.

Each task concatenates its texts and splits the stream into fixed-size chunks, ignoring text boundaries. All chunks
are run in parallel from each possible entry state, giving a per-chunk map from entry state to exit state and token
count. A parallel prefix scan composes these maps (Mytkowicz, Musuvathi and Schulte, 2014). As a result, one very
large text is counted as fast as many small ones, and no shuffle is needed.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from siftwell.llm.arrays import concat_ranges
from siftwell.llm.byte_level import read_byte_vocabulary
from siftwell.llm.tasks import Columns, repartition_if_small, with_text_columns
from siftwell.llm.transducer import END, START, Transducer, Vocabulary, read_vocabulary

_WINDOW_SYMBOLS = 1 << 21
_STATE_BITS = 32
_STATE_MASK = (1 << _STATE_BITS) - 1


def count_tokens(
    df: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column with the BPE token count of the full text.

    The tokenizer is a SentencePiece model or a byte-level model in a ``.json`` file. BOS and EOS are not counted.
    As in their reference libraries, a special token literal is ordinary text for SentencePiece and a single token
    for byte-level models.

    Null or empty text has 0 tokens. All rows are preserved, including duplicates, and an existing ``n_tokens`` column
    is replaced. The model file is read only on the driver. Empty input returns no rows.
    """
    load_vocabulary = (
        read_byte_vocabulary if model_path.endswith(".json") else read_vocabulary
    )
    counter_bc = df.sparkSession.sparkContext.broadcast(
        TokenCounter(load_vocabulary(model_path))
    )

    def count(texts: list[bytes]) -> Columns:
        return [counter_bc.value.count(texts)]

    return with_text_columns(
        repartition_if_small(df),
        text_column,
        count,
        "n_tokens long",
        _WINDOW_SYMBOLS // 2,
    )


def compose_prefixes(
    exits: np.ndarray, token_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose the per-chunk transition maps with an inclusive prefix scan, doubling the stride at each step.

    Row i is the map for chunk i: entry slot s emits ``token_counts[i, s]`` tokens and leads to slot ``exits[i, s]``.
    """
    exits = exits.copy()
    token_counts = token_counts.copy()
    stride = 1
    while stride < len(exits):
        entry_slots = exits[:-stride]
        token_counts[stride:] = token_counts[:-stride] + np.take_along_axis(
            token_counts[stride:], entry_slots, axis=1
        )
        exits[stride:] = np.take_along_axis(exits[stride:], entry_slots, axis=1)
        stride *= 2
    return exits, token_counts


@dataclass
class TokenCounter:
    """Counts tokens in blocks of texts. The transducer is cached on the worker and reused across tasks."""

    vocabulary: Vocabulary
    chunk_symbols: int = 256

    @cached_property
    def transducer(self) -> Transducer:
        return Transducer(self.vocabulary)

    def count(self, texts: list[bytes]) -> np.ndarray:
        symbols, ends = self.vocabulary.symbols(texts, self.transducer.symbol_of)
        state = START
        total_tokens = 0
        cumulative_counts = []
        for start in range(0, len(symbols), _WINDOW_SYMBOLS):
            window = symbols[start : start + _WINDOW_SYMBOLS]
            local_ends = ends[(ends >= start) & (ends < start + len(window))] - start
            state, counts = self._scan(
                self.transducer.trim(state),
                window,
                np.append(local_ends, len(window) - 1),
            )
            cumulative_counts.append(total_tokens + counts[:-1])
            total_tokens += counts[-1]
        return np.diff(np.concatenate(cumulative_counts), prepend=0)

    def _scan(
        self, state: int, symbols: np.ndarray, positions: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Consume ``symbols`` and return the final state and the cumulative token count at each of ``positions``."""
        padded = np.pad(
            symbols, (0, -len(symbols) % self.chunk_symbols), constant_values=END
        )
        chunks = padded.reshape(-1, self.chunk_symbols)
        entries, exits, emitted = self._state_maps(state, chunks)

        chunk_idx = entries >> _STATE_BITS
        entry_offsets = np.searchsorted(chunk_idx, np.arange(len(chunks) + 1))
        slot = np.arange(len(entries)) - entry_offsets[chunk_idx]
        exit_slots, token_counts = np.zeros((2, len(chunks), slot.max() + 1), np.int64)
        exit_slots[chunk_idx, slot] = (
            np.searchsorted(entries, exits) - entry_offsets[chunk_idx + 1]
        )
        token_counts[chunk_idx, slot] = emitted.sum(axis=0, dtype=np.uint32)
        exit_slots, token_counts = compose_prefixes(exit_slots, token_counts)

        path = entry_offsets[:-1] + np.append(0, exit_slots[:-1, 0])
        position_chunks, step = np.divmod(positions, self.chunk_symbols)
        unique_chunks, inverse_idx = np.unique(position_chunks, return_inverse=True)
        local_counts = emitted[:, path[unique_chunks]].cumsum(axis=0, dtype=np.int64)[
            step, inverse_idx
        ]
        return (
            int(exits[path[-1]] & _STATE_MASK),
            np.append(0, token_counts[:-1, 0])[position_chunks] + local_counts,
        )

    def _state_maps(
        self, state: int, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run each chunk from all its entry states until every exit state is an entry state of the next chunk.

        Each entry and exit packs a chunk index and a state into one integer. Returns the entries, exits and per-step
        token counts of each run, sorted by entry.
        """
        runs, entries = [], np.empty(0, np.int64)
        pending = np.append(state, self._likely_entries(chunks))
        while len(pending):
            chunk_idx = pending >> _STATE_BITS
            states, emitted = self.transducer.run(
                pending & _STATE_MASK, np.ascontiguousarray(chunks[chunk_idx].T)
            )
            exits = chunk_idx + 1 << _STATE_BITS | states
            runs.append((exits, emitted))
            entries = np.append(entries, pending)
            pending = np.setdiff1d(exits[chunk_idx + 1 < len(chunks)], entries)
        if len(runs) == 1:
            return entries, *runs[0]
        order = np.argsort(entries)
        return entries[order], *(np.hstack(parts)[..., order] for parts in zip(*runs))

    def _likely_entries(self, chunks: np.ndarray) -> np.ndarray:
        """Predict each chunk's entry states from the tail of the previous chunk.

        The tail almost always contains a reset, which gives a single state. Otherwise, a piece may start at any of
        its first few symbols, so each offset is tried.
        """
        transducer = self.transducer
        tails = chunks[:-1, -2 * transducer.longest_piece :]
        num_starts = np.where(
            transducer.resets[tails[:, :-1], tails[:, 1:]].any(axis=1),
            1,
            transducer.longest_piece,
        )
        chunk_idx = np.repeat(np.arange(len(tails)), num_starts)
        symbols = np.where(
            np.arange(tails.shape[1])[:, None] < concat_ranges(0, num_starts),
            END,
            tails[chunk_idx].T,
        )
        states, _ = transducer.run(np.full(len(chunk_idx), START), symbols)
        return np.unique(chunk_idx + 1 << _STATE_BITS | states)
