"""Compile a BPE vocabulary into a deterministic finite-state transducer that counts tokens.

A sequence of pieces is the BPE encoding of its text if and only if no merge would have crossed the boundary between
two adjacent pieces. Encodings are therefore paths in a finite automaton (Berglund, Martens and van der Merwe, 2024),
which the subset construction determinises so that it reads one character per step without backtracking. Each state
tracks the partially matched pieces, and each transition emits the number of newly confirmed tokens.

The full automaton has far more states than any corpus visits, so transitions are compiled lazily on first use.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from functools import cache
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from siftwell.llm.text import CODE_POINTS, SPACE, code_points

WORD_MARK = "▁"

# Symbols 0 to 4 never merge, and their value is their token count. They cover end of text, standalone single-character
# pieces and characters that use UTF-8 byte fallback. All other symbols are mergeable characters.
END = 0
ONE_TOKEN = 1
_SOLITARY = 5
START = 1

# A table entry is the next state shifted left by this many bits, plus the emitted token count; 0 means not compiled yet.
_EMITTED_BITS = 8

# A partial match: its prefix, a bitmask of candidate pieces, and the number of pending (unemitted) tokens before it.
type _Thread = tuple[str, int, int]
# The last piece and the pending token count if the text ends here, plus the partial matches in case it continues.
type _State = tuple[str, int, tuple[_Thread, ...]]

_EMPTY_STATE: _State = ("", 0, ())


def _apply_bpe_merges(
    text: str, ranks: Mapping[str, float], fewest: int = 1
) -> list[str]:
    """Merge the best-ranked adjacent pair, leftmost first, until no merge applies or ``fewest`` parts remain."""
    parts = list(text)
    while len(parts) > fewest:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        if (best_rank := min(pair_ranks)) == math.inf:
            break
        index = pair_ranks.index(best_rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


class Vocabulary:
    """The pieces of a BPE model, with their ranks and the merge that produces each one."""

    space = WORD_MARK

    def __init__(self, ranks: Mapping[str, float]):
        self.characters = "".join(piece for piece in ranks if len(piece) == 1)
        self.ranks = {piece: rank for piece, rank in ranks.items() if len(piece) > 1}
        splits = {
            piece: _apply_bpe_merges(piece, self.ranks, fewest=2)
            for piece in self.ranks
        }
        self.halves = {
            piece: tuple(parts) for piece, parts in splits.items() if len(parts) == 2
        }
        self.alphabet = "".join(sorted({self.space, *"".join(self.halves)}))
        if not set(self.alphabet) <= set(self.characters):
            raise ValueError("every character within a piece must be a piece itself")
        for piece, merge_pair in self.halves.items():
            if any(
                self.ranks.get(part, -math.inf) > self.ranks[piece]
                for part in merge_pair
            ):
                raise ValueError(
                    f"the piece {piece!r} is ranked before one of its parts"
                )

    def symbols(
        self, texts: list[bytes], symbol_of: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts as a single symbol stream, and the position of each text's terminating ``END``."""
        codepoints, offsets = code_points(texts)
        symbols = symbol_of[codepoints]
        end_positions = offsets[1:] - 1
        # A text's leading space is its start marker and its trailing space becomes END. Empty texts get no start marker.
        symbols[end_positions] = END
        symbols[offsets[:-1][np.diff(offsets) == 2]] = END
        return symbols, end_positions


@cache
def read_vocabulary(model_path: str) -> Vocabulary:
    """Load a SentencePiece BPE vocabulary.

    The model must use byte fallback and apply no normalisation beyond marking spaces and the start of the text.
    """
    model = SentencePieceProcessor(model_file=model_path)
    special_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused
    regular_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    ranks = {
        model.id_to_piece(piece_id): -model.get_score(piece_id)
        for piece_id in regular_ids
    }
    sample_text = "".join(list(ranks)[:: len(ranks) // 64 + 1])
    if (
        not model.is_byte(model.piece_to_id("<0x00>"))
        or model.normalize(" Ａ\t") != f"{WORD_MARK * 2}Ａ\t"
        or model.encode(sample_text, out_type=str)
        != _apply_bpe_merges(WORD_MARK + sample_text, ranks)
    ):
        raise ValueError(
            f"{model_path} is not a BPE model with byte fallback and without normalisation"
        )
    return Vocabulary(ranks)


class _PieceAdjacency:
    """Index of valid successor pieces. Piece sets are bitmasks over the sorted pieces that share a prefix."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = vocabulary.ranks
        self._halves = vocabulary.halves
        self.pieces = sorted([*vocabulary.alphabet, *self._halves])
        self.spans: dict[str, range] = {}
        for index, piece in enumerate(self.pieces):
            for length in range(1, len(piece) + 1):
                span = self.spans.get(piece[:length])
                self.spans[piece[:length]] = range(
                    span.start if span else index, index + 1
                )
        self._made_from: dict[str, list[str]] = defaultdict(list)
        for piece, (left, _) in self._halves.items():
            self._made_from[left].append(piece)
        self._grown = cache(self._grown)

    def allowed_after(self, piece: str, character: str) -> int:
        """Return a bitmask of the pieces that start with ``character`` and can follow ``piece``."""
        allowed_mask = (1 << len(self.spans[character])) - 1
        suffix, parent_rank = piece, math.inf
        while True:
            for merged in self._made_from.get(suffix, ()):
                if (
                    merged[len(suffix)] == character
                    and self._ranks[merged] < parent_rank
                ):
                    allowed_mask &= ~self._grown(
                        merged[len(suffix) :], self._ranks[merged]
                    )
            if suffix not in self._halves:
                return allowed_mask
            suffix, parent_rank = self._halves[suffix][1], self._ranks[suffix]

    def _grown(self, piece: str, min_rank: float) -> int:
        """Return a bitmask of ``piece`` and all its right extensions by merges ranked ``min_rank`` or later."""
        mask = 1 << self.spans[piece].start - self.spans[piece[0]].start
        for extension in self._made_from.get(piece, ()):
            if self._ranks[extension] >= min_rank:
                mask |= self._grown(extension, -math.inf)
        return mask


class Transducer:
    """A lazily compiled transition table with vectorised execution over many chunks of symbols."""

    def __init__(self, vocabulary: Vocabulary, max_states: int = 60_000):
        self._alphabet = vocabulary.alphabet
        self._neighbours = _PieceAdjacency(vocabulary)
        self._max_states = max_states
        self._width = _SOLITARY + len(self._alphabet)
        self.longest_piece = max(map(len, self._neighbours.pieces))

        self.symbol_of = np.ones(CODE_POINTS, np.uint16)
        for utf8_boundary in (0x80, 0x800, 0x10000):
            self.symbol_of[utf8_boundary:] += 1
        self.symbol_of[list(map(ord, vocabulary.characters))] = ONE_TOKEN
        self.symbol_of[list(map(ord, self._alphabet))] = np.arange(
            _SOLITARY, self._width
        )
        self.symbol_of[SPACE] = self.symbol_of[ord(vocabulary.space)]

        # After two symbols that are never adjacent within a piece, the state is independent of earlier input.
        self.resets = np.ones((self._width, self._width), bool)
        for left, right in {
            (left[-1], right[0]) for left, right in vocabulary.halves.values()
        }:
            self.resets[self.symbol_of[ord(left)], self.symbol_of[ord(right)]] = False
        self._clear()

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each column of symbols from its own initial state. Return the final states and per-step token counts."""
        emitted = np.empty(symbols.shape, np.uint8)
        for step, row in enumerate(symbols):
            table_indices = states * self._width + row
            entries = self._table.take(table_indices)
            if not entries.all():
                uncompiled = np.flatnonzero(entries == 0)
                for table_index in set(table_indices[uncompiled].tolist()):
                    self._compile(table_index)
                entries[uncompiled] = self._table[table_indices[uncompiled]]
            emitted[step] = entries
            states = entries >> _EMITTED_BITS
        return states, emitted

    def trim(self, state_id: int) -> int:
        """Evict all other states if the cache exceeds ``max_states``, to bound memory. Return the state's new ID."""
        if len(self._states) <= self._max_states:
            return state_id
        state = self._states[state_id]
        self._clear()
        return self._number(state)

    def _clear(self) -> None:
        self._states = [_EMPTY_STATE] * (START + 1)
        self._numbers = {_EMPTY_STATE: START}
        self._table = np.zeros(len(self._states) * self._width, np.int32)
        self._allowed_after = cache(self._neighbours.allowed_after)

    def _number(self, state: _State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id * self._width == len(self._table):
                self._table.resize((state_id + 4096) * self._width, refcheck=False)
        return state_id

    def _compile(self, table_index: int) -> None:
        state_id, symbol = divmod(table_index, self._width)
        state = self._states[state_id]
        if symbol < _SOLITARY:
            next_state = _EMPTY_STATE
            emitted = state[1] + symbol
        else:
            next_state, emitted = self._read(state, self._alphabet[symbol - _SOLITARY])
        entry = self._number(next_state) << _EMITTED_BITS | emitted
        self._table[table_index] = entry

    def _read(self, state: _State, character: str) -> tuple[_State, int]:
        """Extend every partial match and start a new one. Exactly one of them completes at this character."""
        last_piece, pending_tokens, partial_matches = state
        spans = self._neighbours.spans
        extended = [
            (character, self._allowed_after(last_piece, character), pending_tokens)
        ]
        for prefix, mask, tokens_before in partial_matches:
            if span := spans.get(prefix + character):
                next_mask = (
                    mask >> span.start - spans[prefix].start & (1 << len(span)) - 1
                )
                extended.append((prefix + character, next_mask, tokens_before))

        active_matches = []
        for prefix, mask, tokens_before in extended:
            if mask & 1 and self._neighbours.pieces[spans[prefix].start] == prefix:
                last_piece, pending_tokens, mask = prefix, tokens_before + 1, mask - 1
            if mask:
                active_matches.append((prefix, mask, tokens_before))
        emitted = min(
            [pending_tokens, *(tokens_before for _, _, tokens_before in active_matches)]
        )
        next_matches = tuple(
            (prefix, mask, tokens_before - emitted)
            for prefix, mask, tokens_before in active_matches
        )
        return (last_piece, pending_tokens - emitted, next_matches), emitted
