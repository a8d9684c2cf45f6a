"""Tokenization and feature extraction for detecting secrets in a block of texts."""

import string

import numpy as np

from siftwell.llm.arrays import GOLDEN_GAMMA, list_sums, lengths_to_offsets
from siftwell.llm.text import slice_hashes

_BLANK = 0
_SIGN = 1
_HEX_LETTER = 2
_LOWER = 4
_UPPER = 8
_DIGIT = 16
_NON_ASCII = 32
_CLASS_MEMBERS = {
    _BLANK: string.whitespace,
    _HEX_LETTER: string.ascii_lowercase[:6],
    _LOWER: string.ascii_lowercase[6:],
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
}
_BYTE_TO_CLASS = {
    ord(char): kind for kind, chars in _CLASS_MEMBERS.items() for char in chars
}
_CLASSES = bytes(
    _BYTE_TO_CLASS.get(byte, _SIGN if byte < 128 else _NON_ASCII) for byte in range(256)
)
# Transitions between lowercase, uppercase and digits are common in random strings but rare in words.
_CASES = bytes(
    {_HEX_LETTER: _LOWER, _SIGN: _BLANK, _NON_ASCII: _BLANK}.get(kind, kind)
    for kind in _CLASSES
)
_LENGTH_BANDS = np.searchsorted(
    [1, 2, 3, 5, 7, 11, 15, 19, 23, 31, 47], np.arange(64)
).astype(np.uint64)
_SWITCH_BANDS = np.searchsorted([0, 1, 2, 3, 5, 8, 14], np.arange(16)).astype(np.uint64)

# Separate texts with sentinel tokens that cannot occur in valid UTF-8, so features don't leak across texts.
_SEPARATOR_TOKENS = 3
_TEXT_SEPARATOR = b"\n" + b"\xff\n" * _SEPARATOR_TOKENS

_TEMPLATES = 14
_SLOT_BITS = 15
FEATURE_COUNT = _TEMPLATES << _SLOT_BITS


class Tokens:
    """Tokens (alphanumeric runs or single punctuation marks) stored as byte ranges in the concatenated texts.

    Text i starts at byte ``text_starts[i]`` and has ``counts[i]`` tokens, starting at token index ``firsts[i]``.
    """

    def __init__(self, texts: list[bytes]):
        self._data = _TEXT_SEPARATOR.join([b"", *texts, b" " * 8])
        self.text_starts = lengths_to_offsets(
            [len(text) + len(_TEXT_SEPARATOR) for text in texts]
        ) + len(_TEXT_SEPARATOR)
        self._classes = np.frombuffer(self._data.translate(_CLASSES), np.uint8)
        in_word = self._classes > _SIGN
        in_token = self._classes > _BLANK
        breaks = ~(in_word[1:] & in_word[:-1])
        self.starts = np.flatnonzero(breaks & in_token[1:]) + 1
        self.ends = np.flatnonzero(breaks & in_token[:-1]) + 1

        self._offsets = np.searchsorted(self.starts, self.text_starts)
        self.firsts, self.counts = (
            self._offsets[:-1],
            np.diff(self._offsets) - _SEPARATOR_TOKENS,
        )
        self.fences = (
            self._offsets[:, None] - 1 - np.arange(_SEPARATOR_TOKENS)
        ).ravel()

    def features(self) -> np.ndarray:
        """Return hashed feature indices for token shapes, context words and file type, with one row per template."""
        first_bytes = np.frombuffer(self._data, np.uint8)[self.starts]
        is_punct = self._classes[self.starts] == _SIGN
        shape, chunk_shape = self._shapes(first_bytes * is_punct)
        token_hashes = slice_hashes(self._data.lower(), self.starts, self.ends)
        word_hashes = token_hashes[~is_punct]
        num_words_before = np.cumsum(~is_punct) - ~is_punct
        prev_word = word_hashes[num_words_before - 1]
        second_prev_word = word_hashes[num_words_before - 2]
        prev_shape = np.roll(shape, 1)
        next_shape = np.roll(shape, -1)

        templates = [
            np.zeros_like(shape),
            shape,
            prev_shape,
            next_shape,
            prev_shape << 32 | shape,
            np.roll(shape, 2) << 32 | prev_shape,
            next_shape << 32 | np.roll(shape, -2),
            chunk_shape,
            chunk_shape << 32 | shape & 0x7F,
            token_hashes,
            prev_word,
            second_prev_word,
            np.roll(token_hashes, -1),
            self._file_kinds(first_bytes, is_punct) << 32 | shape & 0x7F,
        ]
        features = np.empty((_TEMPLATES, len(shape)), np.uint64)
        for template_idx, (row, values) in enumerate(
            zip(features, templates, strict=True)
        ):
            np.multiply(values, GOLDEN_GAMMA, out=row)
            row >>= 64 - _SLOT_BITS
            row += template_idx << _SLOT_BITS
        return features.view(np.int64)

    def _shapes(self, punct_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the character classes, length and transitions of each token and its whitespace-delimited chunk."""
        cases = np.frombuffer(self._data.translate(_CASES), np.uint8)
        positions = np.flatnonzero(
            (cases[1:] != cases[:-1]) & (np.minimum(cases[1:], cases[:-1]) > _BLANK)
        )
        transitions = np.bincount(
            np.searchsorted(self.starts, positions, side="right") - 1,
            minlength=len(punct_bytes),
        )
        classes = np.bitwise_or.reduceat(self._classes, self.starts).astype(np.uint64)
        is_chunk_start = self.starts != np.roll(self.ends, 1)

        def encode_shape(
            classes: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
        ) -> np.ndarray:
            buckets = _LENGTH_BANDS.take(
                lengths, mode="clip"
            ) << 3 | _SWITCH_BANDS.take(transitions, mode="clip")
            return buckets << 7 | classes << 1

        lengths = self.ends - self.starts
        chunk_starts = np.flatnonzero(is_chunk_start)
        chunk_totals = (
            np.add.reduceat(values, chunk_starts) for values in (lengths, transitions)
        )
        chunk_shapes = encode_shape(
            np.bitwise_or.reduceat(classes, chunk_starts), *chunk_totals
        )
        shapes = (
            punct_bytes.astype(np.uint64) << 14
            | encode_shape(classes, lengths, transitions)
            | is_chunk_start
        )
        return shapes, chunk_shapes[np.cumsum(is_chunk_start) - 1]

    def _file_kinds(self, first_bytes: np.ndarray, is_punct: np.ndarray) -> np.ndarray:
        """Return a code/config indicator per token, based on its text's bucketed punctuation and assignment ratios."""
        is_assign = (first_bytes == ord("=")) | (first_bytes == ord(":"))
        punct_ratio, assign_ratio = (
            list_sums(mask, self._offsets) / (self.counts + 1)
            for mask in (is_punct, is_assign)
        )
        file_kinds = np.searchsorted([0.25, 0.45], punct_ratio) * 4 + np.searchsorted(
            [0.02, 0.08], assign_ratio
        )
        return np.repeat(
            np.append(0, file_kinds).astype(np.uint64),
            np.diff(self._offsets, prepend=0),
        )
