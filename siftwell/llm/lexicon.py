"""Match a weighted lexicon against text that may be obfuscated to evade detection."""

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import ahocorasick
import numpy as np

from siftwell.llm.arrays import list_sums, lengths_to_offsets, concat_ranges
from siftwell.llm.text import SPACE, code_points, decode, collapsed_space_indices

# Maps each Latin letter to the digits, symbols and letters from other scripts that resemble it. The letters i and l
# are merged because 1 and | can represent either.
_HOMOGLYPHS = {
    "a": "4@аАαΑɑᴀ",
    "b": "8ВвЬьΒβʙ",
    "c": "¢сСϲᴄ",
    "d": "ԁᴅ",
    "e": "3€еЕεΕᴇ",
    "g": "69ɡɢ",
    "h": "һНнΗʜ",
    "i": "1!|lLіІιΙıɪӏłʟ",
    "j": "јЈ",
    "k": "кКκΚᴋ",
    "m": "мМΜᴍ",
    "n": "пηΝոɴ",
    "o": "0оОοΟσøᴏ",
    "p": "рРρΡᴘ",
    "q": "ԛ",
    "r": "гʀ",
    "s": "5$ѕЅꜱ",
    "t": "7+тТτΤᴛ",
    "u": "υμսᴜ",
    "v": "νѵᴠ",
    "w": "ԝωᴡ",
    "x": "хХχΧ",
    "y": "уУγΥʏ",
    "z": "2Ζᴢ",
}
# Unicode has no letters above its first four planes.
_LETTER_RANGE = 0x40000
_IGNORED, _SEPARATOR, _DIGIT, _LETTER, _ACCENTED = range(5)
STEM_WILDCARD = "*"


@cache
def _build_normalisation_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables that map each code point to its normalised form and character kind.

    A symbol that normalises to a letter can still act as a word boundary.
    """
    to_latin = {
        homoglyph: letter
        for letter, homoglyphs in _HOMOGLYPHS.items()
        for homoglyph in homoglyphs
    }
    normalised = np.full(_LETTER_RANGE, SPACE, "<u4")
    kinds = np.full(_LETTER_RANGE, _SEPARATOR, np.uint8)
    for point, character in enumerate(map(chr, range(_LETTER_RANGE))):
        category = unicodedata.category(character)
        if category in ("Mn", "Me", "Cf"):
            kinds[point] = _IGNORED
        elif category in ("Lo", "Mc"):
            normalised[point], kinds[point] = point, _LETTER
        elif category[0] != "C":
            # NFKD splits off accents and maps full-width, circled and mathematical letters to their base forms.
            base_char, *accents = (
                character
                if character in to_latin
                else unicodedata.normalize("NFKD", character)
            )
            if base_char.isalnum():
                normalised[point] = ord(base_char.lower()[0])
                kinds[point] = (
                    _DIGIT
                    if base_char.isnumeric()
                    else _ACCENTED if accents else _LETTER
                )
            if base_char in to_latin:
                normalised[point] = ord(to_latin[base_char])
    return normalised, kinds


def _decode_code_points(points: np.ndarray) -> str:
    return points.tobytes().decode("utf-32-le")


class NormalisedTexts:
    """A block of texts normalised for matching.

    Text is lowercased, accents and invisible characters are stripped, and homoglyphs are mapped to Latin letters.
    Runs of other symbols collapse to a single space.
    """

    def __init__(self, texts: list[bytes]):
        normalised, kinds = _build_normalisation_tables()
        self._written, self.offsets = code_points(
            [unicodedata.normalize("NFC", decode(t)).encode() for t in texts]
        )
        self.points, self.kinds = normalised.take(
            self._written, mode="clip"
        ), kinds.take(self._written, mode="clip")
        if not self.kinds.all():
            self._keep(np.flatnonzero(self.kinds))
        self._keep(collapsed_space_indices(self.points, self.offsets))
        self.in_word = self.kinds >= _DIGIT

    def _keep(self, positions: np.ndarray) -> None:
        self._written, self.points = self._written.take(positions), self.points.take(
            positions
        )
        self.kinds, self.offsets = self.kinds.take(positions), np.searchsorted(
            positions, self.offsets
        )

    def word_counts(self) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(self.in_word[1:] > self.in_word[:-1]), self.offsets
            )
        )

    def words(self) -> list[list[str]]:
        """Return the normalised words of each text, with accents preserved."""
        accented = np.where(self.kinds == _ACCENTED, self._written, self.points)
        decoded = _decode_code_points(
            np.where(self.in_word, accented, np.uint32(SPACE))
        )
        return [
            decoded[start:end].lower().split()
            for start, end in pairwise(self.offsets.tolist())
        ]


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus exception phrases that suppress any match they contain.

    A term is a word or phrase and matches on word boundaries. A trailing ``*`` marks a stem, which matches any suffix.
    Unaccented terms also match accented text, but accented letters in a term must be accented in the text.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()

    @cached_property
    def _patterns(self) -> tuple[ahocorasick.Automaton, NormalisedTexts, np.ndarray]:
        """An automaton mapping patterns to term and exception indices, their normalised texts, and a stem mask."""
        terms = [*self.weights, *self.exceptions]
        normalised_terms = NormalisedTexts([term.encode() for term in terms])
        automaton = ahocorasick.Automaton()
        for index, (start, end) in enumerate(pairwise(normalised_terms.offsets)):
            if pattern := _decode_code_points(
                normalised_terms.points[start:end]
            ).strip():
                automaton.add_word(pattern, (*automaton.get(pattern, ()), index))
        automaton.make_automaton()
        return (
            automaton,
            normalised_terms,
            np.array([term.endswith(STEM_WILDCARD) for term in terms], bool),
        )

    def matches(self, block: NormalisedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and term index of every valid match, using a single Aho-Corasick pass."""
        automaton, normalised_terms, is_stem = self._patterns
        occurrences = (
            automaton.iter(_decode_code_points(block.points)) if len(automaton) else ()
        )
        candidates = [
            (last_position + 1, index)
            for last_position, indices in occurrences
            for index in indices
        ]
        ends, term_ids = np.array(candidates, np.int64).reshape(-1, 2).T
        lengths = np.diff(normalised_terms.offsets)[term_ids] - 2
        starts = ends - lengths
        offsets = lengths_to_offsets(lengths)

        text_kinds = block.kinds[concat_ranges(starts, lengths)]
        term_kinds = normalised_terms.kinds[
            concat_ranges(normalised_terms.offsets[term_ids] + 1, lengths)
        ]
        has_letter = list_sums(text_kinds >= _LETTER, offsets) > 0
        accents_match = (
            list_sums((term_kinds == _ACCENTED) & (text_kinds != _ACCENTED), offsets)
            == 0
        )
        is_match = (
            has_letter
            & accents_match
            & ~block.in_word[starts - 1]
            & (is_stem[term_ids] | ~block.in_word[ends])
        )

        exception_indices = np.flatnonzero(is_match & (term_ids >= len(self.weights)))
        exception_indices = exception_indices[np.argsort(starts[exception_indices])]
        max_exception_ends = np.maximum.accumulate(
            np.append(0, ends[exception_indices])
        )
        is_valid = is_match & (
            ends
            > max_exception_ends[
                np.searchsorted(starts[exception_indices], starts, side="right")
            ]
        )
        return (
            np.searchsorted(block.offsets, starts[is_valid], side="right") - 1,
            term_ids[is_valid],
        )
