"""Load byte-level BPE vocabularies from ``tokenizer.json`` files for the token-counting transducer.

Tokens are represented with one character per byte. Merges never cross the word boundaries set by the pre-tokenizer
regex, so a boundary marker is inserted into the stream after each word.
"""

import json
from collections.abc import Mapping, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import regex

from siftwell.llm.arrays import lengths_to_offsets
from siftwell.llm.text import decode
from siftwell.llm.transducer import END, ONE_TOKEN, Vocabulary

# Regex the ByteLevel pre-tokenizer uses to split text into words.
_WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# These bytes never occur in UTF-8, so they are safe sentinels for word boundaries and added tokens.
_BREAK, _ADDED = b"\xff", b"\xfe"


class ByteVocabulary(Vocabulary):
    """A byte-level BPE vocabulary. Each occurrence of an added token counts as a single token."""

    space = " "

    def __init__(self, ranks: Mapping[str, float], added_tokens: Sequence[str] = ()):
        super().__init__(ranks)
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )

    def symbols(
        self, texts: list[bytes], symbol_table: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        streams = [
            _ADDED.join(map(_pretokenize, self._added.split(decode(text)))) + _BREAK
            for text in texts
        ]
        lookup = symbol_table[:256].copy()
        lookup[ord(_BREAK)], lookup[ord(_ADDED)] = END, ONE_TOKEN
        return (
            lookup[np.frombuffer(b"".join(streams), np.uint8)],
            lengths_to_offsets(list(map(len, streams)))[1:] - 1,
        )


@cache
def read_byte_vocabulary(model_path: str) -> ByteVocabulary:
    """Load the vocabulary of a byte-level BPE tokenizer with no normalizer. Other tokenizers raise ``ValueError``."""
    tokenizer = json.loads(Path(model_path).read_bytes())
    if not _is_plain_byte_level(tokenizer):
        raise ValueError(
            f"{model_path} is not a byte-level BPE tokenizer without normalisation"
        )
    char_to_byte = _build_char_to_byte_map()
    raw_merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in tokenizer["model"]["merges"]
    )
    merges = [
        (left.translate(char_to_byte), right.translate(char_to_byte))
        for left, right in raw_merges
    ]
    ranks = dict.fromkeys(map(chr, range(256)), -1) | {
        left + right: rank for rank, (left, right) in enumerate(merges)
    }
    vocabulary = ByteVocabulary(
        ranks, [token["content"] for token in tokenizer["added_tokens"]]
    )
    if list(vocabulary.halves.values()) != merges:
        raise ValueError(
            f"{model_path} has merges that repeat a piece or can never apply"
        )
    return vocabulary


def _pretokenize(text: str) -> bytes:
    return _BREAK.join(map(str.encode, _WORD.findall(text)))


def _build_char_to_byte_map() -> dict[int, int]:
    """Map code points from U+0100 back to invisible bytes, in order. Visible Latin-1 bytes are stored unchanged."""
    invisible_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(invisible_bytes, 0x100))


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and tokenizer["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in tokenizer["added_tokens"]
        )
    )
