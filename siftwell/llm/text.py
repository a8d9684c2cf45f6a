"""Convert blocks of texts to NumPy arrays of code points or word hashes."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siftwell.llm.arrays import (
    GOLDEN_GAMMA,
    list_sums,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# Keep blocks small enough for their arrays to have good CPU cache locality.
BLOCK_BYTES = 1 << 19
CODE_POINTS = 0x110000
SPACE = ord(" ")

_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def blocks(
    texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole UTF-8 texts, in order, in blocks of about ``block_bytes`` bytes. Nulls become empty texts."""
    texts = texts.cast(pa.large_binary())
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    for start, end in pairwise(run_offsets(end_offsets // block_bytes)):
        yield [text or b"" for text in texts[start:end].to_pylist()]


def decode(text: bytes) -> str:
    """Decode UTF-8, substituting the replacement character for invalid bytes."""
    return text.decode("utf-8", "replace")


def code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated code points and text offsets."""
    padded = [f" {decode(text)} " for text in texts]
    return np.frombuffer(
        "".join(padded).encode("utf-32-le"), "<u4"
    ), lengths_to_offsets([len(text) for text in padded])


def collapsed_space_indices(chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices that remain after collapsing consecutive spaces within each text."""
    keep_mask = chars != SPACE
    keep_mask[1:] |= chars[:-1] != SPACE
    keep_mask[offsets[:-1]] = True
    return np.flatnonzero(keep_mask)


def concat_texts(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Return a buffer of newline-prefixed texts, padded for ``slice_hashes``, and the text offsets."""
    return (
        b"\n".join([b"", *texts, b" " * 8]),
        lengths_to_offsets([len(text) + 1 for text in texts]) + 1,
    )


def slice_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]`` slice, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTES.take(lengths, mode="clip"))
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )

    long_slices = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_slices] - 1) // 8
    chunk_idx = concat_ranges(1, extra_chunks)
    offsets = np.repeat(starts[long_slices], extra_chunks) + 8 * chunk_idx
    values = uint64_view[offsets] & _LOW_BYTES.take(
        np.repeat(ends[long_slices], extra_chunks) - offsets, mode="clip"
    )
    hashes[long_slices] += list_sums(
        mix64(mix64(values) + chunk_idx.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(extra_chunks),
    )
    return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """A block's words, stored as slices of ``data``. Text i has word indices ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: list[bytes], separators: str = string.whitespace) -> Words:
    """Lowercase ASCII letters and split on ``separators``, which must be ASCII and include all whitespace."""
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    data, text_starts = concat_texts(texts)
    data = data.translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != SPACE
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    return Words(
        data,
        starts,
        ends,
        slice_hashes(data, starts, ends),
        np.searchsorted(starts, text_starts),
    )
