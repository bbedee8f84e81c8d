"""Encode batches of text as flat code point arrays for vectorized word and n-gram hashing."""

import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.workers import concat_ranges, slice_by_size

# Process texts in chunks of this many bytes to keep the working arrays in the CPU cache.
CHUNK_BYTES = 1 << 17

# Odd multiplier for Fibonacci hashing: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedTexts(NamedTuple):
    """Consecutive texts from a batch, concatenated with a separator on both sides of each."""

    rows: slice
    codes: (
        np.ndarray
    )  # Lowercase code points of alphanumeric characters; 0 for all others.
    starts: np.ndarray  # Offset of the separator before each text.

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the text that contains each position."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 32-bit hash of each word (alphanumeric run) and the word count of each text."""
        is_alnum = self.codes != 0
        boundaries = np.flatnonzero(is_alnum[1:] != is_alnum[:-1])
        separator_offsets = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        word_counts = np.diff(
            np.searchsorted(separator_offsets, self.starts),
            append=len(separator_offsets),
        )
        char_positions = concat_ranges(np.zeros_like(lengths), lengths).view(np.uint64)
        char_hashes = mix_bits(char_positions << np.uint64(21) | self.codes[is_alnum])
        word_hashes = np.add.reduceat(char_hashes, np.cumsum(lengths) - lengths)
        return (word_hashes >> np.uint64(32)).astype(np.uint32).view(
            np.int32
        ), word_counts


def encode_texts(texts: pa.Array) -> Iterator[EncodedTexts]:
    """Encode `texts` in chunks, preserving order. The input must not contain nulls.

    Memory use scales with `CHUNK_BYTES` or the longest text, whichever is larger.
    """
    for rows in slice_by_size(pc.binary_length(texts).to_numpy() + 1, CHUNK_BYTES):
        chunk = texts[rows].to_pylist()
        code_points = np.frombuffer(
            " ".join(["", *chunk, ""]).encode("utf-32-le"), "<u4"
        )
        sizes = np.fromiter(map(len, chunk), np.int64, len(chunk)) + 1
        yield EncodedTexts(
            rows, _letter_codes().take(code_points), np.cumsum(sizes) - sizes
        )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every input bit affects the high output bits."""
    mixed = values * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed *= HASH_MULTIPLIER
    return mixed


@cache
def _letter_codes() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.view("<U1")
    codes = np.where(np.char.isalnum(characters), code_points, np.uint32(0))
    for code_point in np.flatnonzero(np.char.isupper(characters) & (codes != 0)):
        codes[code_point] = ord(chr(code_point).lower()[0])
    return codes
