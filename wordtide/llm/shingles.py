"""Vectorized tokenization of text batches into 64-bit word and shingle hashes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wordtide.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges, mix64

SHINGLE_WORDS = 5
SPACE = ord(" ")
PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ``separators`` to spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Two tokenization modes. Both treat non-ASCII characters as word characters.
WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class TokenizedTexts(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` begins with word ``offsets[t]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], translation_table: bytes) -> TokenizedTexts:
        """Normalize ``texts`` with ``translation_table`` and find their word boundaries."""
        data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(data, np.uint8) != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    def hashes(self) -> np.ndarray:
        """Hash each word in full, reading it in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunk(start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunk = (
                uint64_view[start] & PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(mix64(chunk) + remaining_bytes.view(np.uint64))

        lengths = self.ends - self.starts
        hashes = hash_chunk(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        starts = np.repeat(self.starts[long_words], n_extra_chunks) + 8 * concat_ranges(
            1, n_extra_chunks
        )
        chunk_hashes = hash_chunk(
            starts, np.repeat(self.ends[long_words], n_extra_chunks) - starts
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(n_extra_chunks)[:-1]
        )
        return hashes


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive word hashes."""
    n_windows = max(0, len(word_hashes) - width + 1)
    windows = word_hashes[:n_windows].copy()
    for offset in range(1, width):
        windows *= 0x9E3779B97F4A7C15
        windows += word_hashes[offset : offset + n_windows]
    return mix64(windows)


def shingle_sets(
    texts: Sequence[bytes], translation_table: bytes, width: int
) -> RaggedArray:
    """Return each text's distinct shingle hashes in ascending order.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    tokenized = TokenizedTexts.of(texts, translation_table)
    word_hashes = tokenized.hashes()
    windows = window_hashes(word_hashes, width)
    rows = [
        (
            np.sort(windows[start : end - width + 1])
            if end - start >= width
            else window_hashes(word_hashes[start:end], max(1, end - start))
        )
        for start, end in pairwise(tokenized.offsets.tolist())
    ]
    shingles = RaggedArray(
        np.concatenate([word_hashes[:0], *rows]),
        sizes_to_offsets([len(row) for row in rows]),
    )
    distinct_indices = shingles.runs(shingles.values)
    return RaggedArray(
        shingles.values[distinct_indices.values], distinct_indices.offsets
    )
