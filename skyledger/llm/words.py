"""Vectorised tokenization and hashing of text batches, without allocating a Python object per word."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_lists,
)

# Spark regular expressions that match a word and the whitespace between words.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Byte translation tables that map word delimiters to spaces.
_SPACE = ord(" ")
_PRESERVE_CASE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_ASCII_LOWER_TABLE = _PRESERVE_CASE_TABLE.lower()
_ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)

_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Words stored as byte spans of ``data``, each delimited by spaces.

    Text ``i`` begins at byte ``text_starts[i]`` and contains the words in the slice ``offsets[i]:offsets[i + 1]``.
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, seed: int = 1) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        salt = mix64(np.array([seed], np.uint64) * GOLDEN_RATIO_64)
        hashes = mix64(
            self._read(self.starts, self.lengths) ^ salt
        ) + self.lengths.view(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, chunk_counts)
        byte_offsets = 8 * concat_ranges(1, chunk_counts)
        tail_chunks = self._read(
            self.starts[word_indices] + byte_offsets,
            self.lengths[word_indices] - byte_offsets,
        ) ^ mix64(byte_offsets.view(np.uint64) + salt)
        hashes[long_words] += reduce_lists(
            np.add, mix64(tail_chunks), lengths_to_offsets(chunk_counts)
        )
        return mix64(hashes)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` words that does not cross a text boundary."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def spellings(self, ngram_sizes: Sequence[int]) -> "Spellings":
        """Return the distinct words and their byte n-grams of the given sizes (at most eight bytes)."""
        codes, hashes = factorize(self.hashes())
        representatives = np.empty(len(hashes), np.int64)
        representatives[codes] = np.arange(len(codes))
        counts = np.maximum(
            self.lengths[representatives, None] + 3 - np.array(ngram_sizes), 0
        )
        starts = concat_ranges(
            np.repeat(self.starts[representatives] - 1, len(ngram_sizes)),
            counts.ravel(),
        )
        lengths = np.repeat(np.tile(ngram_sizes, len(hashes)), counts.ravel())
        return Spellings(
            codes,
            hashes,
            mix64(self._read(starts, lengths)),
            lengths_to_offsets(counts.sum(axis=1)),
        )

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]


@dataclass(frozen=True)
class Spellings:
    """Distinct words and their hashed n-grams, including boundary spaces. ``codes`` maps tokens to distinct words."""

    codes: np.ndarray
    hashes: np.ndarray
    ngrams: np.ndarray
    ngram_offsets: np.ndarray


def tokenize_whitespace(
    texts: pa.Array | pa.ChunkedArray, lower_ascii: bool = False
) -> WordSpans:
    """Split texts on ASCII whitespace. A null text produces no tokens."""
    return _split_words(
        texts, _ASCII_LOWER_TABLE if lower_ascii else _PRESERVE_CASE_TABLE
    )


def tokenize_alphanumeric(texts: pa.Array | pa.ChunkedArray) -> WordSpans:
    """Split texts into lowercase alphanumeric tokens. In scripts without spaces, each character is a token."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}\p{N}]+", " "
    )
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )
    return _split_words(texts, _ALPHANUMERIC_TABLE)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of ``width`` words."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:num_windows].copy()
    for offset in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[offset : offset + num_windows]
    return mix64(windows)


def _split_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes
) -> WordSpans:
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    text_bounds = (
        lengths_to_offsets(np.array([len(text) + 1 for text in encoded], np.int64)) + 1
    )
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = word_bounds[0::2] + 1
    return WordSpans(
        data,
        starts,
        word_bounds[1::2] - word_bounds[0::2],
        text_bounds[:-1],
        np.searchsorted(starts, text_bounds),
    )
