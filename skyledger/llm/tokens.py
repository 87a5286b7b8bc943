"""Exact byte-level BPE token counts for every prefix of a text, computed by dynamic programming.

A token sequence is the encoding of its bytes if and only if each adjacent pair is the encoding of that pair's bytes.
So exactly one of the tokens a prefix ends with is compatible with the last token of the preceding, shorter prefix, and
the count is that shorter prefix's count plus one. Storing the counts with a text allows truncating it to any token
budget without re-encoding. Counts are not monotonic: an additional character can complete a longer token.
"""

import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable
from functools import partial
from itertools import compress
from operator import sub
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from skyledger.llm.frames import apply_text_udf, text

# Splits a text into pieces (pre-tokens) before BPE merges are applied; tokens never cross piece boundaries.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Pre-tokenization splits a whitespace run before a word in two, but keeps it whole when a prefix ends with it.
_SPACE_BEFORE_WORD = regex.compile(r"\s\s+")

# Without their last letter, these contractions are pre-tokenized as two single-byte pieces.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")

# Bytes that map to the same code point in a vocabulary file; the rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_IS_UTF8_START_BYTE = bytes(not 0x80 <= byte < 0xC0 for byte in range(256))

# Unseen words usually share a prefix with known ones, so results for this many leading bytes are cached separately.
_STEM_BYTES = 7

# Cache limit in total bytes of distinct pieces; corresponds to roughly 100 MB of memory.
_MAX_CACHE_BYTES = 6_000_000

_NO_MERGE_RANK = float("inf")


class _MemoCache(dict):
    """Dict that memoizes a function, avoiding function call overhead on cache hits."""

    __slots__ = ("function",)

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        result = self[key] = self.function(key)
        return result


class PrefixCounter:
    """Token counter matching the ``tokenizers`` library's defaults: a special token string counts as one token.

    ``unsupported_chars`` contains the letters and digits that the library's Unicode version does not recognize.
    """

    def __init__(
        self,
        merges: list[tuple[bytes, bytes]],
        special_tokens: list[str],
        unsupported_chars: str,
    ):
        self._merges = merges
        self._special_strings = special_tokens
        self._too_new = unsupported_chars
        self._as_symbols = str.maketrans(dict.fromkeys(unsupported_chars, "!"))
        self._may_be_new = re.compile(
            f"[{min(unsupported_chars, default=chr(sys.maxunicode))}-{chr(sys.maxunicode)}]"
        )
        self._merge_rank = {pair: rank for rank, pair in enumerate(merges)}
        self._made_at = {bytes([byte]): -1 for byte in range(256)}
        self._made_at.update(
            (left + right, rank) for rank, (left, right) in enumerate(merges)
        )
        if len(self._made_at) != 256 + len(merges):
            raise ValueError("The vocabulary makes a token by more than one merge.")
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        self._steps, self._stems = _MemoCache(self._steps_of), _MemoCache(
            self._from_start
        )
        self._followers = _MemoCache(
            lambda token: _MemoCache(partial(self._stay_apart, token))
        )
        self._bytes_seen = 0

    def __reduce__(self):
        return PrefixCounter, (self._merges, self._special_strings, self._too_new)

    @classmethod
    def from_file(cls, path: str) -> "PrefixCounter":
        """Load a counter from a ``tokenizers`` JSON file, which must describe a plain byte-level BPE tokenizer."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        unsupported = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            model.get("ignore_merges"),
        ]
        unsupported += [
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ]
        if model["type"] != "BPE" or not is_byte_level or any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")

        unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(unprintable, start=256))
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            tuple(token.translate(byte_decoder).encode("latin-1") for token in pair)
            for pair in pairs
        ]
        return cls(
            merges,
            [token["content"] for token in config["added_tokens"]],
            _find_unsupported_letters(),
        )

    def prefix_counts(self, content: str) -> np.ndarray:
        """Return an array whose element ``i`` is the token count of ``content[:i]`` encoded on its own."""
        if self._bytes_seen > _MAX_CACHE_BYTES:
            self._forget()
        counts = np.zeros(len(content) + 1, np.int32)
        start = 0
        for special in self._special.finditer(content):
            # An incomplete special token is counted as ordinary text.
            counts[start : special.end()] = counts[start] + self._ordinary_counts(
                content[start : special.end() - 1]
            )
            start = special.end()
            counts[start] = counts[special.start()] + 1
        counts[start:] = counts[start] + self._ordinary_counts(content[start:])
        return counts

    def count_texts(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self.prefix_counts(content or "") for content in texts.to_pylist()],
            pa.list_(pa.int32()),
        )

    def _ordinary_counts(self, content: str) -> np.ndarray:
        deltas = b"".join(map(self._steps.__getitem__, self._pieces(content)))
        counts = np.zeros(len(content) + 1, np.int32)
        np.cumsum(np.frombuffer(deltas, np.int16), out=counts[1:])
        for space in _SPACE_BEFORE_WORD.finditer(content):
            counts[space.end()] = counts[space.start()] + sum(
                array("h", self._steps[space[0]])
            )
        return counts

    def _pieces(self, content: str) -> list[str]:
        if not self._may_be_new.search(content):
            return _PRETOKENIZE_PATTERN.findall(content, concurrent=False)
        return [
            content[slice(*match.span())]
            for match in _PRETOKENIZE_PATTERN.finditer(
                content.translate(self._as_symbols)
            )
        ]

    def _forget(self) -> None:
        for cache in (self._steps, self._stems, self._followers):
            cache.clear()
        self._bytes_seen = 0

    def _steps_of(self, piece: str) -> bytes:
        """Return the token count delta for each character of a piece, packed as 16-bit integers."""
        data = piece.encode()
        self._bytes_seen += len(data)
        successors, counts = self._stems[data[:_STEM_BYTES]]
        _, counts = self._extend(data, successors[:], counts[:])
        if piece in _LONG_CONTRACTIONS:
            counts[2] = 2
        if len(data) > len(piece):
            counts = [
                *compress(counts, data.translate(_IS_UTF8_START_BYTE)),
                counts[-1],
            ]
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _from_start(self, data: bytes) -> tuple[list, list]:
        return self._extend(data, [self._followers[b""]], [0])

    def _extend(self, data: bytes, successors: list, counts: list) -> tuple[list, list]:
        """Append the valid successor tokens and the token count for each remaining prefix of ``data``."""
        for end in range(len(counts), len(data) + 1):
            start = end - 1
            while not successors[start][token := data[start:end]]:
                start -= 1
            successors.append(self._followers[token])
            counts.append(counts[start] + 1)
        return successors, counts

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Return whether ``right`` is a token and ``left + right`` encodes to that same pair; ``left`` may be empty.

        Undoes the merges that produced both tokens in reverse order. At each step, the pair across the boundary must
        not have a merge that takes priority over the next merge applied.
        """
        if right not in self._made_at:
            return False
        next_rank = _NO_MERGE_RANK
        while left:
            if self._merge_rank.get((left, right), _NO_MERGE_RANK) < next_rank:
                return False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            if left_rank > right_rank:
                left = self._merges[left_rank][1]
                next_rank = left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the one across the boundary takes priority.
                right = self._merges[right_rank][0]
                next_rank = right_rank + 1
            else:
                break
        return True


def _find_unsupported_letters() -> str:
    letters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    unassigned = (letter for letter in letters if unicodedata.category(letter) == "Cn")
    pre_tokenizer = ByteLevel(False)
    return "".join(
        letter
        for letter in unassigned
        if len(pre_tokenizer.pre_tokenize_str(f"!{letter}")) == 1
    )


def with_prefix_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add a ``prefix_tokens`` array whose element ``i`` (0-based) is the token count of the first ``i`` characters.

    Rows are processed independently and other columns are preserved, so duplicate rows get equal counts, ids may be
    null and empty input gives empty output. Null text is treated as empty, and long texts are never truncated.
    """
    counter = PrefixCounter.from_file(vocabulary_path)
    return docs.withColumn(
        "prefix_tokens", apply_text_udf(counter.count_texts, "array<int>")
    )


def token_count(num_chars: int | None = None) -> Column:
    """Return the token count of the full text or its first ``num_chars`` characters, using ``prefix_tokens``."""
    total = F.element_at("prefix_tokens", -1)
    return (
        total
        if num_chars is None
        else F.coalesce(F.get("prefix_tokens", num_chars), total)
    ).cast("long")


def max_prefix_length(max_tokens: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``max_tokens`` tokens, using ``prefix_tokens``."""
    valid_lengths = F.transform(
        "prefix_tokens",
        lambda count, length: F.when(count <= max_tokens, length).otherwise(0),
    )
    return F.array_max(valid_lengths)


def truncate_to_tokens(max_tokens: Column | int) -> Column:
    """Return the longest prefix of ``text`` that encodes to at most ``max_tokens`` tokens."""
    return F.left(text(), max_prefix_length(max_tokens))
