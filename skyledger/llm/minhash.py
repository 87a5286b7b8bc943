"""Task-local operations on word shingle sets: circulant MinHash signatures and exact clustering of small groups."""

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.arrays import (
    to_list_array,
    factorize,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sorted_unique,
)
from skyledger.llm.words import tokenize_whitespace, window_hashes

SKETCH_TYPE = "struct<n_shingles: long, digest: binary, buckets: array<long>>"

# Size of the hash space that shingles are mapped into and that both permutations act on.
UNIVERSE_SIZE = 2**22

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if their ``shingle_words``-word shingle sets have a Jaccard index of at least ``percent``.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text shorter than the shingle size yields one shingle,
    and a text with no words yields none. Shingles are stored as 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and the similarity is from 1 to 100 percent."
            )

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        words = tokenize_whitespace(texts, lower_ascii=True)
        hashes, width = words.hashes(), self.shingle_words
        shingles = window_hashes(hashes, width)
        return [
            (
                sorted_unique(shingles[start : end - width + 1])
                if end - start >= width
                else window_hashes(hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(words.offsets.tolist())
        ]

    def set_lists(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [shingles.view(np.int64) for shingles in self.sets(texts)],
            pa.list_(pa.int64()),
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Cluster a tile by ``text`` similarity, returning each ``id`` with its component's minimum id as ``label``.

        Each set is encoded as a diff from the tile's majority set, which preserves pairwise symmetric differences.
        Near-duplicates have small diffs, so an inverted index over the diffs gives exact distances cheaply.
        """
        sets = self.sets(tile["text"])
        labels = tile["id"].to_numpy().copy()
        sizes = np.array([len(shingles) for shingles in sets])
        set_ids, shingle_ids = _diff_from_majority(sets, sizes)
        diff_sizes = np.bincount(set_ids, minlength=len(sets))
        posting_lengths = np.bincount(shingle_ids)
        postings = set_ids[np.argsort(shingle_ids)]
        posting_offsets = lengths_to_offsets(posting_lengths)
        shingle_ids = shingle_ids[np.argsort(set_ids, kind="stable")]

        for row, (start, end) in enumerate(
            pairwise(lengths_to_offsets(diff_sizes)[:-1].tolist())
        ):
            diff = shingle_ids[start:end]
            n_shared = np.bincount(
                postings[concat_ranges(posting_offsets[diff], posting_lengths[diff])],
                minlength=len(sets),
            )
            distances = diff_sizes[row] + diff_sizes - 2 * n_shared
            size_sums = sizes[row] + sizes
            matched_labels = labels[
                100 * (size_sums - distances) >= self.percent * (size_sums + distances)
            ]
            if matched_labels.min() != matched_labels.max():
                labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return pa.table({"id": tile["id"], "label": labels})


@dataclass(frozen=True)
class CirculantMinHash:
    """C-MinHash (Li and Li, 2022): one permutation randomizes a set, and a second, shifted by k, gives the k-th hash.

    The number of LSH bands is chosen so that a pair at the threshold is missed with probability at most ``miss_rate``.
    """

    similarity: SimilarityConfig
    rows_per_band: int = 6
    miss_rate: float = 1e-7
    seed: int = 0

    @property
    def bands(self) -> int:
        collision_prob = (min(self.similarity.percent, 99) / 100) ** self.rows_per_band
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        positions = np.arange(UNIVERSE_SIZE, dtype=np.int32)
        return rng.permutation(positions), rng.permutation(positions)

    @cached_property
    def _shifts(self) -> np.ndarray:
        """Lookup table whose contiguous row ``i`` maps position ``i`` under each shift of the second permutation."""
        n_hashes = self.bands * self.rows_per_band
        permutation = self.permutations[1]
        return sliding_window_view(
            np.concatenate([permutation, permutation[: n_hashes - 1]]), n_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        positions = self.permutations[0][shingles % UNIVERSE_SIZE]
        minima = np.full(self._shifts.shape[1], UNIVERSE_SIZE, np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                self._shifts[positions[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
                out=minima,
            )
        return minima

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, a digest identifying its shingle set, and its LSH bucket in each band."""
        sets = self.similarity.sets(texts)
        signatures = np.array([self.signature(shingles) for shingles in sets]).reshape(
            -1, self.rows_per_band
        )
        buckets = mix64(np.tile(np.arange(self.bands, dtype=np.uint64), len(sets)))
        for coordinate in signatures.T:
            buckets = mix64(buckets + coordinate.astype(np.uint64))
        fields = {
            "n_shingles": pa.array([len(shingles) for shingles in sets]),
            "digest": pa.array(
                [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
            ),
            "buckets": to_list_array(
                buckets.view(np.int64), np.arange(len(sets) + 1) * self.bands
            ),
        }
        return pa.record_batch(fields).to_struct_array()


def _diff_from_majority(
    sets: list[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of set ids and shingle ids for each set's symmetric difference from the majority set."""
    set_ids, (shingle_ids, _) = parent_indices(sizes), factorize(np.concatenate(sets))
    is_majority = 2 * np.bincount(shingle_ids) > len(sets)
    majority = np.flatnonzero(is_majority)
    in_majority = is_majority[shingle_ids]
    is_missing = np.ones((len(sets), len(majority)), bool)
    is_missing[
        set_ids[in_majority], np.searchsorted(majority, shingle_ids[in_majority])
    ] = False
    rows, cols = np.nonzero(is_missing)
    return np.concatenate([set_ids[~in_majority], rows]), np.concatenate(
        [shingle_ids[~in_majority], majority[cols]]
    )
