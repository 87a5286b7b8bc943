"""A BM25 inverted index with threshold search using block-max WAND (Ding and Suel, 2011).

Search is vectorised across queries: each query is a row of cursors, and each iteration advances all rows.

The long posting lists of frequent terms would stop the cursors at nearly every document while adding little to
any score. Each document's most common terms are therefore pruned from the posting lists and assumed to match.
This can only overestimate a score, and the few resulting candidates are then rescored on all their terms.
"""

import numpy as np

from skyledger.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    lookup_indices,
    concat_ranges,
    run_start_mask,
    sorted_unique,
)

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1 = 1.2
B = 0.75

POSTINGS_PER_BLOCK = 16

_QUERY_BATCH_SIZE = 1024
_CURSORS_PER_ROW = 128


def normalised_term_weights(
    terms: np.ndarray, lengths: np.ndarray, idf: np.ndarray, mean_length: float
) -> np.ndarray:
    """Return each term's fraction of its document's maximum score, split evenly across repeated occurrences."""
    doc_ids = parent_indices(lengths)
    _, pair_indices, term_freqs = np.unique(
        doc_ids << 32 | terms, return_inverse=True, return_counts=True
    )
    saturation = K1 * (1 - B + B * lengths[doc_ids] / mean_length)
    impacts = idf[terms] * (K1 + 1) / (term_freqs[pair_indices] + saturation)
    return impacts / np.bincount(doc_ids, impacts)[doc_ids]


class BlockMaxIndex:
    """A block-max inverted index. By default, a query containing all of a document's terms scores 1.

    Postings are stored contiguously, sorted by term and document. Each posting list ends with a sentinel
    whose document ID is one past the last document.
    """

    def __init__(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
        assumed: float = 0,
        units: np.ndarray | float = 1.0,
    ):
        """Build the index from ``terms``, the flattened term IDs of all documents, and ``idf``, indexed by term ID.

        ``units`` is the fraction of each document's maximum score that is scaled to 1, for per-document thresholds.
        Up to ``assumed`` of each document's score is pruned from the posting lists. Search thresholds must exceed it.
        """
        self.entries = len(lengths)
        pairs, pair_indices = np.unique(
            parent_indices(lengths) << 32 | terms, return_inverse=True
        )
        doc_ids = pairs >> 32
        term_ids = pairs & 0xFFFFFFFF
        weights = np.bincount(
            pair_indices, normalised_term_weights(terms, lengths, idf, mean_length)
        )
        scales = np.broadcast_to(units, self.entries)[doc_ids]
        impacts = weights / scales
        self._own_terms = term_ids
        self._own_impacts = impacts
        self._own_offsets = lengths_to_offsets(np.bincount(doc_ids))

        # Each document's weights sum to 1, so subtracting its ID from the cumulative sum gives a per-document total.
        idf_order = np.lexsort((idf[term_ids], doc_ids))
        is_indexed = np.empty(len(doc_ids), bool)
        is_indexed[idf_order] = (
            np.cumsum(weights[idf_order]) - doc_ids > assumed * scales
        )
        self._assumed = max(assumed, np.bincount(doc_ids, impacts * ~is_indexed).max())
        self._build_lists(
            term_ids[is_indexed], doc_ids[is_indexed], impacts[is_indexed], len(idf)
        )

    def _build_lists(
        self,
        term_ids: np.ndarray,
        doc_ids: np.ndarray,
        impacts: np.ndarray,
        n_terms: int,
    ) -> None:
        stride = self.entries + 1
        keys = np.append(
            term_ids * stride + doc_ids, np.arange(n_terms) * stride + self.entries
        )
        order = np.argsort(keys)
        self._keys, self._impact = (
            keys[order],
            np.append(impacts, np.zeros(n_terms))[order],
        )
        term_ids, doc_ids = np.divmod(self._keys, stride)
        is_posting = doc_ids < self.entries

        self._first = np.flatnonzero(run_start_mask(term_ids))
        self._list_key = term_ids * stride
        self._list_max = (
            np.maximum.reduceat(self._impact, self._first)[term_ids] * is_posting
        )
        is_block_start = (
            (np.arange(len(term_ids)) - self._first[term_ids]) % POSTINGS_PER_BLOCK == 0
        ) | ~is_posting
        block_starts = np.flatnonzero(is_block_start)
        block_ids = np.cumsum(is_block_start) - 1
        self._block_max = np.maximum.reduceat(self._impact, block_starts)[block_ids]
        self._block_end = np.maximum.reduceat(doc_ids, block_starts)[block_ids] + 1
        # Pack the document ID into the high bits and the posting index into the low bits, so cursors sort by document.
        self._cursor = doc_ids << 32 | np.arange(len(doc_ids))

    def search(
        self, terms: np.ndarray, lengths: np.ndarray, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, document) pairs scoring at least ``min_score``, given each query's distinct ``terms``."""
        if min_score <= self._assumed:
            raise ValueError(f"This index only finds scores above {self._assumed}.")
        query_ids, doc_ids = self._candidates(terms, lengths, min_score - self._assumed)
        counts = np.diff(self._own_offsets)[doc_ids]
        positions = concat_ranges(self._own_offsets[doc_ids], counts)
        query_keys = parent_indices(lengths) << 32 | terms
        matches = lookup_indices(
            np.repeat(query_ids, counts) << 32 | self._own_terms[positions], query_keys
        ) < len(query_keys)
        is_hit = (
            np.bincount(
                parent_indices(counts),
                self._own_impacts[positions] * matches,
                len(doc_ids),
            )
            >= min_score
        )
        return query_ids[is_hit], doc_ids[is_hit]

    def _candidates(
        self, terms: np.ndarray, lengths: np.ndarray, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, document) pairs that may reach ``min_score`` on the indexed terms alone.

        A long query is split into n rows, at least one of which must reach ``min_score / n``.
        """
        n_chunks = -(-lengths // _CURSORS_PER_ROW)
        query_ids = parent_indices(n_chunks)
        lengths = (lengths[query_ids] + concat_ranges(0, n_chunks)) // n_chunks[
            query_ids
        ]
        min_scores = min_score / n_chunks[query_ids]
        offsets = lengths_to_offsets(lengths)
        hits = [np.empty((2, 0), np.int64)]
        length_order = np.argsort(lengths)
        for start in range(0, len(lengths), _QUERY_BATCH_SIZE):
            rows = length_order[start : start + _QUERY_BATCH_SIZE]
            counts = lengths[rows]
            # Pad rows with exhausted cursors, at least one per row.
            cursors = np.full((len(rows), counts[-1] + 1), self._cursor[-1])
            term_mask = np.arange(counts[-1] + 1) < counts[:, None]
            cursors[term_mask] = self._cursor[
                self._first[terms[concat_ranges(offsets[rows], counts)]]
            ]
            hits.extend(self._traverse(rows, cursors, min_scores))
        rows, doc_ids = np.concatenate(hits, axis=1)
        pairs = sorted_unique(query_ids[rows] << 32 | doc_ids)
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _traverse(
        self, query_ids: np.ndarray, cursors: np.ndarray, min_scores: np.ndarray
    ) -> list[np.ndarray]:
        hits = []
        min_doc_ids = np.zeros(len(query_ids), np.int64)
        while True:
            # The pivot is the first document at which the cumulative posting list upper bounds reach the threshold.
            cursors.sort(axis=1)
            meets_threshold = (
                self._list_max[cursors & 0xFFFFFFFF].cumsum(axis=1)
                >= min_scores[query_ids, None]
            )
            active = np.flatnonzero(
                meets_threshold[:, -1] & (min_doc_ids < self.entries)
            )
            if not len(active):
                return hits
            width = np.count_nonzero(cursors.min(axis=0) >> 32 < self.entries) + 1
            query_ids = query_ids[active]
            cursors = cursors[active, :width]
            rows = np.arange(len(active))
            pivot = np.maximum(
                cursors[rows, meets_threshold[active].argmax(axis=1)] >> 32,
                min_doc_ids[active],
            )

            advance_mask = cursors < (pivot[:, None] + 1 << 32)
            counts = advance_mask.argmin(axis=1)
            row_starts = lengths_to_offsets(counts)[:-1]
            target_doc_ids = np.repeat(pivot, counts)
            seek_keys = (
                self._list_key[cursors[advance_mask] & 0xFFFFFFFF] + target_doc_ids
            )
            postings = np.searchsorted(self._keys, seek_keys)
            on_pivot = self._keys[postings] == seek_keys

            # Block maxima at the pivot give a tighter upper bound, valid until one of those blocks ends.
            is_candidate = (
                np.add.reduceat(self._block_max[postings], row_starts)
                >= min_scores[query_ids]
            )
            to_score = np.flatnonzero(on_pivot & np.repeat(is_candidate, counts))
            scores = np.bincount(
                np.repeat(rows, counts)[to_score],
                self._impact[postings[to_score]],
                len(rows),
            )
            hits.append(
                np.stack([query_ids, pivot])[:, scores >= min_scores[query_ids]]
            )
            skip_to = np.minimum(
                np.minimum.reduceat(self._block_end[postings], row_starts),
                cursors[rows, counts] >> 32,
            )
            min_doc_ids = np.where(is_candidate, pivot + 1, skip_to)
            cursors[advance_mask] = self._cursor[postings + on_pivot]
