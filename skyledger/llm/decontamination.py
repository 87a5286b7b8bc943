"""Benchmark decontamination: detect training documents that contain benchmark test items.

Each item and each question is an entry in a BM25 index of word n-grams, and each document is a query.
Retrieved candidates are then verified by measuring the exact overlap of the question and answer with the document.
Each entry's threshold is a lower bound on the score of a leak, so the result matches an all-pairs comparison.
Tokens are lowercased alphanumeric sequences, so matching is insensitive to case, whitespace and punctuation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    to_list_array,
    flatten_lists,
    factorize,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    lookup_indices,
    concat_ranges,
    sorted_unique,
)
from skyledger.llm.bm25 import BlockMaxIndex, normalised_term_weights
from skyledger.llm.frames import (
    doc_id,
    broadcast_if_small,
    create_local_dataframe,
    text,
    text_slices,
)
from skyledger.llm.words import WORD_PATTERN, tokenize_alphanumeric, window_hashes
from skyledger.operators.combine import union_all
from skyledger.session import materialize

# Relative tolerance on score thresholds, so floating-point error cannot drop a borderline leak.
_ROUNDING_TOLERANCE = 1e-6

_LEAKS_SCHEMA = "doc_id long, text_hash long, item_id long, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    The overlap of a question or answer is the fraction of its words covered by n-grams of ``run_words`` words that
    also occur in the document; one shorter than that must match in full. An item has leaked if both overlaps reach
    ``min_overlap``, or if the question overlap alone reaches ``min_question_alone``. Questions with fewer than
    ``min_words`` words can match by chance and never count alone. If the whole item is that short, its question and
    answer must match in full and contiguously, so an item that is a common phrase flags every text containing it.
    """

    run_words: int = 4
    min_overlap: float = 0.5
    min_question_alone: float = 0.7
    min_words: int = 6

    def __post_init__(self):
        if min(self.run_words, self.min_overlap, self.min_question_alone) <= 0:
            raise ValueError(
                "Run length and overlaps must be positive, or every document would contain every item."
            )


def split_into_completions(
    items: DataFrame, answer_fraction: float = 0.25
) -> DataFrame:
    """Split each item's ``text`` into a ``question`` prefix and an ``answer`` continuation."""
    tokenized = items.select(
        "item_id",
        F.regexp_extract_all(
            F.coalesce(text(), F.lit("")), F.lit(WORD_PATTERN), 0
        ).alias("words"),
    )
    question_length = F.size("words") - F.floor(F.size("words") * answer_fraction).cast(
        "int"
    )
    question = F.concat_ws(" ", F.slice("words", 1, question_length))
    answer = F.concat_ws(" ", F.slice("words", question_length + 1, F.size("words")))
    return tokenized.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index_words: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``item_id``, ``question_overlap`` and ``answer_overlap`` for each leak.

    ``items`` has ``item_id``, ``question`` and ``answer``. Null texts are treated as empty; an empty answer has an
    overlap of 0. Items are deduplicated, duplicate documents each produce rows, and ids may be null. Other columns
    are ignored, texts are never truncated, and the result is empty if either input is empty.
    Items with no words never match.

    The index is shipped to the tasks, so documents are not shuffled. It holds about ``index_words`` words; larger
    benchmarks are sharded into several indexes, each requiring one scan of the documents.
    Each shard's results are materialized before the next index is built, so no plan or task holds more than one.
    """
    hash_udf = F.arrow_udf(_hash_words, "array<long>")
    items = items.selectExpr(
        "bigint(item_id) AS item_id",
        "string(question) AS question",
        "string(answer) AS answer",
    )
    items = items.distinct().select(
        "item_id",
        hash_udf("question").alias("question"),
        hash_udf("answer").alias("answer"),
    )
    items = materialize(items, "test-items").selectExpr(
        "item_id", "size(question) AS asked", "concat(question, answer) AS words"
    )
    items = items.filter(F.size("words") > 0)

    n_items, n_words = items.selectExpr("count(*)", "sum(size(words))").first()
    if not n_items:
        return create_local_dataframe(docs.sparkSession, [], _LEAKS_SCHEMA)
    n_shards = math.ceil(n_words / index_words)
    items = items.withColumn(
        "shard", F.pmod(F.xxhash64("item_id", "words"), F.lit(n_shards))
    )

    texts = docs.select(
        doc_id().alias("doc_id"), F.xxhash64(text()), text().alias("text")
    )
    leaks = []
    for shard in range(n_shards):
        shard_items = items.filter(F.col("shard") == shard).toArrow()
        if len(shard_items):
            benchmark = _BenchmarkIndex(shard_items, rule)
            leaks.append(
                materialize(
                    texts.mapInArrow(
                        partial(_scan_for_leaks, benchmark), _LEAKS_SCHEMA
                    ),
                    "leaks",
                )
            )
    return union_all(leaks)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop rows of ``docs`` that contain a test item. Rows that share an id are each checked on their own text."""
    leaked = broadcast_if_small(
        find_leaks(docs, items, rule).select("doc_id", "text_hash").distinct(),
        "leaked-ids",
    )
    same_text = F.xxhash64(docs["text"].cast("string")) == leaked["text_hash"]
    return docs.join(
        leaked, docs["doc_id"].eqNullSafe(leaked["doc_id"]) & same_text, "left_anti"
    )


class _BenchmarkIndex:
    """Benchmark items and their BM25 index, held in memory by each task."""

    def __init__(self, items: pa.Table, rule: ContaminationRule):
        self.rule = rule
        self.item_ids = items["item_id"].combine_chunks()
        self.asked = items["asked"].to_numpy()
        lengths = list_lengths(items["words"])
        self.words = flatten_lists(items["words"]).view(np.uint64)
        self.offsets = lengths_to_offsets(lengths)

        parts = _Parts.of(self.offsets, self.asked, rule)
        self.widths = np.unique(parts.width).tolist()
        terms, self.vocabulary = factorize(parts.run_hashes(self.words))
        self.item_of_entry = parts.item[np.unique(parts.entry, return_index=True)[1]]
        item_freqs = np.bincount(
            sorted_unique(terms << 32 | np.repeat(parts.item, parts.runs)) >> 32
        )
        idf = np.log1p((len(lengths) - item_freqs + 0.5) / (item_freqs + 0.5))
        entry_lengths = np.bincount(np.repeat(parts.entry, parts.runs))
        bm25_args = terms, entry_lengths, idf, entry_lengths.mean()
        self.index = BlockMaxIndex(
            *bm25_args,
            assumed=0.5,
            units=parts.least_scores(normalised_term_weights(*bm25_args)),
        )

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float]]:
        """Yield (text index, item index, question overlap, answer overlap) for each leak."""
        words = tokenize_alphanumeric(texts)
        rule = self.rule
        hashes = words.hashes()
        for row, candidates in groupby(
            self._retrieve(hashes, words.offsets), itemgetter(0)
        ):
            document = _DocumentNgrams(
                hashes[words.offsets[row] : words.offsets[row + 1]], rule.run_words
            )
            for _, item in candidates:
                item_words = self.words[self.offsets[item] : self.offsets[item + 1]]
                question_overlap, answer_overlap = map(
                    document.overlap, np.split(item_words, [self.asked[item]])
                )
                question_matches = (
                    question_overlap >= rule.min_question_alone
                    and self.asked[item] >= rule.min_words
                )
                is_match = (
                    question_matches
                    or min(question_overlap, answer_overlap) >= rule.min_overlap
                )
                if (
                    is_match
                    if len(item_words) >= rule.min_words
                    else document.has_runs(item_words, len(item_words)).all()
                ):
                    yield row, item, question_overlap, answer_overlap

    def _retrieve(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return candidate (text index, item index) pairs, regardless of the distance between matching n-grams."""
        pairs = []
        for width in self.widths:
            terms = lookup_indices(window_hashes(hashes, width), self.vocabulary)
            starts = np.flatnonzero(terms < len(self.vocabulary))
            rows = np.searchsorted(offsets, starts, "right") - 1
            pairs.append(
                (rows << 32 | terms[starts])[starts + width <= offsets[rows + 1]]
            )
        pairs = sorted_unique(np.concatenate(pairs))
        rows, entries = self.index.search(
            pairs & 0xFFFFFFFF, np.bincount(pairs >> 32), 1 - _ROUNDING_TOLERANCE
        )
        return sorted(set(zip(rows.tolist(), self.item_of_entry[entries].tolist())))


@dataclass(frozen=True)
class _Parts:
    """The word spans that make up the index entries, ordered by entry.

    A leak meets the ``overlap`` threshold for every part of some entry, using n-grams of that part's ``width``.
    """

    entry: np.ndarray
    item: np.ndarray
    start: np.ndarray
    length: np.ndarray
    width: np.ndarray
    overlap: np.ndarray

    @classmethod
    def of(
        cls, offsets: np.ndarray, question_lengths: np.ndarray, rule: ContaminationRule
    ) -> "_Parts":
        """Build one index entry per item and applicable leak condition."""

        def make_part(start: int, end: int, min_overlap: float) -> list[tuple]:
            return (
                [(start, end - start, min(rule.run_words, end - start), min_overlap)]
                if start < end
                else []
            )

        entries = []
        for item, (start, end) in enumerate(pairwise(offsets.tolist())):
            if end - start < rule.min_words:
                entries.append((item, [(start, end - start, end - start, 1.0)]))
                continue
            split = start + int(question_lengths[item])
            entries.append(
                (
                    item,
                    make_part(start, split, rule.min_overlap)
                    + make_part(split, end, rule.min_overlap),
                )
            )
            if split - start >= max(rule.min_words, 1):
                entries.append((item, make_part(start, split, rule.min_question_alone)))
        rows = [
            (entry, item, *span)
            for entry, (item, spans) in enumerate(entries)
            for span in spans
        ]
        return cls(*map(np.array, zip(*rows)))

    @property
    def runs(self) -> np.ndarray:
        return self.length - self.width + 1

    def run_hashes(self, words: np.ndarray) -> np.ndarray:
        """Return the concatenated n-gram hashes of all parts."""
        starts = concat_ranges(self.start, self.runs)
        widths = np.repeat(self.width, self.runs)
        hashes = np.empty(len(starts), np.uint64)
        for width in np.unique(self.width):
            hashes[widths == width] = window_hashes(words, width)[
                starts[widths == width]
            ]
        return hashes

    def least_scores(self, ngram_scores: np.ndarray) -> np.ndarray:
        """Return a lower bound on the score of a leak for each entry.

        Each n-gram's score is split evenly across its words, and a word's cost is the minimum over the n-grams that
        cover it. The bound sums the lowest-cost words needed to meet each part's overlap threshold.
        """
        starts = concat_ranges(lengths_to_offsets(self.length)[:-1], self.runs)
        widths = np.repeat(self.width, self.runs)
        part_ids = parent_indices(self.length)
        costs = np.full(len(part_ids), np.inf)
        np.minimum.at(
            costs,
            concat_ranges(starts, widths),
            np.repeat(ngram_scores / widths, widths),
        )
        is_required = (
            concat_ranges(0, self.length) / self.length[part_ids]
            < self.overlap[part_ids]
        )
        return np.bincount(
            self.entry[part_ids], costs[np.lexsort((costs, part_ids))] * is_required
        )


class _DocumentNgrams:
    """A document's n-gram hashes, sorted once per width and cached for reuse across candidate items."""

    def __init__(self, words: np.ndarray, run_words: int):
        self._words, self._run_words = words, run_words
        self._runs_by_width: dict[int, np.ndarray] = {}

    def overlap(self, part: np.ndarray) -> float:
        """Return the fraction of a question's or answer's words covered by n-grams found in the document."""
        if not len(part):
            return 0.0
        width = min(self._run_words, len(part))
        return float(
            np.mean(np.convolve(self.has_runs(part, width), np.ones(width)) > 0)
        )

    def has_runs(self, part: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the ``width``-word n-grams in ``part`` that occur in the document."""
        if width not in self._runs_by_width:
            self._runs_by_width[width] = np.sort(window_hashes(self._words, width))
        doc_ngrams = self._runs_by_width[width]
        part_ngrams = window_hashes(part, width)
        return np.searchsorted(doc_ngrams, part_ngrams, "right") > np.searchsorted(
            doc_ngrams, part_ngrams, "left"
        )


def _scan_for_leaks(
    benchmark: _BenchmarkIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            if leaks := list(benchmark.leaks(batch["text"][chunk])):
                rows, items, question_overlaps, answer_overlaps = map(
                    pa.array, zip(*leaks)
                )
                columns = [
                    *batch[chunk].drop_columns("text").take(rows).columns,
                    benchmark.item_ids.take(items),
                ]
                names = [
                    "doc_id",
                    "text_hash",
                    "item_id",
                    "question_overlap",
                    "answer_overlap",
                ]
                yield pa.record_batch(
                    [*columns, question_overlaps, answer_overlaps], names
                )


def _hash_words(texts: pa.Array) -> pa.Array:
    words = tokenize_alphanumeric(texts)
    return to_list_array(words.hashes().view(np.int64), words.offsets)
