"""Language identification with bit-sliced Bloom filters of n-grams.

The per-language filters share their hash functions and are interleaved: each cell is a bitmask with one bit per
language. ANDing an n-gram's cells therefore tests membership in all languages at once. A text is assigned the
language with the highest hit rate over its n-grams, corrected for that filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import factorize, reduce_lists
from skyledger.llm.frames import (
    apply_text_udf,
    seeded_uniform,
    create_local_dataframe,
    text,
    text_slices,
)
from skyledger.llm.words import WordSpans, tokenize_alphanumeric
from skyledger.session import materialize

UNDETERMINED = "und"

NGRAM_BYTES = (2, 3, 4, 5)

# Each of an n-gram's three cells is indexed by 21 bits of its hash. Filters use 2 MB per 8 languages, up to 128 MB.
CELL_BITS = 21
PROBES = 3
MAX_LANGUAGES = 512

# Minimum relative frequency for an n-gram to enter a language's filter, which caps each filter at 200,000 n-grams.
MIN_NGRAM_SHARE = 5e-6
# Exclude n-grams that are over this many times as frequent in another language, such as quotations and boilerplate.
MAX_RATIO = 5

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters by language, most common first. Bit ``i % 8`` of ``masks[i // 8]`` belongs to ``languages[i]``."""

    languages: tuple[str, ...]
    masks: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        set_bit_counts = [
            np.count_nonzero(self.masks[i // 8] & (1 << i % 8))
            for i in range(len(self.languages))
        ]
        return (np.array(set_bit_counts) / 2**CELL_BITS) ** PROBES

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's n-grams found in each language, corrected for false positives."""
        words = _extract_prose_words(texts)
        spellings = words.spellings(NGRAM_BYTES)
        cells = _bloom_indices(spellings.ngrams)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return reduce_lists(np.add, word_values[spellings.codes], words.offsets)

        hits = np.zeros((len(texts), len(self.languages)))
        for language in range(len(self.languages)):
            if language % 8 == 0:
                membership = np.bitwise_and.reduce(self.masks[language // 8][cells])
            bits = (membership >> language % 8) & 1
            hits[:, language] = sum_per_text(
                reduce_lists(np.add, bits, spellings.ngram_offsets, np.int64)
            )
        hit_rates = (
            hits
            / np.maximum(sum_per_text(np.diff(spellings.ngram_offsets)), 1)[:, None]
        )
        fp_rates = self.false_positive_rates()
        return np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        names = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(
                False
            )
            coverage = self.coverage(texts.filter(has_letter))
            mask = has_letter.to_numpy(zero_copy_only=False)
            names[mask], scores[mask] = np.array(self.languages, object)[
                coverage.argmax(axis=1)
            ], coverage.max(axis=1)
        return pa.record_batch(
            {"lang": pa.array(names, pa.string()), "score": scores}
        ).to_struct_array()


def train_language_filters(
    examples: DataFrame, max_documents: int = 10_000
) -> LanguageFilters:
    """Build the filters from ``text`` and ``lang``, using a seeded sample of about ``max_documents`` per language.

    Rows whose language is null or ``und`` are ignored. If no rows remain, the model has no languages.
    """
    examples = examples.select(
        "doc_id", text().alias("text"), F.col("lang").cast("string")
    )
    doc_counts = examples.filter(F.col("lang") != UNDETERMINED).groupBy("lang").count()
    doc_counts = doc_counts.orderBy(F.desc("count"), "lang").take(MAX_LANGUAGES + 1)
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The examples have more than {MAX_LANGUAGES} languages.")
    rates = [
        (name, index, max_documents / n_docs)
        for index, (name, n_docs) in enumerate(doc_counts)
    ]
    rates = create_local_dataframe(
        examples.sparkSession, rates, "lang string, language int, rate double"
    )
    sample = examples.join(F.broadcast(rates), "lang").filter(
        seeded_uniform(0, "doc_id", "text") < F.col("rate")
    )

    counts = sample.select("language", "text").mapInArrow(
        _count_ngrams, "language int, ngram long, count double"
    )
    counts = materialize(
        counts.groupBy("language", "ngram").agg(F.sum("count").alias("count")),
        "ngram-counts",
    )
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    selected_ngrams = (
        counts.join(F.broadcast(totals), "language")
        .selectExpr("language", "ngram", "count / total AS share")
        .filter(F.col("share") >= MIN_NGRAM_SHARE)
        .selectExpr(
            "*",
            "max(share) OVER (PARTITION BY ngram) AS top_share",
            "language div 8 AS byte",
        )
        .filter(f"share * {MAX_RATIO} >= top_share")
    )
    masks = np.zeros(((len(doc_counts) + 7) // 8, 2**CELL_BITS), np.uint8)
    for byte, cells in (
        selected_ngrams.groupBy("byte")
        .applyInArrow(_build_bloom_filters, "byte long, cells binary")
        .collect()
    ):
        masks[byte] = np.frombuffer(cells, np.uint8)
    return LanguageFilters(tuple(name for name, _ in doc_counts), masks)


def with_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the full text's n-grams found in the predicted language.

    Rows are scored independently and keep their other columns, so duplicates get the same prediction, ids may be null
    and empty input gives empty output. Ties go to the language with more training examples. The result is ``und`` with
    a score of 0 if the text is null or has no letters, or if the model has no languages.
    """
    prediction = _predict_language(filters)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_identified_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Keep documents in a known language. If the model has no languages, keep all documents that contain a letter."""
    if not filters.languages:
        return docs.filter(text().rlike(_LETTER_PATTERN))
    prediction = _predict_language(filters)
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(filters: LanguageFilters) -> Column:
    return apply_text_udf(filters.predict, "struct<lang: string, score: double>")


def _extract_prose_words(texts: pa.Array) -> WordSpans:
    """Tokenize, dropping numbers, hashes and other codes with digits, which are language-neutral and lower scores."""
    return tokenize_alphanumeric(
        pc.replace_substring_regex(texts, "[A-Za-z]*[0-9][A-Za-z0-9]*", " ")
    )


def _bloom_indices(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams.view(np.int64) >> CELL_BITS * np.arange(PROBES)[:, None]) & (
        2**CELL_BITS - 1
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in text_slices(texts):
                spellings = _extract_prose_words(texts[chunk]).spellings(NGRAM_BYTES)
                codes, ngrams = factorize(spellings.ngrams.view(np.int64))
                word_freqs = np.repeat(
                    np.bincount(spellings.codes), np.diff(spellings.ngram_offsets)
                )
                counts = np.bincount(codes, word_freqs).astype(np.float64)
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(ngrams)),
                        "ngram": ngrams,
                        "count": counts,
                    }
                )


def _build_bloom_filters(contained: pa.Table) -> pa.Table:
    """Build the bit-sliced Bloom filters for a group of up to eight languages."""
    masks = np.zeros(2**CELL_BITS, np.uint8)
    bits = (1 << contained["language"].to_numpy() % 8).astype(np.uint8)
    for cells in _bloom_indices(contained["ngram"].to_numpy()):
        np.bitwise_or.at(masks, cells, bits)
    return pa.table({"byte": contained["byte"][:1], "cells": [masks.tobytes()]})
