"""Entry points that run the corpus operators with production settings, given a Spark session and a data directory.

The directory holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import split_into_completions, find_leaks
from skyledger.llm.flow import Source
from skyledger.llm.frames import text
from skyledger.llm.language import train_language_filters, with_language
from skyledger.llm.minhash import SimilarityConfig
from skyledger.llm.mixing import plan_mix, word_count
from skyledger.llm.near_duplicates import find_near_duplicate_groups
from skyledger.llm.neighbours import build_index
from skyledger.llm.quality import train_quality_model, with_quality
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.tokens import token_count, with_prefix_tokens
from skyledger.llm.toxicity import train_toxicity_classifier, with_toxicity
from skyledger.llm.warc import build_page_index, read_archives, write_archives
from skyledger.llm.words import WHITESPACE_PATTERN
from skyledger.session import materialize, scratch_path
from skyledger.sources.inputs import input_path

VOCABULARY_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def source_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 5, 2 and 1 to the sources in round-robin order."""
    return dict(zip(sources, cycle((5, 2, 1))))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words in previously seen 20-word windows and hash the remaining words."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=20
    )
    remaining_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITESPACE_PATTERN, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, read them back and return the page index."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    return build_page_index(read_archives(spark, archive_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, using rules trained with a quarter of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    rules = train_quality_model(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _to_predictions(with_quality(docs, rules), held_out)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized weighted mix, using each at most three times."""
    docs = read_table(spark, data_dir, "documents")
    sources = F.array(F.col("source").cast("string"))
    doc_sizes = materialize(
        docs.select("doc_id", sources.alias("sources"), word_count().alias("size")),
        "sizes",
    )
    mix = plan_mix(doc_sizes, source_weights, share=1.0, max_repeats=3)
    assigned = mix.assign(doc_sizes, F.col("sources"), F.col("size") > 0)
    return assigned.join(mix.sources, F.expr("sources[0] <=> source")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(taken_for) AS taken",
        "source",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and an 85% Jaccard threshold."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, using the vocabulary in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    vocabulary_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    counts = with_prefix_tokens(
        read_table(spark, data_dir, "documents"), vocabulary_path
    )
    n_bytes = F.coalesce(F.octet_length(text()), F.lit(0)).cast("long")
    counts = counts.select(
        "doc_id", n_bytes.alias("n_bytes"), token_count().alias("n_tokens")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using filters trained with a quarter of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = with_language(docs, train_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and highest-overlap item."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(
        docs, split_into_completions(read_table(spark, data_dir, "benchmark"))
    )
    max_overlap = F.expr(
        "max(struct(question_overlap, answer_overlap, item_id)) AS worst"
    )
    leaks = leaks.groupBy("doc_id").agg(F.count("*").alias("n_items"), max_overlap)
    return (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "worst.*",
        )
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for every vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, using a network trained with a third of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    classifier = train_toxicity_classifier(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _to_predictions(with_toxicity(docs, classifier), held_out)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _to_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
