"""Training and inference for a toxicity classifier: a recurrent network with attention that scores full texts."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import (
    SLICE_BYTES,
    labelled_sample,
    apply_text_udf,
    text_slices,
)
from skyledger.llm.window_classifier import WindowClassifier, count_features
from skyledger.session import materialize

# The embedding vocabulary holds the most discriminative words and n-grams, plus the most frequent words for context.
NUM_DISCRIMINATIVE_FEATURES = 5000
NUM_COMMON_WORDS = 200

# Minimum log-likelihood ratio for a discriminative feature; reached by chance about 1 time in 600.
MIN_SIGNIFICANCE = 5

# Scale down the log odds because evidence is summed over roughly 30 n-grams per word.
_EVIDENCE_PER_LOG_ODDS = 0.03


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 1000,
    max_bytes: int = 5_000_000,
) -> WindowClassifier:
    """Train a classifier on ``labels`` (``doc_id``, ``label``; 1 is toxic), using at most ``max_documents`` per class.

    If a class exceeds ``max_bytes``, its longest documents are dropped from the sample rather than truncated. Null
    labels are ignored. With fewer than two classes, all texts get the same score.
    """
    cumulative_bytes = "sum(octet_length(text)) OVER (PARTITION BY label ORDER BY octet_length(text), doc_id)"
    sample = labelled_sample(docs, labels, max_documents, per_label=True).fillna(
        "", "text"
    )
    sample = materialize(
        sample.selectExpr("*", f"{cumulative_bytes} <= {max_bytes:d} AS fits").filter(
            "fits"
        ),
        "examples",
    )
    examples = sample.toArrow().sort_by("doc_id")
    return WindowClassifier.fit(
        examples["text"], examples["label"].to_numpy(), _build_vocabulary(sample)
    )


def with_toxicity(docs: DataFrame, classifier: WindowClassifier) -> DataFrame:
    """Add ``score``, the maximum toxicity (0 to 1) across all windows of a text, regardless of its length.

    Rows are processed independently and other columns are preserved, so duplicate rows get equal scores, ids may be
    null and empty input gives empty output. Null text is treated as empty.
    """
    return docs.withColumn("score", apply_text_udf(classifier.scores, "double"))


def _build_vocabulary(sample: DataFrame) -> pa.Table:
    counts = (
        sample.select("label", "text")
        .mapInArrow(
            _count_features_by_label,
            "feature long, is_word boolean, texts long, label int",
        )
        .groupBy("feature", "is_word")
        .agg(F.expr("sum(texts) AS total"), F.expr("sum(texts * label) AS toxic"))
    )
    counts = materialize(counts, "feature-counts")
    base_rate = counts.selectExpr(
        "(coalesce(sum(toxic), 0) + 1) / (coalesce(sum(total), 0) + 2)"
    ).first()[0]

    total = F.col("total")
    toxic = F.col("toxic")
    non_toxic = F.expr("total - toxic")
    significance = sum(
        F.when(observed > 0, observed * F.log(observed / (total * prior))).otherwise(0)
        for observed, prior in ((toxic, base_rate), (non_toxic, 1 - base_rate))
    )
    log_odds = F.log((toxic / base_rate + 2) / (non_toxic / (1 - base_rate) + 2))
    evidence = F.when(
        significance >= MIN_SIGNIFICANCE, _EVIDENCE_PER_LOG_ODDS * log_odds
    ).otherwise(0)
    counts = counts.withColumns({"significance": significance, "evidence": evidence})

    top_features = (
        counts.filter("evidence != 0")
        .orderBy(F.desc("significance"), "feature")
        .limit(NUM_DISCRIMINATIVE_FEATURES)
    )
    common_words = (
        counts.filter("is_word")
        .orderBy(F.desc("total"), "feature")
        .limit(NUM_COMMON_WORDS)
    )
    return (
        top_features.union(common_words)
        .select("feature", "is_word", "evidence")
        .distinct()
        .toArrow()
        .sort_by("feature")
    )


def _count_features_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            # Use smaller slices because each input byte expands to several (text, n-gram) pairs.
            for text_slice in text_slices(texts, SLICE_BYTES // 4):
                counts = count_features(texts[text_slice])
                yield from counts.append_column(
                    "label", pa.repeat(label, len(counts))
                ).to_batches()
