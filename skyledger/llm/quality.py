"""An interpretable, rule-based quality classifier over text statistics. Scoring runs in Spark's generated code."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import labelled_sample, text
from skyledger.llm.rules import RuleEnsemble, fit_rules
from skyledger.llm.words import WORD_PATTERN

# SQL expression for each statistic, over the text, its words and its lines. Ratios with a zero denominator become 0.
STATISTICS = {
    "word_count": "size(_words)",
    "characters_per_word": "try_divide(length(_text), size(_words))",
    "words_per_line": "size(_words) / size(_lines)",
    "distinct_word_share": "try_divide(_distinct_words, size(_words))",
    # By Heaps' law this exponent is about the same for short and long prose.
    "vocabulary_growth": "try_divide(ln(1 + _distinct_words), ln(1 + size(_words)))",
    "distinct_line_share": "size(array_distinct(_lines)) / size(_lines)",
    "capital_share": r"try_divide(regexp_count(_marks, r'\p{Lu}'), length(_text))",
    "digit_share": r"try_divide(regexp_count(_marks, r'\p{N}'), length(_text))",
    "symbol_share": r"try_divide(regexp_count(_marks, r'[^\p{L}\p{M}\p{N}\s.,]'), length(_text))",
    "stops_per_word": "try_divide(regexp_count(_marks, '[.]'), size(_words))",
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, a struct of ``STATISTICS`` computed over the full text. Null text is treated as empty."""
    content = F.coalesce(text(), F.lit(""))
    parsed = docs.drop("statistics").select(
        F.struct("*").alias("_row"),
        content.alias("_text"),
        F.regexp_extract_all(content, F.lit(WORD_PATTERN), 0).alias("_words"),
        F.split(content, "\n").alias("_lines"),
        # Strip lowercase letters and spaces, which make up most of a text, so the character counts scan less input.
        F.regexp_replace(content, r"[\p{Ll} ]+", "").alias("_marks"),
    )
    parsed = parsed.withColumn("_distinct_words", F.size(F.array_distinct("_words")))
    fields = [
        F.expr(f"coalesce(double({expr}), 0D) AS {name}")
        for name, expr in STATISTICS.items()
    ]
    return parsed.select("_row.*", F.struct(*fields).alias("statistics"))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 10_000
) -> RuleEnsemble:
    """Fit rules to ``labels`` (``doc_id``, ``label``; 1 is high quality) on a sample of at most ``max_documents``.

    Null labels are ignored. If fewer than two classes are present, all texts get the same score.
    """
    sample = with_statistics(labelled_sample(docs, labels, max_documents))
    sample = (
        sample.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    )
    features = np.column_stack([sample[name].to_numpy() for name in STATISTICS])
    return fit_rules(
        [f"statistics.{name}" for name in STATISTICS],
        features,
        sample["label"].to_numpy(),
    )


def with_quality(docs: DataFrame, rules: RuleEnsemble) -> DataFrame:
    """Add ``statistics`` and ``score``, the probability that the full text is high quality.

    Rows are scored independently and keep their other columns, so duplicate rows get the same score, ids may be null
    and empty input returns no rows. Null text is scored as empty.
    """
    return with_statistics(docs).withColumn("score", rules.probability())
