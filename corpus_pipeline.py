"""Five-stage pipeline that builds a training mix from raw documents. Each stage consumes the previous one's output.

A stage takes a Spark session, the current documents and the data directory. All stages except the last preserve
their input columns. Every stage processes the full text and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.cli import main
from skyledger.llm.decontamination import split_into_completions, drop_contaminated
from skyledger.llm.language import filter_identified_languages, train_language_filters
from skyledger.llm.minhash import SimilarityConfig
from skyledger.llm.mixing import mix_documents
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.queries import read_table, source_weights
from skyledger.llm.repeats import drop_repeats
from skyledger.session import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train filters on the documents' language labels; drop texts that are null, have no letters or match no language.

    Duplicate rows and rows with a missing id or language are classified by their text like any other row.
    """
    return filter_identified_languages(docs, train_language_filters(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the lowest id in each cluster.

    Only one row is kept per id. Rows with no id or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 or more words, and drop documents made up entirely of such passages.

    ``n_chars`` is recomputed if present. Null and empty texts are kept, and rows without an id are ordered last.
    """
    deduplicated = drop_repeats(docs, window=20)
    return (
        deduplicated.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduplicated
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs, split_into_completions(read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a mix targeting the input's total word count, with source weights cycling through 5, 2 and 1.

    Returns one row per sampled copy. The null source is ordered last. Texts with no words are never sampled,
    and duplicate rows are included or excluded together.
    """
    return mix_documents(
        docs, F.array("source"), source_weights, share=1.0, max_repeats=3
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    main(jobs=[run])
