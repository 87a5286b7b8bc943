"""End-to-end tests for the built-in queries and the corpus pipeline."""

import os
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm import queries
from skyledger.session import materialize
from skyledger.sql_definitions import standalone_sql
from tests.llm.corpus import (
    ascii_words,
    assert_colliding_columns_preserved,
    make_documents,
    replace_words,
    prose,
    with_colliding_columns,
)
from tests.support import assert_same_rows, values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def table(sample_dir):
    return lambda name: pq.read_table(Path(sample_dir) / f"{name}.parquet")


@pytest.fixture(scope="module")
def result_of(spark, sample_dir, table):
    """Return a function that runs a query and joins its per-document results to the documents and labels."""
    docs_pdf = (
        table("documents").to_pandas().merge(table("labels").to_pandas(), how="left")
    )

    def run_query(query) -> pd.DataFrame:
        result_pdf = query(spark, sample_dir).toPandas()
        assert sorted(result_pdf["doc_id"]) == sorted(docs_pdf["doc_id"])
        return result_pdf.merge(docs_pdf)

    return run_query


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.near_duplicates])
def test_deduplication_matches_reference_sql(spark, sample_dir, table, query):
    with duckdb.connect() as connection:
        connection.register("documents", table("documents"))
        expected = connection.sql(standalone_sql(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, sample_dir).toArrow(), expected)


def test_archive_round_trip_preserves_pages_and_payload_sizes(spark, sample_dir, table):
    expected_sizes = [
        (page["page_id"], len(page["html"].encode()))
        for page in table("pages").to_pylist()
    ]
    assert values(
        queries.archive_round_trip(spark, sample_dir), "page_id", "payload_bytes"
    ) == sorted(expected_sizes)


@pytest.mark.parametrize(
    ("query", "predicted", "label", "fold", "accuracy"),
    [
        (queries.quality_scores, "predicted", "quality", (2, 4), 0.97),
        (queries.languages, "lang_pred", "lang", (2, 4), 0.98),
        (queries.toxicity_scores, "predicted", "toxic", (1, 3), 0.94),
    ],
)
def test_classifiers_meet_accuracy_target_on_held_out_documents(
    result_of, query, predicted, label, fold, accuracy
):
    result_pdf = result_of(query)
    assert result_pdf["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0]
        for doc_id in result_pdf["doc_id"]
    ]
    assert result_pdf["score"].between(0, 1).all()
    held_out_pdf = result_pdf[result_pdf["held_out"] & result_pdf[label].notna()]
    assert np.mean(held_out_pdf[predicted] == held_out_pdf[label]) >= accuracy


def test_source_mix_approximates_target_shares(result_of):
    result_pdf = result_of(queries.source_mix)
    sources_pdf = result_pdf.groupby(
        ["source", "source_size", "target"], as_index=False
    )[["size", "taken"]].sum()
    weights = np.resize([5, 2, 1], len(sources_pdf))
    assert result_pdf["size"].tolist() == [
        len(ascii_words(text)) for text in result_pdf["text"]
    ]
    assert (result_pdf["taken"] / result_pdf["size"]).isin([0, 1, 2, 3]).all()
    assert sources_pdf["source_size"].tolist() == sources_pdf["size"].tolist()
    assert sources_pdf["target"].tolist() == pytest.approx(
        result_pdf["size"].sum() * weights / weights.sum()
    )
    assert sources_pdf["taken"].tolist() == pytest.approx(
        sources_pdf["target"].tolist(), rel=0.02
    )


def test_token_counts_match_reference_tokenizer(result_of):
    result_pdf = result_of(queries.token_counts)
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / queries.VOCABULARY_FILE)
    )
    expected_counts = [
        len(tokenizer.encode(text, add_special_tokens=False))
        for text in result_pdf["text"]
    ]
    assert result_pdf["n_tokens"].tolist() == expected_counts
    assert result_pdf["over_limit"].tolist() == [
        count > 1024 for count in expected_counts
    ]
    assert result_pdf["n_bytes"].tolist() == [
        len(text.encode()) for text in result_pdf["text"]
    ]


def test_flags_exactly_the_documents_containing_benchmark_items(result_of, table):
    result_pdf = result_of(queries.benchmark_leaks)
    items = [item.upper() for item in table("benchmark")["text"].to_pylist()]
    expected = [
        any(item in text for item in items)
        for text in result_pdf["text"].map(str.upper)
    ]
    assert result_pdf["contaminated"].tolist() == expected


def test_nearest_vectors_recall_is_at_least_90_percent(spark, sample_dir, table):
    vectors_pdf = table("embeddings").to_pandas()
    ids, embeddings = vectors_pdf["vec_id"].to_numpy(), np.stack(
        vectors_pdf["embedding"]
    ).astype(float)
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    query_indices = np.flatnonzero(ids % 50 == 0)
    expected = {
        (ids[i], neighbour_id)
        for i in query_indices
        for neighbour_id in ids[np.argsort(-embeddings @ embeddings[i])[1:6]]
    }
    actual = values(queries.nearest_vectors(spark, sample_dir), "query_id", "vec_id")
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.9 * len(expected)


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    item_text, passage = prose(90, 30), prose(91, 60)
    texts = [prose(seed, 200) for seed in range(4)]
    texts += [
        None,
        "12 345",
        "漢字",
        replace_words(texts[0], 0, 1),
        f"{prose(8, 50)} {passage}",
        f"{passage} {prose(9, 50)}",
    ]
    texts += [passage, f"{prose(11, 99)} {item_text}", prose(12, 30_000)]
    rows = [
        (doc_id, text, "north" if doc_id < 3 else None, "web", None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[1], (None, prose(13, 40), None, None, None)]
    pq.write_table(
        pa.table({"item_id": [1], "text": [item_text]}), tmp_path / "benchmark.parquet"
    )
    docs_df = with_colliding_columns(make_documents(spark, rows, DOCUMENTS_SCHEMA))
    expected_dtypes, ids_by_stage = docs_df.dtypes, []

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == expected_dtypes
        ids_by_stage.append(values(docs_df, "doc_id"))

    assert ids_by_stage == [
        [None, 0, 1, 1, 2, 3, 7, 8, 9, 10, 11, 12],
        [None, 0, 1, 2, 3, 8, 9, 10, 11, 12],
        [None, 0, 1, 2, 3, 8, 9, 11, 12],
        [None, 0, 1, 2, 3, 8, 9, 12],
    ]
    assert values(docs_df.where("doc_id = 9"), "text", "n_chars") == [
        (prose(9, 50), len(prose(9, 50)))
    ]
    mix_df = corpus_pipeline.mix_sources(spark, docs_df, str(tmp_path))
    assert values(mix_df.where("source IS NULL"), "copy") == [1, 2, 3]
    assert_colliding_columns_preserved(mix_df)


def test_pipeline_output_is_deduplicated_and_decontaminated(spark, sample_dir, table):
    mix_pdf = corpus_pipeline.run(spark, sample_dir).toPandas()
    items = table("benchmark")["text"].to_pylist()
    first_copies_pdf = mix_pdf[mix_pdf["copy"] == 1]
    assert len(first_copies_pdf) > len(table("documents")) / 2
    assert first_copies_pdf["text"].is_unique
    assert not any(item in text for item in items for text in first_copies_pdf["text"])


def test_empty_inputs_return_empty_results(spark, table, tmp_path):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        pq.write_table(table(name).slice(0, 0), tmp_path / f"{name}.parquet")
    scoring_queries = [
        queries.quality_scores,
        queries.languages,
        queries.toxicity_scores,
        queries.benchmark_leaks,
    ]
    other_queries = [
        queries.archive_round_trip,
        queries.source_mix,
        queries.nearest_vectors,
        corpus_pipeline.run,
    ]
    for query in scoring_queries + other_queries:
        assert query(spark, str(tmp_path)).collect() == []
