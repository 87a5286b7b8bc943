import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from skyledger.llm.flow import (
    COST_STEPS_PER_PASS,
    allocate_capped_shares,
    solve_min_cost_flow,
)
from skyledger.llm.mixing import mix_documents
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    with_colliding_columns,
)
from tests.support import values

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, origins array<string>"


def test_excess_is_redistributed_until_all_shares_are_within_caps():
    caps = {"a": 10, "b": 50, None: 300, "empty": 0, "unweighted": 99}
    shares = allocate_capped_shares(
        Fraction(100), {"a": 5, "b": 2, None: 1, "empty": 5}, caps
    )
    assert shares == {"a": 10, "b": 50, None: 40, "empty": 0, "unweighted": 0}


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    sizes = {
        pattern: rng.randint(0, 2)
        for pattern in [("a", "b"), ("b", "c"), ("a",), ("c",)]
    }
    quotas = {source: rng.randint(0, 4) for source in rng.sample("abc", 3)}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts) -> tuple[int, int]:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[key] > 2 * sizes[key] for key in sizes) or any(
            inflow[key] > quotas[key] for key in quotas
        ):
            return -1, 0
        flow_units = [
            (unit, sizes[pattern])
            for pattern in sizes
            for unit in range(1, outflow[pattern] + 1)
        ]
        return len(flow_units), sum(
            -unit * COST_STEPS_PER_PASS // size for unit, size in flow_units
        )

    flow = solve_min_cost_flow(sizes, quotas, max_repeats=2)
    candidate_flows = product(
        *[
            range(min(2 * sizes[pattern], quotas[source]) + 1)
            for pattern, source in arcs
        ]
    )
    assert score_flow([flow[pattern][source] for pattern, source in arcs]) == max(
        map(score_flow, candidate_flows)
    )


def test_overlapping_sources_meet_targets_with_minimal_repeats(spark):
    rng = random.Random(0)
    origins = (
        [["web"]] * 2400 + [["web", "books"]] * 300 + [["books"]] * 200 + [[None]] * 100
    )
    rows = [
        (doc_id, "word " * rng.randint(1, 60), sources)
        for doc_id, sources in enumerate(origins)
    ]
    word_counts = [len(text.split()) for _, text, _ in rows]
    docs_df = make_documents(spark, rows, SOURCED_DOCUMENTS_SCHEMA)
    weights = {"web": 2, "books": 1, None: 1}

    mixed_rows = values(
        mix_documents(docs_df, F.col("origins"), weights),
        "doc_id",
        "copy",
        "quota_source",
    )

    words_by_source = Counter()
    copy_counts = Counter(doc_id for doc_id, _, _ in mixed_rows)
    for doc_id, _, source in mixed_rows:
        assert source in origins[doc_id]
        words_by_source[source] += word_counts[doc_id]
    capped_words = 3 * sum(word_counts[2900:])
    remaining_words = sum(word_counts) - capped_words
    assert dict(words_by_source) == pytest.approx(
        {
            None: capped_words,
            "web": remaining_words * 2 / 3,
            "books": remaining_words / 3,
        },
        abs=15,
    )
    assert {copy_counts[doc_id] for doc_id in range(2400)} == {0, 1}
    assert {copy_counts[doc_id] for doc_id in range(2400, 2900)} == {1, 2}

    repartitioned_mix_df = mix_documents(
        docs_df.repartition(7), F.col("origins"), weights
    )
    assert values(repartitioned_mix_df, "doc_id", "copy", "quota_source") == mixed_rows
    assert (
        values(
            mix_documents(docs_df, F.col("origins"), weights, seed=1),
            "doc_id",
            "copy",
            "quota_source",
        )
        != mixed_rows
    )


def test_single_pattern_is_split_across_sources_by_weight(spark):
    docs_df = make_documents(
        spark,
        [(doc_id, "a b", ["x", "y", "x"]) for doc_id in range(30)],
        SOURCED_DOCUMENTS_SCHEMA,
    )
    mix_df = mix_documents(docs_df, F.col("origins"), {"x": 1, "y": 2}, share=2)
    assert Counter(values(mix_df, "quota_source")) == {"x": 20, "y": 40}
    assert values(mix_df, "doc_id", "copy") == list(product(range(30), (1, 2)))


def test_scales_to_many_disjoint_and_overlapping_sources(spark):
    single_source_df = spark.range(100_001).selectExpr(
        "id AS doc_id", "'a b' AS text", "array(string(id)) AS origins"
    )
    overlapping_origins = [["x", "y"], ["y", "z"], ["z"], ["p", None], ["p"]]
    docs_df = single_source_df.union(
        make_documents(
            spark,
            [(-1 - i, "a b", sources) for i, sources in enumerate(overlapping_origins)],
            SOURCED_DOCUMENTS_SCHEMA,
        )
    )

    mix_df = mix_documents(
        docs_df, F.col("origins"), lambda sources: dict.fromkeys(sources, 1)
    )

    mixed_rows = mix_df.select("doc_id", "origins", "quota_source").collect()
    assert (
        len(mixed_rows)
        == len({row.doc_id for row in mixed_rows})
        == len({row.quota_source for row in mixed_rows})
        == 100_006
    )
    assert all(row.quota_source in row.origins for row in mixed_rows)


def test_samples_only_rows_with_words_and_a_weighted_source(spark):
    rows = [
        (1, None, ["x"]),
        (2, " ", ["x"]),
        (3, "a", None),
        (4, "a", []),
        (5, "a", ["unweighted"]),
    ]
    rows += [
        (None, "a", ["x"]),
        (6, "a", ["x"]),
        (6, "a", ["x"]),
        (7, "a " * 50_000, ["x"]),
    ]
    mix_df = mix_documents(
        with_colliding_columns(make_documents(spark, rows, SOURCED_DOCUMENTS_SCHEMA)),
        F.col("origins"),
        {"x": 1},
        share=9,
    )
    assert Counter(values(mix_df, "doc_id")) == {None: 3, 6: 6, 7: 3}
    assert_colliding_columns_preserved(mix_df)


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_documents(
            make_documents(spark, [], SOURCED_DOCUMENTS_SCHEMA),
            F.col("origins"),
            {"x": 1},
        ).collect()
        == []
    )
