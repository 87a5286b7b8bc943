import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.components import find_connected_components
from skyledger.llm.minhash import UNIVERSE_SIZE, CirculantMinHash, SimilarityConfig
from skyledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_words,
    assert_colliding_columns_preserved,
    make_documents,
    replace_words,
    prose,
    with_colliding_columns,
)
from tests.support import values


def brute_force_near_duplicates(
    rows: list[tuple[int, str | None]], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = [word.lower() for word in ascii_words(text)]
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= threshold_percent * len(shingles[left] | shingles[right]):
            min_root, max_root = sorted([roots[left], roots[right]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in sorted(shingles)
    ]


@pytest.fixture(scope="module")
def rows():
    """Return near-duplicates around the threshold, an edit chain, templated pages, case variants and edge cases."""
    texts = [replace_words(prose(1, 150), seed, 1 + seed % 6) for seed in range(90)]
    texts += [
        replace_words(text, 1000 + seed, 2) for seed, text in enumerate(texts[::7])
    ]
    texts.append(prose(2, 100))
    for seed in range(25):
        texts.append(replace_words(texts[-1], 2000 + seed, 2))
    texts += [
        f"{prose(3, 80)} {prose(seed, 4 + seed % 20)}" for seed in range(100, 160)
    ]
    texts += [
        prose(4, 30),
        prose(4, 30).upper(),
        "Two\nWORDS",
        "É",
        "é",
        prose(5, 30_000),
        prose(5, 29_000),
    ]
    texts += EDGE_CASE_TEXTS * 2
    return list(zip(random.Random(1).sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"),
    [(3, 85, 400_000), (3, 85, 1500), (5, 80, 300)],
)
def test_groups_match_brute_force(spark, rows, width, percent, block_shingles):
    groups_df = find_near_duplicate_groups(
        with_colliding_columns(make_documents(spark, rows)),
        SimilarityConfig(width, percent),
        block_shingles,
    )
    assert values(groups_df, *groups_df.columns) == brute_force_near_duplicates(
        rows, width, percent
    )


def test_links_pairs_at_threshold_but_not_below():
    texts = [" ".join(map(str, range(count))) for count in (100, 85, 72)]
    linked = SimilarityConfig(1, 85).link(pa.table({"id": [3, 2, 1], "text": texts}))
    assert linked["label"].to_pylist() == [2, 2, 1]


def test_minhash_signature_uses_circular_shifts_and_estimates_jaccard_similarity():
    hasher = CirculantMinHash(SimilarityConfig())
    shingles = np.arange(3000, dtype=np.uint64)
    initial_perm, circulant_perm = hasher.permutations
    signature = hasher.signature(shingles)
    assert signature.tolist() == [
        circulant_perm[(initial_perm[:3000] + k) % UNIVERSE_SIZE].min()
        for k in range(len(signature))
    ]
    assert np.mean(signature == hasher.signature(shingles[:2100])) == pytest.approx(
        0.7, abs=0.08
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(1, 200)
    rows = [
        (5, text),
        (5, text),
        (6, replace_words(text, 0, 1)),
        (None, text),
        (7, None),
        (8, None),
        (9, "b"),
        (9, "a"),
    ]
    docs_df = with_colliding_columns(
        make_documents(spark, rows).select("text", "doc_id")
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "text") == [
        (None, text),
        (5, text),
        (7, None),
        (8, None),
        (9, "a"),
    ]
    assert_colliding_columns_preserved(deduped_df)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_connected_components_span_long_chains(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges_df = spark.createDataFrame(
        [*pairwise(chain), (101, 100), (100, 101), (200, 200)], "a long, b long"
    )
    assert values(find_connected_components(edges_df), "id", "root") == [
        *[(node, 0) for node in range(1, 60)],
        (101, 100),
    ]
