import random

import numpy as np
import pytest

from skyledger.llm.repeats import count_min_estimates, drop_repeats, remove_repeats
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


def brute_force_remove_repeats(
    rows: list[tuple[int, str | None]], window_size: int
) -> dict[int, list[bytes]]:
    seen, retained_words = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = ascii_words(text), set()
        for start in range(len(words) - window_size + 1):
            if (passage := tuple(words[start : start + window_size])) in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(passage)
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return retained_words


@pytest.mark.parametrize(("window", "block_bytes"), [(20, 8000), (3, 2**22)])
def test_remove_repeats_matches_brute_force(spark, window, block_bytes):
    shared_passage = prose(1, 55)
    texts = [
        f"{prose(seed, 30)}\n{shared_passage}\t{prose(-seed - 500, 9)}"
        for seed in range(100, 160)
    ]
    texts += (
        [replace_words(prose(2, 200), seed, 3) for seed in range(10)]
        + [prose(3, 20)] * 3
        + [prose(4, 19)] * 2
    )
    texts += [
        prose(3, 20).upper(),
        "again " * 500,
        f"{prose(5, 40_000)} {shared_passage}",
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    expected = brute_force_remove_repeats(rows, window)

    result = remove_repeats(make_documents(spark, rows), window, block_bytes).collect()

    assert {row.doc_id: ascii_words(row.text) for row in result} == expected
    assert sorted(
        (row.doc_id, row.n_words, row.n_words - row.n_removed) for row in result
    ) == [
        (doc_id, len(ascii_words(text)), len(expected[doc_id]))
        for doc_id, text in sorted(rows)
    ]


def test_preserves_whitespace_between_retained_words_and_null_text(spark):
    rows = [(1, "a b c"), (2, " x\ty\n\na  b\nc \tz\n"), (3, None)]
    deduped_df = remove_repeats(make_documents(spark, rows), 3)
    assert values(deduped_df, "doc_id", "text") == [
        rows[0],
        (2, " x\ty\n\nz\n"),
        rows[2],
    ]


def test_deduplicates_identical_rows_and_orders_null_ids_last(spark):
    rows = [
        (None, "a b"),
        (7, "a b"),
        (7, "a b"),
        (None, "c d"),
        (None, "c d"),
        (8, ""),
    ]
    docs_df = with_colliding_columns(make_documents(spark, rows)).selectExpr(
        "*", "'own' AS n_words"
    )
    deduped_df = drop_repeats(docs_df, 2)
    assert (deduped_df.columns, deduped_df.count()) == (docs_df.columns, 3)
    assert values(deduped_df, "doc_id", "text", "n_words") == [
        (None, "c d", "own"),
        (7, "a b", "own"),
        (8, "", "own"),
    ]
    assert_colliding_columns_preserved(remove_repeats(docs_df, 2))


def test_duplicate_id_tie_break_is_independent_of_block_size(spark):
    docs_df = make_documents(spark, [(1, f"a b {i}") for i in range(40)])
    large_block_texts, small_block_texts = (
        values(remove_repeats(docs_df, 2, block_bytes).filter("n_removed = 0"), "text")
        for block_bytes in (10**6, 100)
    )
    assert large_block_texts == small_block_texts
    assert len(large_block_texts) == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_count_min_sketch_never_underestimates_and_has_low_false_positive_rate():
    hashes = np.random.default_rng(0).choice(2**31, 50_000, replace=False)
    hashes = np.concatenate([hashes, hashes[:1000]]).astype(np.int32)
    estimates = count_min_estimates(
        hashes, np.ones(len(hashes), np.int8), width=4 * len(hashes)
    )
    assert (estimates[:1000] >= 2).all()
    assert 0 < (estimates[1000:50_000] >= 2).mean() < 0.005
