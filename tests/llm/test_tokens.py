import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm.tokens import (
    PrefixCounter,
    max_prefix_length,
    token_count,
    truncate_to_tokens,
    with_prefix_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    prose,
    with_colliding_columns,
)
from tests.support import values

FRAGMENTS = [
    *" \n\t \x1c\x85'.!-=01aelrsvtÉß漢😀́",
    "  ",
    "\n\n",
    "'re",
    "'ll",
    " the",
    "tion",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter(vocabulary):
    return PrefixCounter.from_file(vocabulary)


@pytest.fixture(scope="module")
def encoded_length(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, database=None, max_examples=600)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_prefix_counts_match_reference_tokenizer(counter, encoded_length, text):
    assert counter.prefix_counts(text).tolist() == [
        encoded_length(text[:end]) for end in range(len(text) + 1)
    ]


@pytest.mark.parametrize("unit", ["a", "-", "=", " ", "\n", "0", "ab", "é", "...!"])
def test_prefix_counts_handle_overlapping_bpe_merges(counter, encoded_length, unit):
    text = unit * 140
    assert counter.prefix_counts(text).tolist() == [
        encoded_length(text[:end]) for end in range(len(text) + 1)
    ]


def test_counts_match_reference_for_single_and_paired_vocabulary_tokens(
    counter, encoded_length, vocabulary
):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokens = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    )
    texts = tokens + [
        left + right.strip() for left, right in zip(tokens, reversed(tokens))
    ]
    assert [
        text
        for text in texts
        if counter.prefix_counts(text)[-1] != encoded_length(text)
    ] == []


def test_unicode_pretokenization_matches_reference_tokenizer(counter, encoded_length):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"{character}'s" for character in characters]
    assert [
        text
        for text in texts
        if counter.prefix_counts(text)[-1] != encoded_length(text)
    ] == []


def test_token_count_handles_edge_case_rows(spark, vocabulary, encoded_length):
    texts = [*EDGE_CASE_TEXTS, prose(1, 30_000), "same", "same"]
    counted_df = with_prefix_tokens(
        with_colliding_columns(make_documents(spark, [(None, text) for text in texts])),
        vocabulary,
    )
    actual_rows = counted_df.select("text", token_count().alias("tokens")).collect()
    assert [tuple(row) for row in actual_rows] == [
        (text, encoded_length(text)) for text in texts
    ]
    assert_colliding_columns_preserved(counted_df)
    assert with_prefix_tokens(make_documents(spark, []), vocabulary).collect() == []


def test_stored_counts_return_longest_prefix_within_token_budget(
    spark, vocabulary, encoded_length
):
    text = "Unbelievable 😀 information,\n\n they're told"
    counted_df = with_prefix_tokens(
        make_documents(spark, [(budget, text) for budget in range(15)]), vocabulary
    )
    result_df = counted_df.select(
        "doc_id",
        max_prefix_length(counted_df["doc_id"]),
        truncate_to_tokens(counted_df["doc_id"]),
        token_count(7),
        token_count(99),
    ).toDF("budget", "length", "prefix", "first_seven", "whole")

    expected_lengths = [
        max(end for end in range(len(text) + 1) if encoded_length(text[:end]) <= budget)
        for budget in range(15)
    ]
    assert values(result_df, *result_df.columns) == [
        (budget, end, text[:end], encoded_length(text[:7]), encoded_length(text))
        for budget, end in enumerate(expected_lengths)
    ]


def test_rejects_non_byte_level_vocabulary(vocabulary):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        PrefixCounter.from_file(str(Path(vocabulary).with_name("word_bpe_49k.json")))
