import math

import numpy as np
import pytest

from skyledger.llm.bm25 import B, K1, BlockMaxIndex
from skyledger.llm.decontamination import (
    ContaminationRule,
    split_into_completions,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    replace_words,
    prose,
    with_colliding_columns,
)
from tests.support import values

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("min_score", [0.15, 0.4, 0.7])
@pytest.mark.parametrize("assumed_share", [0, 0.5, 0.9])
def test_bm25_search_matches_brute_force_scoring(min_score, assumed_share):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % 400 for _ in range(600)]
    queries = [np.unique(rng.zipf(1.3, rng.integers(0, 80)) % 400) for _ in range(1200)]
    lengths = np.array([len(entry) for entry in entries])
    idf = rng.random(400) + 0.1

    term_freqs = np.array([np.bincount(entry, minlength=400) for entry in entries])
    impacts = (
        idf
        * term_freqs
        * (K1 + 1)
        / (term_freqs + K1 * (1 - B + B * lengths[:, None] / lengths.mean()))
    )
    scores = np.array(
        [impacts[:, query].sum(axis=1) for query in queries]
    ) / impacts.sum(axis=1)

    index = BlockMaxIndex(
        np.concatenate(entries), lengths, idf, lengths.mean(), assumed_share * min_score
    )
    matches = index.search(
        np.concatenate(queries), np.array([len(query) for query in queries]), min_score
    )
    assert sorted(zip(*matches)) == list(zip(*np.nonzero(scores >= min_score)))
    assert len(matches[0]) > 100


@pytest.mark.parametrize("index_words", [10**6, 400])
def test_detects_leaks_regardless_of_offset_or_formatting_without_false_positives(
    spark, index_words
):
    items = [
        (item_id, prose(item_id, 48), prose(100 + item_id, 16)) for item_id in range(10)
    ]
    items += [
        (10, prose(10, 300), "ka"),
        (11, prose(11, 12), None),
        (12, None, None),
        (13, "one", ""),
        items[0],
    ]
    item_texts = [f"{question} {answer or ''}" for _, question, answer in items]
    shuffled = " ".join(sorted(item_texts[4].split()))
    texts = [
        item_texts[1].upper().replace(" ", ",\n"),
        replace_words(item_texts[2], 0, 4),
        items[3][1],
        shuffled,
        items[5][2],
    ]
    texts += [
        f"{prose(200, 30_000)} {item_texts[6]} {item_texts[10]}",
        item_texts[11],
        prose(201, 900),
        *EDGE_CASE_TEXTS,
    ]
    offset_texts = [
        f"{prose(300, offset)} {item_texts[0]} {prose(301, offset % 3)}"
        for offset in range(140)
    ]
    rows = [*enumerate(texts), *enumerate(offset_texts, start=100)]

    leaks_df = find_leaks(
        with_colliding_columns(make_documents(spark, rows)),
        make_documents(spark, items, ITEMS_SCHEMA),
        index_words=index_words,
    )

    actual = values(leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap")
    assert actual[1][:2] == (1, 2)
    assert actual[:1] + actual[2:] == [
        (0, 1, 1.0, 1.0),
        (2, 3, 1.0, 0.0),
        (5, 6, 1.0, 1.0),
        (5, 10, 1.0, 1.0),
        (6, 11, 1.0, 0.0),
        (11, 13, 1.0, 0.0),
        *[(100 + offset, 0, 1.0, 1.0) for offset in range(140)],
    ]


def test_full_benchmark_copy_leaks_every_item(spark):
    items = [
        (item_id, prose(item_id, 30), prose(1000 + item_id, 1 + item_id % 10))
        for item_id in range(300)
    ]
    benchmark_text = "\n".join(f"{question}? {answer}" for _, question, answer in items)

    leaks_df = find_leaks(
        make_documents(spark, [(1, benchmark_text)]),
        make_documents(spark, items, ITEMS_SCHEMA),
    )

    assert values(leaks_df, "item_id", "question_overlap", "answer_overlap") == [
        (item[0], 1.0, 1.0) for item in items
    ]


def test_flags_question_only_matches_but_not_answer_only_matches(spark):
    items = [
        (1, prose(1, 15), prose(2, 45)),
        (2, prose(3, 8), prose(4, 400)),
        (3, prose(5, 3), prose(6, 40)),
    ]
    texts = [
        f"{prose(7, 70)} {part} {prose(8, 70)}" for item in items for part in item[1:]
    ]

    leaks_df = find_leaks(
        make_documents(spark, enumerate(texts)),
        make_documents(spark, items, ITEMS_SCHEMA),
    )

    assert values(leaks_df, "doc_id", "item_id", "question_overlap") == [
        (0, 1, 1.0),
        (2, 2, 1.0),
    ]


def overlap(item_part: str, text: str, ngram_size: int) -> float:
    words, covered = item_part.split(), set()
    width = min(ngram_size, len(words))
    for start in range(len(words) - width + 1):
        if f" {' '.join(words[start : start + width])} " in f" {text} ":
            covered.update(range(start, start + width))
    return len(covered) / max(len(words), 1)


@pytest.mark.parametrize(
    "rule",
    [
        ContaminationRule(),
        ContaminationRule(run_words=2, min_overlap=0.6, min_question_alone=0.3),
    ],
)
def test_truncated_and_fragmented_leaks_match_brute_force(spark, rule):
    # Synthetic benchmark items, with truncated or fragmented quotes of each.
    items = [
        (item_id, prose(item_id, 6 + 2 * item_id), prose(100 + item_id, item_id % 13))
        for item_id in range(20)
    ]
    items += [(20, prose(20, 400), prose(120, 90)), (21, prose(21, 2), prose(121, 16))]
    items += [
        (22, f"{'ka ki ' * 10}{prose(22, 8)}", "ka ki"),
        (23, f"{items[9][1]} {prose(23, 9)}", "no"),
    ]
    texts = []
    for item_id, question, answer in items:
        question, answer = question.split(), answer.split()
        for question_fraction, answer_fraction in [
            (0.6, 0),
            (0.7, 0),
            (0.75, 0),
            (0.5, 0.5),
            (0.4, 1),
        ]:
            question_len = math.ceil(question_fraction * len(question))
            answer_len = math.ceil(answer_fraction * len(answer))
            for quote in (
                question[:question_len] + answer[:answer_len],
                question[-question_len:] + answer[:answer_len],
            ):
                texts.append(
                    " ".join(
                        [
                            prose(item_id, 50, "south"),
                            *quote,
                            prose(item_id, 50, "east"),
                        ]
                    )
                )
        fragments = [
            " ".join(question[start : start + 4])
            for start in range(0, len(question), 4)
        ]
        texts.append(f" {prose(item_id, 130, 'south')} ".join(fragments))

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, question, answer in items:
            overlaps = [
                overlap(part, text, rule.run_words) for part in (question, answer)
            ]
            is_question_match = (
                overlaps[0] >= rule.min_question_alone
                and len(question.split()) >= rule.min_words
            )
            if is_question_match or min(overlaps) >= rule.min_overlap:
                expected.append((doc_id, item_id, *overlaps))

    leaks_df = find_leaks(
        make_documents(spark, enumerate(texts)),
        make_documents(spark, items, ITEMS_SCHEMA),
        rule,
    )

    actual = values(leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap")
    assert len(actual) == len(expected) > 100
    assert actual == expected


def test_short_items_require_full_contiguous_match(spark):
    # Items and texts are synthetic test data.
    items = [
        (1, "Capital of the moon?", "Luna"),
        (2, "two words", None),
        (3, "?", None),
    ]
    texts = [
        "capital of the moon luna",
        f"{prose(1, 200)} CAPITAL of the\nmoon: Luna! {prose(2, 9)}",
        "two words",
    ]
    texts += [
        "capital of the moon is luna",
        "luna capital of the moon",
        "luna",
        "words two",
        "words ?",
    ]

    leaks_df = find_leaks(
        make_documents(spark, enumerate(texts)),
        make_documents(spark, items, ITEMS_SCHEMA),
    )

    assert values(leaks_df, "doc_id", "item_id") == [(0, 1), (1, 1), (2, 2)]


def test_drop_contaminated_filters_by_text_regardless_of_id(spark):
    item_text = prose(1, 20)
    items_df = split_into_completions(
        make_documents(
            spark, [(None, item_text), (2, None), (3, "")], "item_id long, text string"
        )
    )
    rows = [
        (None, item_text),
        (None, "clean"),
        (1, item_text),
        (1, item_text),
        (1, "clean"),
        (2, None),
    ]
    docs_df = with_colliding_columns(make_documents(spark, rows))
    clean_df = drop_contaminated(docs_df, items_df)
    assert values(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, "clean"),
        (2, None),
    ]
    assert_colliding_columns_preserved(clean_df)
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 6
    assert drop_contaminated(docs_df.limit(0), items_df).count() == 0


def test_split_into_completions_uses_last_quarter_as_answer(spark):
    items_df = split_into_completions(
        make_documents(spark, [(1, "a b c d e f\ng h i")], "item_id long, text string")
    )
    assert values(items_df, "question", "answer") == [("a b c d e f g", "h i")]
