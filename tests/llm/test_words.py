import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.frames import text_slices
from skyledger.llm.words import WordSpans, tokenize_alphanumeric, tokenize_whitespace
from tests.llm.corpus import ascii_words


def to_word_lists(spans: WordSpans) -> list[list[bytes]]:
    all_words = [
        spans.data[start : start + length]
        for start, length in zip(spans.starts, spans.lengths)
    ]
    return [
        all_words[start:end] for start, end in zip(spans.offsets, spans.offsets[1:])
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aaaaab\x00é \n\x0b\x1c", max_size=60)))
def test_splits_on_ascii_whitespace_and_only_equal_words_share_a_hash(texts):
    spans = tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [ascii_words(text) for text in texts]
    all_words = [word for words in expected for word in words]
    hashes = spans.hashes().tolist()
    assert to_word_lists(spans) == expected
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_long_words_with_swapped_chunks_have_different_hashes():
    first_hash, second_hash = tokenize_whitespace(
        pa.array(["prefix--12345678abcdefgh prefix--abcdefgh12345678"])
    ).hashes()
    assert first_hash != second_hash


def test_tokenize_alphanumeric_ignores_case_and_punctuation_in_any_script():
    (words,) = to_word_lists(tokenize_alphanumeric(pa.array(["«ÉTÉ»—x_1, Жук!漢字"])))
    assert [word.decode() for word in words] == ["été", "x", "1", "жук", "漢", "字"]


def test_text_slices_cover_batch_and_handle_empty_input():
    texts = pa.array(["a" * 500, None, "b" * 5000, "c", "d" * 900])
    assert [
        text for batch_slice in text_slices(texts, 1000) for text in texts[batch_slice]
    ] == list(texts)
    assert list(text_slices(texts[:0])) == []
