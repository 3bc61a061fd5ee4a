"""Tests for batched word, shingle and subword hashing against plain Python references."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tunemill.llm.subwords import SubwordHasher
from tunemill.llm.texts import chunk_slices, shingle_sets, word_hashes

BATCHES = st.lists(
    st.none() | st.text("aAbéÉ\x00\x1c\xa0 \t\n\x0b", max_size=40), max_size=8
)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("A", "a"))


@given(BATCHES)
@settings(database=None, deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = word_hashes(pa.array(texts, pa.string()))
    assert hashes.lengths.tolist() == [len(plain_words(text)) for text in texts]
    words = [word for text in texts for word in plain_words(text)]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


@given(BATCHES)
@settings(database=None, deadline=None)
def test_shingle_overlap_matches_word_ngram_overlap(texts):
    result = shingle_sets(word_hashes(pa.array(texts, pa.string())), 3)
    expected = [
        (
            {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))}
            if words
            else set()
        )
        for words in map(plain_words, texts)
    ]
    assert result.lengths.tolist() == [len(shingles) for shingles in expected]
    for left in range(len(texts)):
        for right in range(left):
            common = set(result.at(left)) & set(result.at(right))
            assert len(common) == len(expected[left] & expected[right])


def test_chunks_cover_all_rows_without_splitting_texts():
    texts = pa.array(["aaa", None, "b" * 50, "cc", "", "dddddddddd", "e"])
    chunks = [texts[chunk].to_pylist() for chunk in chunk_slices(texts, 10)]
    assert chunks == [["aaa", None, "b" * 50], ["cc", "", "dddddddddd"], ["e"]]


def test_subwords_respect_word_boundaries_and_ignore_case_and_punctuation():
    trigrams, fourgrams = SubwordHasher(3, 4, bits=20).buckets(
        pa.array(["ab cd", "CD, ab!", None, "..."])
    )
    assert (trigrams.lengths.tolist(), fourgrams.lengths.tolist()) == (
        [4, 4, 0, 0],
        [2, 2, 0, 0],
    )
    assert set(trigrams.at(0)) == set(trigrams.at(1)) and len(set(trigrams.at(0))) == 4
