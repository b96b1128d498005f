import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm.arrays import HashIndex, slice_by_budget, mix64
from tagtide.llm.words import split_normalized_words, join_words, split_words
from tests.llm.corpus import tokenize

texts_strategy = st.lists(
    st.none() | st.text("ab \n\t\0é😀\xa0", max_size=60), max_size=6
)


@settings(deadline=None, database=None)
@given(texts_strategy)
def test_hashes_match_iff_words_are_equal(batch):
    words = split_words(pa.array(batch, pa.string()))
    expected = [word for text in batch for word in tokenize(text)]
    assert words.counts.tolist() == [len(tokenize(text)) for text in batch]
    assert (
        len(set(expected))
        == len(set(words.hashes))
        == len(set(zip(expected, words.hashes)))
    )


@settings(deadline=None, database=None)
@given(texts_strategy)
def test_joining_all_words_normalizes_whitespace(batch):
    array = pa.array(["before", *batch], pa.string())[1:]
    keep_mask = np.ones(len(split_words(array).hashes), bool)
    assert join_words(array, keep_mask).to_pylist() == [
        " ".join(tokenize(text)) for text in batch
    ]


def test_normalization_ignores_unicode_case_and_punctuation():
    words = split_normalized_words(
        pa.array(["Größe, été: it's\xa0ok", "«GRÖSSE» — ÉTÉ it’s OK!!"])
    )
    assert words.counts.tolist() == [5, 5]
    assert words.hashes[:5].tolist() == words.hashes[5:].tolist()


def test_slices_respect_budget_without_splitting_entries():
    assert list(slice_by_budget(np.array([2, 2, 9, 1, 3, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_hash_index_finds_only_indexed_keys():
    hashes = mix64(np.arange(5000))
    index = HashIndex(np.sort(hashes[::7]))
    query_indices, key_indices = index.find(hashes)
    assert query_indices.tolist() == list(range(0, 5000, 7))
    assert (index.keys[key_indices] == hashes[query_indices]).all()
    assert len(HashIndex(hashes[:0]).find(hashes)[0]) == 0
