import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm.arrays import mark_run_starts, mix64
from tagtide.llm.recompression import compute_window_core_hashes
from tagtide.llm.repeats import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_docs_df,
    random_words,
    with_conflicting_columns,
    tokenize,
)

token_lists = st.lists(st.integers(0, 3), max_size=60)


@settings(deadline=None, database=None, max_examples=400)
@given(token_lists, token_lists.filter(bool), token_lists)
def test_window_core_hash_is_independent_of_context(prefix, window, suffix):
    standalone_hashes = compute_window_core_hashes(mix64(np.array(window)), len(window))
    assert (
        compute_window_core_hashes(
            mix64(np.array(prefix + window + suffix)), len(window)
        )[len(prefix)]
        == standalone_hashes[0]
    )


def test_longer_windows_produce_fewer_core_hashes():
    word_hashes = mix64(np.arange(50_000))
    assert mark_run_starts(compute_window_core_hashes(word_hashes, 13)).mean() < 0.35
    assert mark_run_starts(compute_window_core_hashes(word_hashes, 50)).mean() < 0.12


def find_repeats_brute_force(rows, width):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        words = tokenize(text)
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        removed_indices = {
            i + j
            for i, window in enumerate(windows)
            if window in seen
            for j in range(width)
        }
        seen.update(windows)
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        result.append((doc_id, len(words), len(removed_indices), deduplicated_text))
    return result


@pytest.mark.parametrize("width", [1, 13, 50])
def test_passage_deduplication_matches_brute_force(spark, width):
    rng = random.Random(16)
    passage = random_words(rng, 120)
    long_doc = random_words(rng, 100_000)
    texts = [
        random_words(rng, n % 5) + passage[n : 2 * n] + random_words(rng, n % 7)
        for n in range(60)
    ]
    texts += [random_words(rng, 150, vocabulary=2) for _ in range(40)] + [
        replace_random_words(rng, passage, 3) for _ in range(20)
    ]
    texts += [["a"] * n for n in (12, 13, 14, 500)] + [
        ["a", "b"] * 300,
        passage * 2,
        long_doc,
        long_doc[-60:] + long_doc[:60],
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    assert sorted(
        remove_repeated_passages(make_docs_df(spark, rows), width).collect()
    ) == find_repeats_brute_force(rows, width)


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "x y z a b"),
        (2, "a b c"),
        (2, None),
        (3, "A b c"),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows), "names stretches n_words core"
    )
    result_df = remove_repeated_passages(docs_df, width=2).orderBy("doc_id", "text")
    assert [row.text for row in result_df.collect()] == [
        "a b",
        "a b",
        "a b",
        "",
        "c",
        "x y z",
        "A",
    ]
    assert remove_repeated_passages(make_docs_df(spark, [])).count() == 0
