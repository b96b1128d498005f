import random
from collections import Counter

import numpy as np
import pytest

from tagtide.llm.arrays import mix64
from tagtide.llm.decontamination import decontaminate, find_benchmark_passages
from tagtide.llm.simhash import BitPrefixSums, HammingIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_docs_df,
    random_words,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("width", [1, 13, 255, 301])
def test_fingerprints_match_bitwise_majority(width):
    hashes = mix64(np.arange(900) % 40)
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * (hashes[i : i + width] >> bit & 1).sum() > width
        )
        for i in range(0, 901 - width, 50)
    ]
    assert BitPrefixSums(hashes, width).fingerprints(width)[::50].tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = random.Random(12)
    fingerprints = mix64(np.arange(200))
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(15)))
        for _ in range(4000)
    ]
    queries = np.tile(fingerprints, 20) ^ np.array(flip_masks, np.uint64)
    matches = {
        pair
        for batch in HammingIndex(fingerprints, radius).near(queries)
        for pair in zip(*batch)
    }
    assert matches == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )


def similarity(left, right):
    def total_weight(bigrams):
        return sum(
            n * (min(len(a), 12) + min(len(b), 12)) for (a, b), n in bigrams.items()
        )

    left, right = (Counter(zip(words, words[1:])) for words in (left, right))
    return total_weight(left & right) / total_weight(left | right)


def test_finds_copies_and_edits_with_exact_similarity_regardless_of_block_size(spark):
    rng = random.Random(13)
    items = [random_words(rng, n) for n in [5, 6, 9, 128, *range(14, 70)]]
    injected = items + [
        replace_random_words(rng, item, len(item) // 25) for item in items
    ]
    texts = [
        random_words(rng, rng.choice([0, 7, 8180, 30_000]))
        + words
        + random_words(rng, len(words) % 3)
        for words in injected
    ]
    texts += [rng.sample(item, len(item)) for item in items[3:]] + [
        items[20][:15],
        items[20][15:],
    ]
    docs_df = make_docs_df(
        spark, ((i, ",\n".join(words).upper()) for i, words in enumerate(texts))
    )
    benchmark_df = spark.createDataFrame(
        [(i, " ".join(item)) for i, item in enumerate(items)], ITEMS_SCHEMA
    )

    matches = sorted(find_benchmark_passages(docs_df, benchmark_df).collect())
    assert [row.doc_id for row in matches[: len(items)]] == list(range(len(items)))
    assert len(matches) >= 0.98 * len(injected) and matches[-1].doc_id < len(injected)
    for row in matches:
        passage = texts[row.doc_id][row.first_word :][: row.n_words]
        assert row.item_id == row.doc_id % len(items)
        assert row.similarity == pytest.approx(similarity(passage, items[row.item_id]))
    assert (
        sorted(
            find_benchmark_passages(docs_df, benchmark_df, block_bytes=15_000).collect()
        )
        == matches
    )


def brute_force_best_passage(text, item):
    """Return (similarity, start, length) of the best-matching window, found by exhaustive search."""
    spans = {
        (max(offset, 0), min(offset + len(item), len(text)))
        for offset in range(1 - len(item), len(text))
    }
    neg_similarity, start, length = min(
        (-similarity(text[start:stop], item), start, stop - start)
        for start, stop in spans
    )
    return -neg_similarity, start, length


@pytest.mark.parametrize(
    "min_similarity, vocabulary", [(0.5, 5000), (0.5, 6), (0.3, 12)]
)
def test_finds_all_passages_meeting_similarity_threshold(
    spark, min_similarity, vocabulary
):
    rng = random.Random(21)
    items = [random_words(rng, n, vocabulary) for n in (5, 15, 22, 31, 44, 59)]
    texts = []
    for item in items * 2:
        n = len(item)
        with_insertion = (
            item[: n // 2] + random_words(rng, 2, vocabulary) + item[n // 2 :]
        )
        variants = [
            replace_random_words(rng, item, n // 10),
            replace_random_words(rng, item, n * 15 // 100),
            with_insertion,
        ]
        for words in [
            *variants,
            item[: n * 7 // 10],
            item[n * 15 // 100 :][: n * 7 // 10],
        ]:
            prefix, suffix = (
                random_words(rng, rng.choice([0, 3, 25]), vocabulary) for _ in range(2)
            )
            texts.append(prefix + words + suffix)
    docs_df = make_docs_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )

    candidates = [
        (i, j, *brute_force_best_passage(text, item))
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
    ]
    expected = [row for row in candidates if row[2] >= min_similarity]
    assert len(expected) > 0.7 * len(texts)
    assert (
        sorted(
            map(
                tuple,
                find_benchmark_passages(
                    docs_df, benchmark_df, min_similarity
                ).collect(),
            )
        )
        == expected
    )


def test_finds_long_excerpts_of_very_long_item(spark):
    item = random_words(random.Random(20), 20_000)
    docs_df = make_docs_df(
        spark,
        enumerate(
            " ".join(words)
            for words in (item, item[7777:7977], item[-128:], item[::-1])
        ),
    )
    matches_df = find_benchmark_passages(
        docs_df, spark.createDataFrame([(5, " ".join(item))], ITEMS_SCHEMA)
    )
    assert sorted(row[:3] for row in matches_df.collect()) == [
        (0, 5, 1),
        (1, 5, 1),
        (2, 5, 1),
    ]


@pytest.mark.parametrize("n_words", [128, 301])
def test_finds_short_and_edited_excerpts_of_long_item_at_any_offset(spark, n_words):
    rng = random.Random(22)
    item = random_words(rng, n_words)
    edited_item = ["other" if i % 10 == 0 else word for i, word in enumerate(item)]
    excerpt_specs = [(item, 13), (item, 40), (item, 90), (edited_item, 40)]
    excerpts = [
        words[offset : offset + n]
        for words, n in excerpt_specs
        for offset in range(n_words - n + 1)
    ]
    negatives = [item[offset : offset + 6] for offset in range(n_words)] + [
        rng.sample(item, n_words)
    ]
    docs_df = make_docs_df(
        spark,
        enumerate(
            " ".join(random_words(rng, 130) + words + random_words(rng, 130))
            for words in excerpts + negatives
        ),
    )
    matches_df = find_benchmark_passages(
        docs_df, spark.createDataFrame([(5, " ".join(item))], ITEMS_SCHEMA)
    )
    assert matches_df.columns == [
        "doc_id",
        "item_id",
        "similarity",
        "first_word",
        "n_words",
    ]
    assert sorted(row.doc_id for row in matches_df.collect()) == list(
        range(len(excerpts))
    )


def test_handles_edge_cases_column_conflicts_and_empty_input(spark):
    leaked_text = "which planet has the longest day"
    docs_df = make_docs_df(
        spark,
        [
            (None, leaked_text),
            (-1, leaked_text),
            (-1, leaked_text),
            *enumerate(EDGE_CASE_TEXTS),
        ],
    )
    docs_df = with_conflicting_columns(docs_df, "item_id similarity best")
    benchmark_df = spark.createDataFrame(
        [(None, leaked_text), (None, leaked_text), *enumerate(EDGE_CASE_TEXTS)],
        ITEMS_SCHEMA,
    )
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert [row.text for row in clean_df.orderBy("doc_id").collect()] == EDGE_CASE_TEXTS
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == docs_df.count()
    assert decontaminate(make_docs_df(spark, []), benchmark_df).count() == 0
