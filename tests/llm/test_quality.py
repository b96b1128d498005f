import random
from collections import Counter

import pytest

from tagtide.llm.quality import BAD, assess_quality, fit_label_model, compute_text_stats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_words,
    with_conflicting_columns,
    tokenize,
)


def plain_counts(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_stats_match_brute_force(spark):
    rng = random.Random(2)
    fragments = ["a", "b", "é😀", "#", "<>", *"    \n\n\t\r\v\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        " ".join(random_words(rng, 200_000, vocabulary=300)),
        "w " * 100_000,
    ]
    for row in compute_text_stats(make_docs_df(spark, enumerate(texts))).collect():
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == plain_counts(texts[row.doc_id])


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(3)
    accuracies_on_good = [0.95, 0.9, 0.99, 0.6, 0.85]
    accuracies_on_bad = [0.9, 0.7, 0.5, 0.45, 0.8]

    def sample_votes():
        label, accuracies = (
            (1, accuracies_on_good) if rng.random() < 0.7 else (-1, accuracies_on_bad)
        )
        return tuple(
            (rng.random() < 0.8) * (label if rng.random() < accuracy else -label)
            for accuracy in accuracies
        )

    model = fit_label_model(Counter(sample_votes() for _ in range(40_000)), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies_on_good, abs=0.02)
    assert model.right_on_bad == pytest.approx(accuracies_on_bad, abs=0.03)


def test_rejects_low_quality_text_but_tolerates_one_failed_rule(spark):
    rng = random.Random(4)

    def generate_article(end_punctuation):
        return "\n".join(
            " ".join(random_words(rng, 25)) + end_punctuation for _ in range(8)
        )

    texts = [generate_article(".") for _ in range(100)] + [
        generate_article("") for _ in range(30)
    ]
    texts += [" ### ".join(random_words(rng, 100)).upper() for _ in range(30)]
    rows = (
        assess_quality(make_docs_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.quality > 0.5 for row in rows] == [True] * 130 + [False] * 30
    assert all(BAD in row.votes for row in rows[100:130])


def test_handles_edge_cases_column_conflicts_and_empty_input(spark):
    docs_df = make_docs_df(
        spark, [(None, "x"), (1, "x"), (1, "x"), *enumerate(EDGE_CASE_TEXTS, 2)]
    )
    rows = assess_quality(
        with_conflicting_columns(docs_df, "words lines votes quality n_words")
    ).collect()
    assert len(rows) == docs_df.count() and all(0 <= row.quality <= 1 for row in rows)
    assert assess_quality(make_docs_df(spark, [])).count() == 0
