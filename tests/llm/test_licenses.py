import itertools
import random

import pytest

from tagtide.llm.license_templates import TEMPLATES
from tagtide.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_docs_df,
    random_words,
    with_conflicting_columns,
)


def scan_texts(spark, texts, **kwargs):
    scanned_df = scan_licenses(make_docs_df(spark, enumerate(texts)), **kwargs)
    return [row.licenses for row in scanned_df.orderBy("doc_id").collect()]


def test_detects_every_template_embedded_in_text(spark):
    texts = [
        f"some words before\n// {text.upper()}\nand after" for _, text in TEMPLATES
    ]
    actual = [
        [(match.license, match.dice, match.first_word) for match in matches]
        for matches in scan_texts(spark, texts)
    ]
    assert actual == [[(name, 1.0, 3)] for name, _ in TEMPLATES]


def test_separates_adjacent_notices_and_rejects_near_misses(spark):
    bsd_text = next(text for name, text in TEMPLATES if name == "BSD-3-Clause")
    cases = {
        "All rights reserved. Released under the MIT licence.": [
            "LicenseRef-All-Rights-Reserved",
            "MIT",
        ],
        "Licensed under CC BY-NC 4.0. " * 2: ["CC-BY-NC-4.0"] * 2,
        "Licensed under the Apache License, Version 1.1": [],
        "He was released under the terms of his parole, all rights restored.": [],
        bsd_text.replace("the copyright holder", "Example Widgets Ltd"): [
            "BSD-3-Clause"
        ],
        "word " * 200_000 + "SPDX-License-Identifier: ISC": ["ISC"],
    }
    assert [
        [match.license for match in matches] for matches in scan_texts(spark, cases)
    ] == list(cases.values())


def test_pruned_search_matches_brute_force(spark):
    rng = random.Random(17)
    templates = [random_words(rng, n) for n in (20, 35, 60)]
    variants = [
        replace_random_words(rng, words, n % 6)[n % 9 :]
        for words in templates
        for n in range(25)
    ]
    texts = [random_words(rng, 5) + words + random_words(rng, 5) for words in variants]

    def dice_coefficient(left, right):
        left = set(zip(left, left[1:]))
        right = set(zip(right, right[1:]))
        return 2 * len(left & right) / (len(left) + len(right))

    actual = scan_texts(
        spark,
        map(" ".join, texts),
        templates=[("own", " ".join(words)) for words in templates],
    )
    for words, matches in zip(texts, actual):
        spans = itertools.combinations(range(len(words) + 1), 2)
        best_score = max(
            dice_coefficient(words[start:stop], template)
            for start, stop in spans
            for template in templates
        )
        assert [match.dice for match in matches] == pytest.approx(
            [best_score] if best_score >= 0.8 else []
        )


def test_handles_edge_cases_column_conflicts_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "licenses dice",
    )
    assert [(row.licenses, row.dice) for row in scan_licenses(docs_df).collect()] == [
        ([], "mine")
    ] * docs_df.count()
    assert scan_texts(spark, []) == [] and scan_texts(
        spark, ["any text"], templates=[]
    ) == [[]]
    assert (
        scan_texts(spark, ["a b c"], templates=[("first", "a b c"), ("tied", "A b c")])[
            0
        ][0].license
        == "first"
    )
