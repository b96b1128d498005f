"""Language identification tests using synthetic languages, each with its own set of syllables."""

import random

import pyarrow as pa
import pytest

from tagtide.llm.language import identify_language, train_language_filters
from tests.llm.corpus import make_docs_df, with_conflicting_columns

LABELLED_SCHEMA = "lang string, text string"
LANGUAGES = [f"l{i:02}" for i in range(11)]


def generate_text(rng, language, n_words):
    syllable_rng = random.Random(language)
    alphabet = (
        "абвгдежзиклмнопрст" if language == "l10" else "abcdefghijklmnopqrstuvwxyzé"
    )
    syllables = ["".join(syllable_rng.choices(alphabet, k=3)) for _ in range(25)]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(9)
    mixed_language_rows = [
        (lang, f"{generate_text(rng, lang, 300)} {generate_text(rng, 'l00', 15)}")
        for lang in LANGUAGES * 10
    ]
    return spark.createDataFrame(
        [*mixed_language_rows, (None, "unlabelled"), ("l00", None), ("mute", "123")],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def filters(training):
    return train_language_filters(with_conflicting_columns(training, "ngram n total"))


def test_identifies_languages_across_multiple_bitmasks_despite_mixed_language_text(
    spark, filters
):
    rng = random.Random(10)
    rows = [(lang, generate_text(rng, lang, 8).upper()) for lang in LANGUAGES * 10]
    rows.append(
        (
            "l09",
            f"{generate_text(rng, 'l01', 20_000)} {generate_text(rng, 'l09', 100_000)}",
        )
    )
    assert filters.languages == tuple(LANGUAGES)
    for row in identify_language(
        spark.createDataFrame(rows, LABELLED_SCHEMA), filters
    ).collect():
        assert row.lang_pred == row.lang and 0.5 < row.score <= 1


def test_corrects_for_false_positives_in_undersized_filters(training, filters):
    undersized_filters = train_language_filters(training, slot_bits=12)
    rng = random.Random(11)
    noise = pa.array(
        ["".join(rng.choices([chr(0x4E00 + i) for i in range(5000)], k=50_000))]
    )
    assert undersized_filters.false_positive_rates.min() > 0.2
    assert (
        abs(undersized_filters.shares(noise)).max() < 0.02
        and abs(filters.shares(noise)).max() < 0.001
    )


def test_handles_edge_cases_column_conflicts_and_empty_input(spark, filters):
    docs_df = make_docs_df(
        spark,
        [
            (None, text)
            for text in [None, "", " \n", "12 + 3 😀", "\u0301", None, "中", "x"]
        ],
    )
    rows = identify_language(
        with_conflicting_columns(docs_df, "score lang_pred"), filters
    ).collect()
    assert [(row.lang_pred, row.score) for row in rows[:6]] == [("und", 0)] * 6
    assert all(row.lang_pred in LANGUAGES and 0 <= row.score <= 1 for row in rows[6:])
    assert identify_language(make_docs_df(spark, []), filters).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([("b", "same"), ("a", "same")], "a")]
)
def test_handles_empty_training_set_and_ties(spark, rows, expected):
    filters = train_language_filters(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert (
        identify_language(make_docs_df(spark, [(1, "same")]), filters).first().lang_pred
        == expected
    )
