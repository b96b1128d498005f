"""Tests for hashtag, word and timestamp column expressions."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lower, struct

from tagtide.functions import clock, text
from tests.made_up import collect_sorted_rows, tags_in


def evaluate_column(spark, values, column, sql_type="string"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {sql_type}"
    )
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("position", column.alias("result"))
        )
    ]


@pytest.fixture(scope="module")
def jumbles():
    rng = random.Random(1)
    return [
        "".join(rng.choices("##  ab\t\n\xa0＃\U0001f525", k=rng.randrange(12)))
        for _ in range(2000)
    ]


def test_hashtags_are_space_delimited_tokens_with_hash_prefix(spark):
    cases = {
        " #a  #b,\t#c\n#d x#e # ##f #": ["#a", "#b,\t#c\n#d", "#", "##f", "#"],
        "#a #a #A": ["#a", "#a", "#A"],
        "＃wide \U0001f525#x": [],
        "": [],
        None: None,
    }
    assert evaluate_column(spark, cases, text.extract_hashtags("value")) == list(
        cases.values()
    )
    assert evaluate_column(spark, cases, text.tag_count("value")) == [5, 3, 0, 0, 0]


def test_extract_hashtags_matches_python_split(spark, jumbles):
    assert evaluate_column(spark, jumbles, text.extract_hashtags("value")) == [
        tags_in(value) for value in jumbles
    ]


def test_word_set_matches_python_split(spark, jumbles):
    expected = [
        {token for token in value.split(" ") if token and "#" not in token}
        for value in jumbles
    ]
    assert [
        set(words) for words in evaluate_column(spark, jumbles, text.word_set("value"))
    ] == expected


def test_reposted_account_is_extracted_only_from_start_of_text(spark):
    cases = {
        "RT @ann: RT @bo: hi": "ann",
        "see RT @ann: hi": None,
        "RT @ann hi: x": None,
        None: None,
    }
    assert evaluate_column(
        spark, cases, text.extract_reposted_account("value")
    ) == list(cases.values())


def test_normalize_tag_merges_variants_and_preserves_accents(spark):
    cases = {
        "#Vel,": "vel",
        "##VEL": "vel",
        "#Cafe\N{COMBINING ACUTE ACCENT}!": "café",
        "#a_1\n#b": "a_1",
        "#": "",
        "#!x": "",
    }
    assert evaluate_column(spark, cases, text.normalize_tag("value")) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("keywords", "expected"),
    [
        (["A.C", "ÉT"], [True, False, True, None]),
        ([None, ""], [True, True, True, True]),
        (
            [f"unused{index}" for index in range(1500)] + ["bc"],
            [False, True, False, None],
        ),
    ],
)
def test_keyword_matching_is_literal_and_case_insensitive(spark, keywords, expected):
    matches = text.contains_any(lower("value"), keywords)
    assert evaluate_column(spark, ["xa.c", "abc", "Été", None], matches) == expected


def test_timestamp_arithmetic_ignores_session_timezone_and_floors_before_epoch(spark):
    epoch = datetime(1970, 1, 1)
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 1, 7),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime.max,
        epoch,
    ]
    micros = clock.epoch_micros("value")
    columns = struct(
        micros, clock.from_epoch_micros(micros), clock.floor_time("value", 600)
    )
    assert evaluate_column(spark, timestamps, columns, "timestamp_ntz") == [
        (
            (ts - epoch) // timedelta(microseconds=1),
            ts,
            ts - (ts - epoch) % timedelta(seconds=600),
        )
        for ts in timestamps
    ]
