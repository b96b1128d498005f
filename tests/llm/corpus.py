"""Helpers for building small, fully synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "no\xa0break spaces",
    "😀 astral 𝒜 text",
    "nul\0byte",
    "x" * 5000,
]


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words of 1 to 14 letters."""
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return [
        str(n).translate(str.maketrans("0123456789", "aeioudlnrt")) + "s" * (n % 11)
        for n in word_ids
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of `words` with `n_edits` random positions replaced by new words."""
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"edit{rng.randrange(10**9)}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_docs_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(docs_df: DataFrame, column_names: str) -> DataFrame:
    """Add placeholder columns whose names collide with those an operator uses."""
    return docs_df.withColumns({name: lit("mine") for name in column_names.split()})
