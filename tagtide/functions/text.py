"""Hashtag extraction, tokenization and keyword matching for status text.

Text is tokenized on the space character (U+0020) only. A token that starts with ``#`` is a hashtag,
with no normalization: ``#Vote``, ``#vote`` and ``#vote,`` are three distinct tags, a bare ``#`` is also
a tag, and ``x#y`` is not.
"""

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    get,
    lit,
    lower,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    sort_array,
)

# Starting with the literal '#' lets the regex engine skip from one hash sign to the next.
_HASHTAG_PATTERN = "#(?<![^ ]#)[^ ]*"
_WORD_PATTERN = "(?<![^ ])[^ #]++(?!#)"
_TAG_STEM_PATTERN = r"^#+([\p{L}\p{M}\p{Nd}_]*)"
_REPOST_PATTERN = "^RT @([^ :]+):"


def extract_hashtags(text: Column | str = "text") -> Column:
    """Extract the hashtags in ``text`` in order, including duplicates. Return null for null text."""
    return regexp_extract_all(text, lit(_HASHTAG_PATTERN), 0)


def tag_count(text: Column | str = "text") -> Column:
    """Count the hashtags in ``text``, including duplicates. Return 0 for null text."""
    return coalesce(array_size(extract_hashtags(text)), lit(0))


def tag_set(text: Column | str = "text") -> Column:
    """Return the distinct hashtags in ``text`` sorted by code point, or null for null text."""
    return sort_array(array_distinct(extract_hashtags(text)))


def case_sensitive_word_set(text: Column | str = "text") -> Column:
    """Return the distinct words in ``text``, where a word is a non-empty token with no hash sign."""
    return array_distinct(regexp_extract_all(text, lit(_WORD_PATTERN), 0))


def word_set(text: Column | str = "text") -> Column:
    """Return the distinct lowercased words in ``text``."""
    return case_sensitive_word_set(lower(text))


def extract_reposted_account(text: Column | str = "text") -> Column:
    """Extract the account name from a leading ``RT @name:``, or return null if the text is not a repost."""
    return get(regexp_extract_all(text, lit(_REPOST_PATTERN), 1), 0)


def normalize_tag(tag: Column | str) -> Column:
    """Return a tag's canonical form: ``#Vel,`` and ``##VEL`` both become ``vel``.

    The result is the run of letters, marks, digits and underscores after the hash signs, lowercased and
    normalized to Unicode NFC. Spark has no Unicode normalization, so that step runs in a pandas UDF:
    apply this to distinct tags rather than to every occurrence.
    """

    @pandas_udf("string")
    def normalize_nfc(stems: pd.Series) -> pd.Series:
        return stems.str.normalize("NFC")

    return normalize_nfc(lower(regexp_extract(tag, _TAG_STEM_PATTERN, 1)))


def contains_any(lowercase_text: Column, keywords: Iterable[str | None]) -> Column:
    """Check whether ``lowercase_text`` contains any of ``keywords`` as a literal substring, ignoring keyword case.

    Null and empty keywords are ignored. If no keywords remain, every row matches.
    """
    conditions = [
        lowercase_text.contains(lower(lit(keyword))) for keyword in keywords if keyword
    ]
    return _balanced_or(conditions) if conditions else lit(True)


def _balanced_or(conditions: list[Column]) -> Column:
    """Combine ``conditions`` in a balanced OR tree, since a long chain would overflow the planner's stack."""
    mid = len(conditions) // 2
    return (
        _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])
        if mid
        else conditions[0]
    )
