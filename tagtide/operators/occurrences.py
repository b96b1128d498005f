"""Extract hashtag occurrences from statuses, the basis of all tag counts. Supports batch and streaming."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode_outer,
    size,
)

from tagtide.functions.clock import MINUTE, slot_index
from tagtide.functions.text import extract_hashtags, tag_set


def with_tags(statuses: DataFrame) -> DataFrame:
    """Add ``tags``, the list of hashtags (null for null text), and its length ``n_tags``."""
    tagged = statuses.withColumn("tags", extract_hashtags())
    return tagged.withColumn("n_tags", coalesce(array_size("tags"), lit(0)))


def with_tag_set(statuses: DataFrame, min_tags: int = 1) -> DataFrame:
    """Add ``tags``, the sorted distinct hashtags, and keep the statuses with at least ``min_tags`` of them.

    The generator prevents Catalyst from tokenizing the text once for the filter and again for the projection.
    """
    return statuses.withColumn("tags", explode(array(tag_set()))).filter(
        size("tags") >= min_tags
    )


def explode_tags(statuses: DataFrame, keep_untagged: bool = False) -> DataFrame:
    """Return one row per hashtag occurrence, with the status columns plus ``n_tags``, ``tag_no`` and ``tag``.

    With ``keep_untagged``, a status without hashtags produces one row with a null ``tag``.

    The outer explode is intentional. For an inner explode, Catalyst infers a filter on the tag list and
    pushes it down to the scan, which tokenizes every text twice and, in streaming, prevents untagged
    statuses from advancing the watermark.
    """
    return (
        with_tags(statuses)
        .select("*", posexplode_outer("tags").alias("tag_no", "tag"))
        .filter(col("tag").isNotNull() | lit(keep_untagged))
        .withColumn("tag_no", col("tag_no") + 1)
        .drop("tags")
    )


def count_tags(statuses: DataFrame) -> DataFrame:
    """Count the occurrences of each ``tag`` as ``volume``."""
    return explode_tags(statuses).groupBy("tag").agg(count("*").alias("volume"))


def count_tags_per_minute(statuses: DataFrame, time_col: str) -> DataFrame:
    """Count occurrences as ``volume`` per ``tag`` and ``minute`` (``time_col`` in minutes since the epoch)."""
    return (
        explode_tags(statuses.filter(col(time_col).isNotNull()))
        .groupBy("tag", slot_index(time_col, MINUTE).alias("minute"))
        .agg(count("*").alias("volume"))
    )
