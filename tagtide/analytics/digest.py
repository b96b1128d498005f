"""Summarize each interval's top hashtags with distinctive co-occurring words and a representative status."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    get,
    length,
    min_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from tagtide.analytics.boards import BOARD_SIZE
from tagtide.functions.aggregates import sum_if
from tagtide.functions.clock import MINUTE, floor_time
from tagtide.functions.text import extract_hashtags, case_sensitive_word_set
from tagtide.operators.ranking import top_k
from tagtide.operators.skew import lookup
from tagtide.sources.scratch import materialize

_INTERVAL_COL = "interval_start"
_TREND_KEYS = [_INTERVAL_COL, "tag"]
# Sentinel tag added to every status, so one aggregation yields both interval totals and per-tag counts.
_ALL_TAGS = ""


def build_trend_digest(
    statuses: DataFrame, interval_seconds: int = 10 * MINUTE, n_words: int = 5
) -> DataFrame:
    """Return the top tags per arrival interval, each with its distinctive ``words`` and an ``example_id``.

    Words are scored by observed minus expected co-occurrences with the tag, given their frequency in the interval.
    The example is the status containing the most listed words, with ties broken by shortest text, then lowest id.
    """
    posts = materialize(
        statuses.groupBy(
            floor_time("received_at", interval_seconds).alias(_INTERVAL_COL), "text"
        ).agg(count("*").alias("copies"), F.min("status_id").alias("status_id")),
        "posts",
    )
    board, totals = _compute_board_and_totals(posts)
    top_tags = board.groupBy(_INTERVAL_COL).agg(collect_list("tag").alias("leaders"))
    posts = lookup(posts, top_tags, [_INTERVAL_COL]).withColumn(
        "held", array_intersect("leaders", extract_hashtags())
    )

    board_with_words = board.join(
        _find_distinctive_words(posts, board, totals, n_words), _TREND_KEYS, "left"
    )
    board_with_words = materialize(
        board_with_words.withColumn("words", coalesce("words", F.array())), "explained"
    )
    tagged_posts = _explode_array(posts, "held", "tag")
    sort_key = struct(
        -size(array_intersect("words", case_sensitive_word_set())),
        length("text"),
        "status_id",
    )
    return (
        lookup(tagged_posts, board_with_words, _TREND_KEYS, "left")
        .withColumn("misfit", sort_key)
        .groupBy(_INTERVAL_COL, "rank", "tag", "volume", "words")
        .agg(min_by("status_id", "misfit").alias("example_id"))
    )


def _compute_board_and_totals(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-interval top tags with ``volume`` and status count (``with_tag``), and totals (``n_rows``)."""
    is_duplicate_tag = col("tag").eqNullSafe(get("tags", col("position") - 1))
    counts = (
        posts.withColumn(
            "tags", _append_all_tags_sentinel(sort_array(extract_hashtags()))
        )
        .select("*", posexplode_outer("tags").alias("position", "tag"))
        .groupBy(_TREND_KEYS)
        .agg(
            F.sum("copies").alias("volume"),
            sum_if(~is_duplicate_tag, "copies").alias("with_tag"),
        )
        .withColumn("is_total", col("tag") == _ALL_TAGS)
    )
    ranked = materialize(
        top_k(counts, [_INTERVAL_COL, "is_total"], "volume", BOARD_SIZE), "board"
    )
    return ranked.filter("NOT is_total"), ranked.filter("is_total").select(
        _INTERVAL_COL, col("volume").alias("n_rows")
    )


def _find_distinctive_words(
    posts: DataFrame, board: DataFrame, totals: DataFrame, n_words: int
) -> DataFrame:
    tokenized = posts.withColumns(
        {
            "held": _append_all_tags_sentinel(col("held")),
            "own_words": case_sensitive_word_set(),
        }
    )
    tag_word_pairs = tokenized.transform(_explode_array, "held", "tag").transform(
        _explode_array, "own_words", "word"
    )
    # Common words cannot skew this window: a partition has at most one row per top tag plus the sentinel row.
    word_frequency = F.max(when(col("tag") == _ALL_TAGS, col("with_both"))).over(
        Window.partitionBy("word", _INTERVAL_COL)
    )
    word_scores = (
        _count_statuses(tag_word_pairs, [*_TREND_KEYS, "word"], "with_both")
        .withColumn("with_word", word_frequency)
        .filter(col("tag") != _ALL_TAGS)
        .transform(lookup, board.select(*_TREND_KEYS, "with_tag"), _TREND_KEYS)
        .transform(lookup, totals, [_INTERVAL_COL])
        .withColumn(
            "excess",
            expr("with_both::DECIMAL(18) * n_rows - with_tag::DECIMAL(18) * with_word"),
        )
    )
    top_words = top_k(
        word_scores.filter("excess > 0"), _TREND_KEYS, "excess", n_words, key="word"
    )
    return top_words.groupBy(_TREND_KEYS).agg(
        sort_array(collect_list(struct("rank", "word")))["word"].alias("words")
    )


def _append_all_tags_sentinel(tags: Column) -> Column:
    return array_append(coalesce(tags, F.array()), _ALL_TAGS)


def _explode_array(posts: DataFrame, array: str, name: str) -> DataFrame:
    """Return one row per element of ``array``.

    Uses ``explode_outer`` because, for an inner explode, Catalyst infers a filter that re-tokenizes every text.
    """
    return posts.withColumn(name, explode_outer(array)).filter(col(name).isNotNull())


def _count_statuses(posts: DataFrame, group_cols: list[str], name: str) -> DataFrame:
    return posts.groupBy(group_cols).agg(F.sum("copies").alias(name))
