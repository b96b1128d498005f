"""Suggest hashtags for a status based on its words.

A tag's score is its overall popularity plus the sum of the evidence from each word in the status.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from tagtide.functions.text import tag_count, word_set
from tagtide.operators.occurrences import with_tag_set
from tagtide.operators.ranking import top_k, global_top_k
from tagtide.operators.skew import explode_pairs, lookup, get_shuffle_partitions
from tagtide.sources.scratch import materialize, short_lived_shuffles

# Sentinel for "any word" or "any tag"; real words and tags are never empty.
_ANY = ""
_DOUBT = 1.3
_SMOOTHING = 5
_MIN_EVIDENCE = 0.02
_CANDIDATES_PER_TASK = 500_000


def learn_associations(statuses: DataFrame, size: int = 3) -> DataFrame:
    """Build the association model: the word's ``evidence`` and the tag's ``popularity`` per ``word`` and ``tag``.

    Evidence is the increase in a tag's probability given the word, minus a margin for sampling noise; values
    below ``_MIN_EVIDENCE`` are dropped. A tag without evidence is ranked by popularity alone, so including
    the ``size`` most popular tags under the empty word makes the top-k result exact over all tags.
    """
    word = col("word")
    tag = col("tag")
    pair_count = col("count")
    posts = with_tag_set(statuses).select(
        array_append(word_set(), _ANY).alias("word"),
        array_append("tags", _ANY).alias("tag"),
    )
    pairs = explode_pairs(posts.groupBy(word, tag).count(), "word", "tag")
    counts = materialize(
        pairs.groupBy(word, tag).agg(F.sum(pair_count).alias("count")),
        "word-tag-counts",
    )
    n_tagged = counts.filter((word == _ANY) & (tag == _ANY)).select(pair_count).scalar()
    tags = counts.filter((word == _ANY) & (tag != _ANY)).select(
        tag, (pair_count / n_tagged).alias("popularity")
    )
    words = counts.filter((word != _ANY) & (tag == _ANY)).select(
        word, pair_count.alias("with_word")
    )
    excess_count = (
        pair_count - _DOUBT * sqrt(pair_count) - col("with_word") * col("popularity")
    )
    significant_pairs = (
        lookup(counts.filter(pair_count > _DOUBT**2), words, ["word"])
        .transform(lookup, tags, ["tag"])
        .select(
            word,
            tag,
            (excess_count / (col("with_word") + _SMOOTHING)).alias("evidence"),
            "popularity",
        )
        .filter(col("evidence") >= _MIN_EVIDENCE)
    )
    popular_tags = global_top_k(tags, "popularity", size).select(
        lit(_ANY), tag, lit(0.0), "popularity"
    )
    return materialize(significant_pairs.union(popular_tags), "associations")


def suggest_tags(
    statuses: DataFrame, associations: DataFrame, size: int = 3
) -> DataFrame:
    """Return the top ``size`` tags, best first, for each delivery with at least one word. Existing tags are ignored."""
    delivery_cols = ["status_id", "received_at", "has_tag"]
    key_cols = ["status_id", "received_at"]
    n_partitions = max(
        get_shuffle_partitions(statuses),
        _estimate_candidate_count(statuses, associations) // _CANDIDATES_PER_TASK + 1,
    )
    words = (
        statuses.repartition(n_partitions, *key_cols)
        .groupBy(key_cols)
        .agg(any_value("text").alias("text"))
        .withColumn("has_tag", tag_count() > 0)
        .withColumn("words", explode(array(word_set())))
        .filter(F.size("words") > 0)
        .select(*delivery_cols, explode(array_append("words", _ANY)).alias("word"))
    )
    scores = (
        lookup(words, associations, ["word"], "left")
        .filter(col("tag").isNotNull() | (col("word") == _ANY))
        # Spark skips this shuffle if the model was broadcast, since the rows are already partitioned by this key.
        .repartition(n_partitions, *key_cols)
        .groupBy(*delivery_cols, "tag")
        .agg(F.round(F.max("popularity") + F.sum("evidence"), 9).alias("score"))
    )
    ranked_tag = when(col("tag").isNotNull(), struct("rank", "tag"))
    top_tags = top_k(scores, delivery_cols, "score", size).groupBy(delivery_cols)
    return top_tags.agg(
        sort_array(collect_list(ranked_tag))["tag"].alias("suggestions")
    )


def _estimate_candidate_count(statuses: DataFrame, associations: DataFrame) -> int:
    """Return an upper bound on the rows from joining status words to the model. Scoring memory grows with this."""
    words = (
        statuses.select(explode(array_append(word_set(), _ANY)).alias("word"))
        .groupBy("word")
        .count()
    )
    with short_lived_shuffles(statuses.sparkSession):
        return associations.join(words, "word").agg(F.sum("count")).first()[0] or 0


def suggest_for_new_statuses(
    archived: DataFrame, statuses: DataFrame, size: int = 3
) -> DataFrame:
    """Train on ``archived`` only and suggest tags for the ``statuses`` that are not in it."""
    new_statuses = lookup(
        statuses, archived.select("status_id").distinct(), ["status_id"], "anti"
    )
    return suggest_tags(new_statuses, learn_associations(archived, size), size)
