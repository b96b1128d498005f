"""Shortest-path distances from the most used hashtag, by breadth-first search."""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, lit, size, sort_array

from tagtide.functions.aggregates import argmax
from tagtide.functions.text import extract_hashtags
from tagtide.graph.links import explode_memberships
from tagtide.operators.skew import lookup
from tagtide.sources.scratch import IterationCheckpointer, materialize, work_dir

_VISITED_SCHEMA = "tag string, hops int, via_tag string"


def compute_hops_from_top_tag(statuses: DataFrame) -> DataFrame:
    """Return each tag's minimum ``hops`` from the most used tag, or null if it is unreachable.

    ``via_tag`` is the lexicographically smallest neighbour that is one hop closer. The search goes from
    tags to the sets containing them, then to the other members of those sets. Visited tags are removed
    from the sets at each level, so the long tail of iterations reads very little data.
    """
    spark = statuses.sparkSession
    tag_lists = materialize(
        statuses.groupBy(sort_array(extract_hashtags()).alias("tags")).count(),
        "tag-lists",
    )
    volumes = (
        tag_lists.withColumn("tag", explode("tags"))
        .groupBy("tag")
        .agg(F.sum("count").alias("volume"))
    )
    tag_sets = tag_lists.select(array_distinct("tags").alias("tags")).filter(
        size("tags") > 1
    )

    visited_dir = work_dir(spark, "reached")
    checkpointer = IterationCheckpointer(spark, "unreached")
    memberships = checkpointer.save(
        explode_memberships(tag_sets).select("set_id", "tag")
    )
    discovered = volumes.agg(
        argmax("tag", "volume").alias("tag"), lit(None).cast("string").alias("via_tag")
    )
    for hops in itertools.count():
        discovered.write.parquet(f"{visited_dir}/hops={hops}")
        frontier = spark.read.schema("tag string").parquet(f"{visited_dir}/hops={hops}")
        if frontier.isEmpty():
            break
        memberships = checkpointer.save(_expand_frontier(memberships, frontier))
        discovered = (
            memberships.dropna(subset="via_tag")
            .groupBy("tag")
            .agg(F.min("via_tag").alias("via_tag"))
        )
    distances = spark.read.schema(_VISITED_SCHEMA).parquet(visited_dir)
    return volumes.join(distances, "tag", "left").select("tag", "hops", "via_tag")


def _expand_frontier(memberships: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the memberships of non-frontier tags, with each set's minimum frontier tag as ``via_tag``."""
    flagged = lookup(
        memberships, frontier.withColumn("at_frontier", col("tag")), ["tag"], "left"
    )
    return (
        flagged.withColumn(
            "via_tag", F.min("at_frontier").over(Window.partitionBy("set_id"))
        )
        .filter(col("at_frontier").isNull())
        .select("set_id", "tag", "via_tag")
    )
