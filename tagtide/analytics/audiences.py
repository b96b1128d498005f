"""Hashtag audience analytics: account profiles, author concentration, campaigns, audience overlap and votes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    getbit,
    lit,
    lower,
    max_by,
    posexplode_outer,
    struct,
    zeroifnull,
)

from tagtide.functions.aggregates import argmax, sum_columns
from tagtide.functions.clock import MINUTE
from tagtide.functions.text import extract_hashtags, extract_reposted_account
from tagtide.operators.load import count_account_arrivals, compute_trailing_load
from tagtide.operators.occurrences import explode_tags, with_tag_set
from tagtide.operators.ranking import global_top_k
from tagtide.operators.skew import lookup
from tagtide.operators.tracks import is_tracked
from tagtide.sources.scratch import materialize

_MASK_BITS = 64


def _filter_named_accounts(statuses: DataFrame) -> DataFrame:
    return statuses.filter(col("screen_name").isNotNull())


def build_account_profiles(statuses: DataFrame) -> DataFrame:
    """Return each account's status counts, tag counts, most used tag and peak 60-second load."""
    position = col("position")
    account_tag_counts = (
        _filter_named_accounts(statuses)
        .select(
            "screen_name", posexplode_outer(extract_hashtags()).alias("position", "tag")
        )
        .groupBy("screen_name", "tag")
        .agg(
            count_if(zeroifnull(position) == 0).alias("n_statuses"),
            count_if(position == 0).alias("n_tagged"),
            count("tag").alias("volume"),
        )
    )
    account_stats = account_tag_counts.groupBy("screen_name").agg(
        *sum_columns("n_statuses", "n_tagged", "volume"),
        count("tag").alias("n_distinct_tags"),
        argmax("tag", "volume").alias("top_tag"),
    )
    loads = compute_trailing_load(count_account_arrivals(statuses), MINUTE)
    return account_stats.join(
        loads.groupBy("screen_name").agg(F.max("load").alias("peak_60s")), "screen_name"
    )


def compute_author_concentration(statuses: DataFrame) -> DataFrame:
    """Compute the top account's share and the Herfindahl index (sum of squared shares; 1 = one account) per tag."""
    use_count, volume = col("uses"), F.sum("uses")
    return (
        explode_tags(_filter_named_accounts(statuses))
        .groupBy("tag", "screen_name")
        .agg(count("*").alias("uses"))
        .groupBy("tag")
        .agg(
            volume.alias("volume"),
            count("*").alias("n_users"),
            argmax("screen_name", "uses").alias("top_user"),
            (F.max(use_count) / volume).alias("top_share"),
            (F.sum(F.pow(use_count, 2)) / F.pow(volume, 2)).alias("concentration"),
        )
    )


def detect_tag_campaigns(
    statuses: DataFrame, min_tags: int = 3, min_users: int = 3
) -> DataFrame:
    """Find identical tag sets posted by at least ``min_users`` accounts, ignoring tag order."""
    return (
        with_tag_set(statuses, min_tags)
        .groupBy(array_join("tags", " ").alias("chain"), F.size("tags").alias("n_tags"))
        .agg(
            count_distinct("screen_name").alias("n_users"),
            count_distinct("status_id").alias("n_statuses"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(col("n_users") >= min_users)
    )


def compute_audience_overlap(statuses: DataFrame, size: int = 50) -> DataFrame:
    """Compute shared account counts and Jaccard similarity for each pair of the top ``size`` tags by audience.

    Each top tag is assigned one bit. Accounts are encoded as bitmasks of the tags they used and counted
    per distinct mask, so pairs are only generated among ``size`` bits.
    """
    if size > _MASK_BITS:
        raise ValueError(f"at most {_MASK_BITS} tags can be compared at once")
    tag_users = materialize(
        explode_tags(_filter_named_accounts(statuses))
        .select("tag", "screen_name")
        .distinct(),
        "audiences",
    )
    audience_sizes = tag_users.groupBy("tag").agg(count("*").alias("users"))
    top_tags = materialize(
        global_top_k(audience_sizes, "users", size).select(
            "tag", "users", (col("rank") - 1).alias("bit")
        ),
        "leaders",
    )
    mask_counts = (
        tag_users.join(broadcast(top_tags), "tag")
        .groupBy("screen_name")
        .agg(bit_or(expr("shiftleft(1L, bit)")).alias("mask"))
        .groupBy("mask")
        .count()
    )
    overlap_counts = (
        mask_counts.withColumn(
            "bits",
            F.filter(lit(list(range(size))), lambda bit: getbit("mask", bit) == 1),
        )
        .withColumn("bit_a", explode("bits"))
        .withColumn("bit_b", explode("bits"))
        .groupBy("bit_a", "bit_b")
        .agg(F.sum("count").alias("n_shared"))
    )
    tag_pairs = (
        top_tags.agg(collect_list(struct(*top_tags.columns)).alias("leaders"))
        .withColumn("a", explode("leaders"))
        .withColumn("b", explode("leaders"))
        .select(
            *[
                col(side)[name].alias(f"{name}_{side}")
                for name in top_tags.columns
                for side in "ab"
            ]
        )
        .filter(col("tag_a") < col("tag_b"))
    )
    return (
        tag_pairs.join(overlap_counts, ["bit_a", "bit_b"], "left")
        .select(
            "tag_a",
            "tag_b",
            "users_a",
            "users_b",
            zeroifnull("n_shared").alias("n_shared"),
        )
        .withColumn(
            "jaccard",
            col("n_shared") / (col("users_a") + col("users_b") - col("n_shared")),
        )
    )


def count_votes(
    statuses: DataFrame, keywords: Iterable[str], ballot_prefix: str = "#vote"
) -> DataFrame:
    """Count hashtag votes in statuses that contain any of ``keywords``.

    A ballot is a lowercased tag that starts with ``ballot_prefix``. ``mentions`` counts every occurrence,
    while ``votes`` counts only each account's latest ballot.
    """
    sort_key = struct("received_at", "status_id", "tag_no")
    ballots = materialize(
        explode_tags(_filter_named_accounts(statuses).filter(is_tracked(keywords)))
        .withColumn("ballot", lower("tag"))
        .filter(col("ballot").startswith(ballot_prefix.lower()))
        .groupBy("screen_name", "ballot")
        .agg(count("*").alias("mentions"), F.max(sort_key).alias("cast")),
        "ballots",
    )
    latest_ballots = ballots.groupBy("screen_name").agg(
        max_by("ballot", "cast").alias("ballot")
    )
    vote_counts = latest_ballots.groupBy("ballot").agg(count("*").alias("votes"))
    n_voters = ballots.agg(count_distinct("screen_name")).scalar()
    return (
        ballots.groupBy("ballot")
        .agg(*sum_columns("mentions"))
        .join(vote_counts, "ballot", "left")
        .withColumn("votes", zeroifnull("votes"))
        .withColumn("vote_share", col("votes") / n_voters)
    )


def compute_repost_shares(statuses: DataFrame) -> DataFrame:
    """Compute each tag's repost count, repost share and most reposted account."""
    reposts = col("reposts")
    source_counts = (
        with_tag_set(statuses)
        .select(extract_reposted_account().alias("source"), "tags")
        .withColumn("tag", explode("tags"))
        .groupBy("tag", "source")
        .agg(count("*").alias("n_statuses"), count("source").alias("reposts"))
    )
    return source_counts.groupBy("tag").agg(
        *sum_columns("n_statuses"),
        F.sum(reposts).alias("n_reposts"),
        (F.sum(reposts) / F.sum("n_statuses")).alias("repost_share"),
        argmax("source", "reposts").alias("top_source"),
    )


def compute_deletion_shares(
    statuses: DataFrame, deletion_notices: DataFrame
) -> DataFrame:
    """Count each tag's distinct statuses and how many were deleted by their authors, regardless of deletion time."""
    status_tags = explode_tags(statuses).select("status_id", "tag").distinct()
    deleted_ids = deletion_notices.select(
        "status_id", lit(True).alias("withdrawn")
    ).distinct()
    return (
        lookup(status_tags, deleted_ids, ["status_id"], "left")
        .groupBy("tag")
        .agg(count("*").alias("n_statuses"), count("withdrawn").alias("n_withdrawn"))
        .withColumn("withdrawn_share", col("n_withdrawn") / col("n_statuses"))
    )
