"""Match reposts to the source statuses they quote.

A repost has the form ``RT @name: quote``. Its source is the latest status received before it from that account
whose text matches the quote, exactly or by prefix if the quote ends in an ellipsis. Matching is an as-of join
over one timeline per account and text. It never generates all status-repost pairs, so it stays cheap even for
a text that is posted and reposted a million times.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    left,
    regexp_extract,
    sha2,
    struct,
    unhex,
    when,
)

from tagtide.operators.running import with_preceding_max, with_preceding_sum
from tagtide.operators.skew import lookup
from tagtide.sources.scratch import materialize

_REPOST_PATTERN = r"(?s)\ART @([^ :]+): (.*)"
_WHOLE_TEXT = -1


def repost_cascades(statuses: DataFrame) -> DataFrame:
    """Return each reposted status with its direct repost count, distinct account count and repost times.

    ``half_time`` is when half of the reposts had arrived. Statuses are deduplicated to their first delivery.
    """
    reposts = materialize(match_reposts_to_sources(statuses), "reposts")
    totals = reposts.groupBy("source").agg(
        count("*").alias("n_reposts"),
        count_distinct("screen_name").alias("n_users"),
        F.min("quoted").alias("screen_name"),
    )
    received_at = col("received_at")
    arrival_counts = materialize(
        reposts.groupBy("source", received_at).count(), "instants"
    )
    running_counts = with_preceding_sum(
        arrival_counts, "received_at", col("count"), "earlier", group=["source"]
    )
    return (
        lookup(running_counts, totals, ["source"])
        .groupBy("source", "screen_name", "n_reposts", "n_users")
        .agg(
            F.min(received_at).alias("first_repost_at"),
            F.min(when(expr("2 * (earlier + count) >= n_reposts"), received_at)).alias(
                "half_time"
            ),
            F.max(received_at).alias("last_repost_at"),
        )
        .selectExpr(
            *(
                "source.status_id",
                "screen_name",
                "source.received_at",
                "n_reposts",
                "n_users",
            ),
            *("first_repost_at", "half_time", "last_repost_at"),
        )
    )


def match_reposts_to_sources(statuses: DataFrame) -> DataFrame:
    """Return each matched repost's ``screen_name``, ``received_at``, ``quoted`` account and ``source`` status."""
    delivery = struct("received_at", "screen_name", "text")
    first_deliveries = (
        statuses.groupBy("status_id")
        .agg(F.min(delivery).alias("first"))
        .select("status_id", "first.*")
    )
    posts = materialize(first_deliveries, "first-deliveries")
    quote = regexp_extract("text", _REPOST_PATTERN, 2)
    length = col("length")
    reposts = (
        posts.filter(col("text").rlike(_REPOST_PATTERN))
        .withColumn("quoted", regexp_extract("text", _REPOST_PATTERN, 1))
        .withColumn(
            "length",
            when(quote.endswith("…"), F.length(quote) - 1).otherwise(_WHOLE_TEXT),
        )
        .select(
            "screen_name",
            "received_at",
            "quoted",
            length,
            _hash_account_text("quoted", quote),
        )
    )
    reposts = materialize(reposts, "quotes")

    quote_lengths = reposts.groupBy(col("quoted").alias("screen_name")).agg(
        collect_set(length).alias("lengths")
    )
    candidate_struct = struct("received_at", "status_id").alias("offer")
    candidates = (
        lookup(posts, quote_lengths, ["screen_name"])
        .withColumn("length", explode("lengths"))
        .filter(length <= F.length("text"))
        .select(
            "received_at",
            _hash_account_text("screen_name", col("text")),
            candidate_struct,
        )
        .transform(lookup, reposts.select("wording").distinct(), ["wording"], "semi")
    )
    join_keys = ["wording", "received_at"]
    timeline = candidates.unionByName(
        reposts.select(join_keys), allowMissingColumns=True
    ).groupBy(join_keys)
    timeline = materialize(timeline.agg(F.max("offer").alias("offer")), "timeline")
    sources = with_preceding_max(
        timeline, "received_at", col("offer"), "source", group=["wording"]
    )
    matched_reposts = lookup(
        reposts, sources.filter(col("source").isNotNull()), join_keys
    )
    return matched_reposts.select("screen_name", "received_at", "quoted", "source")


def _hash_account_text(account_col: str, text: Column) -> Column:
    """Hash the account and ``text`` into a join key, truncating to the ``length`` column unless it is ``_WHOLE_TEXT``."""
    length = col("length")
    match_text = when(length == _WHOLE_TEXT, text).otherwise(left(text, length))
    return unhex(sha2(concat_ws(" ", account_col, length, match_text), 256)).alias(
        "wording"
    )
