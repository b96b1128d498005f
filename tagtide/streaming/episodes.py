"""Sessionize hashtag usage into episodes, which end after an inactivity gap (one minute by default)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    session_window,
)
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.aggregates import sum_columns
from tagtide.functions.clock import MINUTE, slot_index
from tagtide.operators.occurrences import explode_tags, with_tags
from tagtide.operators.skew import lookup
from tagtide.sources import files
from tagtide.streaming.arrival import with_arrival_watermark
from tagtide.streaming.ledger import ChangeLog
from tagtide.streaming.runtime import MicroBatch, setting, start

_MERGE_BEFORE_SHUFFLE_SETTING = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)
_EPISODE_KEY = ["tag", "first_received_at"]
_USES_SCHEMA = (
    "tag string, screen_name string, slot long, n long, first_received_at timestamp_ntz"
)


def start_tag_episodes(
    statuses: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
    gap: int = MINUTE,
) -> StreamingQuery:
    """Publish each closed episode with its volume and exact distinct account count.

    Episodes are computed with session windows. Accounts are excluded from the session state, because a
    continuously active tag would accumulate millions of them in one row. Instead, a change log tracks uses
    per slot of ``gap`` seconds. Two episodes of the same tag can never share a slot.

    When an episode closes, its uses are retracted with negative counts, so compaction leaves only open
    episodes. Each retraction carries its episode key, and distinct accounts are counted from those rows.
    """
    sessions = (
        explode_tags(with_arrival_watermark(statuses))
        .groupBy("tag", session_window("arrived", f"{gap} seconds"))
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            count("*").alias("volume"),
        )
        .drop("session_window")
    )
    tagged = with_tags(
        statuses.filter(col("text").contains("#") & col("screen_name").isNotNull())
    )
    posts = tagged.select(
        "tags", "screen_name", slot_index("received_at", gap).alias("slot")
    )
    uses_log = ChangeLog(
        statuses.sparkSession,
        f"{checkpoint}/uses",
        _USES_SCHEMA,
        lambda uses: _aggregate_uses(uses).filter("n <> 0"),
    )

    def process_batch(batch: MicroBatch) -> None:
        # Sessions and posts are written to separate files, so each filter can skip files using Parquet statistics.
        batch_df = batch.hold(batch.rows)
        closed_episodes = batch_df.filter(col("tag").isNotNull()).select(
            sessions.columns
        )
        new_uses = batch_df.filter(col("slot").isNotNull()).select(
            explode("tags").alias("tag"),
            "screen_name",
            "slot",
            lit(1).cast("long").alias("n"),
        )
        first_slot, last_slot = closed_episodes.agg(
            slot_index(F.min("first_received_at"), gap),
            slot_index(F.max("last_received_at"), gap),
        ).first()
        if first_slot is None:
            closed_episodes = files.empty_dataframe(batch.spark, closed_episodes.schema)

        previous_uses = (
            uses_log.before(batch.number).filter("n <> 0").select(new_uses.columns)
        )
        closed_uses = _join_uses_to_episodes(
            closed_episodes,
            previous_uses.union(new_uses).filter(
                col("slot").between(first_slot, last_slot)
            ),
            gap,
        )
        changes = new_uses.unionByName(
            closed_uses.withColumn("n", -col("n")), allowMissingColumns=True
        )
        retractions = uses_log.add_and_read(
            batch.number, _aggregate_uses(changes)
        ).filter(col("first_received_at").isNotNull())
        user_counts = retractions.groupBy(_EPISODE_KEY).agg(
            count_distinct("screen_name").alias("n_users")
        )
        batch.publish(
            closed_episodes.join(user_counts, _EPISODE_KEY, "left").fillna(
                0, ["n_users"]
            ),
            output,
        )

    with setting(statuses.sparkSession, _MERGE_BEFORE_SHUFFLE_SETTING, True):
        return start(
            sessions.unionByName(posts, allowMissingColumns=True),
            process_batch,
            checkpoint,
            every,
        )


def _join_uses_to_episodes(episodes: DataFrame, uses: DataFrame, gap: int) -> DataFrame:
    """Return the uses that fall within ``episodes``, each with its episode's ``first_received_at``."""
    first_slot = slot_index("first_received_at", gap)
    last_slot = slot_index("last_received_at", gap)
    episode_slots = episodes.select(
        *_EPISODE_KEY, explode(sequence(first_slot, last_slot)).alias("slot")
    )
    return lookup(uses, episode_slots, ["tag", "slot"])


def _aggregate_uses(uses: DataFrame) -> DataFrame:
    """Aggregate to one row per tag, account and slot, sorting partitions by slot for Parquet data skipping."""
    episode_start = F.max("first_received_at").alias("first_received_at")
    return (
        uses.groupBy("tag", "screen_name", "slot")
        .agg(*sum_columns("n"), episode_start)
        .sortWithinPartitions("slot")
    )
