"""Track stories over a stream. See ``tagtide.graph.stories`` for the definition of a story."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.text import tag_set
from tagtide.graph.stories import (
    EVENTS_SCHEMA,
    StoryRules,
    find_cluster_members,
    track_clusters,
    count_tags_per_slot,
)
from tagtide.operators.skew import lookup
from tagtide.operators.windows import Sliding
from tagtide.sources import files
from tagtide.streaming.arrival import last_pane, with_arrival_watermark, window_column
from tagtide.streaming.runtime import MicroBatch, start


def start_story_tracking(
    statuses: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
    rules: StoryRules = StoryRules(),
) -> StreamingQuery:
    """Publish all story events for each slot once the slot has closed.

    The state between batches holds the baseline tag counts and the clusters of the last slot.
    """
    slot_window = Sliding(rules.slot_seconds, rules.slot_seconds)
    tag_set_counts = (
        with_arrival_watermark(statuses)
        .groupBy(window_column(slot_window), tag_set().alias("tags"))
        .agg(count("*").alias("n_statuses"))
        .select(last_pane(slot_window).alias("slot"), "tags", "n_statuses")
    )

    def process_batch(batch: MicroBatch) -> None:
        tag_sets = batch.hold(batch.rows)
        slot = col("slot")
        first_slot, last_slot = tag_sets.agg(F.min(slot), F.max(slot)).first()
        if first_slot is None:
            batch.publish(files.empty_dataframe(batch.spark, EVENTS_SCHEMA), output)
            return
        new_counts = count_tags_per_slot(tag_sets)
        baseline_counts = batch.kept("counts", new_counts.schema).filter(
            slot >= first_slot - rules.baseline_slots
        )
        clusters = find_cluster_members(
            tag_sets, batch.keep("counts", baseline_counts.union(new_counts)), rules
        )
        active_clusters = batch.kept("alive", clusters.schema)
        events, members = track_clusters(active_clusters.union(clusters), rules)
        batch.keep("alive", members.filter(slot == last_slot))
        new_events = lookup(
            events.filter(slot <= last_slot),
            active_clusters.select(slot).distinct(),
            ["slot"],
            "anti",
        )
        batch.publish(new_events.drop("slot"), output)

    return start(tag_set_counts, process_batch, checkpoint, every)
