"""Keyword tracking: compute the top hashtags per second among statuses that match tracked keywords."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tagtide.analytics.reports import vote_lines
from tagtide.functions.aggregates import sum_columns
from tagtide.functions.clock import MICROS_PER_SECOND, slot_start
from tagtide.operators.occurrences import explode_tags
from tagtide.operators.ranking import top_tags
from tagtide.operators.tracks import (
    INLINE_CHARACTERS,
    is_tracked,
    match_by_join,
    match_inline,
    small_tracks,
)
from tagtide.operators.windows import Sliding
from tagtide.sources.inbox import KAFKA_SCHEME
from tagtide.streaming.arrival import (
    with_arrival_watermark,
    clear_text_unless,
    window_column,
    with_window_bounds,
)
from tagtide.streaming.reporting import make_reporting_sink
from tagtide.streaming.runtime import MicroBatch, start

ONE_SECOND_WINDOW = Sliding(length=1, step=1)
TOP_TAGS = 3
DEFAULT_TOPIC = "Hashtag"


def topic_messages(volumes: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Build one message per ``window_start`` and top tag, with a null key and the tag as its value.

    Messages for the same second stay in one partition, sorted by ascending rank.
    """
    return (
        top_tags(volumes, ["window_start"], ["volume"], TOP_TAGS)
        .sortWithinPartitions("window_start", "rank")
        .select(
            "window_start",
            "rank",
            lit(topic).alias("topic"),
            lit(None).cast("string").alias("key"),
            col("tag").alias("value"),
            "total_tags",
        )
    )


def start_topic_publisher(
    statuses: DataFrame,
    output: str,
    checkpoint: str,
    keywords: Iterable[str],
    topic: str = DEFAULT_TOPIC,
    every: str | None = None,
    report: str | None = None,
) -> StreamingQuery:
    """Publish each second's top tags among the statuses that match any of ``keywords``.

    ``output`` is either a directory (exactly-once delivery) or ``kafka://host:port`` (at-least-once
    delivery; requires Spark's Kafka connector). ``report`` receives one line for every second from the
    first status onwards, including seconds with no matches.
    """
    tracked = clear_text_unless(statuses, is_tracked(keywords))
    volumes = (
        explode_tags(with_arrival_watermark(tracked), keep_untagged=True)
        .groupBy(window_column(ONE_SECOND_WINDOW), "tag")
        .agg(count("*").alias("volume"))
    )

    def write_messages(batch: MicroBatch, messages: DataFrame) -> None:
        if output.startswith(KAFKA_SCHEME):
            messages.write.save(
                format="kafka",
                **{"kafka.bootstrap.servers": output.removeprefix(KAFKA_SCHEME)}
            )
        else:
            batch.publish(messages, output)

    rank = partial(topic_messages, topic=topic)
    render = partial(vote_lines, length=ONE_SECOND_WINDOW.length)
    return start(
        with_window_bounds(volumes),
        make_reporting_sink(ONE_SECOND_WINDOW, rank, write_messages, render, report),
        checkpoint,
        every,
    )


def start_track_boards(
    statuses: DataFrame,
    output: str,
    checkpoint: str,
    keywords: DataFrame,
    every: str | None = None,
    inline_characters: int = INLINE_CHARACTERS,
) -> StreamingQuery:
    """Publish each second's top tags for every track in a keyword table, in a single pass over the stream.

    The state between batches holds only the volumes of open windows, regardless of the matching strategy.
    The keyword table can therefore change, to any size, between runs that share a checkpoint.
    """
    group_keys = ["track_name", "window_start"]
    pane = col("pane")
    inline_tracks = small_tracks(keywords, inline_characters)

    def process_batch(batch: MicroBatch) -> None:
        first_pane, end_pane = (
            micros // MICROS_PER_SECOND for micros in batch.completed_span()
        )
        tagged = batch.rows.filter(col("text").contains("#"))
        matched = (
            match_by_join(tagged, keywords)
            if inline_tracks is None
            else match_inline(tagged, inline_tracks)
        )
        new_volumes = explode_tags(matched).select(
            ONE_SECOND_WINDOW.pane("received_at"),
            "track_name",
            "tag",
            lit(1).cast("long").alias("volume"),
        )
        unpublished = (
            batch.kept("volumes", new_volumes.schema)
            .union(new_volumes)
            .filter(pane >= first_pane)
        )
        volumes = batch.keep(
            "volumes",
            unpublished.groupBy(pane, "track_name", "tag").agg(*sum_columns("volume")),
        )
        closed_volumes = volumes.filter(pane < end_pane).withColumn(
            "window_start", slot_start(pane, ONE_SECOND_WINDOW.step)
        )
        leaderboards = top_tags(
            closed_volumes, group_keys, ["volume"], TOP_TAGS
        ).withColumnRenamed("score", "volume")
        batch.publish(
            leaderboards.select(*group_keys, "rank", "tag", "volume", "total_tags"),
            output,
        )

    return start(
        statuses.select("received_at", "text"), process_batch, checkpoint, every
    )
