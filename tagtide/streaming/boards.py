"""Streaming leaderboards over sliding arrival-time windows. Each window is published once, when it closes."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from tagtide.analytics.boards import (
    BOARD_SIZE,
    BOARD_WINDOW,
    BOARDS,
    compute_audience_runs,
    compute_gain_runs,
    rank_gains,
)
from tagtide.analytics.reports import board_lines
from tagtide.functions.aggregates import sum_columns
from tagtide.operators.occurrences import explode_tags
from tagtide.operators.ranking import top_tags
from tagtide.operators.runs import clip
from tagtide.operators.standings import top_per_window
from tagtide.operators.windows import Sliding
from tagtide.sources.feed import parse_feed
from tagtide.streaming.arrival import (
    with_arrival_watermark,
    clear_text_unless,
    window_column,
    with_window_bounds,
)
from tagtide.streaming.reporting import make_reporting_sink
from tagtide.streaming.runtime import MicroBatch, start
from tagtide.streaming.sliding import aggregate_closed_windows, start_from_panes

_WINDOW_BOUND_COLUMNS = ["window_start", "window_end"]
_BOARD_ENTRY_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, rank int, tag string"
)


def start_trend_boards(
    statuses: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
    report: str | None = None,
    window: Sliding = BOARD_WINDOW,
) -> StreamingQuery:
    """Publish the volume, users and activeness leaderboards, plus a text version to ``report`` if given.

    The state holds one row per pane, tag and account rather than a set of accounts, so the users of a
    hot tag are spread across all partitions. Windows are aggregated from closed pane totals and ranked
    in the same task, so the rows per window and tag are neither shuffled nor kept in the state store.
    """
    screen_name = when(col("tag").isNotNull(), col("screen_name")).alias("screen_name")
    user_tag_counts = (
        explode_tags(with_arrival_watermark(statuses), keep_untagged=True)
        .groupBy(window_column(window.panes), "tag", screen_name)
        .agg(count("*").alias("volume"), F.sum("n_tags").alias("activeness"))
    )

    def rank_tags(closed_windows: DataFrame) -> DataFrame:
        return (
            top_tags(closed_windows, ["window"], BOARDS, BOARD_SIZE)
            .select(*window.bounds(), "*")
            .drop("window")
        )

    def publish_boards(batch: MicroBatch, boards: DataFrame) -> None:
        batch.publish(boards, output)

    sink = make_reporting_sink(
        window,
        rank_tags,
        publish_boards,
        partial(board_lines, length=window.length),
        report,
    )

    def process_batch(batch: MicroBatch) -> None:
        by_pane_and_tag = batch.rows.groupBy(window.pane("window_start"), "tag")
        panes = by_pane_and_tag.agg(
            *sum_columns("volume", "activeness"), count("screen_name").alias("users")
        )
        sink(
            replace(batch, rows=aggregate_closed_windows(batch, panes, window, BOARDS))
        )

    return start(with_window_bounds(user_tag_counts), process_batch, checkpoint, every)


def start_volume_board(
    statuses: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
    window: Sliding = BOARD_WINDOW,
) -> StreamingQuery:
    """Publish just the volume leaderboard. Requires only the ``received_at`` and ``text`` columns."""
    volumes = (
        explode_tags(with_arrival_watermark(statuses))
        .groupBy(window_column(window.panes), "tag")
        .agg(count("*").alias("volume"))
        .groupBy(window_column(window, "window"), "tag")
        .agg(*sum_columns("volume"))
    )

    def process_batch(batch: MicroBatch) -> None:
        board = top_tags(
            batch.rows, _WINDOW_BOUND_COLUMNS, ["volume"], BOARD_SIZE
        ).withColumnRenamed("score", "volume")
        batch.publish(
            board.select(*_WINDOW_BOUND_COLUMNS, "rank", "tag", "volume", "total_tags"),
            output,
        )

    return start(with_window_bounds(volumes), process_batch, checkpoint, every)


def start_feed_board(
    messages: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Publish the volume leaderboard from the raw feed, counting any JSON object with a string ``text``."""
    return start_volume_board(
        parse_feed(messages).select("received_at", "text"), output, checkpoint, every
    )


def start_distinct_users_board(
    statuses: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
    window: Sliding = BOARD_WINDOW,
) -> StreamingQuery:
    """Publish the top tags by distinct non-null screen names, so a single account cannot inflate the ranking."""
    watermarked = with_arrival_watermark(
        clear_text_unless(statuses, col("screen_name").isNotNull())
    )
    user_tag_counts = (
        explode_tags(watermarked)
        .groupBy(window_column(window.panes), "tag", "screen_name")
        .count()
    )

    def build_board(panes: DataFrame, first_window: int, last_window: int) -> DataFrame:
        audience_runs = clip(
            compute_audience_runs(panes, window.span), first_window, last_window
        )
        ranked = top_per_window(audience_runs, ["n_users"], BOARD_SIZE)
        return ranked.select(*window.bounds(), "rank", "tag", "n_users")

    return start_from_panes(
        watermarked,
        user_tag_counts,
        window,
        build_board,
        schema=f"{_BOARD_ENTRY_SCHEMA}, n_users bigint",
        reach=window.span,
        output=output,
        checkpoint=checkpoint,
        every=every,
    )


def start_velocity_board(
    statuses: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
    window: Sliding = BOARD_WINDOW,
) -> StreamingQuery:
    """Publish the top tags by volume gain over the previous window, a leading indicator for the volume leaderboard."""
    watermarked = with_arrival_watermark(statuses)
    by_pane_and_tag = explode_tags(watermarked).groupBy(
        window_column(window.panes), "tag"
    )

    def build_board(panes: DataFrame, first_window: int, last_window: int) -> DataFrame:
        return rank_gains(
            clip(compute_gain_runs(panes, window), first_window, last_window), window
        )

    return start_from_panes(
        watermarked,
        by_pane_and_tag.agg(count("*").alias("volume")),
        window,
        build_board,
        schema=f"{_BOARD_ENTRY_SCHEMA}, volume bigint, previous_volume bigint, gain bigint",
        reach=2 * window.span,
        output=output,
        checkpoint=checkpoint,
        every=every,
    )
