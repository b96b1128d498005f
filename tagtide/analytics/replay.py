"""Replay of archived statuses in creation-time order.

A replay advances one *tick* per distinct creation time, so gaps in the archive are skipped. The window
at tick ``t`` covers the last ``window_ticks`` ticks, and windows keep sliding past the final tick until
they are empty. Statuses with a null creation time are excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    format_string,
    lit,
)

from tagtide.analytics.boards import BOARD_SIZE
from tagtide.analytics.reports import COUNT_LINE
from tagtide.functions.clock import MICROS_PER_SECOND, floor_div, micros_between
from tagtide.functions.text import extract_hashtags
from tagtide.operators.occurrences import count_tags
from tagtide.operators.ranking import global_top_k
from tagtide.operators.running import with_preceding_max, with_preceding_sum
from tagtide.operators.runs import sliding_sums
from tagtide.operators.skew import lookup
from tagtide.operators.standings import rank_windows, top_per_window
from tagtide.sources.scratch import materialize

REPLAY_TICKS = 10


def _filter_dated(statuses: DataFrame) -> DataFrame:
    return statuses.filter(col("created_at").isNotNull())


def build_tick_table(statuses: DataFrame) -> DataFrame:
    """Assign a 1-based ``tick`` to each distinct ``created_at``. Reads no other column."""
    times = materialize(
        _filter_dated(statuses).select("created_at").distinct(), "times"
    )
    numbered = with_preceding_sum(times, "created_at", lit(1), "earlier")
    return numbered.select("created_at", (col("earlier") + 1).alias("tick"))


def count_ticks(statuses: DataFrame) -> int:
    """Count the ticks in a replay, excluding the trailing windows after the last creation time."""
    return _filter_dated(statuses).select("created_at").distinct().count()


def with_ticks(statuses: DataFrame) -> DataFrame:
    """Add a ``tick`` column, dropping statuses with a null ``created_at``."""
    return lookup(_filter_dated(statuses), build_tick_table(statuses), ["created_at"])


def _count_per_tick(
    df: DataFrame, tick_table: DataFrame, key_col: str, count_col: str
) -> DataFrame:
    non_null = df.filter(col("created_at").isNotNull() & col(key_col).isNotNull())
    counts = non_null.groupBy("created_at", key_col).agg(count("*").alias(count_col))
    return lookup(counts, tick_table, ["created_at"]).select(
        col("tick").alias("pane"), key_col, count_col
    )


def _compute_volume_per_tick(statuses: DataFrame, tick_table: DataFrame) -> DataFrame:
    return _count_per_tick(
        statuses.withColumn("tag", explode(extract_hashtags())),
        tick_table,
        "tag",
        "volume",
    )


def build_replay_boards(
    statuses: DataFrame, window_ticks: int = REPLAY_TICKS, size: int = BOARD_SIZE
) -> DataFrame:
    """Return the top tags by volume at every tick. ``tick_time`` is null for windows past the final tick."""
    tick_table = materialize(build_tick_table(statuses), "ticks")
    volumes = sliding_sums(
        _compute_volume_per_tick(statuses, tick_table),
        ["tag"],
        ["volume"],
        window_ticks,
    )
    return (
        top_per_window(volumes, ["volume"], size)
        .withColumnRenamed("window", "tick")
        .join(tick_table, "tick", "left")
        .select(
            "tick",
            col("created_at").alias("tick_time"),
            "rank",
            "tag",
            "volume",
            "total_tags",
        )
    )


def rank_replay_tags(statuses: DataFrame, window_ticks: int) -> DataFrame:
    """Rank all tags by volume in the window at each tick."""
    ranked = rank_windows(
        _compute_volume_per_tick(statuses, build_tick_table(statuses)),
        "tag",
        "volume",
        window_ticks,
    )
    return ranked.select(col("window").alias("tick"), "tag", "volume", "rank")


def rank_replay_accounts(statuses: DataFrame, window_ticks: int) -> DataFrame:
    """Rank all accounts by status count in the window at each tick, ignoring null screen names."""
    panes = _count_per_tick(
        statuses, build_tick_table(statuses), "screen_name", "n_statuses"
    )
    ranked = rank_windows(panes, "screen_name", "n_statuses", window_ticks)
    return ranked.select(
        col("window").alias("tick"), "screen_name", "n_statuses", "rank"
    )


def get_replay_extent(statuses: DataFrame) -> DataFrame:
    """Return a replay's time range, tick count and status count, or no rows if there is nothing to replay."""
    extent = _filter_dated(statuses).agg(
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        count_distinct("created_at").alias("n_ticks"),
        count("*").alias("n_statuses"),
    )
    return extent.filter("n_statuses > 0")


def compute_tick_sizes(statuses: DataFrame) -> DataFrame:
    """Count statuses per creation time, with the gap in whole seconds since the previous creation time."""
    counts = (
        _filter_dated(statuses)
        .groupBy("created_at")
        .agg(count("*").alias("n_statuses"), count_distinct("status_id").alias("n_ids"))
    )
    gap_seconds = floor_div(micros_between("previous", "created_at"), MICROS_PER_SECOND)
    with_previous = with_preceding_max(
        materialize(counts, "sizes"), "created_at", col("created_at"), "previous"
    )
    return with_previous.withColumn("gap_seconds", gap_seconds).drop("previous")


def build_alltime_board(statuses: DataFrame, size: int) -> DataFrame:
    """Return the overall top tags with their report lines, including statuses with a null ``created_at``."""
    board = global_top_k(count_tags(statuses), "volume", size)
    return board.select(
        "rank",
        "tag",
        "volume",
        format_string(COUNT_LINE, "tag", "volume").alias("line"),
    )
