"""Changes in the volume leaderboard over time, and the effect of late arrivals and spam on its rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    lit,
    nullifzero,
    when,
)

from tagtide.analytics.boards import BOARD_SIZE, BOARD_WINDOW, compute_volume_runs
from tagtide.functions.clock import MINUTE, floor_div, floor_time
from tagtide.functions.text import extract_hashtags
from tagtide.operators.occurrences import explode_tags
from tagtide.operators.ranking import top_k
from tagtide.operators.runs import sliding_sums
from tagtide.operators.skew import hash_bucket, lookup, get_shuffle_partitions
from tagtide.operators.standings import top_per_window
from tagtide.operators.windows import Sliding
from tagtide.sources.scratch import materialize

_WINDOWS_PER_BUCKET = 1024


def _rank_top_tags(statuses: DataFrame, window: Sliding, size: int) -> DataFrame:
    return top_per_window(
        compute_volume_runs(statuses, "created_at", window), ["volume"], size
    )


def board_changes(
    statuses: DataFrame, window: Sliding = BOARD_WINDOW, size: int = BOARD_SIZE
) -> DataFrame:
    """Classify rank changes between consecutive windows as ``entered``, ``left``, ``up`` or ``down``."""
    rank = col("rank")
    old_rank = col("old_rank")
    new_rank = col("new_rank")
    change_type = (
        when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "up")
        .otherwise("down")
    )
    return (
        _rank_top_tags(statuses, window, size)
        .withColumn("age", explode(lit([0, 1])))
        .groupBy((col("window") + col("age")).alias("window"), "tag")
        .agg(
            F.max(when(col("age") == 1, rank)).alias("old_rank"),
            F.max(when(col("age") == 0, rank)).alias("new_rank"),
        )
        .filter(~old_rank.eqNullSafe(new_rank))
        .select(window.start(), "tag", old_rank, new_rank, change_type.alias("change"))
    )


def board_streaks(
    statuses: DataFrame, window: Sliding = BOARD_WINDOW, size: int = BOARD_SIZE
) -> DataFrame:
    """Find each tag's streaks of consecutive windows on the leaderboard, with their best rank and peak volume.

    Streaks are computed within time buckets and then merged across them, so a tag that never leaves
    the leaderboard is still distributed across many tasks.
    """
    appearances = _rank_top_tags(statuses, window, size).select(
        "tag",
        "window",
        floor_div("window", _WINDOWS_PER_BUCKET).alias("stretch"),
        lit(1).alias("n_windows"),
        col("rank").alias("best_rank"),
        col("volume").alias("peak_volume"),
    )
    streaks = _merge_adjacent_streaks(
        _merge_adjacent_streaks(appearances, "tag", "stretch"), "tag"
    )
    return (
        streaks.withColumn("first_window", window.start())
        .withColumn("window", col("window") + col("n_windows") - 1)
        .withColumn("last_window", window.start())
        .select(
            "tag",
            "first_window",
            "last_window",
            "n_windows",
            "best_rank",
            "peak_volume",
        )
    )


def _merge_adjacent_streaks(streaks: DataFrame, *group_cols: str) -> DataFrame:
    """Merge adjacent streaks, each starting at ``window`` and spanning ``n_windows``.

    Uses gaps-and-islands grouping: adjacent streaks are preceded by the same total number of missed windows.
    """
    cumulative_windows = F.sum("n_windows").over(
        Window.partitionBy(*group_cols).orderBy("window")
    )
    return (
        streaks.withColumn(
            "missed", col("window") + col("n_windows") - cumulative_windows
        )
        .groupBy(*group_cols, "missed")
        .agg(
            F.min("window").alias("window"),
            F.sum("n_windows").alias("n_windows"),
            F.min("best_rank").alias("best_rank"),
            F.max("peak_volume").alias("peak_volume"),
        )
    )


def compare_arrival_and_event_time_boards(
    statuses: DataFrame, window: Sliding = BOARD_WINDOW, size: int = BOARD_SIZE
) -> DataFrame:
    """Compare the arrival-time leaderboard that viewers saw with the true event-time leaderboard."""
    time_cols = {"arrival": "received_at", "event": "created_at"}
    panes = (
        explode_tags(statuses)
        .unpivot("tag", list(time_cols.values()), "clock", "time")
        .filter(col("time").isNotNull())
        .groupBy(window.pane("time"), "tag")
        .agg(
            *[
                count_if(col("clock") == time_col).alias(board)
                for board, time_col in time_cols.items()
            ]
        )
    )
    volumes = sliding_sums(panes, ["tag"], list(time_cols), window.span).withColumns(
        {board: nullifzero(board) for board in time_cols}
    )
    arrival_rank = col("arrival")
    event_rank = col("event")
    agg_exprs = {
        "arrival_leader": F.max(when(arrival_rank == 1, col("tag"))),
        "event_leader": F.max(when(event_rank == 1, col("tag"))),
        "n_arrival": count(arrival_rank).cast("int"),
        "n_event": count(event_rank).cast("int"),
        "n_shared": count(arrival_rank + event_rank).cast("int"),
        "n_same_rank": count_if(arrival_rank == event_rank).cast("int"),
    }
    return (
        top_per_window(volumes, list(time_cols), size)
        .groupBy("window", "tag")
        .agg(
            *[
                F.max(when(col("board") == board, col("rank"))).alias(board)
                for board in time_cols
            ]
        )
        .groupBy("window")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .select(window.start(), *agg_exprs)
    )


def build_spam_free_board(
    statuses: DataFrame, labels: DataFrame, size: int = BOARD_SIZE
) -> DataFrame:
    """Return the top tags per minute, ranked by distinct statuses from accounts not labelled as spam.

    ``raw_volume`` and ``raw_rank`` are measured before spam filtering and deduplication. The raw rank is
    computed by counting higher-ranked tags, which avoids sorting all tags in the minute.
    """
    non_spam_id = when(col("is_spam").isNull(), col("status_id"))
    counts = materialize(
        _join_spam_labels(statuses.filter(col("created_at").isNotNull()), labels)
        .withColumn("tag", explode_outer("tags"))
        .filter(col("tag").isNotNull())
        .groupBy("minute_start", "tag")
        .agg(
            count_distinct(non_spam_id).alias("n_statuses"),
            F.sum("copies").alias("raw_volume"),
        ),
        "minute-counts",
    )
    board = top_k(counts.filter("n_statuses > 0"), ["minute_start"], "n_statuses", size)
    competing_tags = counts.select(
        "minute_start",
        col("tag").alias("rival"),
        col("raw_volume").alias("rival_volume"),
    )
    volume_diff = col("rival_volume") - col("raw_volume")
    ranks_higher = (volume_diff > 0) | (
        (volume_diff == 0) & (col("rival") < col("tag"))
    )
    return (
        lookup(competing_tags, board, ["minute_start"])
        .groupBy("minute_start", "rank", "tag", "n_statuses", "raw_volume")
        .agg((count_if(ranks_higher) + 1).cast("int").alias("raw_rank"))
    )


def _join_spam_labels(statuses: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each status's ``tags``, row count (``copies``) and ``is_spam`` flag, which is true or null.

    The join key is salted by status id to spread high-volume accounts across tasks. Spam labels are
    replicated only for the salt values that occur for each account.
    """
    join_keys = ["screen_name", "salt"]
    salted = statuses.withColumn(
        "salt", hash_bucket(["status_id"], get_shuffle_partitions(statuses))
    )
    spammers = (
        salted.select(join_keys)
        .distinct()
        .join(labels.filter("is_spam"), "screen_name")
    )
    minute_start = floor_time("created_at", MINUTE).alias("minute_start")
    return (
        salted.filter(col("text").contains("#"))
        .groupBy(
            *join_keys, "status_id", minute_start, extract_hashtags().alias("tags")
        )
        .agg(count("*").alias("copies"))
        .join(spammers, join_keys, "left")
    )
