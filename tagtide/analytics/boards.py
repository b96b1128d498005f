"""Sliding-window hashtag scores and the leaderboards ("boards") that rank them.

There are three scores. Duplicate rows and repeated tags are not removed before computing any of them.

``volume``      occurrences of the tag
``users``       distinct named accounts per pane, summed over the panes of the window; an account
                is counted once in every pane where it uses the tag (see ``count_distinct_users``)
``activeness``  the status's tag count, summed over the tag's occurrences: ``#a #a #b`` gives #a 6, #b 3

``time_col`` is the timestamp column used for windowing; statuses where it is null are excluded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lag

from tagtide.operators.occurrences import explode_tags
from tagtide.operators.runs import (
    sum_runs,
    explode_windows,
    panes_to_runs,
    sliding_sums,
    split_runs,
)
from tagtide.operators.standings import rank_windows, top_per_window, with_window_totals
from tagtide.operators.windows import Sliding, count_per_pane

BOARD_WINDOW = Sliding(length=30, step=2)
BOARD_SIZE = 10
BOARDS = ("volume", "users", "activeness")


def compute_pane_volumes(
    statuses: DataFrame, time_col: str, window: Sliding
) -> DataFrame:
    """Compute ``volume`` per ``pane`` and ``tag``."""
    return count_per_pane(explode_tags(statuses), time_col, window, "tag", "volume")


def compute_pane_scores(
    statuses: DataFrame, time_col: str, window: Sliding
) -> DataFrame:
    """Compute ``volume``, ``users`` and ``activeness`` per ``pane`` and ``tag``."""
    return (
        explode_tags(statuses.filter(col(time_col).isNotNull()))
        .groupBy(window.pane(time_col), "tag")
        .agg(
            count("*").alias("volume"),
            count_distinct("screen_name").alias("users"),
            F.sum("n_tags").alias("activeness"),
        )
    )


def get_pane_users(
    statuses: DataFrame, time_col: str = "created_at", window: Sliding = BOARD_WINDOW
) -> DataFrame:
    """Return the number of distinct named accounts per pane and tag, with the pane's bounds."""
    panes = compute_pane_scores(statuses, time_col, window).withColumnsRenamed(
        {"pane": "window", "users": "n_users"}
    )
    return panes.select(*window.panes.bounds(), "tag", "n_users")


def compute_volume_runs(
    statuses: DataFrame, time_col: str, window: Sliding
) -> DataFrame:
    """Compute ``volume`` per ``tag`` and run of consecutive windows."""
    return sliding_sums(
        compute_pane_volumes(statuses, time_col, window),
        ["tag"],
        ["volume"],
        window.span,
    )


def compute_score_runs(
    statuses: DataFrame, time_col: str, window: Sliding
) -> DataFrame:
    """Compute all three scores per ``tag`` and run of consecutive windows."""
    return sliding_sums(
        compute_pane_scores(statuses, time_col, window), ["tag"], BOARDS, window.span
    )


def compute_tag_metrics(
    statuses: DataFrame, time_col: str = "created_at", window: Sliding = BOARD_WINDOW
) -> DataFrame:
    """Compute all three scores per window and tag, with the window's distinct tag count."""
    metrics = with_window_totals(compute_score_runs(statuses, time_col, window))
    return metrics.select(*window.bounds(), "tag", *BOARDS, "total_tags")


def build_trend_boards(
    statuses: DataFrame,
    time_col: str = "created_at",
    window: Sliding = BOARD_WINDOW,
    size: int = BOARD_SIZE,
) -> DataFrame:
    """Build the volume, users and activeness leaderboards for every window that contains a tag."""
    ranked = top_per_window(
        compute_score_runs(statuses, time_col, window), BOARDS, size
    )
    return ranked.select(
        *window.bounds(), "board", "rank", "tag", "score", "total_tags"
    )


def build_volume_board(
    statuses: DataFrame,
    time_col: str = "created_at",
    window: Sliding = BOARD_WINDOW,
    size: int = BOARD_SIZE,
) -> DataFrame:
    """Return the top tags by volume in each window, with the window's distinct tag count."""
    board = top_per_window(
        compute_volume_runs(statuses, time_col, window), ["volume"], size
    )
    return board.select(*window.bounds(), "rank", "tag", "volume", "total_tags")


def rank_tags_by_volume(
    statuses: DataFrame, window: Sliding, time_col: str = "created_at"
) -> DataFrame:
    """Rank all tags in each window by volume."""
    ranked = rank_windows(
        compute_pane_volumes(statuses, time_col, window), "tag", "volume", window.span
    )
    return ranked.select(*window.bounds(), "tag", "volume", "rank")


def rank_accounts(
    statuses: DataFrame, window: Sliding, time_col: str = "created_at"
) -> DataFrame:
    """Rank all named accounts in each window by status count."""
    panes = count_per_pane(statuses, time_col, window, "screen_name", "n_statuses")
    ranked = rank_windows(panes, "screen_name", "n_statuses", window.span)
    return ranked.select(*window.bounds(), "screen_name", "n_statuses", "rank")


def build_velocity_board(
    statuses: DataFrame,
    time_col: str = "created_at",
    window: Sliding = BOARD_WINDOW,
    size: int = BOARD_SIZE,
) -> DataFrame:
    """Return each window's top tags by volume gain over the immediately preceding non-overlapping window."""
    return rank_gains(
        compute_gain_runs(compute_pane_volumes(statuses, time_col, window), window),
        window,
        size,
    )


def compute_gain_runs(panes: DataFrame, window: Sliding) -> DataFrame:
    """Given ``volume`` per pane and tag, return the runs with a positive ``gain`` over ``previous_volume``.

    Each pane contributes to ``volume`` for one window length and to ``previous_volume`` for the next, which
    avoids a self-join.
    """
    extended_runs = panes_to_runs(panes, 2 * window.span)
    period_runs = split_runs(
        extended_runs, col("pane") + window.span, "volume", "volume", "previous_volume"
    )
    return (
        sum_runs(period_runs, ["tag"], ["volume", "previous_volume"])
        .withColumn("gain", col("volume") - col("previous_volume"))
        .filter("gain > 0")
    )


def rank_gains(gains: DataFrame, window: Sliding, size: int = BOARD_SIZE) -> DataFrame:
    """Build each window's velocity leaderboard from the output of ``compute_gain_runs``."""
    board = top_per_window(gains, ["gain"], size)
    return board.select(
        *window.bounds(), "rank", "tag", "volume", "previous_volume", "gain"
    )


def compute_audience_runs(tag_users: DataFrame, span: int) -> DataFrame:
    """Compute ``n_users`` and ``overcount`` per tag and run from distinct ``(pane, tag, screen_name)`` rows.

    A row is an overcount in windows that also contain the account's previous use of the tag. This makes
    the distinct count additive, so accounts can be aggregated before panes are expanded into windows.
    """
    pane = col("pane")
    previous_pane = lag(pane).over(
        Window.partitionBy("screen_name", "tag").orderBy(pane)
    )
    panes = (
        tag_users.withColumn("counts_from", greatest(pane, previous_pane + span))
        .groupBy(pane, "tag", "counts_from")
        .agg(count("screen_name").alias("accounts"))
    )
    runs = split_runs(
        panes_to_runs(panes, span),
        col("counts_from"),
        "accounts",
        "overcount",
        "n_users",
    )
    return sum_runs(runs, ["tag"], ["n_users", "overcount"])


def count_distinct_users(
    statuses: DataFrame, time_col: str = "created_at", window: Sliding = BOARD_WINDOW
) -> DataFrame:
    """Return the exact distinct account count per window and tag, and how much the ``users`` score overcounts it."""
    timestamped = statuses.filter(col(time_col).isNotNull())
    tag_users = (
        explode_tags(timestamped)
        .select(window.pane(time_col), "tag", "screen_name")
        .distinct()
    )
    counts = explode_windows(compute_audience_runs(tag_users, window.span))
    return counts.select(*window.bounds(), "tag", "n_users", "overcount")
