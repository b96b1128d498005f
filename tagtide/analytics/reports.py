"""Rendering of leaderboards and rates as human-readable text reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    posexplode,
    printf,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tagtide.analytics.boards import BOARD_WINDOW, BOARDS, build_trend_boards
from tagtide.operators.windows import Sliding, build_spine

# Report templates. {n} is the window length; %s placeholders are filled in per row.
BOARD_HEADINGS = {
    "volume": "Top Volume Hashtags in past {n} seconds (%s total):",
    "users": "Top Unique User Count Hashtags in past {n} seconds:",
    "activeness": "Top Active (Chain)Hashtags in past {n} seconds:",
}
REPLAY_HEADING = "Popular topics in last {n} seconds (%s total):"
VOTES_HEADING = "Popular Hash Votes in last {n} seconds (%s total):"
COUNT_LINE = "%s (%s tweets)"
USERS_LINE = "%s (%s Unique Users)"
RATE_LINE = "Receiving: %s tweets per minutes"

MAX_PRINTED_LINES = 10_000


def format_heading(template: str, length: int) -> Column:
    """Format a leaderboard heading from the window ``length`` and the ``total_tags`` column."""
    return format_string(template.format(n=length), zeroifnull("total_tags"))


def board_lines(boards: DataFrame, length: int = BOARD_WINDOW.length) -> DataFrame:
    """Render each window's three leaderboards. A row with only ``window_start`` set still produces headings."""
    template = when(col("board") == "users", USERS_LINE).otherwise(COUNT_LINE)
    entry = struct("rank", printf(template, "tag", "score").alias("line"))
    entries = [
        sort_array(collect_list(when(col("board") == board, entry)))["line"].alias(
            board
        )
        for board in BOARDS
    ]
    sections = [
        array_prepend(board, format_heading(BOARD_HEADINGS[board], length))
        for board in BOARDS
    ]
    return (
        boards.groupBy("window_start")
        .agg(F.max("total_tags").alias("total_tags"), *entries)
        .select("window_start", posexplode(concat(*sections)).alias("line_no", "line"))
        .withColumn("line_no", col("line_no") + 1)
    )


def build_board_report(
    statuses: DataFrame, window: Sliding = BOARD_WINDOW
) -> DataFrame:
    """Reproduce the live leaderboard report for these statuses, from the first window to the last."""
    panes = statuses.select(window.pane("received_at").alias("window"))
    window_spine = build_spine(panes, "window", beyond=window.span - 1).select(
        window.start()
    )
    boards = build_trend_boards(statuses, "received_at", window)
    return board_lines(
        boards.unionByName(window_spine, allowMissingColumns=True), window.length
    )


def vote_lines(boards: DataFrame, length: int) -> DataFrame:
    """Return ``total_tags`` (0 if null) and its report ``line`` for each ``window_start``."""
    totals = boards.groupBy("window_start").agg(
        zeroifnull(F.max("total_tags")).alias("total_tags")
    )
    return totals.withColumn("line", format_heading(VOTES_HEADING, length))


def render_replay_lines(
    boards: DataFrame, n_ticks: int, window_ticks: int
) -> DataFrame:
    """Render the leaderboards for a replay of ``n_ticks`` ticks with a window length of ``window_ticks``.

    Every tick through the last trailing window gets a heading, even if it has no tags.
    """
    tick_spine = boards.sparkSession.range(
        1, n_ticks + window_ticks if n_ticks else 1
    ).toDF("tick")
    headings = tick_spine.join(boards.filter("rank = 1"), "tick", "left").select(
        "tick",
        lit(1).alias("line_no"),
        format_heading(REPLAY_HEADING, window_ticks).alias("line"),
    )
    return headings.union(
        boards.select(
            "tick", col("rank") + 1, format_string(COUNT_LINE, "tag", "volume")
        )
    )


def print_lines(lines: DataFrame, limit: int = MAX_PRINTED_LINES) -> None:
    """Print ``line`` for the last ``limit`` rows, sorted by all columns, with a notice if output is truncated."""
    last_rows = lines.orderBy(lines.columns, ascending=False).limit(limit + 1).collect()
    if len(last_rows) > limit:
        print(
            f"[only the last {limit} lines are printed; a report in a folder has all]"
        )
    for row in reversed(last_rows[:limit]):
        print(row.line, flush=True)
