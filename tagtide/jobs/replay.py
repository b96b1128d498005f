"""Batch job that replays archive folders into leaderboards and a report, without throttling."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.analytics.replay import REPLAY_TICKS, count_ticks, build_replay_boards
from tagtide.analytics.reports import render_replay_lines
from tagtide.sources.archive import read_archive


def replay_archive(
    spark: SparkSession,
    root: str,
    pattern: str,
    output_path: str,
    ticks: int = REPLAY_TICKS,
) -> DataFrame:
    """Replay the folders under ``root`` that match ``pattern`` and return the written leaderboards.

    Writes leaderboards to ``<output_path>/boards`` and report lines to ``<output_path>/report``. Fails if either exists.
    """
    statuses = read_archive(spark, root, pattern)
    build_replay_boards(statuses, ticks).write.parquet(f"{output_path}/boards")
    boards = spark.read.parquet(f"{output_path}/boards")
    render_replay_lines(boards, count_ticks(statuses), ticks).write.parquet(
        f"{output_path}/report"
    )
    return boards
