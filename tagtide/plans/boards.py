"""Batch queries for hashtag extraction, windowed metrics and leaderboards."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.analytics import board_history, boards, reports
from tagtide.operators.occurrences import explode_tags, with_tags
from tagtide.operators.windows import Sliding
from tagtide.plans import sql
from tagtide.sources import tables


def status_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the array of hashtags from each status."""
    return with_tags(tables.statuses(spark, data_dir)).select(
        "status_id", "received_at", "tags", "n_tags"
    )


STATUS_HASHTAGS_SQL = f"""
SELECT status_id, received_at, {sql.TAGS_SQL} AS tags, coalesce(len({sql.TAGS_SQL}), 0)::INT AS n_tags
FROM statuses
"""


def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hashtag occurrence, with its author and the number of tags in its status."""
    occurrences = explode_tags(tables.statuses(spark, data_dir))
    return occurrences.select(
        "status_id", "created_at", "screen_name", "tag_no", "tag", "n_tags"
    )


HASHTAG_OCCURRENCES_SQL = f"""
SELECT status_id, created_at, screen_name, tag_no, tag, n_tags FROM {sql.occurrences()}
"""


def tag_metrics_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, users and activeness per tag and 30-second event-time window."""
    return boards.compute_tag_metrics(tables.statuses(spark, data_dir))


TAG_METRICS_30S_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY window_start) AS total_tags FROM {sql.scores("created_at")}
"""


def users_per_tag_2s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct accounts per tag and two-second pane. The users board sums these counts."""
    return boards.get_pane_users(tables.statuses(spark, data_dir))


USERS_PER_TAG_2S_SQL = f"""
SELECT window_start, window_end, tag, count(DISTINCT screen_name) AS n_users
FROM {sql.windowed(sql.occurrences(), "created_at", 2, 2)} GROUP BY ALL
"""


def event_time_boards_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three top-10 boards by event time, so delivery delays do not affect them."""
    return boards.build_trend_boards(tables.statuses(spark, data_dir))


EVENT_TIME_BOARDS_30S_SQL = f"SELECT * FROM {sql.boards('created_at')}"


def volume_10s_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 tags by volume over a 10-second window sliding every second."""
    return boards.build_volume_board(
        tables.statuses(spark, data_dir), window=Sliding(10, 1)
    )


VOLUME_10S_TOP10_SQL = f"""
SELECT window_start, window_end, rank, tag, volume, total_tags
FROM {sql.volumes("created_at", 10, 1)} WHERE rank <= 10
"""


def top3_volume_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 tags by volume per one-second event-time window, across all statuses."""
    return boards.build_volume_board(
        tables.statuses(spark, data_dir), window=Sliding(1, 1), size=3
    )


TOP3_VOLUME_1S_SQL = f"""
SELECT window_start, window_end, rank, tag, volume, total_tags
FROM {sql.volumes("created_at", 1, 1)} WHERE rank <= 3
"""


def volume_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tags by volume over a 10-second window sliding every second."""
    return boards.rank_tags_by_volume(tables.statuses(spark, data_dir), Sliding(10, 1))


VOLUME_10S_SQL = f"""
SELECT window_start, window_end, tag, volume, rank FROM {sql.volumes("created_at", 10, 1)}
"""


def volume_60s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tags by volume over a 60-second window sliding every second."""
    return boards.rank_tags_by_volume(tables.statuses(spark, data_dir), Sliding(60, 1))


VOLUME_60S_SQL = f"""
SELECT window_start, window_end, tag, volume, rank FROM {sql.volumes("created_at", 60, 1)}
"""


def user_activity_60s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by status count over a 60-second window sliding every second."""
    return boards.rank_accounts(tables.statuses(spark, data_dir), Sliding(60, 1))


USER_ACTIVITY_60S_SQL = f"""
WITH counts AS (
    SELECT window_start, window_end, screen_name, count(*) AS n_statuses
    FROM {sql.windowed("statuses", "created_at", 60, 1)} WHERE screen_name IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (total_tags) FROM {sql.ranked("counts", "window_start", "n_statuses", "screen_name")}
"""


def users_distinct_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct account count per tag and window, and the users board's overcount."""
    return boards.count_distinct_users(tables.statuses(spark, data_dir))


USERS_DISTINCT_30S_SQL = f"""
SELECT window_start, window_end, tag, count(DISTINCT screen_name) AS n_users,
       count(DISTINCT (pane, screen_name)) FILTER (screen_name IS NOT NULL) - n_users AS overcount
FROM {sql.windowed(sql.occurrences(), "created_at")} GROUP BY window_start, window_end, tag
"""


def tag_velocity_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 tags by increase in 30-second volume over the preceding 30 seconds."""
    return boards.build_velocity_board(tables.statuses(spark, data_dir))


TAG_VELOCITY_30S_SQL = f"SELECT * FROM {sql.velocity('created_at')}"


def board_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the three live boards as report lines, including headings for empty windows."""
    return reports.build_board_report(tables.statuses(spark, data_dir))


BOARD_REPORT_LINES_SQL = f"""
WITH boards AS {sql.boards("received_at")},
windows AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 2 SECOND)) AS window_start
    FROM {sql.windowed("statuses", "received_at")}),
totals AS (
    SELECT window_start, coalesce(max(total_tags), 0) AS total
    FROM windows LEFT JOIN boards USING (window_start) GROUP BY ALL),
lines AS (
    SELECT window_start, unnest([1, 2, 3]) AS section, 0 AS rank,
           unnest(['Top Volume Hashtags in past 30 seconds (' || total || ' total):',
                   'Top Unique User Count Hashtags in past 30 seconds:',
                   'Top Active (Chain)Hashtags in past 30 seconds:']) AS line
    FROM totals
    UNION ALL
    SELECT window_start, list_position(['volume', 'users', 'activeness'], board), rank,
           tag || ' (' || score || if(board = 'users', ' Unique Users)', ' tweets)')
    FROM boards)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY section, rank)::INT AS line_no, line
FROM lines
"""


def board_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags that entered, left or changed rank at each refresh of the volume board."""
    return board_history.board_changes(tables.statuses(spark, data_dir))


BOARD_CHANGES_SQL = f"""
WITH board AS (SELECT * FROM {sql.volumes("created_at")} WHERE rank <= 10)
SELECT window_start, tag, old_rank, new_rank,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
            WHEN new_rank < old_rank THEN 'up' ELSE 'down' END AS change
FROM (SELECT window_start, tag, rank AS new_rank FROM board)
FULL JOIN (SELECT window_start + INTERVAL 2 SECOND AS window_start, tag, rank AS old_rank FROM board)
    USING (window_start, tag)
WHERE old_rank IS DISTINCT FROM new_rank
"""


def board_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's streaks of consecutive windows on the volume board, with length and best rank."""
    return board_history.board_streaks(tables.statuses(spark, data_dir))


BOARD_STREAKS_SQL = f"""
WITH board AS (
    SELECT *, lag(window_start) OVER (PARTITION BY tag ORDER BY window_start) AS last_listed
    FROM {sql.volumes("created_at")} WHERE rank <= 10),
streaks AS (
    SELECT *, count(*) FILTER (last_listed < window_start - INTERVAL 2 SECOND)
              OVER (PARTITION BY tag ORDER BY window_start) AS streak
    FROM board)
SELECT tag, min(window_start) AS first_window, max(window_start) AS last_window,
       count(*) AS n_windows, min(rank) AS best_rank, max(volume) AS peak_volume
FROM streaks GROUP BY tag, streak
"""


def board_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the arrival-time and event-time volume boards."""
    return board_history.compare_arrival_and_event_time_boards(
        tables.statuses(spark, data_dir)
    )


BOARD_CLOCK_DRIFT_SQL = f"""
SELECT window_start,
       max(tag) FILTER (a.rank = 1) AS arrival_leader, max(tag) FILTER (e.rank = 1) AS event_leader,
       count(a.rank)::INT AS n_arrival, count(e.rank)::INT AS n_event,
       (count(*) FILTER (a.rank IS NOT NULL AND e.rank IS NOT NULL))::INT AS n_shared,
       (count(*) FILTER (a.rank = e.rank))::INT AS n_same_rank
FROM (SELECT * FROM {sql.volumes("received_at")} WHERE rank <= 10) a
FULL JOIN (SELECT * FROM {sql.volumes("created_at")} WHERE rank <= 10) e USING (window_start, tag)
GROUP BY ALL
"""


def spam_free_board_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 tags per minute excluding known spam and duplicates, with raw volume and rank."""
    labels = tables.account_labels(spark, data_dir)
    return board_history.build_spam_free_board(tables.statuses(spark, data_dir), labels)


SPAM_FREE_BOARD_1M_SQL = f"""
WITH counts AS (
    SELECT {sql.floor_time("created_at", 60)} AS minute_start, tag, count(*) AS raw_volume,
           count(DISTINCT status_id) FILTER (is_spam IS NOT TRUE) AS n_statuses
    FROM {sql.occurrences()} LEFT JOIN account_labels USING (screen_name)
    WHERE created_at IS NOT NULL GROUP BY ALL),
raw AS (
    SELECT * EXCLUDE (rank, total_tags), rank AS raw_rank
    FROM {sql.ranked("counts", "minute_start", "raw_volume")})
SELECT minute_start, rank, tag, n_statuses, raw_volume, raw_rank
FROM {sql.ranked("raw", "minute_start", "n_statuses")} WHERE rank <= 10 AND n_statuses > 0
"""
