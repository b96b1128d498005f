"""Queries that replay stored tables through the streaming jobs and read back the final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagtide.analytics.inventory import summarize_capture
from tagtide.jobs.replay import replay_archive
from tagtide.plans import sql
from tagtide.plans.audiences import SHOW_KEYWORD
from tagtide.sources import tables
from tagtide.sources.archive import (
    DEFAULT_PATTERN,
    DEFAULT_PREFIX,
    FOLDER_SECONDS,
    read_archive,
)
from tagtide.sources.scratch import work_dir
from tagtide.streaming.arrival import get_watermark_delay_seconds
from tagtide.streaming.boards import (
    start_distinct_users_board,
    start_feed_board,
    start_trend_boards,
    start_velocity_board,
)
from tagtide.streaming.capture import start_capture, start_feed_ingest
from tagtide.streaming.current import read_current_statuses, start_current_statuses
from tagtide.streaming.cutoff import start_volume_with_cutoff
from tagtide.streaming.episodes import start_tag_episodes
from tagtide.streaming.floods import start_flood_alerts
from tagtide.streaming.new_tags import start_new_tags
from tagtide.streaming.playback import replay_as_stream
from tagtide.streaming.redeliveries import start_first_deliveries
from tagtide.streaming.runtime import read_output
from tagtide.streaming.stories import start_story_tracking
from tagtide.streaming.totals import read_tag_totals, start_tag_totals
from tagtide.streaming.tracked import (
    ONE_SECOND_WINDOW,
    start_topic_publisher,
    start_track_boards,
)
from tagtide.streaming.withdrawals import start_net_volume


def live_trend_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live top-10 boards for volume, users and activeness over the last 30 seconds."""
    return read_output(
        spark, replay_as_stream(start_trend_boards, tables.statuses(spark, data_dir))
    )


LIVE_TREND_BOARDS_SQL = f"SELECT * FROM {sql.boards('received_at')}"


def tracked_top_tags_to_topic(
    spark: SparkSession, data_dir: str, keyword: str = SHOW_KEYWORD
) -> DataFrame:
    """Return the topic messages for the top 3 tags per second among statuses containing ``keyword``."""
    return read_output(
        spark,
        _run_keyword_tracking(spark, data_dir, keyword, work_dir(spark, "report")),
    )


def _run_keyword_tracking(
    spark: SparkSession, data_dir: str, keyword: str, report: str
) -> str:
    job = partial(start_topic_publisher, keywords=[keyword], report=report)
    return replay_as_stream(
        job,
        tables.statuses(spark, data_dir),
        silence=ONE_SECOND_WINDOW.length + get_watermark_delay_seconds(spark),
    )


TRACKED_TOP_TAGS_TO_TOPIC_SQL = f"""
WITH tracked AS (SELECT * FROM statuses WHERE contains(lower(text), lower('{SHOW_KEYWORD}')))
SELECT window_start, rank, 'Hashtag' AS topic, NULL::VARCHAR AS key, tag AS value, total_tags
FROM {sql.volumes("received_at", 1, 1, "tracked")} WHERE rank <= 3
"""


def tracked_report_lines(
    spark: SparkSession, data_dir: str, keyword: str = SHOW_KEYWORD
) -> DataFrame:
    """Return one report line per second for a tracked keyword, including seconds with no matches."""
    report_path = work_dir(spark, "report")
    _run_keyword_tracking(spark, data_dir, keyword, report_path)
    return read_output(spark, report_path)


TRACKED_REPORT_LINES_SQL = f"""
WITH seconds AS (
    SELECT unnest(generate_series(min(second), max(second), INTERVAL 1 SECOND)) AS window_start
    FROM (SELECT {sql.floor_time("received_at", 1)} AS second FROM statuses)),
totals AS (
    SELECT DISTINCT window_start, coalesce(total_tags, 0) AS total_tags
    FROM seconds LEFT JOIN ({TRACKED_TOP_TAGS_TO_TOPIC_SQL}) USING (window_start))
SELECT *, 'Popular Hash Votes in last 1 seconds (' || total_tags || ' total):' AS line FROM totals
"""


def archive_status_stream(
    spark: SparkSession, data_dir: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Archive the stream into ten-minute folders and return each folder's counts and ingestion rate."""
    job = partial(start_capture, prefix=prefix, report=work_dir(spark, "report"))
    archive_root = replay_as_stream(
        job,
        tables.statuses(spark, data_dir),
        silence=FOLDER_SECONDS + get_watermark_delay_seconds(spark),
    )
    return summarize_capture(read_archive(spark, archive_root), prefix)


ARCHIVE_STATUS_STREAM_SQL = f"""
SELECT interval_end, 'capture-' || epoch_ms(interval_end) AS folder, count(status_id) AS n_statuses,
       count(DISTINCT status_id) AS n_ids, coalesce(sum(length(text)), 0)::BIGINT AS n_chars,
       n_statuses // 10 AS per_minute, 'Receiving: ' || per_minute || ' tweets per minutes' AS line
FROM {sql.BY_ARCHIVE_INTERVAL_SQL} GROUP BY interval_end
"""


def capture_then_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the stream into the archive, then replay the folders that were written."""
    archive_root = replay_as_stream(start_capture, tables.statuses(spark, data_dir))
    return replay_archive(
        spark, archive_root, DEFAULT_PATTERN, work_dir(spark, "replay")
    )


CAPTURE_THEN_REPLAY_SQL = f"""
WITH ticked AS {sql.with_replay_tick("statuses")}
SELECT tick, created_at AS tick_time, rank, tag, volume, total_tags
FROM {sql.tick_counts(sql.occurrences("ticked"), "tag", "volume", 10)}
LEFT JOIN (SELECT DISTINCT tick, created_at FROM ticked) USING (tick)
WHERE rank <= 10
"""


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid raw feed messages into typed statuses and quarantine invalid ones."""
    return read_output(
        spark,
        f"{replay_as_stream(start_feed_ingest, tables.feed_messages(spark, data_dir))}/statuses",
    )


FEED_INGEST_SQL = f"""
SELECT message_id, received_at, status_id, created_at, screen_name, text FROM {sql.PARSED_FEED_SQL} WHERE kind = 'status'
"""


def feed_to_volume_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live top-10 volume board directly from the raw feed, including invalid messages."""
    return read_output(
        spark, replay_as_stream(start_feed_board, tables.feed_messages(spark, data_dir))
    )


FEED_TO_VOLUME_BOARD_SQL = f"""
SELECT window_start, window_end, rank, tag, volume, total_tags
FROM {sql.volumes("received_at", source=sql.PARSED_FEED_SQL)} WHERE rank <= 10
"""


def feed_to_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed into the current statuses table, applying deletes, and return its final state."""
    return read_current_statuses(
        spark,
        replay_as_stream(start_current_statuses, tables.feed_messages(spark, data_dir)),
    )


FEED_TO_CURRENT_TABLE_SQL = f"""
WITH messages AS {sql.PARSED_FEED_SQL},
withdrawn AS (
    SELECT try_cast(object ->> '$.delete.status.id' AS BIGINT) AS status_id
    FROM messages WHERE json_type(object, '$.delete.status.id') IN ('BIGINT', 'UBIGINT'))
SELECT DISTINCT ON (status_id) status_id, received_at, created_at, screen_name, text
FROM messages ANTI JOIN withdrawn USING (status_id) WHERE kind = 'status'
ORDER BY status_id, received_at, message_id
"""


def stream_distinct_users_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live top-10 board by exact distinct account count over the last 30 seconds."""
    return read_output(
        spark,
        replay_as_stream(start_distinct_users_board, tables.statuses(spark, data_dir)),
    )


STREAM_DISTINCT_USERS_BOARD_SQL = f"""
WITH audiences AS (
    SELECT window_start, window_end, tag, count(DISTINCT screen_name) AS n_users
    FROM {sql.windowed(sql.occurrences(), "received_at")} WHERE screen_name IS NOT NULL GROUP BY ALL)
SELECT window_start, window_end, rank, tag, n_users
FROM {sql.ranked("audiences", "window_start", "n_users")} WHERE rank <= 10
"""


def stream_velocity_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live top-10 board by increase in 30-second volume over the preceding 30 seconds."""
    return read_output(
        spark, replay_as_stream(start_velocity_board, tables.statuses(spark, data_dir))
    )


STREAM_VELOCITY_BOARD_SQL = f"SELECT * FROM {sql.velocity('received_at')}"


def stream_track_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 tags per second for each keyword list, computed from a single stream."""
    job = partial(start_track_boards, keywords=tables.track_keywords(spark, data_dir))
    return read_output(spark, replay_as_stream(job, tables.statuses(spark, data_dir)))


STREAM_TRACK_TOP3_SQL = f"""
WITH volumes AS (
    SELECT track_name, {sql.floor_time("received_at", 1)} AS window_start, tag, count(*) AS volume
    FROM {sql.occurrences(sql.TRACKED_STATUSES_SQL)} GROUP BY ALL)
SELECT track_name, window_start, rank, tag, volume, total_tags
FROM {sql.ranked("volumes", "track_name, window_start", "volume")} WHERE rank <= 3
"""


def stream_volume_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tag volume per 30-second event-time window, with two seconds of allowed lateness."""
    return read_output(
        spark,
        f"{replay_as_stream(start_volume_with_cutoff, tables.statuses(spark, data_dir))}/volumes",
    )


STREAM_VOLUME_LATE_CUTOFF_SQL = f"""
SELECT window_start, window_end, tag, count(*) AS volume
FROM {sql.windowed(sql.occurrences(), "created_at")}
WHERE received_at < window_end + INTERVAL 2 SECOND GROUP BY ALL
"""


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate statuses, keeping the first delivery of each."""
    return read_output(
        spark,
        replay_as_stream(start_first_deliveries, tables.statuses(spark, data_dir)),
    )


STREAM_DROP_REDELIVERIES_SQL = """
SELECT DISTINCT ON (status_id) * FROM statuses ORDER BY status_id, received_at
"""


def stream_tag_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all-time totals per tag from the stream and return the table's final state."""
    return read_tag_totals(
        spark, replay_as_stream(start_tag_totals, tables.statuses(spark, data_dir))
    )


STREAM_TAG_TOTALS_UPSERT_SQL = f"""
SELECT tag, count(*) AS volume, count(DISTINCT row_no) AS n_statuses, sum(n_tags)::BIGINT AS activeness,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM {sql.occurrences("(SELECT *, row_number() OVER () AS row_no FROM statuses)")} GROUP BY tag
"""


def stream_tag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each tag's occurrences into episodes with a one-minute inactivity gap."""
    return read_output(
        spark, replay_as_stream(start_tag_episodes, tables.statuses(spark, data_dir))
    )


STREAM_TAG_EPISODES_SQL = f"""
WITH uses AS (
    SELECT *, lag(received_at) OVER (PARTITION BY tag ORDER BY received_at) AS previous
    FROM {sql.occurrences()}),
episodes AS (
    SELECT *, count(*) FILTER (received_at > previous + INTERVAL 60 SECOND)
              OVER (PARTITION BY tag ORDER BY received_at) AS episode
    FROM uses)
SELECT tag, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) AS volume, count(DISTINCT screen_name) AS n_users
FROM episodes GROUP BY tag, episode
"""


def stream_new_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each tag absent from the archive as soon as three distinct accounts have used it."""
    job = partial(start_new_tags, archived=tables.archived_statuses(spark, data_dir))
    return read_output(spark, replay_as_stream(job, tables.statuses(spark, data_dir)))


STREAM_NEW_TAGS_SQL = f"""
WITH adoptions AS (
    SELECT tag, screen_name, min(received_at) AS adopted_at
    FROM {sql.occurrences()} ANTI JOIN {sql.occurrences("archived_statuses")} USING (tag)
    WHERE screen_name IS NOT NULL GROUP BY ALL)
SELECT tag, min(adopted_at) AS first_received_at, list_sort(list(adopted_at))[3] AS announced_at
FROM adoptions GROUP BY tag HAVING count(*) >= 3
"""


def stream_flood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an account posts ten statuses within a minute, with a ten-minute cooldown per account."""
    return read_output(
        spark, replay_as_stream(start_flood_alerts, tables.statuses(spark, data_dir))
    )


STREAM_FLOOD_ALERTS_SQL = f"""
WITH RECURSIVE floods AS (SELECT DISTINCT screen_name, received_at, load FROM {sql.ACCOUNT_LOADS_SQL} WHERE load >= 10),
alerts AS (
    SELECT screen_name, min(received_at) AS alert_at FROM floods GROUP BY screen_name
    UNION ALL
    SELECT screen_name, min(received_at) FROM alerts JOIN floods USING (screen_name)
    WHERE received_at >= alert_at + INTERVAL 10 MINUTE GROUP BY screen_name)
SELECT screen_name, alert_at, load AS n_statuses
FROM alerts JOIN floods USING (screen_name) WHERE received_at = alert_at
"""


def stream_net_volume_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tag volume per minute, net of statuses with a deletion notice within ten minutes."""
    input_dfs = tables.statuses(spark, data_dir), tables.deletion_notices(
        spark, data_dir
    )
    return read_output(spark, replay_as_stream(start_net_volume, *input_dfs))


STREAM_NET_VOLUME_1M_SQL = f"""
WITH marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM deletion_notices notice WHERE notice.status_id = statuses.status_id
        AND abs(epoch_us(notice.received_at) - epoch_us(statuses.received_at)) <= 600000000) AS is_withdrawn
    FROM statuses)
SELECT {sql.floor_time("received_at", 60)} AS minute_start, tag, count(*) AS volume,
       count(*) FILTER (is_withdrawn) AS withdrawn, count(*) FILTER (NOT is_withdrawn) AS net_volume
FROM {sql.occurrences("marked")} GROUP BY ALL
"""


def trend_story_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track clusters of tags that burst together as they grow, split, merge and end."""
    return read_output(
        spark, replay_as_stream(start_story_tracking, tables.statuses(spark, data_dir))
    )
