"""Queries for archive inventory, replay and maintenance.

Jobs that operate on stored folders first write the archive table to a scratch directory in that layout.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tagtide.analytics import inventory, replay, reports
from tagtide.jobs import archive_upkeep, retention
from tagtide.jobs.replay import replay_archive
from tagtide.operators.skew import lookup
from tagtide.plans import sql
from tagtide.sources import tables
from tagtide.sources.archive import (
    DEFAULT_PATTERN,
    PARTITION_COLUMNS,
    folder_millis,
    is_capture,
    read_archive,
    write_archive,
)
from tagtide.sources.partitioned import replace_partitions
from tagtide.sources.scratch import work_dir

_PARTS_PER_FOLDER = 12


def _read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.archived_statuses(spark, data_dir).filter(is_capture())


def _build_archive(spark: SparkSession, data_dir: str) -> str:
    archive_dir = work_dir(spark, "archive")
    write_archive(tables.archived_statuses(spark, data_dir), archive_dir)
    return archive_dir


def replay_archive_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the capture folders and return the top 10 tags for each window of ten consecutive timestamps."""
    archive_dir = _build_archive(spark, data_dir)
    return replay_archive(
        spark, archive_dir, DEFAULT_PATTERN, work_dir(spark, "replay")
    ).drop("tick_time")


REPLAY_ARCHIVE_TOP10_SQL = f"""
SELECT tick, rank, tag, volume, total_tags
FROM {sql.tick_counts(sql.occurrences(sql.with_replay_tick(sql.CAPTURES_SQL)), "tag", "volume", 10)} WHERE rank <= 10
"""


def replay_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a replay of the captures as a text report, with a heading and the top 10 tags per tick."""
    captures = _read_captures(spark, data_dir)
    return reports.render_replay_lines(
        replay.build_replay_boards(captures),
        replay.count_ticks(captures),
        replay.REPLAY_TICKS,
    )


REPLAY_REPORT_LINES_SQL = f"""
WITH boards AS ({REPLAY_ARCHIVE_TOP10_SQL}),
ticks AS (SELECT DISTINCT unnest(range(tick, tick + 10)) AS tick FROM {sql.with_replay_tick(sql.CAPTURES_SQL)})
SELECT DISTINCT tick, 1 AS line_no,
       'Popular topics in last 10 seconds (' || coalesce(total_tags, 0) || ' total):' AS line
FROM ticks LEFT JOIN boards USING (tick)
UNION ALL
SELECT tick, rank + 1, tag || ' (' || volume || ' tweets)' FROM boards
"""


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the contents of each capture folder for replay planning."""
    return inventory.build_folder_inventory(
        read_archive(spark, _build_archive(spark, data_dir), DEFAULT_PATTERN)
    )


ARCHIVE_SCAN_SQL = f"""
SELECT folder, left(folder, -length(suffix) - 1) AS prefix,
       CASE WHEN regexp_full_match(suffix, '[0-9]{{1,13}}') THEN epoch_ms(suffix::BIGINT) END AS interval_end,
       count(*) AS n_statuses, count(DISTINCT status_id) AS n_ids, count(*) - count(created_at) AS n_undated,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM (SELECT *, string_split(folder, '-')[-1] AS suffix FROM {sql.CAPTURES_SQL})
GROUP BY folder, suffix
"""


def archive_folder_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the statuses unique to each archive folder, to identify folders that contain only duplicates."""
    return inventory.compute_folder_overlap(tables.archived_statuses(spark, data_dir))


ARCHIVE_FOLDER_OVERLAP_SQL = """
WITH spread AS (SELECT status_id, count(DISTINCT folder) AS n_folders FROM archived_statuses GROUP BY ALL)
SELECT folder, count(DISTINCT status_id) AS n_ids,
       count(DISTINCT status_id) FILTER (n_folders = 1) AS n_unique, n_unique / n_ids AS unique_share
FROM archived_statuses JOIN spread USING (status_id) GROUP BY folder
"""


def first_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last timestamps and the tick count for a replay of the captures."""
    return replay.get_replay_extent(_read_captures(spark, data_dir))


FIRST_TIMESTAMP_SQL = f"""
SELECT min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       max(tick) AS n_ticks, count(*) AS n_statuses
FROM {sql.with_replay_tick(sql.CAPTURES_SQL)} HAVING count(*) > 0
"""


def statuses_per_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status count of each replay tick and the time gap since the previous tick."""
    return replay.compute_tick_sizes(_read_captures(spark, data_dir))


STATUSES_PER_TIMESTAMP_SQL = f"""
SELECT created_at, count(*) AS n_statuses, count(DISTINCT status_id) AS n_ids,
       (epoch_us(created_at) - epoch_us(lag(created_at) OVER (ORDER BY created_at))) // 1000000 AS gap_seconds
FROM {sql.CAPTURES_SQL} WHERE created_at IS NOT NULL GROUP BY created_at
"""


def replay_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured status with its replay tick."""
    return replay.with_ticks(_read_captures(spark, data_dir)).select(
        "status_id", "folder", "created_at", "tick"
    )


REPLAY_TICKS_SQL = f"SELECT status_id, folder, created_at, tick FROM {sql.with_replay_tick(sql.CAPTURES_SQL)}"


def replay_volume_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tags at each tick by volume over the last 10 ticks."""
    return replay.rank_replay_tags(_read_captures(spark, data_dir), 10)


REPLAY_VOLUME_10_SQL = f"""
SELECT tick, tag, volume, rank
FROM {sql.tick_counts(sql.occurrences(sql.with_replay_tick(sql.CAPTURES_SQL)), "tag", "volume", 10)}
"""


def replay_volume_60(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tags at each tick by volume over the last 60 ticks."""
    return replay.rank_replay_tags(_read_captures(spark, data_dir), 60)


REPLAY_VOLUME_60_SQL = f"""
SELECT tick, tag, volume, rank
FROM {sql.tick_counts(sql.occurrences(sql.with_replay_tick(sql.CAPTURES_SQL)), "tag", "volume", 60)}
"""


def replay_users_60(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts at each tick by status count over the last 60 ticks."""
    return replay.rank_replay_accounts(_read_captures(spark, data_dir), 60)


REPLAY_USERS_60_SQL = f"""
SELECT tick, screen_name, n_statuses, rank
FROM {sql.tick_counts(sql.with_replay_tick(sql.CAPTURES_SQL), "screen_name", "n_statuses", 60)}
"""


def alltime_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most used tags across all captures."""
    return replay.build_alltime_board(_read_captures(spark, data_dir), 20)


ALLTIME_TOP20_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, tag)::INT AS rank, tag, count(*) AS volume,
       tag || ' (' || count(*) || ' tweets)' AS line
FROM {sql.occurrences(sql.CAPTURES_SQL)} GROUP BY tag QUALIFY rank <= 20
"""


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill statuses into ten-minute folders by creation time and read them back."""
    archive_dir = work_dir(spark, "archive")
    statuses = tables.statuses(spark, data_dir)
    archive_upkeep.backfill(statuses, archive_dir)
    backfilled = read_archive(spark, archive_dir, f"{archive_upkeep.BACKFILL_PREFIX}-*")
    return backfilled.select(
        folder_millis(archive_upkeep.BACKFILL_PREFIX).alias("bucket_ms"),
        *statuses.columns,
    )


ARCHIVE_BACKFILL_SQL = f"""
SELECT epoch_ms({sql.floor_time("created_at", 600)} + INTERVAL 10 MINUTE) AS bucket_ms, *
FROM statuses WHERE created_at IS NOT NULL
"""


def archive_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deletion notices to the stored archive and return the remaining statuses."""
    archive_dir = _build_archive(spark, data_dir)
    archive_upkeep.apply_deletions(
        archive_dir, tables.deletion_notices(spark, data_dir)
    )
    return read_archive(spark, archive_dir).select(
        "status_id", "folder", "created_at", "screen_name", "text"
    )


ARCHIVE_APPLY_DELETES_SQL = """
SELECT * FROM archived_statuses WHERE status_id NOT IN (SELECT status_id FROM deletion_notices)
"""


def archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the captures to one row per status, then upsert the live statuses."""
    table_dir = work_dir(spark, "consolidated")
    archive_upkeep.consolidate(_read_captures(spark, data_dir), table_dir)
    archive_upkeep.merge_statuses(table_dir, tables.statuses(spark, data_dir))
    return archive_upkeep.read_consolidated(spark, table_dir)


ARCHIVE_MERGE_SQL = f"""
WITH stored AS (
    SELECT DISTINCT ON (status_id) status_id, created_at, screen_name, text FROM {sql.CAPTURES_SQL}
    ORDER BY status_id, folder DESC, created_at NULLS LAST, screen_name NULLS LAST, text NULLS LAST),
live AS (
    SELECT DISTINCT ON (status_id) status_id, created_at, screen_name, text FROM statuses
    ORDER BY status_id, received_at DESC)
SELECT *, 'kept' AS action FROM stored ANTI JOIN live USING (status_id)
UNION ALL SELECT *, 'updated' FROM live SEMI JOIN stored USING (status_id)
UNION ALL SELECT *, 'inserted' FROM live ANTI JOIN stored USING (status_id)
"""


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each archive folder's small files and return each row with its folder's file count before and after."""
    fragmented_dir = work_dir(spark, "archive")
    compacted_dir = work_dir(spark, "compacted")
    part_id = pmod(xxhash64("status_id"), lit(_PARTS_PER_FOLDER))
    replace_partitions(
        tables.archived_statuses(spark, data_dir).withColumn("part", part_id),
        fragmented_dir,
        PARTITION_COLUMNS,
    )
    archive_upkeep.compact(spark, fragmented_dir, "*", compacted_dir)
    df = read_archive(spark, compacted_dir).select(
        "status_id", "folder", "created_at", "screen_name", "text"
    )
    for output_col, archive_dir in (
        ("parts_before", fragmented_dir),
        ("parts_after", compacted_dir),
    ):
        file_stats = archive_upkeep.compute_folder_file_stats(
            read_archive(spark, archive_dir)
        )
        df = lookup(df, file_stats, ["folder"]).select(
            *df.columns, col("n_files").alias(output_col)
        )
    return df


def archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire folders older than a week and return each tag's daily volume, split into expired and retained."""
    archive_dir = _build_archive(spark, data_dir)
    history_dir = work_dir(spark, "history")
    retention.retire_folders(spark, archive_dir, history_dir)
    return retention.read_daily_volumes(spark, archive_dir, history_dir)


ARCHIVE_RETENTION_SQL = f"""
WITH dated AS (
    SELECT *, try_cast(regexp_extract(folder, '-([0-9]{{1,13}})$', 1) AS BIGINT) AS millis FROM archived_statuses),
judged AS (SELECT *, coalesce(millis < max(millis) OVER () - 7 * 86400000, false) AS expired FROM dated)
SELECT {sql.floor_time("created_at", 86400)} AS day_start, tag,
       count(*) FILTER (expired) AS expired_volume, count(*) FILTER (NOT expired) AS kept_volume
FROM {sql.occurrences("judged")} WHERE created_at IS NOT NULL GROUP BY ALL
"""
