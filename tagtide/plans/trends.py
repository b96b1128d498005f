"""Queries for hashtag trends over time and the tables that store them."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.analytics import digest, trends
from tagtide.jobs import summaries, volume_table
from tagtide.plans import sql
from tagtide.sources import tables
from tagtide.sources.archive import is_capture
from tagtide.sources.scratch import work_dir

_DATED_USES = f"""(
    SELECT *, {sql.floor_time("created_at", 60)} AS minute_start
    FROM {sql.occurrences()} WHERE created_at IS NOT NULL)"""


def tag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which a tag's volume spikes relative to the preceding ten minutes."""
    return trends.tag_bursts(tables.statuses(spark, data_dir))


TAG_BURSTS_SQL = f"""
WITH minutes AS (SELECT tag, minute_start, count(*) AS volume FROM {_DATED_USES} GROUP BY ALL),
compared AS (
    SELECT now.tag, now.minute_start, now.volume, coalesce(sum(was.volume), 0)::BIGINT AS previous_volume
    FROM minutes now LEFT JOIN minutes was ON was.tag = now.tag
     AND was.minute_start < now.minute_start AND was.minute_start >= now.minute_start - INTERVAL 10 MINUTE
    GROUP BY ALL)
SELECT *, 10 * volume / nullif(previous_volume, 0) AS ratio
FROM compared WHERE volume >= 5 AND 10 * volume >= 3 * previous_volume
"""


def tag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's first user, peak minute, and first, median and last occurrence times."""
    return trends.compute_tag_lifecycle(tables.statuses(spark, data_dir))


TAG_LIFECYCLE_SQL = f"""
WITH uses AS (
    SELECT *, min(created_at) OVER (PARTITION BY tag) AS opened,
           count(*) OVER (PARTITION BY tag, minute_start) AS in_minute,
           cume_dist() OVER (PARTITION BY tag ORDER BY created_at) AS share_so_far
    FROM {_DATED_USES})
SELECT tag, count(*) AS volume, min(created_at) AS first_seen, max(created_at) AS last_seen,
       min(screen_name) FILTER (created_at = opened) AS first_user,
       first(minute_start ORDER BY in_minute DESC, minute_start) AS peak_minute,
       max(in_minute) AS peak_volume,
       min(created_at) FILTER (share_so_far >= 0.5) AS half_time
FROM uses GROUP BY tag
"""


def tag_adoption_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, first-time and cumulative accounts per tag and minute."""
    return trends.compute_adoption_curves(tables.statuses(spark, data_dir))


TAG_ADOPTION_CURVE_SQL = f"""
WITH uses AS (
    SELECT *, min(minute_start) OVER (PARTITION BY tag, screen_name) AS adopted,
           count(DISTINCT screen_name) OVER (PARTITION BY tag ORDER BY minute_start) AS so_far
    FROM {_DATED_USES} WHERE screen_name IS NOT NULL)
SELECT tag, minute_start, count(DISTINCT screen_name) AS n_users,
       count(DISTINCT screen_name) FILTER (adopted = minute_start) AS new_users, max(so_far) AS total_users
FROM uses GROUP BY ALL
"""


def tag_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-tag rollups at minute, hour and day grain, and read them back."""
    table_path = work_dir(spark, "history")
    summaries.store_history(tables.statuses(spark, data_dir), table_path)
    return summaries.read_history(spark, table_path)


TAG_TIME_ROLLUP_SQL = f"""
SELECT grain, date_trunc(grain, created_at) AS period_start, tag, count(*) AS volume,
       count(DISTINCT screen_name) AS n_users, sum(n_tags)::BIGINT AS activeness
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM {_DATED_USES}) GROUP BY ALL
"""


def tags_rising_over_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's lift: its share of the live stream relative to its share of archived captures."""
    archived_statuses = tables.archived_statuses(spark, data_dir).filter(is_capture())
    return trends.find_rising_tags(tables.statuses(spark, data_dir), archived_statuses)


TAGS_RISING_OVER_ARCHIVE_SQL = f"""
WITH live AS {sql.occurrences()},
past AS (SELECT * FROM {sql.occurrences(sql.CAPTURES_SQL)} ANTI JOIN statuses USING (status_id))
SELECT tag, live_volume, coalesce(archived, 0) AS past_volume,
       ((live_volume + 1) / (SELECT count(*) + 1 FROM live))
       / ((past_volume + 1) / (SELECT count(*) + 1 FROM past)) AS lift
FROM (SELECT tag, count(*) AS live_volume FROM live GROUP BY tag)
LEFT JOIN (SELECT tag, count(*) AS archived FROM past GROUP BY tag) USING (tag)
"""


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume by normalized tag, combining spelling variants that the boards count separately."""
    return trends.aggregate_spelling_variants(tables.statuses(spark, data_dir))


TAG_SPELLING_VARIANTS_SQL = rf"""
WITH spellings AS (
    SELECT nfc_normalize(lower(regexp_extract(ltrim(tag, '#'), '^[\pL\pM\p{{Nd}}_]*'))) AS base,
           tag, count(*) AS n
    FROM {sql.occurrences()} GROUP BY tag)
SELECT base, sum(n)::BIGINT AS volume, count(*) AS n_spellings,
       first(tag ORDER BY n DESC, tag) AS top_spelling, max(n) AS top_volume
FROM spellings WHERE base <> '' GROUP BY base
"""


def late_volume_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the on-time 30-second volumes, merge in the late statuses, and read the table back."""
    statuses = tables.statuses(spark, data_dir)
    table_path = work_dir(spark, "volumes")
    volume_table.store_on_time_volumes(statuses, table_path)
    volume_table.repair_volumes(statuses, table_path)
    return volume_table.read_volumes(spark, table_path)


LATE_VOLUME_REPAIR_SQL = f"""
SELECT window_start, window_end, tag, count(*) AS volume,
       count(*) FILTER (received_at >= window_end + INTERVAL 2 SECOND) AS late_volume,
       CASE late_volume WHEN 0 THEN 'kept' WHEN volume THEN 'inserted' ELSE 'updated' END AS action
FROM {sql.windowed(sql.occurrences(), "created_at")} GROUP BY window_start, window_end, tag
"""


def trend_digest_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 tags per ten-minute interval, with distinctive words and a representative status."""
    return digest.build_trend_digest(tables.statuses(spark, data_dir))


TREND_DIGEST_10M_SQL = f"""
WITH posts AS (
    SELECT status_id, text, {sql.floor_time("received_at", 600)} AS interval_start,
           list_distinct([w FOR w IN string_split(text, ' ') IF w <> '' AND NOT contains(w, '#')]) AS own
    FROM statuses),
volumes AS (SELECT interval_start, tag, count(*) AS volume FROM {sql.occurrences("posts")} GROUP BY ALL),
holders AS (
    SELECT *, count(*) OVER (PARTITION BY interval_start, tag) AS with_tag
    FROM {sql.ranked("volumes", "interval_start", "volume")} JOIN posts USING (interval_start)
    WHERE rank <= 10 AND list_contains({sql.TAGS_SQL}, tag)),
excesses AS (
    SELECT interval_start, tag, word, count(*) * any_value(n_rows) - any_value(with_tag * with_word) AS excess
    FROM (SELECT *, unnest(own) AS word FROM holders)
    JOIN (SELECT interval_start, word, count(*) AS with_word
          FROM (SELECT *, unnest(own) AS word FROM posts) GROUP BY ALL) USING (interval_start, word)
    JOIN (SELECT interval_start, count(*) AS n_rows FROM posts GROUP BY ALL) USING (interval_start)
    GROUP BY ALL),
lists AS (
    SELECT interval_start, tag, list(word ORDER BY excess DESC, word)[:5] AS listed
    FROM excesses WHERE excess > 0 GROUP BY ALL)
SELECT interval_start, rank, tag, volume, coalesce(listed, []) AS words,
       first(status_id ORDER BY len(list_intersect(listed, own)) DESC, length(text), status_id) AS example_id
FROM holders LEFT JOIN lists USING (interval_start, tag) GROUP BY ALL
"""
