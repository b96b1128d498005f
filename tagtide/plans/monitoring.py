"""Monitoring queries for ingestion rates, outages, late data and raw feed health."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.analytics import monitoring
from tagtide.plans import sql
from tagtide.sources import tables


def rate_filled_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled counts of statuses received per minute, with the trailing ten-minute rate."""
    return monitoring.compute_minute_rates(tables.statuses(spark, data_dir))


RATE_FILLED_1M_SQL = f"""
WITH arrivals AS (SELECT status_id, {sql.floor_time("received_at", 60)} AS minute_start FROM statuses),
minutes AS (
    SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS minute_start
    FROM arrivals)
SELECT minute_start, count(status_id) AS n_statuses,
       (sum(count(status_id)) OVER (ORDER BY minute_start ROWS 9 PRECEDING) // 10)::BIGINT AS per_minute
FROM minutes LEFT JOIN arrivals USING (minute_start) GROUP BY minute_start
"""


def rate_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ingestion rate per ten-minute interval, as the capture job would report it."""
    return monitoring.compute_interval_rates(tables.statuses(spark, data_dir))


RATE_10M_SQL = f"""
SELECT interval_end, count(status_id) AS n_statuses, n_statuses // 10 AS per_minute,
       'Receiving: ' || per_minute || ' tweets per minutes' AS line
FROM {sql.BY_ARCHIVE_INTERVAL_SQL} GROUP BY interval_end
"""


def feed_health_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed messages per minute by kind: statuses, notices, keep-alives, malformed and invalid."""
    return monitoring.compute_feed_health(tables.feed_messages(spark, data_dir))


FEED_HEALTH_1M_SQL = f"""
SELECT minute_start, kind, count(*) AS n_messages, coalesce(sum(strlen(payload)), 0)::BIGINT AS n_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY minute_start) AS share
FROM (SELECT *, {sql.floor_time("received_at", 60)} AS minute_start FROM {sql.PARSED_FEED_SQL})
GROUP BY minute_start, kind
"""


def feed_withheld_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the statuses the service withheld from rate-limited connections per minute."""
    return monitoring.count_withheld_statuses(
        tables.connection_messages(spark, data_dir)
    )


FEED_WITHHELD_1M_SQL = f"""
WITH messages AS (
    SELECT connection_id, {sql.floor_time("received_at", 60)} AS minute_start,
           CASE WHEN json_valid(payload) THEN payload -> '$.limit.track' END AS number
    FROM connection_messages),
notices AS (
    SELECT *, try_cast(number AS BIGINT) AS track
    FROM messages WHERE json_type(number) IN ('BIGINT', 'UBIGINT') AND track >= 0),
rises AS (
    SELECT minute_start, greatest(0, track - coalesce(max(track) OVER earlier, 0)) AS rise FROM notices
    WINDOW earlier AS (
        PARTITION BY connection_id ORDER BY minute_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
minutes AS (
    SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS minute_start
    FROM messages)
SELECT minute_start, count(rise) AS n_notices, coalesce(sum(rise), 0)::BIGINT AS withheld
FROM minutes LEFT JOIN rises USING (minute_start) GROUP BY minute_start
"""


def delivery_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect delivery outages and count the statuses created during each one that arrived afterwards."""
    return monitoring.detect_delivery_outages(tables.statuses(spark, data_dir))


DELIVERY_OUTAGES_SQL = """
WITH gaps AS (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS outage_start, received_at AS outage_end
    FROM statuses)
SELECT *, (epoch_us(outage_end) - epoch_us(outage_start)) // 1000 AS duration_ms,
       (SELECT count(DISTINCT status_id) FROM statuses
        WHERE created_at > outage_start AND created_at < outage_end
          AND received_at >= outage_end) AS n_recovered
FROM gaps WHERE outage_end >= outage_start + INTERVAL 30 SECOND
"""


def watermark_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the statuses and tag occurrences that would be late under each candidate watermark delay."""
    return monitoring.audit_lateness(tables.statuses(spark, data_dir))


WATERMARK_DELAY_AUDIT_SQL = f"""
WITH fronts AS (
    SELECT created_at, len({sql.TAGS_SQL}) AS n_tags,
           max(created_at) OVER (ORDER BY received_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS front
    FROM statuses WHERE created_at IS NOT NULL)
SELECT delay_seconds, (SELECT count(*) FROM fronts) AS n_statuses, count(front) AS n_late,
       coalesce(sum(n_tags), 0)::BIGINT AS late_volume
FROM (SELECT unnest([0, 2, 10, 30, 60, 600, 3600]) AS delay_seconds)
LEFT JOIN fronts ON created_at < front - to_seconds(delay_seconds)
GROUP BY delay_seconds
"""


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered and altered statuses per ten-minute interval, with the maximum redelivery delay."""
    return monitoring.redelivery_audit(tables.statuses(spark, data_dir))


REDELIVERY_AUDIT_SQL = f"""
WITH per_status AS (
    SELECT min(received_at) AS first_received_at, count(*) AS copies,
           count(DISTINCT received_at) AS deliveries,
           count(DISTINCT (created_at, screen_name, text)) AS versions,
           (epoch_us(max(received_at)) - epoch_us(min(received_at))) // 1000 AS gap_ms
    FROM statuses GROUP BY status_id)
SELECT {sql.floor_time("first_received_at", 600)} AS interval_start, count(*) AS n_ids,
       sum(copies)::BIGINT AS n_rows, count(*) FILTER (deliveries > 1) AS n_redelivered,
       count(*) FILTER (versions > 1) AS n_altered, max(gap_ms) AS max_gap_ms
FROM per_status GROUP BY ALL
"""
