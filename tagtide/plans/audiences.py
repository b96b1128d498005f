"""Queries for accounts, campaigns, votes and tracked keywords."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.analytics import audiences, cascades, keywords
from tagtide.operators.tracks import match_tracks
from tagtide.plans import sql
from tagtide.sources import tables

SHOW_KEYWORD = "Quelzorn"

_NAMED_USES = f"(SELECT * FROM {sql.occurrences()} WHERE screen_name IS NOT NULL)"


def track_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statuses that match each keyword list."""
    matched = match_tracks(
        tables.statuses(spark, data_dir), tables.track_keywords(spark, data_dir)
    )
    return matched.select(
        "track_name", "status_id", "received_at", "screen_name", "text"
    )


TRACK_FILTER_SQL = f"SELECT track_name, status_id, received_at, screen_name, text FROM {sql.TRACKED_STATUSES_SQL}"


def track_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword list's share of all statuses and distinct account count per ten-minute interval."""
    return keywords.share_of_voice(
        tables.statuses(spark, data_dir), tables.track_keywords(spark, data_dir)
    )


TRACK_SHARE_OF_VOICE_SQL = f"""
WITH traffic AS (
    SELECT {sql.floor_time("received_at", 600)} AS interval_start, count(*) AS n_all
    FROM statuses GROUP BY ALL),
cells AS (
    SELECT *, unnest((SELECT list(DISTINCT track_name) FROM track_keywords)) AS track_name FROM traffic),
matched AS (SELECT *, {sql.floor_time("received_at", 600)} AS interval_start FROM {sql.TRACKED_STATUSES_SQL})
SELECT track_name, interval_start, count(status_id) AS n_statuses,
       count(DISTINCT screen_name) AS n_users, count(status_id) / n_all AS share
FROM cells LEFT JOIN matched USING (track_name, interval_start) GROUP BY track_name, interval_start, n_all
"""


def track_keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the statuses each keyword matches, and how many of them match no other keyword in its list."""
    return keywords.keyword_yield(
        tables.statuses(spark, data_dir), tables.track_keywords(spark, data_dir)
    )


TRACK_KEYWORD_YIELD_SQL = """
WITH entries AS (
    SELECT track_name, unnest(keywords) AS keyword, keywords
    FROM (SELECT track_name, list(DISTINCT lower(keyword)) AS keywords
          FROM track_keywords WHERE keyword <> '' GROUP BY ALL))
SELECT track_name, keyword, count(text) AS n_statuses,
       count(*) FILTER (len(list_filter(keywords, lambda word: contains(lower(text), word))) = 1) AS n_sole
FROM entries LEFT JOIN statuses ON contains(lower(text), keyword) GROUP BY track_name, keyword
"""


def hashtag_vote_tally(
    spark: SparkSession, data_dir: str, keyword: str = SHOW_KEYWORD
) -> DataFrame:
    """Count hashtag votes in statuses containing ``keyword``, keeping only the latest vote per account."""
    return audiences.count_votes(tables.statuses(spark, data_dir), [keyword])


HASHTAG_VOTE_TALLY_SQL = f"""
WITH tracked AS (
    SELECT * FROM statuses WHERE screen_name IS NOT NULL AND contains(lower(text), lower('{SHOW_KEYWORD}'))),
ballots AS (
    SELECT lower(tag) AS ballot,
           row_number() OVER (PARTITION BY screen_name
                              ORDER BY received_at DESC, status_id DESC, tag_no DESC) = 1 AS counts
    FROM {sql.occurrences("tracked")} WHERE starts_with(lower(tag), '#vote'))
SELECT ballot, count(*) AS mentions, count(*) FILTER (counts) AS votes,
       votes / (SELECT count(*) FROM ballots WHERE counts) AS vote_share
FROM ballots GROUP BY ballot
"""


def account_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's status count, peak posting rate and tag usage."""
    return audiences.build_account_profiles(tables.statuses(spark, data_dir))


ACCOUNT_TAG_PROFILE_SQL = f"""
WITH posts AS (
    SELECT screen_name, count(*) AS n_statuses, count(*) FILTER (len({sql.TAGS_SQL}) > 0) AS n_tagged,
           max(load) AS peak_60s
    FROM {sql.ACCOUNT_LOADS_SQL} GROUP BY ALL),
tags AS (
    SELECT screen_name, sum(n)::BIGINT AS volume, count(*) AS n_distinct_tags,
           first(tag ORDER BY n DESC, tag) AS top_tag
    FROM (SELECT screen_name, tag, count(*) AS n FROM {_NAMED_USES} GROUP BY ALL) GROUP BY ALL)
SELECT screen_name, n_statuses, n_tagged, coalesce(volume, 0) AS volume,
       coalesce(n_distinct_tags, 0) AS n_distinct_tags, top_tag, peak_60s
FROM posts LEFT JOIN tags USING (screen_name)
"""


def tag_author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how concentrated each tag's usage is among accounts (Herfindahl-Hirschman index)."""
    return audiences.compute_author_concentration(tables.statuses(spark, data_dir))


TAG_AUTHOR_CONCENTRATION_SQL = f"""
WITH shares AS (
    SELECT tag, screen_name, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY tag) AS share
    FROM {_NAMED_USES} GROUP BY tag, screen_name)
SELECT tag, sum(n)::BIGINT AS volume, count(*) AS n_users,
       first(screen_name ORDER BY n DESC, screen_name) AS top_user,
       max(share) AS top_share, sum(share * share) AS concentration
FROM shares GROUP BY tag
"""


def tag_chain_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical sets of tags posted by multiple accounts."""
    return audiences.detect_tag_campaigns(tables.statuses(spark, data_dir))


TAG_CHAIN_CAMPAIGNS_SQL = f"""
SELECT array_to_string(tags, ' ') AS chain, len(tags)::INT AS n_tags, count(DISTINCT screen_name) AS n_users,
       count(DISTINCT status_id) AS n_statuses,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM (SELECT *, list_sort(list_distinct({sql.TAGS_SQL})) AS tags FROM statuses)
WHERE len(tags) >= 3 GROUP BY tags HAVING n_users >= 3
"""


def tag_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise audience overlap (Jaccard similarity) for the top 50 tags by distinct accounts."""
    return audiences.compute_audience_overlap(tables.statuses(spark, data_dir))


TAG_AUDIENCE_OVERLAP_SQL = f"""
WITH leaders AS (
    SELECT tag, list(DISTINCT screen_name) AS audience FROM {_NAMED_USES}
    GROUP BY tag ORDER BY len(audience) DESC, tag LIMIT 50)
SELECT a.tag AS tag_a, b.tag AS tag_b, len(a.audience) AS users_a, len(b.audience) AS users_b,
       len(list_intersect(a.audience, b.audience)) AS n_shared,
       n_shared / (users_a + users_b - n_shared) AS jaccard
FROM leaders a JOIN leaders b ON a.tag < b.tag
"""


def tag_repost_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's share of reposts and its most reposted account."""
    return audiences.compute_repost_shares(tables.statuses(spark, data_dir))


TAG_REPOST_SHARE_SQL = f"""
WITH sourced AS (SELECT *, nullif(regexp_extract(text, '^RT @([^ :]+):', 1), '') AS source FROM statuses),
held AS (SELECT *, count(source) OVER (PARTITION BY tag, source) AS reposts FROM {sql.distinct_tags("sourced")})
SELECT tag, count(*) AS n_statuses, count(source) AS n_reposts, n_reposts / n_statuses AS repost_share,
       first(source ORDER BY reposts DESC, source) AS top_source
FROM held GROUP BY tag
"""


def tag_withdrawal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each tag's statuses that were deleted by their authors."""
    notices = tables.deletion_notices(spark, data_dir)
    return audiences.compute_deletion_shares(tables.statuses(spark, data_dir), notices)


TAG_WITHDRAWAL_SHARE_SQL = f"""
SELECT tag, count(DISTINCT status.status_id) AS n_statuses, count(DISTINCT notice.status_id) AS n_withdrawn,
       n_withdrawn / n_statuses AS withdrawn_share
FROM {sql.occurrences()} status LEFT JOIN deletion_notices notice USING (status_id) GROUP BY tag
"""


def repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reposted status with its repost count, distinct reposter count and repost timing."""
    return cascades.repost_cascades(tables.statuses(spark, data_dir))


REPOST_CASCADES_SQL = """
WITH posts AS (SELECT DISTINCT ON (status_id) * FROM statuses ORDER BY status_id, received_at),
reposts AS (SELECT *, regexp_extract(text, '(?s)^RT @([^ :]+): (.*)', ['name', 'quote']) AS rt FROM posts),
traced AS (
    SELECT DISTINCT ON (repost.status_id) source.*, repost.screen_name AS by_name, repost.received_at AS time
    FROM reposts repost JOIN posts source ON source.screen_name = rt.name AND rt.name <> ''
    WHERE source.received_at < repost.received_at
      AND (source.text = rt.quote OR ends_with(rt.quote, '…') AND starts_with(source.text, left(rt.quote, -1)))
    ORDER BY repost.status_id, source.received_at DESC, source.status_id DESC)
SELECT status_id, screen_name, received_at, count(*) AS n_reposts, count(DISTINCT by_name) AS n_users,
       min(time) AS first_repost_at, list_sort(list(time))[(count(*) + 1) // 2] AS half_time,
       max(time) AS last_repost_at
FROM traced GROUP BY status_id, screen_name, received_at
"""
