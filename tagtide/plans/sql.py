"""Helpers that build subqueries and expressions for the queries' reference SQL."""

TAGS_SQL = "list_filter(string_split(text, ' '), lambda piece: starts_with(piece, '#'))"
CAPTURES_SQL = "(SELECT * FROM archived_statuses WHERE starts_with(folder, 'capture-'))"


def floor_time(time_col: str, seconds: int) -> str:
    """Return an expression that floors ``time_col`` to the start of its epoch-aligned interval."""
    return f"time_bucket(INTERVAL {seconds} SECOND, {time_col}, TIMESTAMP '1970-01-01')"


def occurrences(source: str = "statuses") -> str:
    """Explode ``source`` into one row per hashtag occurrence, with ``tag``, ``tag_no`` and ``n_tags``."""
    return f"""(
        SELECT * EXCLUDE (text, tags), unnest(tags) AS tag,
               generate_subscripts(tags, 1)::INT AS tag_no, len(tags)::INT AS n_tags
        FROM (SELECT *, {TAGS_SQL} AS tags FROM {source}))"""


def distinct_tags(source: str = "statuses") -> str:
    """Explode each ``source`` row, identified by ``row_no``, into one row per distinct ``tag``."""
    return f"""(
        SELECT * EXCLUDE (text), unnest(list_distinct({TAGS_SQL})) AS tag
        FROM (SELECT *, row_number() OVER () AS row_no FROM {source}))"""


def windowed(source: str, time_col: str, length: int = 30, step: int = 2) -> str:
    """Assign each ``source`` row to every sliding window containing its ``time_col``, and add its ``pane``."""
    pane_expr = floor_time(time_col, step)
    return f"""(
        SELECT *, window_start + INTERVAL {length} SECOND AS window_end
        FROM (SELECT *, {pane_expr} AS pane,
                     {pane_expr} - to_seconds(unnest(range(0, {length}, {step}))) AS window_start
              FROM {source} WHERE {time_col} IS NOT NULL))"""


def ranked(
    source: str, partition_by: str, score_col: str, tiebreak_col: str = "tag"
) -> str:
    """Add each row's ``rank`` within its partition, and the partition's row count as ``total_tags``."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {score_col} DESC, {tiebreak_col})::INT AS rank,
               count(*) OVER (PARTITION BY {partition_by}) AS total_tags
        FROM {source})"""


def volumes(
    time_col: str, length: int = 30, step: int = 2, source: str = "statuses"
) -> str:
    """Rank all tags by ``volume`` within each window."""
    counts_sql = f"""(
        SELECT window_start, window_end, tag, count(*) AS volume
        FROM {windowed(occurrences(source), time_col, length, step)} GROUP BY ALL)"""
    return ranked(counts_sql, "window_start", "volume")


def scores(time_col: str) -> str:
    """Aggregate volume, users and activeness per tag and 30-second window."""
    return f"""(
        SELECT window_start, window_end, tag, count(*) AS volume,
               count(DISTINCT (pane, screen_name)) FILTER (screen_name IS NOT NULL) AS users,
               sum(n_tags)::BIGINT AS activeness
        FROM {windowed(occurrences(), time_col)} GROUP BY ALL)"""


def boards(time_col: str) -> str:
    """Select the three top-10 boards for each 30-second window."""
    unpivoted_sql = f"(UNPIVOT {scores(time_col)} ON volume, users, activeness INTO NAME board VALUE score)"
    return f"""(
        SELECT window_start, window_end, board, rank, tag, score, total_tags
        FROM {ranked(unpivoted_sql, "window_start, board", "score")} WHERE rank <= 10)"""


def velocity(time_col: str) -> str:
    """Select the top 10 tags per 30-second window by volume increase over the preceding 30 seconds."""
    gains_sql = f"""(
        WITH volumes AS {volumes(time_col)}
        SELECT now.window_start, now.window_end, now.tag, now.volume,
               coalesce(was.volume, 0) AS previous_volume, now.volume - previous_volume AS gain
        FROM volumes now LEFT JOIN volumes was ON was.tag = now.tag AND was.window_end = now.window_start
        WHERE gain > 0)"""
    return f"""(
        SELECT window_start, window_end, rank, tag, volume, previous_volume, gain
        FROM {ranked(gains_sql, "window_start", "gain")} WHERE rank <= 10)"""


def with_replay_tick(source: str) -> str:
    """Select the ``source`` rows with a non-null ``created_at`` and add their replay ``tick``."""
    return f"""(
        SELECT *, dense_rank() OVER (ORDER BY created_at) AS tick
        FROM {source} WHERE created_at IS NOT NULL)"""


def tick_counts(source: str, key_col: str, count_col: str, window_ticks: int) -> str:
    """Rank ``key_col`` values by row count over the last ``window_ticks`` ticks.

    ``source`` must have a ``tick`` column. The count is aliased as ``count_col``.
    """
    counts_sql = f"""(
        SELECT tick, {key_col}, count(*) AS {count_col}
        FROM (SELECT tick + unnest(range({window_ticks})) AS tick, {key_col} FROM {source} WHERE {key_col} IS NOT NULL)
        GROUP BY ALL)"""
    return ranked(counts_sql, "tick", count_col, key_col)


BY_ARCHIVE_INTERVAL_SQL = f"""(
    WITH filed AS (
        SELECT *, {floor_time("received_at", 600)} + INTERVAL 10 MINUTE AS interval_end FROM statuses),
    intervals AS (
        SELECT unnest(generate_series(min(interval_end), max(interval_end), INTERVAL 10 MINUTE))
               AS interval_end
        FROM filed)
    SELECT * FROM intervals LEFT JOIN filed USING (interval_end))"""

TRACKED_STATUSES_SQL = """(
    SELECT track_name, statuses.*
    FROM statuses
    JOIN (SELECT track_name, list(lower(keyword)) FILTER (keyword <> '') AS keywords
          FROM track_keywords GROUP BY ALL)
      ON keywords IS NULL
      OR len(list_filter(keywords, lambda keyword: contains(lower(text), keyword))) > 0)"""

ACCOUNT_LOADS_SQL = """(
    SELECT *, count(*) OVER (PARTITION BY screen_name ORDER BY epoch_us(received_at)
                             RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS load
    FROM statuses WHERE screen_name IS NOT NULL)"""

PARSED_FEED_SQL = r"""(
    WITH objects AS (
        SELECT *, CASE WHEN json_valid(payload)
                       THEN CASE json_type(payload) WHEN 'OBJECT' THEN payload END END AS object
        FROM feed_messages),
    fields AS (
        SELECT *,
               CASE WHEN json_type(object, '$.id') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(object ->> '$.id' AS BIGINT) END AS status_id,
               try_strptime(object ->> '$.created_at', '%a %b %d %H:%M:%S %z %Y')
                   AT TIME ZONE 'UTC' AS created_at,
               CASE json_type(object, '$.user.screen_name') WHEN 'VARCHAR'
                    THEN object ->> '$.user.screen_name' END AS screen_name,
               CASE json_type(object, '$.text') WHEN 'VARCHAR' THEN object ->> '$.text' END AS text
        FROM objects)
    SELECT *,
           CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'keepalive'
                WHEN object IS NULL THEN 'malformed'
                WHEN json_exists(object, '$.delete') THEN 'delete'
                WHEN json_exists(object, '$.limit') THEN 'limit'
                WHEN status_id IS NULL OR created_at IS NULL OR screen_name IS NULL OR text IS NULL
                THEN 'invalid'
                ELSE 'status' END AS kind
    FROM fields)"""
