"""Queries on the hashtag co-occurrence graph: neighbours, paths, centrality and communities."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.graph import (
    communities,
    components,
    cores,
    distances,
    itemsets,
    neighbours,
    pagerank,
)
from tagtide.plans import sql
from tagtide.sources import tables

_LINKS = f"""
held AS MATERIALIZED {sql.distinct_tags()},
links AS (
    SELECT a.tag, b.tag AS other_tag, a.created_at
    FROM held a JOIN held b USING (row_no) WHERE a.tag <> b.tag)"""


def first_degree_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct tags that co-occur with each tag in at least one status."""
    return neighbours.count_neighbours(tables.statuses(spark, data_dir))


FIRST_DEGREE_TAGS_SQL = f"""
WITH {_LINKS} SELECT tag, count(DISTINCT other_tag) AS n_neighbours FROM links GROUP BY tag
"""


def first_degree_volume_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the volume of each tag's co-occurring tags per 30-second window."""
    return neighbours.compute_neighbour_volumes(tables.statuses(spark, data_dir))


FIRST_DEGREE_VOLUME_30S_SQL = f"""
WITH {_LINKS},
volumes AS {sql.volumes("created_at")},
neighbours AS (SELECT DISTINCT window_start, tag, other_tag FROM {sql.windowed("links", "created_at")}),
neighbourhoods AS (
    SELECT window_start, tag, count(*) AS n_neighbours, sum(volume)::BIGINT AS neighbour_volume
    FROM neighbours
    JOIN (SELECT window_start, tag AS other_tag, volume FROM volumes) USING (window_start, other_tag)
    GROUP BY ALL)
SELECT window_start, window_end, tag, volume, n_neighbours, neighbour_volume
FROM neighbourhoods JOIN volumes USING (window_start, tag)
"""


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's top 5 neighbours by co-occurrence count, with their Jaccard similarity."""
    return neighbours.find_top_neighbours(tables.statuses(spark, data_dir))


RELATED_TAGS_SQL = f"""
WITH {_LINKS},
ties AS (SELECT tag, other_tag, count(*) AS n_together FROM links GROUP BY ALL),
holders AS (SELECT tag AS name, count(*) AS n FROM held GROUP BY tag)
SELECT tag, rank, other_tag, n_together, n_together / (own.n + other.n - n_together) AS jaccard
FROM {sql.ranked("ties", "tag", "n_together", "other_tag")}
JOIN holders own ON own.name = tag JOIN holders other ON other.name = other_tag
WHERE rank <= 5
"""


def tag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-occurrence graph."""
    return components.find_tag_components(tables.statuses(spark, data_dir))


def tag_degrees_from_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's shortest-path distance, in hops, from the most used tag."""
    return distances.compute_hops_from_top_tag(tables.statuses(spark, data_dir))


def tag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's PageRank in the co-occurrence graph."""
    return pagerank.compute_tag_pagerank(tables.statuses(spark, data_dir))


def tag_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's k-core number in the co-occurrence graph."""
    return cores.compute_core_numbers(tables.statuses(spark, data_dir))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities (topics) of tags that co-occur much more often than expected by chance."""
    return communities.detect_tag_communities(tables.statuses(spark, data_dir))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four tags, including subsets of longer tag lists."""
    return itemsets.find_frequent_itemsets(tables.statuses(spark, data_dir))
