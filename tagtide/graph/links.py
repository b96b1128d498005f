"""Build the hashtag co-occurrence graph. Two tags are *linked* if they appear in the same status.

Statuses are first deduplicated into distinct *tag sets*, so a set that is posted a billion times is
processed once. Components, distances and PageRank use set memberships, which grow linearly with the
input. Links are enumerated only for results that need the links themselves.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tagtide.operators.occurrences import with_tag_set
from tagtide.operators.ranking import top_k
from tagtide.operators.skew import explode_pairs, lookup
from tagtide.sources.files import empty_dataframe
from tagtide.sources.scratch import materialize

LARGE_SET_THRESHOLD = 128


@dataclass(frozen=True)
class CompressedLinks:
    """The links of a collection of tag sets, compressed to avoid quadratic growth for large sets.

    A set is large if it has more than ``LARGE_SET_THRESHOLD`` tags. Tags that belong to exactly the same large
    sets form an equivalence class, so two large sets that differ in one tag produce three classes.

    ``members`` maps each of these tags to its class ID, ``household``. ``ties`` holds the implicit, class-level
    links: from each class to itself and to every ``other`` class in the same sets, whose size is ``n_tags``.
    ``listed`` holds the explicit links of the smaller sets, as ``tag`` and ``other_tag``. If an explicit link
    also exists implicitly, its ``tie`` column contains the matching row of ``ties``.
    """

    listed: DataFrame
    members: DataFrame
    ties: DataFrame

    def untied(self) -> DataFrame:
        """Return the explicit links that are not covered by an implicit link."""
        return self.listed.filter(col("tie").isNull())

    def degrees(self) -> DataFrame:
        """Return the degree, ``n_neighbours``, of every ``tag`` with at least one neighbour."""
        class_degrees = self.ties.groupBy("household").agg(
            (F.sum("n_tags") - 1).alias("n")
        )
        implicit_degrees = lookup(self.members, class_degrees, ["household"]).select(
            "tag", "n"
        )
        counts = implicit_degrees.union(self.untied().select("tag", lit(1)))
        return counts.groupBy("tag").agg(F.sum("n").alias("n_neighbours"))

    def contenders(self, k: int) -> DataFrame:
        """Return the candidates for the top ``k`` links of each ``tag``, with their total ``weight``.

        All members of a class rank their implicit neighbours identically, so only the top ``k + 1`` per class
        are needed. The extra one allows for the tag itself.
        """
        total_weight = col("weight") + zeroifnull("tie.weight")
        explicit_links = self.listed.select(
            "tag", "other_tag", total_weight.alias("weight")
        )
        rank_in_class = row_number().over(
            Window.partitionBy("household").orderBy("tag")
        )
        top_members = self.members.withColumn("place", rank_in_class).filter(
            col("place") <= k + 1
        )
        neighbours = lookup(
            self.ties,
            top_members.selectExpr("household AS other", "tag AS other_tag"),
            ["other"],
        )
        top_neighbours = top_k(
            neighbours, ["household"], "weight", k + 1, key="other_tag"
        )
        implicit_links = lookup(self.members, top_neighbours, ["household"]).filter(
            "tag <> other_tag"
        )
        candidates = explicit_links.union(implicit_links.select(explicit_links.columns))
        return candidates.groupBy("tag", "other_tag").agg(
            F.max("weight").alias("weight")
        )


def count_tag_sets(statuses: DataFrame, min_tags: int = 1) -> DataFrame:
    """Count the rows (``n_statuses``) for each distinct sorted set of ``tags``."""
    return (
        with_tag_set(statuses, min_tags)
        .groupBy("tags")
        .agg(count("*").alias("n_statuses"))
    )


def explode_memberships(tag_sets: DataFrame) -> DataFrame:
    """Explode each set into one row per ``tag``, with its ``position`` in the set.

    ``set_id`` is nondeterministic, so materialize the result before using it.
    """
    with_ids = tag_sets.withColumns(
        {"set_id": monotonically_increasing_id(), "n_tags": size("tags")}
    )
    return with_ids.select("*", posexplode("tags").alias("position", "tag")).drop(
        "tags"
    )


def assign_equivalence_classes(
    memberships: DataFrame, group: Sequence[str] = ()
) -> DataFrame:
    """Assign each ``tag`` a class ID, ``household``: a 128-bit hash of the sets it belongs to."""
    hash_parts = [
        bit_xor(xxhash64("set_id", lit(name))).alias(name) for name in ("high", "low")
    ]
    return memberships.groupBy(*group, "tag").agg(
        struct(*hash_parts).alias("household")
    )


def pair_equivalence_classes(memberships: DataFrame) -> DataFrame:
    """Return all ordered pairs of equivalence classes in each set, including self-pairs.

    ``memberships`` must have a ``household`` column. In the result, ``n_own`` is the size of class
    ``household`` and ``n_tags`` is the size of class ``other``. Set-level columns are preserved.
    """
    set_cols = memberships.drop("position", "tag", "n_tags", "household").columns
    sizes = memberships.groupBy(*set_cols, "household").count()
    per_set = sizes.groupBy(set_cols).agg(
        sort_array(collect_list(struct("household", "count"))).alias("one")
    )
    return explode_pairs(
        per_set.withColumn("two", col("one")), "one", "two"
    ).selectExpr(
        *set_cols,
        "one.household",
        "one.count AS n_own",
        "two.household AS other",
        "two.count AS n_tags"
    )


def build_links(
    tag_sets: DataFrame, agg_expr: Column | None = None, group: Sequence[str] = ()
) -> CompressedLinks:
    """Build the links within each ``group``, evaluating ``agg_expr`` over the sets that contain each link.

    The default aggregate is ``weight``, the number of statuses that contain both tags. ``tag_sets`` is read
    more than once, so materialize it first if it is expensive to compute.
    """
    agg_expr = F.sum("n_statuses").alias("weight") if agg_expr is None else agg_expr
    is_large = size("tags") > LARGE_SET_THRESHOLD
    has_large_sets = not tag_sets.filter(is_large).isEmpty()

    def materialize_or_empty(df: DataFrame, name: str) -> DataFrame:
        return (
            materialize(df, name)
            if has_large_sets
            else empty_dataframe(tag_sets.sparkSession, df.schema)
        )

    large_set_memberships = materialize_or_empty(
        explode_memberships(tag_sets.filter(is_large)), "long-sets"
    )
    members = materialize_or_empty(
        assign_equivalence_classes(large_set_memberships, group), "households"
    )
    class_pairs = pair_equivalence_classes(
        lookup(large_set_memberships, members, [*group, "tag"])
    )
    class_links = materialize_or_empty(
        class_pairs.groupBy("household", "other", "n_tags").agg(agg_expr), "ties"
    )

    other_members = members.withColumnsRenamed(
        {"tag": "other_tag", "household": "other"}
    )
    class_link_structs = class_links.select(
        "household", "other", struct("*").alias("tie")
    )
    explicit_links = (
        explode_links(tag_sets.filter(~is_large))
        .groupBy(*group, "tag", "other_tag")
        .agg(agg_expr)
        .transform(lookup, members, [*group, "tag"], "left")
        .transform(lookup, other_members, [*group, "other_tag"], "left")
        .transform(lookup, class_link_structs, ["household", "other"], "left")
        .drop("household", "other")
    )
    return CompressedLinks(explicit_links, members, class_links)


def explode_links(tag_sets: DataFrame) -> DataFrame:
    """Explode each row's ``tags`` into ``(tag, other_tag)`` links in both directions."""
    multi_tag_sets = tag_sets.filter(size("tags") > 1).withColumnRenamed("tags", "tag")
    pairs = explode_pairs(
        multi_tag_sets.withColumn("other_tag", col("tag")), "tag", "other_tag"
    )
    return pairs.filter(col("tag") != col("other_tag"))
