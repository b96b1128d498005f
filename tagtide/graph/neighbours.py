"""First-degree neighbours: tags that co-occur in a status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    bit_or,
    bitwise_not,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    zeroifnull,
)

from tagtide.analytics.boards import BOARD_WINDOW
from tagtide.functions.text import extract_hashtags
from tagtide.graph.links import CompressedLinks, build_links, count_tag_sets
from tagtide.operators.ranking import top_k
from tagtide.operators.runs import (
    BLOCK_SIZE,
    split_into_blocks,
    panes_to_runs,
    window_mask,
)
from tagtide.operators.skew import lookup
from tagtide.operators.windows import Sliding
from tagtide.sources.scratch import materialize

_VOLUME_EXPR = "volume[{offset}]"


def count_neighbours(statuses: DataFrame) -> DataFrame:
    """Count the distinct neighbours of each tag, omitting isolated tags."""
    return build_links(
        materialize(count_tag_sets(statuses, min_tags=2), "tag-sets")
    ).degrees()


def find_top_neighbours(statuses: DataFrame, size: int = 5) -> DataFrame:
    """Return each tag's top ``size`` neighbours by co-occurrence count, with the Jaccard index of each pair."""
    tag_sets = materialize(count_tag_sets(statuses), "tag-sets")
    tag_counts = (
        tag_sets.select(explode("tags").alias("tag"), "n_statuses")
        .groupBy("tag")
        .sum("n_statuses")
    )
    union_size = col("with_tag") + col("with_other") - col("n_together")
    return (
        top_k(
            build_links(tag_sets).contenders(size),
            ["tag"],
            "weight",
            size,
            key="other_tag",
        )
        .withColumnRenamed("weight", "n_together")
        .join(tag_counts.toDF("tag", "with_tag"), "tag")
        .transform(lookup, tag_counts.toDF("other_tag", "with_other"), ["other_tag"])
        .select(
            "tag",
            "rank",
            "other_tag",
            "n_together",
            (col("n_together") / union_size).alias("jaccard"),
        )
    )


def compute_neighbour_volumes(
    statuses: DataFrame, window: Sliding = BOARD_WINDOW
) -> DataFrame:
    """Compute the neighbour count and total neighbour volume for each window and tag.

    Replicating every link for each of its windows would dominate the cost, so windows are processed in
    blocks. Each link has one row per block, with a bitmask of the windows it occurs in. Each tag has
    one row per block, with an array of per-window volumes. Only the final sums are exploded.
    """
    pane_counts = materialize(
        statuses.filter(col("created_at").isNotNull() & col("text").contains("#"))
        .groupBy(
            window.pane("created_at"), sort_array(extract_hashtags()).alias("tags")
        )
        .agg(count("*").alias("copies")),
        "pane-posts",
    )
    blocks = split_into_blocks(panes_to_runs(pane_counts, window.span)).withColumn(
        "windows", window_mask()
    )
    per_tag = blocks.withColumn("tag", explode("tags")).groupBy("block", "tag")
    volumes = per_tag.agg(_sum_per_window("copies").alias("volume"))
    combined_mask = bit_or("windows").alias("windows")
    per_set = blocks.filter(F.size("tags") > 1).groupBy(
        "block", array_distinct("tags").alias("tags")
    )
    links = build_links(
        materialize(per_set.agg(combined_mask), "block-sets"),
        combined_mask,
        group=["block"],
    )
    neighbourhoods = _aggregate_neighbour_groups(
        _build_neighbour_groups(links, volumes), "block", "tag"
    )
    offset = col("offset")
    return (
        neighbourhoods.join(volumes, ["block", "tag"])
        .select("*", posexplode("counts").alias("offset", "n_neighbours"))
        .filter("n_neighbours > 0")
        .withColumn("window", col("block") * BLOCK_SIZE + offset)
        .select(
            *window.bounds(),
            "tag",
            col("volume")[offset].alias("volume"),
            "n_neighbours",
            col("theirs")[offset].alias("neighbour_volume"),
        )
    )


def _build_neighbour_groups(links: CompressedLinks, volumes: DataFrame) -> DataFrame:
    """Build neighbour groups per block and tag, each with a size ``n``, total ``volume`` and ``windows`` bitmask.

    Each explicit link is a group of one. All implicit neighbours form a single group, excluding the tag itself.
    """
    columns = ["block", "tag", "windows", "n", "volume"]
    explicit_only_mask = col("windows").bitwiseAND(
        bitwise_not(zeroifnull("tie.windows"))
    )
    explicit = lookup(
        links.listed,
        volumes.withColumnRenamed("tag", "other_tag"),
        ["block", "other_tag"],
        "left",
    )
    explicit = explicit.withColumns(
        {"windows": explicit_only_mask, "n": array_repeat(lit(1), BLOCK_SIZE)}
    )

    members = links.members.join(volumes, ["block", "tag"]).withColumn(
        "windows", lit(-1).cast("long")
    )
    totals = members.groupBy(col("household").alias("other")).agg(
        _sum_per_window(_VOLUME_EXPR).alias("volume")
    )
    class_links = lookup(links.ties, totals, ["other"]).withColumn(
        "n", array_repeat("n_tags", BLOCK_SIZE)
    )
    implicit = lookup(
        members, _aggregate_neighbour_groups(class_links, "household"), ["household"]
    ).withColumns(
        {
            "n": expr("transform(counts, n -> greatest(n - 1, 0))"),
            "volume": expr(
                "transform(theirs, (joint, i) -> greatest(joint - volume[i], 0))"
            ),
        }
    )
    return explicit.select(columns).union(implicit.select(columns))


def _aggregate_neighbour_groups(groups: DataFrame, *keys: str) -> DataFrame:
    """Aggregate groups by ``keys`` into per-window arrays of neighbour ``counts`` and volumes (``theirs``)."""
    counts = _sum_per_window("n[{offset}]")
    volumes = _sum_per_window(_VOLUME_EXPR)
    return groups.groupBy(*keys).agg(counts.alias("counts"), volumes.alias("theirs"))


def _sum_per_window(value_expr: str) -> Column:
    """Sum ``value_expr`` for each ``{offset}`` in a block, over the rows with that bit set in ``windows``."""
    terms = [
        f"getbit(windows, {offset}) * {value_expr.format(offset=offset)}"
        for offset in range(BLOCK_SIZE)
    ]
    return expr("array(" + ", ".join(f"sum({term})" for term in terms) + ")")
