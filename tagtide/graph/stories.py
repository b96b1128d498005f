"""Stories: clusters of hashtags that burst together, tracked across time slots.

In each slot, a bursting tag's parent is the higher-volume bursting tag it co-occurs with most. Each
resulting tree is a *cluster*, identified by its root tag, ``lead``. Unlike connected components, these
clusters do not merge just because a low-volume tag co-occurs with two high-volume ones.

Clusters in consecutive slots match if they share tags. Two clusters that are each other's best
match belong to the same story. Each story has one row per slot, with an ``event``:

``born``    its cluster has no match in the previous slot
``split``   it split off from ``related_story``
``grew``, ``steady``, ``faded``   it continued with higher, similar or lower volume
``merged``  it merged into ``related_story``; this is its last row
``ended``   it has no match in this slot; this is its last row
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tagtide.functions.aggregates import sum_if, sum_columns
from tagtide.functions.clock import MINUTE, slot_index, slot_start
from tagtide.functions.text import tag_set
from tagtide.graph.components import find_tree_roots
from tagtide.graph.links import build_links, explode_memberships
from tagtide.operators.ranking import top_k
from tagtide.operators.skew import lookup
from tagtide.operators.windows import aggregate_sliding_windows
from tagtide.sources.scratch import materialize

EVENTS_SCHEMA = (
    "story string, slot_start timestamp_ntz, event string, related_story string, "
    "n_tags bigint, volume bigint, top_tags array<string>"
)

_CLUSTER_KEYS = ["slot", "lead"]
_HEADLINE_TAGS = 5
_NOTABLE_CHANGE_RATIO = 1.25


@dataclass(frozen=True)
class StoryRules:
    """Thresholds for burst detection and tag clustering.

    A tag bursts if its status count is at least ``factor`` times its expected count, plus ``margin``.
    The expected count is based on its share of the last ``baseline_slots``, because shares, unlike counts,
    are robust to outages. Two tags can be clustered if they co-occur in at least ``min_together``
    statuses and in at least a ``min_overlap`` fraction of the rarer tag's statuses.
    """

    slot_seconds: int = 5 * MINUTE
    baseline_slots: int = 12
    factor: float = 1.5
    margin: int = 3
    min_together: int = 2
    min_overlap: float = 0.3


def track_stories(statuses: DataFrame, rules: StoryRules = StoryRules()) -> DataFrame:
    """Return the events of all stories in stored statuses. Stories active in the last slot remain open."""
    slot_number = slot_index("received_at", rules.slot_seconds).alias("slot")
    grouped = statuses.groupBy(slot_number, tag_set().alias("tags"))
    tag_sets = materialize(grouped.agg(count("*").alias("n_statuses")), "slot-sets")
    events, _ = track_clusters(
        find_cluster_members(tag_sets, count_tags_per_slot(tag_sets), rules), rules
    )
    return events.filter(col("slot") <= tag_sets.agg(F.max("slot")).scalar()).drop(
        "slot"
    )


def count_tags_per_slot(tag_sets: DataFrame) -> DataFrame:
    """Aggregate per-slot tag set counts into ``n_statuses`` per ``slot`` and ``tag``."""
    return (
        tag_sets.withColumn("tag", explode("tags"))
        .groupBy("slot", "tag")
        .agg(*sum_columns("n_statuses"))
    )


def find_cluster_members(
    tag_sets: DataFrame, tag_counts: DataFrame, rules: StoryRules
) -> DataFrame:
    """Cluster each slot's bursting tags, returning ``slot``, ``lead``, ``tag`` and ``n_statuses`` per member.

    ``tag_counts`` must cover the slots in ``tag_sets`` and their baseline. ``story`` is left null.
    """
    # Within a slot, nodes sort by descending status count.
    node = struct("slot", (-col("tag_statuses")).alias("minus_statuses"), "tag")
    memberships = materialize(
        explode_memberships(tag_sets.filter(size("tags") > 1)), "members"
    )
    bursting_sets = materialize(
        lookup(memberships, _find_bursting_tags(tag_counts, rules), ["slot", "tag"])
        .groupBy("set_id", "n_statuses")
        .agg(sort_array(collect_list(node)).alias("tags"))
        .drop("set_id"),
        "bursting-sets",
    )
    min_weight = greatest(
        lit(rules.min_together), -rules.min_overlap * col("tag.minus_statuses")
    )
    links = (
        build_links(bursting_sets)
        .contenders(1)
        .filter("other_tag < tag")
        .filter(col("weight") >= min_weight)
    )
    parents = (
        top_k(links, ["tag"], "weight", 1, key="other_tag")
        .selectExpr("stack(2, tag, other_tag, other_tag, NULL) AS (node, parent)")
        .groupBy("node")
        .agg(F.max("parent").alias("parent"))
    )
    return find_tree_roots(parents).selectExpr(
        "node.slot",
        "root.tag AS lead",
        "node.tag",
        "-node.minus_statuses AS n_statuses",
        "string(NULL) AS story",
    )


def track_clusters(
    members: DataFrame, rules: StoryRules
) -> tuple[DataFrame, DataFrame]:
    """Track clusters across slots, returning the story events and the members labelled with their ``story``.

    Members in the earliest slot may already have a story ID from a previous call, which is then propagated.
    Events include their ``slot`` and extend one slot past the input, where every story appears to end.
    """
    members = materialize(members, "members")
    matches = materialize(_match_adjacent_clusters(members), "kinship")
    clusters = _assign_story_ids(
        materialize(_summarize_clusters(members), "clusters"), matches, rules
    )
    labelled_members = lookup(
        members.drop("story"), clusters.select(*_CLUSTER_KEYS, "story"), _CLUSTER_KEYS
    )
    return _build_events(clusters, matches, rules), labelled_members


def _find_bursting_tags(tag_counts: DataFrame, rules: StoryRules) -> DataFrame:
    is_current_slot = col("pane") == col("window")
    totals = aggregate_sliding_windows(
        tag_counts.groupBy(col("slot").alias("pane")).agg(*sum_columns("n_statuses")),
        [],
        rules.baseline_slots + 1,
        try_divide(
            sum_if(is_current_slot, "n_statuses"),
            sum_if(~is_current_slot, "n_statuses"),
        ).alias("scale"),
    )
    baseline_window = (
        Window.partitionBy("tag")
        .orderBy("slot")
        .rangeBetween(-rules.baseline_slots, -1)
    )
    return (
        tag_counts.withColumn(
            "before", zeroifnull(F.sum("n_statuses").over(baseline_window))
        )
        .transform(
            lookup, totals.select(col("window").alias("slot"), "scale"), ["slot"]
        )
        .filter(
            col("n_statuses")
            >= rules.factor * col("before") * col("scale") + rules.margin
        )
        .select("slot", "tag", col("n_statuses").alias("tag_statuses"))
    )


def _match_adjacent_clusters(members: DataFrame) -> DataFrame:
    """Find each cluster's best predecessor (``is_parent``) and successor (``is_heir``) in the adjacent slots."""
    previous = members.selectExpr("slot + 1 AS slot", "tag", "lead AS earlier_lead")
    match_keys = ["slot", "earlier_lead", "lead"]
    overlaps = (
        members.join(previous, ["slot", "tag"])
        .groupBy(match_keys)
        .agg(*sum_columns("n_statuses"))
    )
    predecessors = top_k(overlaps, _CLUSTER_KEYS, "n_statuses", 1, "earlier_lead")
    successors = top_k(overlaps, ["slot", "earlier_lead"], "n_statuses", 1, "lead")
    return (
        predecessors.withColumn("is_parent", lit(True))
        .union(successors.withColumn("is_parent", lit(False)))
        .groupBy(match_keys)
        .agg(
            bool_or("is_parent").alias("is_parent"),
            bool_or(~col("is_parent")).alias("is_heir"),
        )
    )


def _summarize_clusters(members: DataFrame) -> DataFrame:
    """Return one row per cluster, with its ``n_tags``, ``volume`` and ``top_tags``."""
    top_tags = (
        top_k(members, _CLUSTER_KEYS, "n_statuses", _HEADLINE_TAGS)
        .groupBy(_CLUSTER_KEYS)
        .agg(sort_array(collect_list(struct("rank", "tag")))["tag"].alias("top_tags"))
    )
    cluster_stats = members.groupBy(_CLUSTER_KEYS).agg(
        F.max("story").alias("story"),
        count("*").alias("n_tags"),
        F.sum("n_statuses").alias("volume"),
    )
    return cluster_stats.join(top_tags, _CLUSTER_KEYS)


def _assign_story_ids(
    clusters: DataFrame, matches: DataFrame, rules: StoryRules
) -> DataFrame:
    """Assign each cluster a ``story`` ID, built from the start time and lead tag of the story's first cluster."""
    mutual_matches = matches.filter("is_parent AND is_heir").selectExpr(
        "struct(slot, lead) AS node",
        "struct(slot - 1 AS slot, earlier_lead AS lead) AS parent",
    )
    nodes = clusters.withColumn("node", struct(*_CLUSTER_KEYS))
    new_story_id = concat_ws(
        " ", slot_start("slot", rules.slot_seconds).cast("string"), "lead"
    )
    story_ids = nodes.select(
        col("node").alias("root"), coalesce("story", new_story_id).alias("story")
    )
    stories = find_tree_roots(nodes.join(mutual_matches, "node", "left")).join(
        story_ids, "root"
    )
    return materialize(
        nodes.drop("story").join(stories, "node").drop("node", "root"), "stories"
    )


def _build_events(
    clusters: DataFrame, matches: DataFrame, rules: StoryRules
) -> DataFrame:
    """Build one event per story and ``slot``, plus a terminal event in the slot after each story's last."""
    previous = clusters.selectExpr(
        "slot + 1 AS slot", "lead AS earlier_lead", "story", "volume AS was"
    )
    related_stories = (
        matches.filter("is_parent <> is_heir")
        .join(
            clusters.selectExpr(*_CLUSTER_KEYS, "story AS later_story"), _CLUSTER_KEYS
        )
        .join(previous, ["slot", "earlier_lead"])
        .selectExpr(
            "slot",
            "if(is_parent, later_story, story) AS story",
            "if(is_parent, story, later_story) AS related_story",
        )
    )
    volume = col("volume")
    previous_volume = col("was")
    has_related = col("related_story").isNotNull()
    event = (
        when(previous_volume.isNull(), when(has_related, "split").otherwise("born"))
        .when(volume.isNull(), when(has_related, "merged").otherwise("ended"))
        .when(volume >= previous_volume * _NOTABLE_CHANGE_RATIO, "grew")
        .when(previous_volume >= volume * _NOTABLE_CHANGE_RATIO, "faded")
        .otherwise("steady")
    )
    return (
        clusters.join(previous, ["slot", "story"], "full")
        .join(related_stories, ["slot", "story"], "left")
        .select(
            "slot",
            "story",
            slot_start("slot", rules.slot_seconds).alias("slot_start"),
            event.alias("event"),
            "related_story",
            zeroifnull("n_tags").alias("n_tags"),
            zeroifnull(volume).alias("volume"),
            coalesce("top_tags", array()).alias("top_tags"),
        )
    )
