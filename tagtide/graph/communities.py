"""Topic detection by modularity-based community clustering, using a parallel variant of the Louvain method.

Each node moves to the neighboring community with the highest modularity gain. On convergence, each
community is contracted into a single node and the process repeats on the smaller graph.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    getbit,
    lit,
    struct,
    when,
    xxhash64,
)

from tagtide.functions.aggregates import sum_if, sum_columns
from tagtide.graph.components import compose_mappings, label_groups, relabel_edges
from tagtide.graph.links import (
    assign_equivalence_classes,
    pair_equivalence_classes,
    explode_memberships,
    count_tag_sets,
)
from tagtide.operators.skew import lookup
from tagtide.sources.scratch import IterationCheckpointer, materialize


def detect_tag_communities(statuses: DataFrame, min_gain: float = 0.05) -> DataFrame:
    """Return each co-occurring tag with its community's label (the smallest tag) and size.

    Tags that appear in exactly the same statuses start as one node, so edges among them are never enumerated.
    Iteration continues while the relative modularity gain exceeds ``min_gain``.
    """
    memberships = materialize(
        explode_memberships(count_tag_sets(statuses, min_tags=2)), "members"
    )
    equivalence_classes = label_groups(
        assign_equivalence_classes(memberships).toDF("node", "group"), "household"
    )
    levels = [
        materialize(
            equivalence_classes.selectExpr("node", "household AS group"), "groups"
        )
    ]
    contracted_edges = (
        pair_equivalence_classes(
            lookup(memberships, levels[0].toDF("tag", "household"), ["tag"])
        )
        .groupBy(col("household").alias("node"), "other")
        .agg(
            expr(
                "sum(n_statuses * n_own * (n_tags - int(household = other))) AS weight"
            )
        )
    )
    while True:
        edges = materialize(contracted_edges, "links")
        groups, old_modularity, new_modularity = _move_nodes(
            edges, min_gain, seed=len(levels)
        )
        levels.append(groups)
        if not _has_improved(old_modularity, new_modularity, min_gain):
            return label_groups(
                compose_mappings(levels), "community"
            ).withColumnRenamed("node", "tag")
        contracted_edges = (
            relabel_edges(edges, groups)
            .groupBy("node", "other")
            .agg(*sum_columns("weight"))
        )


def _has_improved(
    old_modularity: float, new_modularity: float, min_gain: float
) -> bool:
    return new_modularity - old_modularity > min_gain * abs(new_modularity)


def _move_nodes(
    edges: DataFrame, min_gain: float, seed: int
) -> tuple[DataFrame, float, float]:
    """Run one local-moving phase and return a ``group`` per ``node`` with the initial and final modularity.

    Neighbors that move simultaneously may just swap communities. To limit this, nodes only join groups of
    greater strength in the first sweep (ties broken by hash), and two random halves alternate after that.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession, "communities")
    total_weight = float(edges.agg(F.sum("weight")).first()[0] or 1)
    state = (
        edges.groupBy("node")
        .agg(F.sum("weight").alias("strength"))
        .withColumn("group", col("node"))
    )
    modularity_history: list[float] = []
    for sweep in itertools.count():
        if sweep:
            node_hash = xxhash64("node", lit(seed), lit((sweep - 1) // 2))
            can_move = getbit(node_hash, lit(0)) == sweep % 2
        else:
            can_move = _group_priority("target", "target_strength") > _group_priority(
                "group", "group_strength"
            )
        next_state = checkpointer.save(_run_sweep(edges, state, total_weight, can_move))
        modularity_history.append(next_state.agg(F.sum("modularity")).first()[0] or 0.0)
        if sweep >= 2 and not _has_improved(
            modularity_history[-3], modularity_history[-1], min_gain
        ):
            return state, modularity_history[0], modularity_history[-1]
        state = next_state.drop("modularity")


def _group_priority(group_col: str, strength_col: str) -> Column:
    return struct(
        col(strength_col).alias("strength"), xxhash64(group_col).alias("draw")
    )


def _run_sweep(
    edges: DataFrame, state: DataFrame, total_weight: float, can_move: Column
) -> DataFrame:
    """Move eligible nodes to their best group. ``modularity`` is each node's contribution before the moves."""
    group_strengths = state.groupBy("group").agg(
        F.sum("strength").alias("group_strength")
    )
    nodes = lookup(state, group_strengths, ["group"])
    targets = nodes.select("node", "group", "group_strength").toDF(
        "other", "target", "target_strength"
    )
    strength_share = col("strength") / total_weight
    is_current_group = col("target") == col("group")
    candidate = struct(
        (col("pull") - strength_share * col("target_strength")).alias("gain"),
        xxhash64("target"),
        "target",
    )
    current_gain = col("home_pull") - strength_share * (
        col("group_strength") - col("strength")
    )
    better_group = when(col("best.gain") > current_gain, col("best.target"))
    return (
        lookup(edges, targets, ["other"])
        .groupBy("node", "target", "target_strength")
        .agg(
            *sum_columns("weight"),
            sum_if(col("node") != col("other"), "weight").alias("pull")
        )
        .transform(lookup, nodes, ["node"])
        .groupBy("node", "strength", "group", "group_strength")
        .agg(
            F.max(when(can_move & ~is_current_group, candidate)).alias("best"),
            sum_if(is_current_group, "pull").alias("home_pull"),
            sum_if(is_current_group, "weight").alias("inside"),
        )
        .select(
            "node",
            "strength",
            coalesce(better_group, "group").alias("group"),
            (
                (col("inside") - strength_share * col("group_strength")) / total_weight
            ).alias("modularity"),
        )
    )
