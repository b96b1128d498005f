"""Connected components by iterative graph contraction (after Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from tagtide.graph.links import count_tag_sets
from tagtide.operators.skew import lookup
from tagtide.sources.scratch import IterationCheckpointer, materialize


def find_tag_components(statuses: DataFrame) -> DataFrame:
    """Return each tag with the label (minimum tag) and size of its connected component.

    A star from each tag of a status to its first tag gives the same connectivity as all pairwise links.
    """
    star_edges = count_tag_sets(statuses).select(
        explode("tags").alias("node"), col("tags")[0].alias("other")
    )
    return label_groups(
        find_connected_components(star_edges), "component"
    ).withColumnRenamed("node", "tag")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ID, ``group``, to each ``node`` in the edge list ``(node, other)``.

    Each iteration relabels nodes with a nearby high-degree node and merges nodes that share a label.
    A hub's neighbourhood contracts in one iteration, and random tie-breaking means that even a long
    path needs only a logarithmic number of iterations. Self-loops are allowed.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession, "edges")
    both_directions = expr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    edges = checkpointer.save(edges.select(both_directions).distinct())
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(_assign_to_hubs(edges, seed=len(mappings)))
        edges = checkpointer.save(
            relabel_edges(edges, mappings[-1]).filter("node <> other").distinct()
        )
    return compose_mappings(mappings)


def _assign_to_hubs(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its hub's hub, as ``group``.

    A node's hub is the highest-degree node among itself and its neighbours.
    """
    priority = struct(
        count("*"), xxhash64("other", lit(seed)), col("other").alias("name")
    )
    priorities = edges.groupBy("other").agg(priority.alias("clout"))
    candidates = (
        lookup(edges, priorities, ["other"]).select("node", "clout").union(priorities)
    )
    hubs = materialize(
        candidates.groupBy("node").agg(F.max("clout")["name"].alias("group")), "picks"
    )
    return materialize(compose_mappings([hubs, hubs]), "groups")


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``node`` in a forest of ``(node, parent)`` rows, where roots have a null parent.

    Uses pointer jumping, so the distance covered doubles with each iteration.
    """
    checkpointer = IterationCheckpointer(parents.sparkSession, "ancestors")
    state = checkpointer.save(
        parents.selectExpr(
            "node", "coalesce(parent, node) AS root", "parent IS NULL AS done"
        )
    )
    while not state.filter("NOT done").isEmpty():
        ancestors = lookup(
            state.select("node", "root"),
            state.toDF("root", "further", "done"),
            ["root"],
        )
        state = checkpointer.save(
            ancestors.selectExpr("node", "further AS root", "done")
        )
    return state.select("node", "root")


def relabel_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``group``."""
    for endpoint in ("node", "other"):
        mapping = groups.select(col("node").alias(endpoint), "group")
        edges = (
            lookup(edges, mapping, [endpoint])
            .withColumn(endpoint, col("group"))
            .drop("group")
        )
    return edges


def compose_mappings(mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose successive ``(node, group)`` mappings to get the final ``group`` of each ``node`` in the first.

    Later mappings are smaller, so they are composed in reverse order and the largest is joined only once.
    """
    composed = mappings[-1].select("node", "group")
    for mapping in reversed(mappings[:-1]):
        joined = lookup(mapping, composed.toDF("group", "final"), ["group"], "left")
        composed = joined.select("node", coalesce("final", "group").alias("group"))
    return composed


def label_groups(groups: DataFrame, label_col: str) -> DataFrame:
    """Label each ``node`` with its group's minimum node as ``label_col`` and size as ``<label_col>_size``."""
    groups = materialize(groups, "groups")
    labels = groups.groupBy("group").agg(
        F.min("node").alias(label_col), count("*").alias(f"{label_col}_size")
    )
    return lookup(groups, labels, ["group"]).drop("group")
