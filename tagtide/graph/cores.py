"""K-core decomposition by h-index iteration (Montresor, De Pellegrini and Miorandi, 2013)."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    size,
    struct,
)

from tagtide.graph.links import CompressedLinks, build_links, count_tag_sets
from tagtide.operators.skew import lookup
from tagtide.sources.scratch import (
    IterationCheckpointer,
    materialize,
    short_lived_shuffles,
)

_IS_UNRESOLVED = "estimate > floor"
_HAS_CHANGED = "estimate IS DISTINCT FROM previous"
# A changed tag increments the bin for its new estimate and decrements the bin for its previous one, if any.
_HISTOGRAM_DELTA_EXPR = (
    "inline(array((estimate AS theirs, 1L AS n), (previous AS theirs, -1L AS n)))"
)
_MAX_BROADCAST_TAGS = 10_000


def compute_core_numbers(statuses: DataFrame) -> DataFrame:
    """Compute each tag's core number: the largest k for which it is in a subgraph of minimum degree k.

    Estimates start at the tag's degree and decrease to the exact value. The tag's largest tag set gives
    a lower bound, ``floor``. Most tags reach that bound quickly and need no further work. The others
    maintain a histogram of their neighbours' estimates, so each iteration propagates only the estimates
    that changed.
    """
    tag_sets = materialize(count_tag_sets(statuses), "tag-sets")
    links = build_links(tag_sets)
    links = replace(links, listed=materialize(links.untied(), "links"))
    lower_bounds = tag_sets.select(
        explode("tags").alias("tag"), (size("tags") - 1).alias("floor")
    )

    checkpointer = IterationCheckpointer(statuses.sparkSession, "cores")
    state = checkpointer.save(
        lower_bounds.groupBy("tag")
        .agg(F.max("floor").alias("floor"))
        .join(links.degrees().hint("merge"), "tag", "left")
        .fillna(0)
        .selectExpr("*", "n_neighbours AS estimate", "bigint(NULL) AS previous")
        .withColumn("histogram", expr("array((estimate AS theirs, 0L AS n))"))
    )
    has_implicit_links = not links.ties.isEmpty()
    with short_lived_shuffles(statuses.sparkSession):
        while n_changed := state.filter(_HAS_CHANGED).count():
            changed = state.filter(_HAS_CHANGED).select("tag", "estimate", "previous")
            changed = changed.hint(
                "broadcast" if n_changed <= _MAX_BROADCAST_TAGS else "merge"
            )
            deltas = _compute_explicit_deltas(links, changed)
            if has_implicit_links:
                deltas = deltas.union(_compute_implicit_deltas(links, changed, state))
            state = checkpointer.save(
                _lower_estimates(state, deltas.dropna(subset="theirs"))
            )
    return state.select(
        "tag", "n_neighbours", col("estimate").cast("int").alias("core_number")
    )


def _compute_explicit_deltas(links: CompressedLinks, changed: DataFrame) -> DataFrame:
    """Compute, per ``tag``, the change (``n``) in its count of explicit neighbours at each estimate (``theirs``)."""
    return (
        lookup(
            links.listed, changed.withColumnRenamed("tag", "other_tag"), ["other_tag"]
        )
        .selectExpr("tag", _HISTOGRAM_DELTA_EXPR)
        .groupBy("tag", "theirs")
        .agg(F.sum("n").alias("n"))
    )


def _compute_implicit_deltas(
    links: CompressedLinks, changed: DataFrame, state: DataFrame
) -> DataFrame:
    """Compute histogram deltas for implicit neighbours, aggregating once per equivalence class."""
    total = F.sum("n").alias("n")
    tag_deltas = links.members.join(changed, "tag").selectExpr(
        "tag", "household AS other", _HISTOGRAM_DELTA_EXPR
    )
    class_deltas = tag_deltas.groupBy("other", "theirs").agg(total)
    incoming = (
        lookup(links.ties, class_deltas.hint("merge"), ["other"])
        .groupBy("household", "theirs")
        .agg(total)
    )
    unresolved = links.members.join(
        state.filter(_IS_UNRESOLVED).hint("merge"), "tag", "semi"
    )
    deltas_with_self = lookup(unresolved, incoming.hint("merge"), ["household"]).select(
        "tag", "theirs", "n"
    )
    return deltas_with_self.union(tag_deltas.selectExpr("tag", "theirs", "-n"))


def _lower_estimates(state: DataFrame, deltas: DataFrame) -> DataFrame:
    """Lower each estimate to the largest h such that h neighbours have an estimate of at least h.

    This h-index is computed from the histogram of neighbour estimates. Only the range from a tag's lower bound
    to its own estimate matters, so values are clamped to it, which keeps the histogram small even for a hub.
    """
    state_cols = ["floor", "n_neighbours", "previous"]
    tag_window = Window.partitionBy("tag")
    state = state.withColumn("previous", col("estimate"))
    updated = (
        state.filter(_IS_UNRESOLVED)
        .select("tag", *state_cols, inline("histogram"))
        .unionByName(deltas, allowMissingColumns=True)
        .withColumns({name: F.max(name).over(tag_window) for name in state_cols})
        .dropna(subset="previous")
        .groupBy(
            "tag",
            *state_cols,
            greatest("floor", least("theirs", "previous")).alias("theirs"),
        )
        .agg(F.sum("n").alias("n"))
        .filter("n > 0")
        .withColumn(
            "supported",
            least("theirs", F.sum("n").over(tag_window.orderBy(desc("theirs")))),
        )
        .groupBy("tag", *state_cols)
        .agg(
            F.max("supported").alias("estimate"),
            collect_list(struct("theirs", "n")).alias("histogram"),
        )
    )
    return updated.unionByName(
        state.filter(f"NOT {_IS_UNRESOLVED}").drop("histogram"),
        allowMissingColumns=True,
    )
