"""Weighted PageRank of hashtags, with a guaranteed error bound."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, greatest, lit

from tagtide.graph.links import explode_memberships, count_tag_sets
from tagtide.operators.skew import lookup
from tagtide.sources.scratch import IterationCheckpointer, materialize

_STEPS_PER_CHECK = 3


def compute_tag_pagerank(
    statuses: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute the ``strength`` (total link weight) and PageRank ``score`` of every linked tag.

    Iteration stops when every score is provably within the relative ``tolerance`` of the exact
    solution. The graph is undirected, so its spectrum is real and Chebyshev acceleration applies,
    which needs about a third of the steps of plain power iteration.
    """
    memberships = materialize(
        explode_memberships(count_tag_sets(statuses, min_tags=2)), "members"
    )
    link_weight = col("n_statuses") * (col("n_tags") - 1)
    strengths = memberships.groupBy("tag").agg(F.sum(link_weight).alias("strength"))
    n_tags, total_strength = strengths.agg(count("*"), F.sum("strength")).first()
    teleport = (1 - damping) / (n_tags or 1)
    initial_score = teleport + damping * col("strength") / (total_strength or 1)

    checkpointer = IterationCheckpointer(statuses.sparkSession, "scores")
    state = strengths.withColumns({"score": initial_score, "previous": initial_score})
    for step, momentum in enumerate(_chebyshev_weights(damping), start=1):
        updated_score = teleport + damping * col("inflow")
        state = checkpointer.save(
            _propagate(memberships, state).withColumn("update", updated_score)
        )
        if (
            step % _STEPS_PER_CHECK == 0
            and _compute_error_bound(state, damping, teleport) <= tolerance
        ):
            break
        extrapolated = col("previous") + momentum * (col("update") - col("previous"))
        state = state.select(
            "tag",
            "strength",
            extrapolated.alias("score"),
            col("score").alias("previous"),
        )
    return state.select("tag", "strength", col("update").alias("score"))


def _propagate(memberships: DataFrame, state: DataFrame) -> DataFrame:
    """Add each tag's ``inflow``: the weighted sum of contributions from the other members of its sets."""
    contribution = col("score") / col("strength")
    set_inflow = col("n_statuses") * (
        F.sum(contribution).over(Window.partitionBy("set_id")) - contribution
    )
    state_cols = [first(name).alias(name) for name in ("strength", "score", "previous")]
    return (
        lookup(memberships, state, ["tag"])
        .withColumn("received", set_inflow)
        .groupBy("tag")
        .agg(*state_cols, F.sum("received").alias("inflow"))
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _compute_error_bound(state: DataFrame, damping: float, teleport: float) -> float:
    """Return an upper bound on the relative error of every score, which still holds after a further update.

    The error is the image of the residual under a non-negative matrix that maps the teleport vector to
    the solution and the strengths to ``strengths / (1 - damping)``. That matrix maps the ``reference``
    vector to at most about twice the solution, so the ratio of residual to reference bounds the error.
    """
    residual = F.abs(col("update") - col("score"))
    strength = col("strength")
    min_score_per_weight = state.agg(
        greatest(F.min(col("score") / strength), lit(0.0))
    ).scalar()
    reference = teleport + (1 - damping) * strength * min_score_per_weight
    max_ratio = (
        state.select((residual / reference).alias("ratio"))
        .agg(F.max("ratio"))
        .first()[0]
        or 0.0
    )
    return 2 * max_ratio / (1 - max_ratio) if max_ratio < 1 else float("inf")
