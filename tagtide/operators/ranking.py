"""Top-k per group, ordered by score descending and then key ascending. Ranks start at 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, desc, lit, row_number

from tagtide.operators.skew import repartition_with_salt

# Window frame covering the whole group. Using the ranking's ordering lets both share a single sort.
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def ranking_window(group_cols: Sequence[str], score_col: str, key: str) -> WindowSpec:
    """Return the window spec for ranking within each group, framed from the top row to the current row."""
    window_spec = Window.partitionBy(*group_cols).orderBy(desc(score_col), key)
    return window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def top_k(
    df: DataFrame, group_cols: Sequence[str], score_col: str, k: int, key: str = "tag"
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a ``rank`` column.

    Catalyst limits each partition to its local top ``k`` before the shuffle.
    """
    ranked = df.withColumn(
        "rank", row_number().over(ranking_window(group_cols, score_col, key))
    )
    return ranked.filter(col("rank") <= k)


def global_top_k(df: DataFrame, score_col: str, k: int, key: str = "tag") -> DataFrame:
    """Return the overall top ``k`` rows with their ``rank``. Only those ``k`` rows are ranked in a single task."""
    top_rows = df.orderBy(desc(score_col), key).limit(k)
    return top_rows.withColumn(
        "rank", row_number().over(ranking_window([], score_col, key))
    )


def top_tags(
    df: DataFrame, group_cols: Sequence[str], score_cols: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` tags per group, with one leaderboard (``board``) for each of ``score_cols``.

    Each row includes its ``score``, its ``rank`` and the group's ``total_tags``. Every shard of a group
    computes its local top ``k`` and row count, so the input is read only once, as micro-batches require,
    and no task processes a whole group. Input that already has a ``shard`` column is not salted again.

    Streaming jobs rebuild this plan for every micro-batch, so it uses SQL strings to minimize JVM calls.
    """
    board_keys = ", ".join([*group_cols, "board_no"])
    shard_window, board_window = (
        f"PARTITION BY {keys} ORDER BY score DESC, tag"
        for keys in (f"{board_keys}, shard", board_keys)
    )
    sharded = (
        df if "shard" in df.columns else repartition_with_salt(df, group_cols, ["tag"])
    )
    return (
        sharded.selectExpr(
            "shard",
            *group_cols,
            "tag",
            f"posexplode(array({', '.join(score_cols)})) AS (board_no, score)",
        )
        .selectExpr(
            "*",
            f"row_number() OVER ({shard_window}) AS place",
            f"count(*) OVER ({shard_window} {_UNBOUNDED_FRAME}) AS n",
        )
        .filter(f"place <= {k}")
        .selectExpr(
            *group_cols,
            f"array({', '.join(map(repr, score_cols))})[board_no] AS board",
            f"row_number() OVER ({board_window}) AS rank",
            "tag",
            "score",
            f"sum(if(place = 1, n, NULL)) OVER ({board_window} {_UNBOUNDED_FRAME}) AS total_tags",
        )
        .filter(f"rank <= {k}")
    )


def board_name(score_cols: Sequence[str]) -> Column:
    """Return a ``board`` column with the name at index ``board_no`` of ``score_cols``."""
    return lit(list(score_cols))[col("board_no")].alias("board")
