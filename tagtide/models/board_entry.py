"""Predict which hashtags ranked just below the per-minute top 10 will soon enter it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from tagtide.analytics.boards import BOARD_SIZE
from tagtide.functions.clock import MINUTE, slot_index, slot_start
from tagtide.models.linear import fit_logistic_regression
from tagtide.operators.occurrences import count_tags_per_minute
from tagtide.operators.ranking import top_k
from tagtide.sources.scratch import materialize

_LOOKBACK_MINUTES = (2, 10, 60)


def predict_board_entries(
    statuses: DataFrame, max_rank: int = 50, horizon: int = 5, test_minutes: int = 30
) -> DataFrame:
    """Predict the probability that a tag ranked 11 to ``max_rank`` enters the top 10 within ``horizon`` minutes.

    The result covers the last ``test_minutes`` whose label, ``entered``, is known. Training uses only minutes
    whose label was known before the test period. Features describe how close a tag is to the leaderboard now,
    and how close it was and how often it appeared there over the last few minutes and the last hour.
    """
    test_end = (
        statuses.agg(F.max(slot_index("received_at", MINUTE))).first()[0] or 0
    ) - horizon
    test_start = test_end - test_minutes + 1

    tag_window = Window.partitionBy("tag").orderBy("minute")
    on_board = col("rank") <= BOARD_SIZE
    cutoff_volume = F.min(when(on_board, col("volume"))).over(
        Window.partitionBy("minute")
    )
    signals = {
        "listed": lit(1),
        "boarded": on_board.cast("int"),
        "close": col("closeness"),
    }
    features = {
        "log_rank": log("rank"),
        "close_now": col("closeness"),
        **{
            f"{name}_{minutes}": log1p(
                zeroifnull(F.sum(signal).over(tag_window.rangeBetween(-minutes, -1)))
            )
            for name, signal in signals.items()
            for minutes in _LOOKBACK_MINUTES
        },
    }
    entered = coalesce(
        bool_or(on_board).over(tag_window.rangeBetween(1, horizon)), lit(False)
    )
    examples = materialize(
        top_k(
            count_tags_per_minute(statuses, "received_at"),
            ["minute"],
            "volume",
            max_rank,
        )
        .withColumn("closeness", col("volume") / cutoff_volume)
        .withColumns({**features, "entered": entered})
        .filter(~on_board),
        "examples",
    )
    training = examples.filter(col("minute") + horizon < test_start)
    probability = fit_logistic_regression(
        training, list(map(col, features)), col("entered")
    )
    return examples.filter(col("minute").between(test_start, test_end)).select(
        slot_start("minute", MINUTE).alias("minute_start"),
        "tag",
        "rank",
        "entered",
        probability.alias("probability"),
    )
