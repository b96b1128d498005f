"""Aggregate functions with well-defined results for ties and empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when


def argmax(value_col: str, score_col: str) -> Column:
    """Return the ``value_col`` with the highest ``score_col`` in the group, breaking ties by smallest value."""
    return F.min(
        struct((-col(score_col)).alias("behind"), col(value_col).alias("name"))
    )["name"]


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]
