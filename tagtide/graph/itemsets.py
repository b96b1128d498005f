"""Level-wise (Apriori-style) frequent itemset mining for hashtags.

MLlib's FP-growth has no limit on itemset size, so a single frequently posted list of 40 tags would
make it enumerate 2**40 subsets.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
    nullif,
    sort_array,
)

from tagtide.functions.aggregates import sum_columns
from tagtide.graph.links import explode_links, count_tag_sets
from tagtide.operators.skew import lookup
from tagtide.sources.scratch import IterationCheckpointer, materialize


def find_frequent_itemsets(
    statuses: DataFrame,
    max_tags: int = 4,
    min_statuses: int = 5,
    min_support: float = 0.001,
) -> DataFrame:
    """Find sets of 2 to ``max_tags`` tags that occur in at least ``min_statuses`` rows and meet ``min_support``.

    An itemset is a sorted prefix (``stem``) plus a final ``tag``. A status generates the candidate
    stem + a + b only if stem + a and stem + b are both frequent. Identical baskets are merged at each level.
    """
    n_rows = statuses.count()
    min_count = max(min_statuses, math.ceil(Fraction(str(min_support)) * n_rows))
    itemset = concat_ws(" ", nullif("stem", lit("")), "tag")
    checkpointer = IterationCheckpointer(statuses.sparkSession, "baskets")

    def checkpoint_baskets(baskets: DataFrame) -> DataFrame:
        return checkpointer.save(
            baskets.withColumn("basket", monotonically_increasing_id())
        )

    def filter_frequent(candidates: DataFrame) -> DataFrame:
        counts = candidates.groupBy("stem", "tag").agg(*sum_columns("n_statuses"))
        return materialize(counts.filter(col("n_statuses") >= min_count), "frequent")

    candidates = checkpoint_baskets(count_tag_sets(statuses, min_tags=2)).select(
        "basket", "n_statuses", lit("").alias("stem"), explode("tags").alias("tag")
    )
    levels = [filter_frequent(candidates)]
    while len(levels) < max_tags:
        baskets = checkpoint_baskets(
            lookup(candidates, levels[-1], ["stem", "tag"], "semi")
            .groupBy("basket", "stem", "n_statuses")
            .agg(sort_array(collect_list("tag")).alias("tags"))
            .filter(F.size("tags") > 1)
            .groupBy("stem", "tags")
            .agg(*sum_columns("n_statuses"))
        )
        candidates = (
            explode_links(baskets)
            .filter(col("tag") < col("other_tag"))
            .select(
                "basket",
                "n_statuses",
                itemset.alias("stem"),
                col("other_tag").alias("tag"),
            )
        )
        levels.append(filter_frequent(candidates))

    levels_with_size = [
        level.withColumn("n_tags", lit(size))
        for size, level in enumerate(levels, start=1)
    ]
    return (
        reduce(DataFrame.union, levels_with_size)
        .filter("n_tags > 1")
        .select(itemset.alias("tag_set"), "n_tags", "n_statuses")
        .withColumn("support", col("n_statuses") / n_rows)
    )
