"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source is first repeated for as many full epochs as fit its target. To fill the remaining budget, each
document gets an exponential sampling key divided by its quality, and documents are selected in key order.

To avoid sorting a whole source in one task, sizes are prefix-summed over key buckets, and only the bucket that
exhausts the budget is refined at each level. This yields one cutoff key per source and runs entirely in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    format_string,
    greatest,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    regexp_substr,
    rint,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tagtide.llm.expressions import count_matches, text_or_empty, split_words
from tagtide.operators.skew import lookup
from tagtide.sources.scratch import materialize

# Buckets per unit of the log key at each level. For any quality distribution, the log key has a density
# below 1/e, so a bucket at the finest level is expected to hold under six millionths of its source.
_RANGES_PER_UNIT = (4, 512, 65536)
_MIN_QUALITY, _MAX_QUALITY = 1e-9, 1e9
_PARTITION_SHIFT = 33


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """Add ``size`` (word count of ``text``) and a cheap ``quality`` score (fraction of letters and whitespace)."""
    text = text_or_empty()
    non_letter_ratio = try_divide(
        count_matches(text, r"[^\p{IsAlphabetic}\s]"), length(text)
    )
    size = F.size(split_words(text)).cast("long")
    return docs.withColumns({"size": size, "quality": zeroifnull(1 - non_letter_ratio)})


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sorted_sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    numbered = materialize(
        sorted_sources.withColumn("number", monotonically_increasing_id()), "sources"
    )
    numbered = numbered.withColumn("part", shiftright("number", _PARTITION_SHIFT))
    partition_stats = numbered.groupBy("part").agg(
        count("*").alias("n"), F.min("number").alias("first")
    )
    offset = F.sum("n").over(Window.orderBy("part")) - col("n") - col("first")
    with_offsets = numbered.join(
        partition_stats.select("part", offset.alias("shift")), "part"
    )
    weight_index = ((col("number") + col("shift")) % len(weights)).cast("int")
    return with_offsets.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    exact: bool = False,
) -> DataFrame:
    """Compute the number of tokens sampled from each document (``taken``) and its number of ``copies``.

    ``docs`` has ``doc_id``, ``source``, ``size`` in tokens and ``quality``; ``weights`` has ``source`` and
    ``weight``. A fraction ``share`` of all tokens is allocated to the sources by weight. Each ``target`` is
    capped at ``max_epochs`` times its ``source_size``, and the excess is redistributed to the other sources.
    Adds or overwrites ``source_size``, ``target``, ``taken`` and ``copies``. Documents are sampled whole, so a
    source can miss its target by up to half a document. With ``exact``, the copy that exhausts a source's
    budget is truncated, so the target is met to within a token.

    Null is treated as a regular source. Sources without a positive weight and documents with null or zero size
    are not sampled. Documents with null or zero quality are sampled last. Sampling keys depend only on
    ``doc_id``, ``quality`` and ``seed``, so results are deterministic, and rows that match on those values
    (including null ids) are selected, truncated or skipped together.
    """
    keyed = docs.select(
        struct("*").alias("doc"),
        array("source").alias("pool"),
        greatest(col("size").cast("long"), lit(0)).alias("size"),
        _log_sampling_key(seed).alias("key"),
    )
    sampling_keys = materialize(keyed.drop("doc"), "draws")
    targets = _compute_source_budgets(sampling_keys, weights, share, max_epochs)
    quotas = materialize(
        targets.join(_compute_sampling_cutoffs(sampling_keys, targets), "pool", "left"),
        "quotas",
    )
    cutoff_fraction = col("last_share") if exact else F.round("last_share")
    sampled_fraction = (
        when(expr("key < last_key"), 1)
        .when(expr("key = last_key"), cutoff_fraction)
        .otherwise(0)
    )
    added_cols = ["source_size", "target", "taken", "copies"]
    return (
        lookup(keyed, quotas, ["pool"], "left")
        .withColumn(
            "taken",
            expr("epochs * size") + rint(sampled_fraction * col("size")).cast("long"),
        )
        .withColumn("copies", zeroifnull(ceil(try_divide("taken", "size"))).cast("int"))
        .select(
            *(col("doc")[name].alias(name) for name in docs.drop(*added_cols).columns),
            *added_cols
        )
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, each with a 1-based ``epoch`` and the ``size`` sampled in it."""
    return (
        mixed.filter(col("copies") > 0)
        .withColumn("epoch", explode(sequence(lit(1), "copies")))
        .withColumn("size", expr("least(size, taken - (epoch - 1) * size)"))
        .drop("taken", "copies")
    )


def truncate_to_size(docs: DataFrame) -> DataFrame:
    """Truncate ``text`` to ``size`` words for an exact mix. Null texts and texts within the limit are unchanged."""
    text = col("text")
    truncated = regexp_substr(text, format_string(r"^(?:\s*+\S++){%d}+", "size"))
    return docs.withColumn(
        "text", when(F.size(split_words(text)) > col("size"), truncated).otherwise(text)
    )


def _log_sampling_key(seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2.0**52
    quality = nanvl(col("quality").cast("double"), lit(0.0))
    return log(
        -log(uniform) / least(greatest(quality, lit(_MIN_QUALITY)), lit(_MAX_QUALITY))
    )


def _compute_source_budgets(
    sampling_keys: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute full ``epochs`` and the remaining ``budget`` per ``pool`` (the source as a null-safe join key)."""
    weights = weights.groupBy(array("source").alias("pool")).agg(
        F.max("weight").alias("weight")
    )
    sizes = sampling_keys.groupBy("pool").agg(F.sum("size").alias("source_size"))
    sources = sizes.join(weights, "pool", "left").withColumns(
        {
            "weight": greatest("weight", lit(0.0)),
            "cap": col("source_size") * float(max_epochs),
        }
    )
    sources = materialize(sources, "pools")
    return (
        sources.withColumn(
            "target",
            least("cap", col("weight") * _solve_tokens_per_weight(sources, share)),
        )
        .withColumn(
            "epochs", zeroifnull(try_divide("target", "source_size")).cast("int")
        )
        .selectExpr(
            "pool",
            "source_size",
            "target",
            "epochs",
            "target - epochs * source_size AS budget",
        )
    )


def _solve_tokens_per_weight(sources: DataFrame, share: float) -> float:
    """Find tokens per unit weight by water-filling: redistribute the excess until no more sources hit their cap."""
    rate = 0.0
    while True:
        is_capped = col("cap") <= col("weight") * rate
        remaining = F.sum("source_size") * share - F.sum(
            when(is_capped, col("cap")).otherwise(0)
        )
        next_rate = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _compute_sampling_cutoffs(
    sampling_keys: DataFrame, targets: DataFrame
) -> DataFrame:
    """For each ``pool``, find the cutoff ``last_key`` and the fraction ``last_share`` of its tokens within budget."""
    key = col("key")
    size = col("size")
    budget = col("budget")
    bucket_exprs = [
        lit(0),
        *(floor(key * per_unit) for per_unit in _RANGES_PER_UNIT),
        key,
    ]
    preceding_size = (
        F.sum(size).over(Window.partitionBy("pool").orderBy("range")) - size
    )
    cutoffs = targets.filter(budget > 0).withColumn("range", bucket_exprs[0])
    for coarse, fine in zip(bucket_exprs, bucket_exprs[1:]):
        candidates = lookup(
            sampling_keys.withColumn("range", coarse),
            cutoffs.select("pool", "range", budget),
            ["pool", "range"],
        )
        bucket_sizes = candidates.groupBy("pool", budget, fine.alias("range")).agg(
            F.sum(size).alias("size")
        )
        cutoffs = bucket_sizes.withColumn("budget", budget - preceding_size).filter(
            (budget >= 0) & (budget < size)
        )
    return cutoffs.selectExpr(
        "pool", "range AS last_key", "try_divide(budget, size) AS last_share"
    )
