"""Helpers for mitigating data skew in joins and aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    xxhash64,
)

# With more shards, each would have too few rows for partial aggregation to help.
_MAX_SHARDS_PER_GROUP = 128
_TILE_SIZE = 128


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` into the full number of shuffle partitions, before a step that multiplies rows.

    Adaptive query execution (AQE) would otherwise size the partitions for that step's input, not its output.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def explode_pairs(rows: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Explode each row's ``left_col`` and ``right_col`` arrays into their Cartesian product.

    The product is split into square tiles, which are repartitioned across the cluster before being exploded.
    """
    for array_col in (left_col, right_col):
        tile_starts = sequence(
            lit(1), greatest(size(array_col), lit(1)), lit(_TILE_SIZE)
        )
        rows = rows.withColumn("tile", explode(tile_starts)).withColumn(
            array_col, F.slice(array_col, col("tile"), _TILE_SIZE)
        )
    tiles = rows.drop("tile")
    return (
        spread(tiles, *tiles.columns)
        .withColumn(left_col, explode(left_col))
        .withColumn(right_col, explode(right_col))
    )


def hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    """Return the zero-based bucket for ``keys``, splitting the hash space into ``num_buckets`` equal ranges.

    Unlike modulo bucketing, hash ranges keep keys together when the number of buckets changes.
    """
    return shiftright(shiftrightunsigned(xxhash64(*keys), 32) * num_buckets, 32)


def repartition_with_salt(
    rows: DataFrame, group_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Repartition by ``group_cols``, salted with a hash of ``keys``, and add the partition ID as ``shard``.

    Any downstream aggregation or window keyed on ``shard`` runs without another shuffle.
    """
    num_partitions = get_shuffle_partitions(rows)
    salt = (
        hash_bucket(keys, min(num_partitions, _MAX_SHARDS_PER_GROUP))
        if keys
        else lit(0)
    )
    shard = pmod(F.hash(*group_cols) + salt, lit(num_partitions)).cast("int")
    return rows.withColumn("shard", shard).repartitionById(num_partitions, "shard")


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to the unskewed lookup ``table``.

    AQE splits a skewed key across tasks only if both sides come directly from a shuffle and no
    downstream step relies on the join's partitioning. That excludes the most common case, a table
    just aggregated by the join key. Adding a hash of the keys as an extra join key gives the join
    its own partitioning, so skew join optimization can always apply. Key types must match exactly.

    If ``rows`` comes from an explode, prefer a "left" join even when every row has a match. Spark
    underestimates the exploded size and may otherwise broadcast that side.
    """
    key_hash = F.hash(*keys)
    joined = rows.withColumn("route", key_hash).join(
        table.withColumn("route", key_hash), [*keys, "route"], how
    )
    return joined.drop("route")
