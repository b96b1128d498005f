"""Verify similarity links within candidate buckets exactly, without enumerating pairs or capping bucket size.

A bucket's leader is its minimum id, and all buckets with the same leader form a *candidate group*. Every candidate
pair therefore shares a group, and a document has one row per group regardless of how many candidates it has.

1. Drop members that have too many shingles unique to them to reach the similarity threshold.
2. Hash-partition each group into blocks of bounded size, usually just one. A task compares the shingle sets of a
   block, along with the group's most representative member (the *pivot*), and returns a spanning forest.
3. Members connected to the pivot (*tied*) need not be compared with each other. Only the unconnected (*loose*)
   members are compared against every block.
4. If the loose members fill more than a few blocks, split off the pivot's component. It is compared only with the
   loose members that overlap it enough, and the loose members are processed again with a new pivot.
5. A group that is still large is caused by boilerplate, such as a website template. Regroup its members by their
   rarest shingles (prefix filtering), which separates the pages of a site without losing any links.

A cluster of near-duplicates, or a site, thus takes time linear in its size and is distributed over many tasks.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    dense_rank,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    shiftleft,
    when,
    xxhash64,
    zeroifnull,
)

from tagtide.llm.arrays import mark_run_starts
from tagtide.llm.stages import light_side
from tagtide.operators.skew import lookup
from tagtide.sources.scratch import materialize

_SET = ["doc_id", "set_hash"]
_TILE = ["leader", "tile"]
_LINKS = "leader long, doc_id long, root long"
# A document uses one unit of block capacity per this many shingles.
_SHINGLES_PER_SEAT = 1024
_LARGE = "n_loose > 8"
# Another pass is worthwhile if loose members fill many blocks and the pivot's component is a sizable share of the group.
_WORTH_PEELING = f"({_LARGE} AND n_tied > 1 AND 16 * n_tied >= n_loose)"
_COLUMNS_AT_ONCE = 4096


def build_candidate_groups(bucket_keys: DataFrame) -> DataFrame:
    """Convert (``doc_id``, ``key``) bucket assignments into (``leader``, ``doc_id``) group memberships."""
    buckets = bucket_keys.groupBy("key").agg(
        F.min("doc_id").alias("leader"), count("*").alias("n")
    )
    groups = lookup(bucket_keys, buckets.filter("n > 1").drop("n"), ["key"]).select(
        "leader", "doc_id"
    )
    return materialize(groups.distinct(), "circles")


def find_verified_links(
    groups: DataFrame, shingle_sets: DataFrame, min_percent: int, block_size: int
) -> DataFrame:
    """Return (``doc_id``, ``root``) edges with the same connected components as all links within ``groups``."""
    candidate_sets = materialize(
        _filter_candidate_sets(shingle_sets, min_percent, block_size), "hopeful"
    )
    links = []

    def compare_tiles(assignments: DataFrame) -> DataFrame:
        tiles = shingle_sets.join(
            light_side(assignments.select(*_SET, *_TILE, "pivot")), _SET
        ).groupBy(_TILE)
        links.append(
            materialize(
                tiles.applyInArrow(
                    lambda tile: _build_spanning_forest(tile, min_percent), _LINKS
                ),
                "links",
            )
        )
        return links[-1]

    def split_components(groups: DataFrame) -> Iterator[DataFrame]:
        """Compare within blocks, one pivot component per pass, and yield groups that need cross-block comparison."""
        while True:
            members = _with_pivots(groups.join(candidate_sets, "doc_id"))
            split_groups = _with_block_counts(
                _get_split_group_members(
                    members,
                    compare_tiles(_assign_intra_block_tiles(members)),
                    min_percent,
                )
            )
            yield split_groups.filter(f"NOT {_WORTH_PEELING}")
            groups_to_refine = split_groups.filter(_WORTH_PEELING)
            if groups_to_refine.isEmpty():
                return
            yield _with_block_counts(
                _prune_unlinked_members(groups_to_refine, shingle_sets, min_percent)
            )
            groups = (
                groups_to_refine.filter("NOT tied")
                .select("leader", "doc_id")
                .distinct()
            )

    split_groups = reduce(DataFrame.unionByName, split_components(groups))
    if not split_groups.filter(_LARGE).isEmpty():
        large_group_sets = shingle_sets.join(split_groups.filter(_LARGE), _SET, "semi")
        regrouped = build_candidate_groups(
            materialize(
                rarest_shingles(large_group_sets, min_percent), "rarest-shingles"
            )
        )
        split_groups = reduce(
            DataFrame.unionByName,
            split_components(regrouped),
            split_groups.filter(f"NOT {_LARGE}"),
        )
    if not split_groups.isEmpty():
        compare_tiles(_assign_cross_block_tiles(split_groups))
    return reduce(DataFrame.union, links).select("doc_id", "root")


def rarest_shingles(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the rarest shingles of each ``doc_id`` as ``key``, enough that the rest cannot reach the threshold.

    This is prefix filtering (Bayardo et al., 2007): all sets use the same shingle order, so the prefixes of two
    linked sets both contain their rarest shared shingle.
    """
    exploded = shingle_sets.select(
        *_SET,
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("key"),
    )
    with_counts = lookup(
        exploded, exploded.groupBy("key").count().hint("merge"), ["key"], "left"
    )
    n_rarer = dense_rank().over(Window.partitionBy(_SET).orderBy("count", "key")) - 1
    ranked = with_counts.withColumn(
        "needed", 100 * (col("size") - n_rarer) >= min_percent * col("size")
    )
    return ranked.filter("needed AND count > 1").select("doc_id", "key")


def _filter_candidate_sets(
    shingle_sets: DataFrame, min_percent: int, block_size: int
) -> DataFrame:
    """Keep sets that could have a link, with their ``size``, ``shared`` shingle count and block fraction (``room``)."""
    by_shingle = shingle_sets.select(
        "set_hash", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    singletons = by_shingle.agg(
        F.min("set_hash").alias("set_hash"), count("*").alias("n")
    ).filter("n = 1")
    size = col("size")
    return (
        shingle_sets.select(*_SET, F.size("shingles").cast("long").alias("size"))
        .join(singletons.groupBy("set_hash").count(), "set_hash", "left")
        .select(*_SET, size, (size - zeroifnull("count")).alias("shared"))
        .filter(100 * col("shared") >= min_percent * size)
        .withColumn(
            "room", least(ceil(size / _SHINGLES_PER_SEAT) / block_size, lit(0.5))
        )
    )


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add each group's ``n_blocks``, ``pivot`` and ``smallest`` set size."""
    group_stats = members.groupBy("leader").agg(
        count("*").alias("n_members"),
        ceil(F.sum("room")).alias("n_blocks"),
        expr("min_by(doc_id, struct(size - shared, -size, doc_id)) AS pivot"),
        F.min("size").alias("smallest"),
    )
    return materialize(
        lookup(members, group_stats.filter("n_members > 1"), ["leader"]), "members"
    )


def _get_split_group_members(
    members: DataFrame, links: DataFrame, min_percent: int
) -> DataFrame:
    """Return the members of multi-block groups, flagging those connected to the pivot as ``tied``."""
    pivot_links = links.select(
        "leader", "doc_id", col("root").alias("pivot"), lit(True).alias("tied")
    ).distinct()
    split_groups = members.filter(
        (col("n_blocks") > 1) & _meets_min_overlap("shared", min_percent)
    )
    return split_groups.join(pivot_links, ["leader", "doc_id", "pivot"], "left").fillna(
        {"tied": False}
    )


def _prune_unlinked_members(
    split_groups: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Keep the pivot's component and the loose members that sufficiently overlap the union of its shingles."""
    member_keys = ["leader", *_SET]
    shingle_keys = ["leader", "shingle"]
    exploded = shingle_sets.join(split_groups, _SET).select(
        *member_keys, "tied", explode("shingles").alias("shingle")
    )
    component_shingles = exploded.filter("tied").select(shingle_keys).distinct()
    overlaps = (
        lookup(
            exploded.filter("NOT tied"),
            component_shingles.hint("merge"),
            shingle_keys,
            "semi",
        )
        .groupBy(member_keys)
        .count()
    )
    retained = split_groups.join(overlaps, member_keys, "left").filter(
        col("tied") | _meets_min_overlap("count", min_percent)
    )
    return retained.drop("count", "n_loose", "n_tied")


def _meets_min_overlap(overlap_col: str, min_percent: int) -> Column:
    """Check whether the overlap would link a member to its group's smallest set, which needs the least overlap."""
    return col(overlap_col) * (100 + min_percent) >= min_percent * (
        col("size") + col("smallest")
    )


def _with_block_counts(split_groups: DataFrame) -> DataFrame:
    """Add each group's loose and tied block counts. Groups with no loose members are complete and are dropped."""
    block_counts = split_groups.groupBy("leader").agg(
        expr("ceil(sum(if(tied, 0, room))) AS n_loose"),
        expr("ceil(sum(if(tied, room, 0))) AS n_tied"),
    )
    return materialize(
        lookup(split_groups, block_counts.filter("n_loose > 0"), ["leader"]), "crowds"
    )


def _assign_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Assign one ``tile`` per block, replicating the pivot to every tile."""
    all_blocks = expr("sequence(0L, n_blocks - 1)")
    own_block = array(_hash_to_block("n_blocks"))
    return members.withColumn(
        "tile", explode(when(expr("doc_id = pivot"), all_blocks).otherwise(own_block))
    )


def _assign_cross_block_tiles(split_groups: DataFrame) -> DataFrame:
    """Assign one ``tile`` per pair of blocks that includes a loose block. Loose blocks are numbered first."""
    own_block = when(col("tied"), col("n_loose") + _hash_to_block("n_tied")).otherwise(
        _hash_to_block("n_loose")
    )
    other_blocks = expr("sequence(0L, n_loose + if(tied, 0, n_tied) - 1)")
    tile = shiftleft(least(own_block, "other"), 32) + greatest(own_block, "other")
    return split_groups.withColumn("other", explode(other_blocks)).withColumn(
        "tile", tile
    )


def _hash_to_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("leader", "set_hash"), col(n_blocks_col))


def _build_spanning_forest(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return each linked member of a tile with its component's ``root``. The pivot is the root of its component."""
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    intersections = _compute_intersection_sizes(
        pc.list_flatten(tile["shingles"]).to_numpy(), sizes
    )
    adjacency = 100 * intersections >= min_percent * (
        sizes[:, None] + sizes - intersections
    )
    np.fill_diagonal(adjacency, False)
    doc_ids = tile["doc_id"].to_numpy()
    roots = doc_ids.copy()
    unvisited = adjacency.any(axis=1)
    for root in np.lexsort((doc_ids, doc_ids != tile["pivot"].to_numpy())):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = doc_ids[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return pa.table(
        {"leader": tile["leader"], "doc_id": doc_ids, "root": roots}
    ).filter(adjacency.any(axis=1))


def _compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the sets' incidence matrix by its transpose."""
    order = np.argsort(shingles)
    is_first = mark_run_starts(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_starts = np.flatnonzero(mark_run_starts(columns // _COLUMNS_AT_ONCE))
    for chunk_rows, chunk_columns in zip(
        np.split(rows, chunk_starts)[1:],
        np.split(columns % _COLUMNS_AT_ONCE, chunk_starts)[1:],
    ):
        incidence = np.zeros((len(sizes), chunk_columns[-1] + 1), np.float32)
        incidence[chunk_rows, chunk_columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
