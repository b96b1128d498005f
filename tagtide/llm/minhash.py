"""Build shingle sets and their MinHash LSH keys using tensoring (Andoni and Indyk, 2006; Christiani, 2019).

An LSH key consists of six minhashes. Instead of computing six per hash table, each document gets two small
collections of half-keys, and every (left, right) pair forms a key. This gives ``side ** 2`` tables for the
minhash cost of ``side`` independent ones. Misses are correlated across the tables of one tensor, so several
independent tensors are used.
"""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, inline, xxhash64

from tagtide.llm.arrays import combine_hashes, deduplicate_per_row, mix64
from tagtide.llm.batches import to_struct_array, map_texts
from tagtide.llm.words import split_words

MAX_MISS_RATE = 1e-5

_HASHES_PER_HALF = 3
_NUM_TENSORS = 4
_SKETCHES_SCHEMA = (
    "doc_id long, n_shingles long, set_hash long, set_check long, "
    "tensors array<struct<left: array<int>, right: array<int>>>"
)


def compute_miss_rate(similarity: float, side: int) -> float:
    """Return the probability that two sets with the given Jaccard ``similarity`` share no LSH key."""
    p_no_half_key_match = (1 - similarity**_HASHES_PER_HALF) ** side
    return (1 - (1 - p_no_half_key_match) ** 2) ** _NUM_TENSORS


def find_min_half_keys(similarity: float) -> int:
    """Return the fewest half-keys per collection that keep the miss rate at ``similarity`` within ``MAX_MISS_RATE``."""
    return next(
        side
        for side in itertools.count(1)
        if compute_miss_rate(similarity, side) <= MAX_MISS_RATE
    )


def compute_sketches(docs: DataFrame, width: int, side: int) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, 128-bit shingle set fingerprint and ``tensors`` of half-keys."""
    n_half_keys = _NUM_TENSORS * 2 * side
    multipliers = mix64(np.arange(n_half_keys * _HASHES_PER_HALF)).astype(np.uint32) | 1

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        offsets, shingles = _compute_shingle_sets(batch["text"], width)
        has_shingles = np.diff(offsets) > 0
        starts = offsets[:-1][has_shingles]
        values = shingles.astype(np.uint32)
        minhashes = np.zeros((len(multipliers), len(batch)), np.uint32)
        minhashes[:, has_shingles] = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
        half_keys = mix64(np.arange(n_half_keys))[:, None]
        for part in np.split(minhashes, _HASHES_PER_HALF):
            half_keys = combine_hashes(half_keys, part)
        left, right = (
            _to_equal_length_lists(side, part.T.astype(np.int32).ravel())
            for part in np.split(half_keys, 2)
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "set_hash": _sum_segments(shingles, offsets),
            "set_check": _sum_segments(mix64(shingles), offsets),
            "tensors": _to_equal_length_lists(
                _NUM_TENSORS, to_struct_array(left=left, right=right)
            ),
        }

    return map_texts(docs, sketch_batch, _SKETCHES_SCHEMA)


def explode_lsh_keys(sketches: DataFrame) -> DataFrame:
    """Explode each sketch into one ``(doc_id, key)`` row per LSH table."""
    return (
        sketches.select("doc_id", inline("tensors"))
        .select("doc_id", explode("left").alias("left"), "right")
        .select("doc_id", "left", explode("right").alias("right"))
        .select("doc_id", xxhash64("left", "right").alias("key"))
    )


def build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_id``, ``set_hash`` and distinct ``shingles``."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        offsets, shingles = _compute_shingle_sets(batch["text"], width)
        shingle_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles.view(np.int64)
        )
        return {
            "doc_id": batch["doc_id"],
            "set_hash": _sum_segments(shingles, offsets),
            "shingles": shingle_lists,
        }

    return map_texts(
        docs, shingle_batch, "doc_id long, set_hash long, shingles array<long>"
    )


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and the flattened shingle sets.

    A text with at least one word but fewer than ``width`` is hashed as a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    rows, shingles = deduplicate_per_row(*words.shingles(width))
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < width))
    text_hashes = np.zeros(len(short_rows), np.uint64)
    for offset in range(width - 1):
        has_word = words.counts[short_rows] > offset
        text_hashes[has_word] = combine_hashes(
            text_hashes[has_word],
            words.hashes[words.bounds[short_rows[has_word]] + offset],
        )
    insert_positions = np.searchsorted(rows, short_rows)
    rows = np.insert(rows, insert_positions, short_rows)
    shingles = np.insert(shingles, insert_positions, text_hashes)
    return np.searchsorted(rows, np.arange(len(texts) + 1)), shingles


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(np.uint64(0), np.cumsum(values))[offsets]).view(np.int64)


def _to_equal_length_lists(length: int, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, length, dtype=np.int32), values
    )
