"""Passage-level deduplication: remove passages that already appear in an earlier document.

1. Recompression assigns each window a core hash, which adjacent windows usually share. Only one row per range
   of such windows is shuffled. If a core appears in only one document, all of its windows are pruned.
2. Candidate windows around shared cores are verified by comparing a 96-bit fingerprint of the full window.
3. The fingerprints of duplicate windows are joined back to each document, and the words they cover are removed.

Before each shuffle, a task marks the duplicates it can detect locally and salts the keys of all but the first.
This avoids partition skew, even for a passage that appears in a third of the corpus.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from tagtide.llm.arrays import (
    HashIndex,
    counts_to_offsets,
    mark_run_starts,
    combine_hashes,
    expand_ranges,
    mix64,
    hash_windows,
)
from tagtide.llm.batches import map_texts
from tagtide.llm.recompression import compute_window_core_hashes
from tagtide.llm.stages import run_in_stages
from tagtide.llm.words import join_words, split_words
from tagtide.sources.scratch import materialize

_WINDOW_RANGES_SCHEMA = "core long, doc_id long, stretch long, settled boolean"
_WINDOWS_SCHEMA = "name long, check int, doc_id long, settled boolean"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string"


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the remaining words, space-joined) for each row.

    A word is removed if it falls in a window of ``width`` consecutive words that also appears in a document with
    a smaller id. Words are split on ASCII whitespace and compared without normalization. Matching uses the original
    input, so the first document containing a passage keeps it. Repeats within a single document are preserved.

    Null text is treated as empty. Rows with the same id are not duplicates of each other, and rows with a null
    id are excluded from matching. Other columns are ignored.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    texts = docs.select(col("doc_id").cast("long"), "text")

    def find_duplicates() -> DataFrame:
        candidate_ranges = materialize(
            _find_candidate_ranges(texts.dropna(subset="doc_id"), width), "stretches"
        )
        return _find_duplicate_windows(texts.join(candidate_ranges, "doc_id"), width)

    marked = texts.join(
        run_in_stages(docs.sparkSession, "repeated-windows", find_duplicates),
        "doc_id",
        "left",
    )
    return map_texts(
        marked, lambda batch: _remove_duplicate_windows(batch, width), _RESULT_SCHEMA
    )


def _find_candidate_ranges(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's window ranges with a shared core as ``stretches``, packed as ``offset << 32 | count``."""

    def extract_ranges(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        starts = words.window_starts(width)
        rows = words.rows[starts]
        cores = compute_window_core_hashes(words.hashes, width)[starts]
        run_starts = np.flatnonzero(mark_run_starts(rows, cores))
        offsets = starts[run_starts] - words.bounds[rows[run_starts]]
        counts = np.diff(run_starts, append=len(starts))
        ids = batch["doc_id"].take(rows[run_starts])
        return {
            "core": cores[run_starts],
            "doc_id": ids,
            "stretch": offsets << 32 | counts,
        }

    def salt_local_duplicates(batch: pa.RecordBatch) -> dict:
        cores = batch["core"].to_numpy().copy()
        ids = batch["doc_id"].to_numpy()
        order = np.argsort(cores)
        is_first = mark_run_starts(cores[order])
        groups = np.cumsum(is_first) - 1
        is_duplicate = np.empty(len(batch), bool)
        is_duplicate[order] = (
            np.bincount(groups, mark_run_starts(groups, ids[order]))[groups] > 1
        )
        to_salt = order[is_duplicate[order] & ~is_first]
        cores[to_salt] = combine_hashes(cores[to_salt], ids[to_salt])
        return {
            "core": cores.view(np.int64),
            "doc_id": ids,
            "stretch": batch["stretch"],
            "settled": is_duplicate,
        }

    core_window = Window.partitionBy("core")
    is_shared = col("settled") | (
        F.min("doc_id").over(core_window) < F.max("doc_id").over(core_window)
    )
    ranges = map_texts(
        texts, extract_ranges, _WINDOW_RANGES_SCHEMA, salt_local_duplicates
    )
    return _collect_per_document(
        ranges.withColumn("shared", is_shared).filter("shared"), "stretch", "stretches"
    )


def _find_duplicate_windows(candidates: DataFrame, width: int) -> DataFrame:
    """Return ``names`` per document: the hashes of its windows that also appear in a document with a smaller id."""

    def fingerprint_windows(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        rows, packed_ranges = _flatten_lists(batch["stretches"])
        range_starts = words.bounds[rows] + (packed_ranges >> 32)
        max_counts = np.maximum(words.bounds[rows + 1] - width + 1 - range_starts, 0)
        range_indices, starts = expand_ranges(
            range_starts, np.minimum(packed_ranges & 0xFFFFFFFF, max_counts)
        )
        return {
            "name": hash_windows(words.hashes, width)[starts].view(np.int64),
            "check": hash_windows(mix64(words.hashes), width)[starts].astype(np.int32),
            "doc_id": batch["doc_id"].take(rows[range_indices]),
        }

    def salt_local_duplicates(batch: pa.RecordBatch) -> dict:
        hashes, checksums, ids = (column.to_numpy() for column in batch.columns)
        order = np.lexsort((ids, hashes))
        keep_mask, is_duplicate = np.empty((2, len(batch)), bool)
        is_duplicate[order] = ~mark_run_starts(hashes[order], checksums[order])
        keep_mask[order] = ~is_duplicate[order] | mark_run_starts(ids[order])
        checksums = np.where(is_duplicate, ids.astype(np.int32), checksums)
        columns = {
            "name": hashes,
            "check": checksums,
            "doc_id": ids,
            "settled": is_duplicate,
        }
        return {name: values[keep_mask] for name, values in columns.items()}

    fingerprints = map_texts(
        candidates, fingerprint_windows, _WINDOWS_SCHEMA, salt_local_duplicates
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("name", "check"))
    duplicates = fingerprints.withColumn("earliest", min_doc_id).filter(
        "settled OR doc_id > earliest"
    )
    return _collect_per_document(duplicates, "name", "names")


def _collect_per_document(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Collect one list per document, bounded by its length. Rows are scattered, so partial aggregation won't help."""
    repartitioned = df.select("doc_id", input_col).repartition("doc_id")
    return repartitioned.groupBy("doc_id").agg(
        collect_list(input_col).alias(output_col)
    )


def _remove_duplicate_windows(batch: pa.RecordBatch, width: int) -> dict:
    words = split_words(batch["text"])
    rows, duplicate_hashes = _flatten_lists(batch["names"])
    duplicate_index = HashIndex(
        np.sort(combine_hashes(duplicate_hashes.view(np.uint64), rows))
    )
    window_rows, window_hashes = words.shingles(width)
    duplicate_starts = words.window_starts(width)[
        duplicate_index.find(combine_hashes(window_hashes, window_rows))[0]
    ]
    coverage_deltas = np.zeros(len(words.hashes) + 1, np.int64)
    coverage_deltas[duplicate_starts] += 1
    coverage_deltas[duplicate_starts + width] -= 1
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": np.diff(counts_to_offsets(is_removed)[words.bounds]),
        "text": join_words(batch["text"], ~is_removed),
    }


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy()
