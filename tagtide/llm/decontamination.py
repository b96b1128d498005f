"""Detect verbatim or lightly edited benchmark items in documents.

A window of the item's length slides over each text one word at a time and is clipped at the text boundaries. It
matches if the weighted Jaccard similarity between its word bigrams and the item's meets the threshold. Bigrams are
weighted by length, so "of the" is weaker evidence than rare words. An inverted index from bigrams to items gives an
upper bound on each window's similarity, so only windows that cannot match are pruned.

The benchmark is sent to tasks in blocks of bounded size, with one corpus scan per block. No text is shuffled.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, octet_length, pmod, struct, xxhash64

from tagtide.llm.arrays import (
    HashIndex,
    counts_to_offsets,
    mark_run_starts,
    combine_hashes,
    expand_ranges,
    slice_by_budget,
)
from tagtide.llm.batches import map_texts
from tagtide.llm.stages import light_side
from tagtide.llm.words import TokenizedTexts, split_normalized_words
from tagtide.sources.scratch import materialize

_MATCHES_SCHEMA = "doc_id long, item_id long, similarity double, first_word long, n_words long, excerpt boolean"
_HITS_PER_BATCH = 1 << 17
_VERIFY_BATCH_WORDS = 1 << 18
_MAX_WORD_WEIGHT = 12
_ITEM_BYTES = 128
_PIECE_WORDS, _PIECE_STRIDE = 128, 64
_EXCERPT_WORDS, _EXCERPT_STRIDE = 16, 4


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    min_words: int = 5,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each matching (``doc_id``, ``item_id``) pair with the ``similarity`` and position of its best passage.

    Words are case-insensitive runs of letters and digits. ``first_word`` is a zero-based word offset, and ties go to
    the earliest passage. For a positive ``min_similarity``, no passage that meets the threshold is missed.

    Items under 128 words are compared whole. Longer items are split into overlapping 128-word pieces, and into
    16-word excerpts spaced so that any 13 consecutive words fall within one. A match on any piece or excerpt counts,
    but an excerpt's ``similarity`` and position are reported only if no piece matches.

    Null items are ignored, as are items shorter than ``min_words``, which would match ordinary prose. Null texts
    never match. Rows with the same id, including null, are treated as one, and other columns are ignored.
    """
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    texts = docs.select(col("doc_id").cast("long"), "text")
    total_bytes = items.agg(F.sum(octet_length("text") + _ITEM_BYTES)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).toArrow()
        index = _ItemIndex(block_items, min_similarity, max(min_words, 2))
        return materialize(
            _select_best_passages(map_texts(texts, index.matches, _MATCHES_SCHEMA)),
            "benchmark-passages",
        )

    return _select_best_passages(
        reduce(DataFrame.union, map(search_block, range(n_blocks)))
    ).drop("excerpt")


def decontaminate(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the documents matched by ``find_benchmark_passages`` and return the remaining rows unchanged."""
    contaminated_ids = light_side(
        find_benchmark_passages(docs, benchmark, **kwargs).select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids, docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]), "anti"
    )


def _select_best_passages(matches: DataFrame) -> DataFrame:
    sort_key = struct("excerpt", -col("similarity"), "first_word", "n_words")
    best_match = min_by(
        struct("similarity", "first_word", "n_words", "excerpt"), sort_key
    )
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def _split_into_windows(
    words: TokenizedTexts, rows: np.ndarray, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and length of overlapping windows of up to ``width`` words covering the texts in ``rows``."""
    max_offsets = np.maximum(words.counts - width, 0)
    text_indices, steps = expand_ranges(
        0, (max_offsets[rows] + stride - 1) // stride + 1
    )
    rows = rows[text_indices]
    return (
        rows,
        words.bounds[rows] + np.minimum(steps * stride, max_offsets[rows]),
        (words.counts - max_offsets)[rows],
    )


def _get_bigrams_at(
    words: TokenizedTexts, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and weight of the bigram starting at each of ``positions``."""
    weights = sum(
        np.minimum(words.lengths[positions + i], _MAX_WORD_WEIGHT) for i in (0, 1)
    )
    return combine_hashes(words.hashes[positions], words.hashes[positions + 1]), weights


def _compute_weighted_bigrams(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the passage index, hash and weight of each passage's distinct bigrams, summing weights over repeats."""
    passages, positions = expand_ranges(starts, np.maximum(lengths - 1, 0))
    bigrams, weights = _get_bigrams_at(words, positions)
    _, first_indices, inverse = np.unique(
        combine_hashes(bigrams, passages), return_index=True, return_inverse=True
    )
    return (
        passages[first_indices],
        bigrams[first_indices],
        np.bincount(inverse, weights),
    )


def _clip_windows(
    words: TokenizedTexts, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Clip each window to the bounds of its row's text and return the resulting starts and lengths."""
    clipped_starts = np.maximum(starts, words.bounds[rows])
    return (
        clipped_starts,
        np.minimum(starts + lengths, words.bounds[rows + 1]) - clipped_starts,
    )


class _Postings:
    """Inverted index that maps each hash to a posting list of ``entries``."""

    def __init__(self, hashes: np.ndarray, entries: np.ndarray):
        keys, counts = np.unique(hashes, return_counts=True)
        self._keys = HashIndex(keys)
        self._bounds = counts_to_offsets(counts)
        self.entries = entries[np.argsort(hashes)]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of the matches in ``hashes``, with the offset and length of each posting list."""
        positions, key_indices = self._keys.find(hashes)
        return (
            positions,
            self._bounds[key_indices],
            self._bounds[key_indices + 1] - self._bounds[key_indices],
        )


class _ItemIndex:
    """Inverted bigram index over one block of benchmark items.

    Bigrams like "of the" would retrieve many items for every text. An item's most frequent bigrams, up to half the
    weight required for a match, are therefore not indexed. Every window is assumed to contain them until verified.
    """

    def __init__(self, items: pa.Table, min_similarity: float, min_words: int):
        words = split_normalized_words(items["text"].combine_chunks())
        pieces = _split_into_windows(
            words, np.arange(len(items)), _PIECE_WORDS, _PIECE_STRIDE
        )
        excerpts = _split_into_windows(
            words,
            np.flatnonzero(words.counts >= _PIECE_WORDS),
            _EXCERPT_WORDS,
            _EXCERPT_STRIDE,
        )
        rows, starts, self._lengths = map(np.concatenate, zip(pieces, excerpts))
        self._first_excerpt = len(pieces[0])
        self._ids = items["item_id"].combine_chunks().take(rows)
        self._min_similarity = min_similarity

        passages, bigrams, weights = _compute_weighted_bigrams(
            words, starts, self._lengths
        )
        keys = combine_hashes(bigrams, passages)
        self._bigrams = HashIndex(np.sort(keys))
        self._weights = weights[np.argsort(keys)]
        self._total_weights = np.bincount(passages, weights, len(rows))

        _, inverse, counts = np.unique(bigrams, return_inverse=True, return_counts=True)
        order = np.lexsort((-counts[inverse], passages))
        passages = passages[order]
        bigrams = bigrams[order]
        weights = weights[order]
        counts = counts[inverse[order]]
        cumulative_weights = (
            np.cumsum(weights)
            - (np.cumsum(self._total_weights) - self._total_weights)[passages]
        )
        is_frequent = (counts > 1) & (
            cumulative_weights <= min_similarity / 2 * self._total_weights[passages]
        )
        self._unfiled_weights = np.bincount(
            passages[is_frequent], weights[is_frequent], len(rows)
        )
        is_indexed = ~is_frequent & (self._lengths[passages] >= min_words)
        self._by_bigram = _Postings(bigrams[is_indexed], passages[is_indexed])

    def matches(self, batch: pa.RecordBatch) -> dict:
        """Return the verified matching passages in a batch of documents."""
        words = split_normalized_words(batch["text"])
        passages = [np.zeros((0, 3), np.int64)]
        similarities = [np.zeros(0)]
        for candidates in self._candidates(words):
            for chunk in slice_by_budget(candidates[:, 2], _VERIFY_BATCH_WORDS):
                similarity = self._similarity(words, *candidates[chunk].T)
                passages.append(candidates[chunk][similarity >= self._min_similarity])
                similarities.append(similarity[similarity >= self._min_similarity])
        items, starts, lengths = np.concatenate(passages).T
        return {
            "doc_id": batch["doc_id"].take(words.rows[starts]),
            "item_id": self._ids.take(items),
            "similarity": np.concatenate(similarities),
            "first_word": starts - words.bounds[words.rows[starts]],
            "n_words": lengths,
            "excerpt": items >= self._first_excerpt,
        }

    def _candidates(self, words: TokenizedTexts) -> Iterator[np.ndarray]:
        """Yield (item, start, length) rows for passages that could meet the threshold. Duplicates are possible."""
        bigrams, weights = _get_bigrams_at(words, np.arange(len(words.hashes) - 1))
        cum_text_weights = counts_to_offsets(weights)
        key_stride = len(words.hashes) + _PIECE_WORDS
        for items, positions in self._hits(words, bigrams):
            keys = np.sort(items * key_stride + positions)
            items, positions = np.divmod(keys, key_stride)
            cum_hit_weights = counts_to_offsets(weights[positions])
            widths = self._lengths[items] - 1
            weight_offsets = self._unfiled_weights[items] - cum_hit_weights[:-1]

            # Assign each window to its first hit. The window starting at that hit gives an upper bound on its overlap.
            max_overlap = (
                weight_offsets + cum_hit_weights[np.searchsorted(keys, keys + widths)]
            )
            gaps = np.where(
                mark_run_starts(items, words.rows[positions]),
                widths,
                np.diff(positions, prepend=0),
            )
            n_windows = np.minimum(gaps, widths) * (
                max_overlap / self._total_weights[items] >= self._min_similarity
            )
            hits, starts = expand_ranges(positions - n_windows + 1, n_windows)
            items = items[hits]
            starts, lengths = _clip_windows(
                words, words.rows[positions[hits]], starts, self._lengths[items]
            )

            ends = starts + lengths - 1
            window_weights = cum_text_weights[ends] - cum_text_weights[starts]
            item_weights = self._total_weights[items]
            max_overlap = np.minimum(
                weight_offsets[hits]
                + cum_hit_weights[np.searchsorted(keys, items * key_stride + ends)],
                window_weights,
            )
            is_candidate = (
                max_overlap / (window_weights + item_weights - max_overlap)
                >= self._min_similarity
            )
            yield np.unique(
                np.column_stack([items, starts, lengths])[is_candidate], axis=0
            )

    def _hits(
        self, words: TokenizedTexts, bigrams: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the items and positions of index hits, in batches that overlap so that each window fits within one."""
        postings = self._by_bigram.find(bigrams)
        in_same_text = words.rows[postings[0]] == words.rows[postings[0] + 1]
        positions, offsets, counts = (column[in_same_text] for column in postings)
        for chunk in slice_by_budget(counts, _HITS_PER_BATCH):
            extended_chunk = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + _PIECE_WORDS),
            )
            hits, entry_indices = expand_ranges(
                offsets[extended_chunk], counts[extended_chunk]
            )
            yield self._by_bigram.entries[entry_indices], positions[extended_chunk][
                hits
            ]

    def _similarity(
        self,
        words: TokenizedTexts,
        items: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        passages, bigrams, weights = _compute_weighted_bigrams(words, starts, lengths)
        positions, key_indices = self._bigrams.find(
            combine_hashes(bigrams, items[passages])
        )
        overlap = np.bincount(
            passages[positions],
            np.minimum(weights[positions], self._weights[key_indices]),
            len(items),
        )
        return overlap / (
            np.bincount(passages, weights, len(items))
            + self._total_weights[items]
            - overlap
        )
