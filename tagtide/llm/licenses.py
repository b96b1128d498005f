"""Detect licences in documents using the Dice coefficient of word bigrams.

A licence is usually a small part of a document, so passages are compared rather than whole texts. A *region*
is a span of text in which template bigrams occur close together. Size bounds prune most templates for a region.
For each remaining template, an exact search finds the passage in the region with the highest coefficient.

The templates are sent to every task, and the scan is a single pass without a shuffle.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tagtide.llm.arrays import (
    HashIndex,
    to_list_array,
    mark_run_starts,
    deduplicate_per_row,
    expand_ranges,
    slice_by_budget,
)
from tagtide.llm.batches import to_struct_array, apply_text_udf
from tagtide.llm.license_templates import TEMPLATES
from tagtide.llm.words import split_normalized_words

MAX_TEMPLATE_CHARS = 16 << 20

# Allow for an inserted name or list marker between two template bigrams.
_MAX_GAP = 16
# Templates with fewer bigrams than this must match in full, since a single word can determine the licence.
_SHORT_TEMPLATE_THRESHOLD = 16
_POSTINGS_PER_BATCH = 1 << 20


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column listing ``(license, dice, first_word, n_words)`` per matching passage, in order.

    ``templates`` are (licence, text) pairs. Case, punctuation, layout and the spelling "licence" are normalised
    before matching, and word positions are zero-based. Among overlapping passages, the one with the highest
    product of shared bigram count and Dice coefficient is kept, with ties going to the earlier template.
    Null and empty texts get an empty list. Rows are scanned independently. An existing ``licenses`` column is
    replaced, and other columns pass through.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            "too much template text to send to every task; scan for the templates in turns"
        )
    data_type = (
        "array<struct<license: string, dice: double, first_word: long, n_words: long>>"
    )
    return docs.withColumn(
        "licenses", apply_text_udf(_TemplateIndex(templates, min_dice).scan, data_type)
    )


@dataclass(frozen=True)
class _Match:
    template: int
    start: int
    stop: int
    shared: int
    dice: float


def _bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return split_normalized_words(
        pc.replace_substring(pc.ascii_lower(texts), "licenc", "licens")
    ).shingles(2)


class _TemplateIndex:
    """Inverted index from each bigram to the templates that contain it."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_dice: float):
        self._names = pa.array([name for name, _ in templates], pa.string())
        self._min_dice = min_dice
        template_ids, bigrams = deduplicate_per_row(
            *_bigrams(pa.array([text for _, text in templates], pa.string()))
        )
        unique_bigrams, self._n_holders = np.unique(bigrams, return_counts=True)
        self._known = HashIndex(unique_bigrams)
        self._holders = template_ids[np.argsort(bigrams)]
        self._first_holder = np.cumsum(self._n_holders) - self._n_holders
        self._sizes = np.bincount(template_ids, minlength=len(templates))
        # Dice is at most 2 min(a, b) / (a + b), which bounds the ratio of the two sizes.
        self._min_ratio = min_dice / (2 - min_dice) - 1e-9
        self._needed = np.where(
            self._sizes < _SHORT_TEMPLATE_THRESHOLD,
            self._sizes,
            self._min_ratio * self._sizes,
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of licence matches for each text."""
        rows, bigrams = _bigrams(texts)
        matches = []
        for _, candidates in itertools.groupby(
            self._candidates(rows, bigrams), lambda candidate: candidate[0]
        ):
            region_matches = []
            for _, template_id, hits in candidates:
                region_matches += _remove_overlaps(
                    self._passages(bigrams, template_id, hits), lambda match: match.dice
                )
            matches += _remove_overlaps(
                region_matches, lambda match: match.shared * match.dice
            )
        starts = np.array([match.start for match in matches], np.int64)
        entries = to_struct_array(
            license=self._names.take(
                np.array([match.template for match in matches], np.int64)
            ),
            dice=np.array([match.dice for match in matches], float),
            first_word=starts - np.searchsorted(rows, rows[starts]),
            n_words=np.array(
                [match.stop - match.start + 1 for match in matches], np.int64
            ),
        )
        return to_list_array(rows[starts], entries, len(texts))

    def _candidates(
        self, rows: np.ndarray, bigrams: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (region, template ID, hit positions) for each region and template that share enough bigrams."""
        positions, slots = self._known.find(bigrams)
        region_starts = np.flatnonzero(
            mark_run_starts(rows[positions])
            | (np.diff(positions, prepend=0) > _MAX_GAP)
        )
        region_sizes = np.diff(region_starts, append=len(positions))
        for chunk in slice_by_budget(
            np.add.reduceat(self._n_holders[slots], region_starts), _POSTINGS_PER_BATCH
        ):
            regions, hits = expand_ranges(region_starts[chunk], region_sizes[chunk])
            hit_indices, postings = expand_ranges(
                self._first_holder[slots[hits]], self._n_holders[slots[hits]]
            )
            regions = chunk.start + regions[hit_indices]
            hits = hits[hit_indices]
            template_ids = self._holders[postings]
            meets_min_size = region_sizes[regions] >= self._needed[template_ids]
            pair_keys = (regions * len(self._sizes) + template_ids)[meets_min_size]
            hits = hits[meets_min_size]
            order = np.lexsort((slots[hits], pair_keys))
            pair_keys, hits = pair_keys[order], hits[order]
            offsets = np.append(
                np.flatnonzero(mark_run_starts(pair_keys)), len(pair_keys)
            )
            n_shared = np.add.reduceat(
                mark_run_starts(pair_keys, slots[hits]), offsets[:-1], dtype=np.int64
            )
            regions, template_ids = np.divmod(pair_keys[offsets[:-1]], len(self._sizes))
            for i in np.flatnonzero(n_shared >= self._needed[template_ids]):
                yield regions[i], template_ids[i], np.sort(
                    positions[hits[offsets[i] : offsets[i + 1]]]
                )

    def _passages(
        self, bigrams: np.ndarray, template_id: int, hits: np.ndarray
    ) -> Iterator[_Match]:
        """Yield the best passage from each start position, if it meets the Dice threshold.

        Adding a hit never lowers Dice, so only the first hit of each consecutive run is tried as a start.
        """
        template_size = self._sizes[template_id]
        for start in hits[np.diff(hits, prepend=-2) > 1]:
            # Use twice the upper size bound to allow for repeated bigrams.
            passage = bigrams[start : start + int(2 * template_size / self._min_ratio)]
            first_positions = start + np.sort(np.unique(passage, return_index=True)[1])
            n_shared = np.cumsum(
                hits[np.searchsorted(hits, first_positions, "right") - 1]
                == first_positions
            )
            dice = (
                (n_shared >= self._needed[template_id])
                * 2
                * n_shared
                / (np.arange(1, len(first_positions) + 1) + template_size)
            )
            best_index = dice.argmax()
            if dice[best_index] >= self._min_dice:
                yield _Match(
                    template_id,
                    start,
                    first_positions[best_index] + 1,
                    n_shared[best_index],
                    dice[best_index],
                )


def _remove_overlaps(
    matches: Iterable[_Match], score_fn: Callable[[_Match], float]
) -> list[_Match]:
    covered_positions: set[int] = set()
    selected_matches = []
    for match in sorted(
        matches, key=lambda match: (-score_fn(match), match.template, match.start)
    ):
        if covered_positions.isdisjoint(range(match.start, match.stop)):
            covered_positions.update(range(match.start, match.stop))
            selected_matches.append(match)
    return sorted(selected_matches, key=lambda match: match.start)
