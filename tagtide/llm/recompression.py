"""Recompression (Jeż, 2015) of a word sequence, used to find the core symbol of each sliding window.

Rounds alternate between replacing each run of one symbol and each pair of a "left" and a "right" symbol with a new
symbol. A symbol is identified by a hash of its parts, which also determines its side. All tasks therefore assign
the same ids without a shared dictionary, and identical passages get the same symbols except near their boundaries.

Each symbol tracks its context, the range of words it depends on. It is *interior* to a window that contains that
context, so it occurs wherever the window's words occur. The longest interior symbol is the window's *core*.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tagtide.llm.arrays import mark_run_starts, combine_hashes, hash_windows

# Maximum context as a fraction of the window. Above this, a symbol is interior to too few windows to justify a row.
_MAX_REACH = 2 / 3
_OUT_OF_REACH = 1 << 40
_LENGTH_SHIFT = np.uint64(56)


@dataclass(frozen=True)
class Symbols:
    """A compressed sequence in which symbol i covers the word range ``[bounds[i], bounds[i + 1])``.

    Its context is the word range ``[seen_from[i], seen_to[i])``. ``new`` holds the indices of the symbols
    created in the latest round.
    """

    names: np.ndarray
    bounds: np.ndarray
    seen_from: np.ndarray
    seen_to: np.ndarray
    new: np.ndarray

    def name_runs(self) -> "Symbols":
        """Compress each run into one symbol. A run's boundaries depend on the symbols on either side."""
        boundaries = np.flatnonzero(np.append(mark_run_starts(self.names), True))
        hashes = self.names[boundaries[:-1]]
        lengths = np.diff(boundaries)
        new_indices = np.flatnonzero(lengths > 1)
        hashes[new_indices] = combine_hashes(hashes[new_indices], lengths[new_indices])
        return self._regroup(
            hashes,
            boundaries,
            new_indices,
            first_seen=boundaries[:-1] - 1,
            last_seen=boundaries[1:],
        )

    def name_pairs(self, level: int) -> "Symbols":
        """Compress each adjacent left-right pair. An unpaired symbol depends on the neighbour it could not pair with."""
        is_right = (self.names & np.uint64(1 << level % 64)) > 0
        boundaries = np.flatnonzero(
            np.concatenate([[True], is_right[:-1] | ~is_right[1:], [True]])
        )
        starts, ends = boundaries[:-1], boundaries[1:] - 1
        hashes = self.names[starts]
        new_indices = np.flatnonzero(ends > starts)
        hashes[new_indices] = combine_hashes(
            hashes[new_indices], self.names[ends[new_indices]]
        )
        return self._regroup(
            hashes,
            boundaries,
            new_indices,
            first_seen=starts - is_right[starts],
            last_seen=ends + ~is_right[ends],
        )

    def _regroup(
        self,
        hashes,
        boundaries,
        new_indices,
        first_seen: np.ndarray,
        last_seen: np.ndarray,
    ) -> "Symbols":
        context_starts = np.append(self.seen_from, -_OUT_OF_REACH)[first_seen]
        context_stops = np.append(self.seen_to, _OUT_OF_REACH)[last_seen]
        return Symbols(
            hashes, self.bounds[boundaries], context_starts, context_stops, new_indices
        )


def recompress(words: np.ndarray) -> Iterator[Symbols]:
    """Yield the symbols after each compression round, indefinitely."""
    bounds = np.arange(len(words) + 1)
    symbols = Symbols(words, bounds, bounds[:-1], bounds[1:], bounds[:0])
    for level in itertools.count():
        yield (symbols := symbols.name_runs())
        yield (symbols := symbols.name_pairs(level))


def compute_window_core_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Return the core hash of each sliding window of ``width`` words. Identical windows get identical hashes.

    The hash includes the word on either side of the symbol and stores the symbol's length in the top byte.
    Adjacent windows usually share a core. A window with no interior symbol, as in a long run, is hashed whole.
    """
    n_windows = len(words) - width + 1
    if n_windows <= 0:
        return words[:0]
    # Sparse table for range-max updates: an entry at level k covers 2**k windows, so any range takes two entries.
    sparse_table = np.zeros((width.bit_length(), n_windows), np.uint64)
    for symbols in recompress(words):
        within_limit = symbols.seen_to - symbols.seen_from <= _MAX_REACH * width
        if not within_limit.any():
            break
        new_indices = symbols.new[within_limit[symbols.new]]
        starts = symbols.bounds[new_indices]
        stops = symbols.bounds[new_indices + 1]
        extended_hashes = combine_hashes(
            combine_hashes(symbols.names[new_indices], words[starts - 1]), words[stops]
        )
        core_hashes = np.minimum(stops - starts, 255).view(
            np.uint64
        ) << _LENGTH_SHIFT | extended_hashes >> np.uint64(8)
        range_starts = np.maximum(symbols.seen_to[new_indices] - width, 0)
        range_stops = np.minimum(symbols.seen_from[new_indices] + 1, n_windows)
        level = np.log2(range_stops - range_starts).astype(np.int64)
        for start in (range_starts, range_stops - (1 << level)):
            np.maximum.at(sparse_table.ravel(), level * n_windows + start, core_hashes)
    for level in range(len(sparse_table) - 1, 0, -1):
        half = 1 << level - 1
        lower_row = sparse_table[level - 1]
        np.maximum(lower_row, sparse_table[level], out=lower_row)
        np.maximum(lower_row[half:], sparse_table[level][:-half], out=lower_row[half:])
    return np.where(sparse_table[0] > 0, sparse_table[0], hash_windows(words, width))
