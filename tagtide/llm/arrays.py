"""NumPy building blocks for the work inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers in which every output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    values ^= values >> np.uint64(30)
    values *= _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(hashes: np.ndarray, others: np.ndarray | int) -> np.ndarray:
    """A hash of each ordered pair of a hash and a number."""
    return mix64(
        hashes * GOLDEN_RATIO_64 + np.asarray(others).astype(np.uint64, copy=False)
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count].copy()
    for offset in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[offset : offset + count]
    return mix64(windows)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive groups of the sizes ``counts`` starts, and where the last one ends."""
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=bounds[1:])
    return bounds


def expand_ranges(
    starts: np.ndarray | int, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every member of the ranges ``[start, start + count)``: the number of its range, and the member."""
    ranges = np.repeat(np.arange(len(counts)), counts)
    return (
        ranges,
        np.arange(len(ranges)) + (starts - counts_to_offsets(counts)[:-1])[ranges],
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and for each row that differs from the one before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that cost at most ``budget`` each, or else hold a single entry."""
    spent, start = counts_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            int(np.searchsorted(spent, spent[start] + budget, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def deduplicate_per_row(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of ascending ``rows`` and their ``values``, sorted."""
    values = values.copy()
    for part in np.split(values, np.flatnonzero(mark_run_starts(rows))[1:]):
        part.sort()
    first = mark_run_starts(rows, values)
    return rows[first], values[first]


def to_list_array(
    rows: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """One list for each of ``n_rows``, from ``values`` and the ascending ``rows`` that they belong to."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


class HashIndex:
    """Finds hashes among sorted, distinct ``keys``. A bitmap turns most others away without a search."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = min(len(keys).bit_length() + 5, 23)
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``hashes`` that hold a key, and the place of each among the keys."""
        places = np.flatnonzero(
            self._occupied.take((hashes >> self._shift).view(np.int64))
        )
        wanted = hashes[places]
        slots = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = self.keys[slots] == wanted
        return places[found], slots[found]
