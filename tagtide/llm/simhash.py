"""SimHash fingerprints of sliding windows (Charikar, 2002), and a multi-index over them (Norouzi et al., 2012)."""

from collections.abc import Iterator

import numpy as np

from tagtide.llm.arrays import counts_to_offsets, expand_ranges, slice_by_budget

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_COMPARISON_BATCH_SIZE = 1 << 18


class BitPrefixSums:
    """Per-bit prefix sums over a sequence of hashes, for computing any window's fingerprint in constant time."""

    def __init__(self, hashes: np.ndarray, max_width: int):
        # Several counters are packed into each 64-bit integer. Carries cancel when two prefix sums are subtracted.
        self._counter = np.min_scalar_type(max_width)
        bits = np.unpackbits(np.append(np.uint64(0), hashes).view(np.uint8)).astype(
            self._counter, copy=False
        )
        self._running = np.cumsum(bits.reshape(-1, 64).view(np.uint64), axis=0)

    def fingerprints(self, width: int) -> np.ndarray:
        """Return the SimHash (bitwise majority) of each window of ``width`` consecutive hashes."""
        counts = (self._running[width:] - self._running[:-width]).view(self._counter)
        return np.packbits(counts.ravel() > width // 2).view(np.uint64)


class HammingIndex:
    """An index for finding all ``fingerprints`` within Hamming distance ``radius`` of a query.

    A matching pair differs by at most ``radius // 4`` bits in one of its four 16-bit blocks. Each fingerprint
    is indexed under all block values within that distance, so four lookups give no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        keys = (_block_keys(fingerprints)[:, None] ^ flip_masks).ravel()
        self._entries = (np.argsort(keys) // (_BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        self._bounds = counts_to_offsets(
            np.bincount(keys, minlength=_BLOCKS * _BLOCK_VALUES)
        ).astype(np.int32)
        self._filed = np.diff(self._bounds) > 0

    def near(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matches as bounded batches of (query indices, fingerprint indices). Pairs may repeat."""
        keys = _block_keys(queries)
        hits = np.flatnonzero(self._filed.take(keys))
        keys = keys.take(hits)
        hit_query_ids = hits // _BLOCKS
        starts = self._bounds.take(keys)
        counts = self._bounds.take(keys + 1) - starts
        for batch in slice_by_budget(counts, _COMPARISON_BATCH_SIZE):
            range_indices, entries = expand_ranges(starts[batch], counts[batch])
            query_ids = hit_query_ids[batch].take(range_indices)
            candidate_ids = self._entries.take(entries)
            matched = (
                np.bitwise_count(
                    queries.take(query_ids) ^ self._fingerprints.take(candidate_ids)
                )
                <= self._radius
            )
            if matched.any():
                yield query_ids[matched], candidate_ids[matched]


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16) + np.tile(
        _BLOCK_VALUES * np.arange(_BLOCKS), len(fingerprints)
    )
