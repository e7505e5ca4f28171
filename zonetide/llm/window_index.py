"""Sliding-window SimHash fingerprints and multi-index hashing for Hamming distance search.

Each fingerprint is split into four 16-bit blocks. Two fingerprints within `radius` bits of each
other differ by at most `radius // 4` bits in at least one block. Indexing every entry under all
such variants of each block therefore guarantees that four lookups find every match in the radius.
"""

from collections.abc import Iterator

import numpy as np

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_MAX_PAIRS_PER_BATCH = 1 << 20


class WindowBitCounts:
    """Per-bit prefix sums over a sequence of hashes, for windows of up to `max_window_size`."""

    def __init__(self, hashes: np.ndarray, max_window_size: int):
        # Several counters are packed into each 64-bit word. Overflows cancel out on subtraction.
        self._counter = np.min_scalar_type(max_window_size)
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        packed = bits.astype(self._counter, copy=False).view(np.uint64)
        self._totals = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self._totals[1:])

    def fingerprints(self, size: int) -> np.ndarray:
        """Return the SimHash of each window of `size` hashes: the bits set in more than half."""
        bit_counts = (self._totals[size:] - self._totals[:-size]).view(self._counter)
        return np.packbits(bit_counts.ravel() > size // 2).view(np.uint64)


class HammingIndex:
    """Index for batch lookups of all fingerprints within a given Hamming radius."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        values = np.arange(_BLOCK_VALUES).astype(np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]
        for block in fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T:
            variants = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(variants, minlength=_BLOCK_VALUES)
            offsets = np.r_[0, np.cumsum(counts)].astype(np.int32)
            entries = (np.argsort(variants, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append((counts > 0, offsets, entries))

    def search(self, probes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching (probe indices, entry indices). Pairs may be duplicated."""
        blocks = probes.view(np.uint16).reshape(-1, _NUM_BLOCKS).T
        for block, (non_empty, offsets, entries) in zip(blocks, self._tables):
            hits = np.flatnonzero(non_empty.take(block))
            starts = offsets[block[hits]]
            counts = offsets[1:][block[hits]] - starts
            batch_size = _MAX_PAIRS_PER_BATCH // counts.max(initial=1) + 1
            for batch_start in range(0, len(hits), batch_size):
                bucket_sizes = counts[batch_start : batch_start + batch_size]
                probe_indices = np.repeat(
                    hits[batch_start : batch_start + batch_size], bucket_sizes
                )
                shifts = starts[batch_start : batch_start + batch_size] - (
                    np.cumsum(bucket_sizes) - bucket_sizes
                )
                entry_indices = entries[
                    np.repeat(shifts, bucket_sizes) + np.arange(len(probe_indices))
                ]
                is_match = (
                    np.bitwise_count(
                        probes[probe_indices] ^ self._fingerprints[entry_indices]
                    )
                    <= self._radius
                )
                if is_match.any():
                    yield probe_indices[is_match], entry_indices[is_match]
