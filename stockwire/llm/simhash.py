"""Sliding-window SimHash fingerprints and an exact index for Hamming distance search."""

import numpy as np

from stockwire.llm.words import distinct, expand_counts

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_PROBE_BATCH_SIZE = 1 << 14


def cumulative_bit_counts(features: np.ndarray, max_window_size: int) -> np.ndarray:
    """Return prefix sums over the feature hashes for each of the 64 bit positions.

    Counters are just wide enough for one window and are summed packed into machine words. They may
    overflow into each other, but this cancels out when the sums at a window's ends are subtracted.
    """
    counter_dtype = np.min_scalar_type(max_window_size)
    bits = np.unpackbits(np.r_[np.uint64(0), features].view(np.uint8)).reshape(-1, 64)
    return np.cumsum(
        bits.astype(counter_dtype, copy=False).view(np.uint64), axis=0
    ).view(counter_dtype)


def compute_fingerprints(prefix_sums: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the SimHash (bitwise majority) of every `window_size` consecutive features."""
    packed = prefix_sums.view(np.uint64)
    counts = (packed[window_size:] - packed[:-window_size]).view(prefix_sums.dtype)
    return np.packbits(counts.ravel() > window_size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints within `radius` bits of each other differ by at most `radius // 4` bits in one of
    their four blocks. Each is indexed under all block values within that distance, so there are no
    false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._indexed, self._radius = fingerprints, radius
        flip_masks = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = flip_masks[np.bitwise_count(flip_masks) <= radius // _BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            bucket_keys = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(bucket_keys, minlength=_BLOCK_VALUES)
            entries = (
                np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            ).astype(np.int32)
            self._tables.append(
                (sizes > 0, np.r_[0, np.cumsum(sizes)].astype(np.int32), entries)
            )

    def near(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (probe indices, fingerprint indices) for all pairs within the radius."""
        pairs = [np.empty(0, np.int64)]
        for batch_start in range(0, len(probes), _PROBE_BATCH_SIZE):
            batch = probes[batch_start : batch_start + _PROBE_BATCH_SIZE]
            for block, (non_empty, bounds, entries) in zip(
                _split_into_blocks(batch), self._tables
            ):
                block = block.astype(np.intp)
                hits = np.flatnonzero(non_empty[block])
                starts = bounds[block[hits]]
                hit_idx, offsets = expand_counts(bounds[block[hits] + 1] - starts)
                probe_idx = hits[hit_idx]
                entry_idx = entries[starts[hit_idx] + offsets]
                is_match = (
                    np.bitwise_count(batch[probe_idx] ^ self._indexed[entry_idx])
                    <= self._radius
                )
                pairs.append(
                    (probe_idx[is_match] + batch_start) * len(self._indexed)
                    + entry_idx[is_match]
                )
        return np.divmod(distinct(np.concatenate(pairs)), len(self._indexed))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
