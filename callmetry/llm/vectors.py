"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array."""

import numpy as np

# Odd multiplier with no regular bit pattern: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to 64-bit hashes using one step of the SplitMix64 generator."""
    mixed = values.astype(np.uint64) + HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and its position in that list, given the list lengths."""
    list_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        list_indices,
        np.arange(len(list_indices)) - lengths_to_offsets(lengths)[list_indices],
    )


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, end)``."""
    offsets = lengths_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum the integers in each range ``[start, end)``; ``uint64`` hashes wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return prefix_sums[ends] - prefix_sums[starts]


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    return range_sums(values, offsets[:-1], offsets[1:])


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any range ``[start, end)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, then the end offset of the last."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; several times faster than ``np.unique`` for integers."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def is_duplicate_in_list(hashes: np.ndarray, list_indices: np.ndarray) -> np.ndarray:
    """Return a mask marking hashes that also occur earlier in the same list."""
    keys = hashes + splitmix64(list_indices)
    order = np.argsort(keys)
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[
        np.minimum.reduceat(order, np.flatnonzero(is_run_start(keys[order])))
    ] = False
    return is_duplicate


class RollingHash:
    """Polynomial rolling hash over a sequence of hashes, with constant-time range queries."""

    def __init__(self, hashes: np.ndarray) -> None:
        inverse = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))
        self._prefixes = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), HASH_MULTIPLIER)),
            out=self._prefixes[1:],
        )
        self._inverse_powers = np.cumprod(np.full(len(hashes) + 1, inverse))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of each range ``[start, end)``."""
        return splitmix64(
            (self._prefixes[ends] - self._prefixes[starts])
            * self._inverse_powers[starts]
        )


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest node in its connected component.

    ``left`` and ``right`` hold the endpoints of the edges.
    """
    labels = np.arange(size)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels
