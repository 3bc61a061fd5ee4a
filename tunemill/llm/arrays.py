"""NumPy helpers for ragged arrays: variable-length lists stored as flat values plus offsets."""

from typing import NamedTuple

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to 64-bit hashes, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


class Lists(NamedTuple):
    """A ragged array. List `i` is `values[offsets[i]:offsets[i + 1]]`; offsets span all values."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def at(self, index: int) -> np.ndarray:
        """Return a view of the list at `index`."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def take(self, indices: np.ndarray) -> "Lists":
        """Gather the lists at `indices`, which may contain duplicates."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Lists(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter the values by a boolean mask, preserving the number of lists."""
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, operands: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce `operands`, aligned with `values`, per list using `ufunc`. Empty lists yield 0."""
        is_non_empty = self.lengths > 0
        reduced = ufunc.reduceat(operands, self.offsets[:-1][is_non_empty])
        result = np.zeros(len(is_non_empty), reduced.dtype)
        result[is_non_empty] = reduced
        return result
