"""Parity sketches of shingle sets, and exact similarity checks for a few hundred sets at a time.

Each shingle flips one bit of a sketch. Shingles shared by two sets cancel out, so the Hamming
distance between two sketches is at most the size of the sets' symmetric difference. A sketch is
split into more blocks than the maximum distance between similar sets, so by the pigeonhole
principle similar sets match in at least one block.

Sets in the same size band use the same sketch layout; band `b` ends at size `2 ** b`. A pair is
matched in the larger set's band, so a set near its band's upper bound is also sketched for the next.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tunemill.llm.arrays import (
    Lists,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

# Blocks are wide enough to avoid chance collisions between unrelated sets. They are sparse and
# never materialised: they are compared by a digest of their set bits, or XOR-folded to 64 bits.
BLOCK_BITS = 1 << 48
# Use 50% more blocks than required, so that a set can skip its most frequent ones.
BLOCKS_PER_DIFFERENCE = 1.5


def get_size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the size band for each positive size."""
    return np.frexp(sizes - 1)[1].astype(np.int64)


def _get_block_index(shingles: np.ndarray, num_blocks: np.ndarray) -> np.ndarray:
    """Return each shingle's block index, which is monotonic in the shingle's hash."""
    return (shingles >> np.uint64(32)).view(np.int64) * num_blocks >> 32


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches for finding sets with a Jaccard similarity of at least `percent` percent."""

    percent: int

    def max_distance(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between similar sets of these sizes."""
        return (sizes + other_sizes) * (100 - self.percent) // (100 + self.percent)

    def block_count(self, bands: np.ndarray) -> np.ndarray:
        """Return the number of blocks per sketch for each band."""
        distance = self.max_distance(1 << bands, 1 << bands)
        return np.ceil(BLOCKS_PER_DIFFERENCE * distance).astype(np.int64) + 1

    def seats(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return `(set indices, bands)`, assigning each non-empty set to every band it may match in."""
        non_empty = np.flatnonzero(sizes)
        first_band = get_size_band(sizes[non_empty])
        num_bands = (
            get_size_band(sizes[non_empty] * 100 // self.percent) - first_band + 1
        )
        return np.repeat(non_empty, num_bands), concat_ranges(first_band, num_bands)

    def block_keys(self, sets: Lists, bands: np.ndarray) -> tuple[Lists, np.ndarray]:
        """Return each set's block keys in the given band, and the number of keys it can skip.

        A key hashes the band, the block index and the block's bits. Under any global key ordering,
        similar sets still share a key after each skips that many of its last keys (prefix
        filtering). All-zero blocks are not selective, so they are included only when a set has too
        few other blocks, in which case it cannot skip any keys.
        """
        sizes = sets.lengths
        block_counts = self.block_count(bands)
        sketches = Lists(
            np.zeros(block_counts.sum(), np.uint64), lengths_to_offsets(block_counts)
        )
        positions = np.repeat(sketches.offsets[:-1], sizes)
        positions += _get_block_index(sets.values, np.repeat(block_counts, sizes))
        run_starts = np.flatnonzero(run_start_mask(positions))
        bit_hashes = mix64(sets.values & np.uint64(BLOCK_BITS - 1))
        sketches.values[positions[run_starts]] = np.bitwise_xor.reduceat(
            bit_hashes, run_starts
        )

        is_included = Lists(sketches.values != 0, sketches.offsets)
        max_match_size = np.minimum(sizes * 100 // self.percent, 1 << bands)
        num_skippable = (
            sketches.reduce(is_included.values)
            - self.max_distance(sizes, max_match_size)
            - 1
        )
        for set_index in np.flatnonzero(num_skippable < 0):
            block_mask = is_included.at(set_index)
            block_mask[np.flatnonzero(~block_mask)[: -num_skippable[set_index]]] = True
        keys = mix64(
            sketches.values ^ concat_ranges(bands << 32, block_counts).view(np.uint64)
        ).view(np.int64)
        return Lists(keys, sketches.offsets).where(is_included.values), np.maximum(
            num_skippable, 0
        )

    def folded(self, sets: Lists, band: np.int64) -> np.ndarray:
        """Return one sketch row per set, with each block XOR-folded to 64 bits."""
        num_blocks = self.block_count(band)
        sketches = np.zeros((len(sets.lengths), num_blocks), np.uint64)
        positions = sets.owners() * num_blocks + _get_block_index(
            sets.values, num_blocks
        )
        np.bitwise_xor.at(
            sketches.ravel(), positions, np.uint64(1) << (sets.values & np.uint64(63))
        )
        return sketches

    def links(
        self, sets: Lists, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield `(set index, similar set indices)` among the pairs in the square `candidate_mask`.

        Pairs that pass the Hamming distance filter are verified by exact Jaccard similarity.
        """
        sizes = sets.lengths
        vocabulary, codes = np.unique(sets.values, return_inverse=True)
        encoded_sets = Lists(codes, sets.offsets)
        in_current_set = np.zeros(len(vocabulary), bool)
        set_indices, bands = self.seats(sizes)
        for band in np.unique(bands):
            members = set_indices[bands == band]
            is_primary_band = get_size_band(sizes[members]) == band
            should_compare = candidate_mask[np.ix_(members, members)] & (
                is_primary_band | is_primary_band[:, None]
            )
            sketches = self.folded(sets.take(members), band)
            for row in np.flatnonzero(should_compare.any(axis=1)):
                set_index = members[row]
                candidates = members[should_compare[row]]
                distances = np.bitwise_count(
                    sketches[should_compare[row]] ^ sketches[row]
                ).sum(axis=1)
                candidates = candidates[
                    distances <= self.max_distance(sizes[set_index], sizes[candidates])
                ]
                candidate_sets = encoded_sets.take(candidates)
                in_current_set[encoded_sets.at(set_index)] = True
                intersection_sizes = candidate_sets.reduce(
                    in_current_set[candidate_sets.values]
                )
                in_current_set[encoded_sets.at(set_index)] = False
                union_sizes = sizes[set_index] + sizes[candidates] - intersection_sizes
                yield set_index, candidates[
                    100 * intersection_sizes >= self.percent * union_sizes
                ]
