"""A collision-counting LSH index over one shard of vectors.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor
Search", 2015. Each random direction yields one sorted array of vector projections. A vector
collides with a query in an array if it lies in the window around the query's projection. Widening
the windows replaces rehashing with wider buckets (virtual rehashing).
"""

import numpy as np

# Window half-width, in units of the search radius. Directions are scaled so that the standard
# deviation of a projected offset equals the distance.
WINDOW = 1.4
LEAST_GROWTH, MOST_GROWTH = 1.1, 8.0
SIMULATED_OFFSETS = 4000


def random_directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    """Generate one direction per row, in orthogonal groups to minimise collision count variance."""
    rng = np.random.default_rng(seed)
    group_size = min(dimensions, count)
    groups = [
        rng.normal(size=(dimensions, group_size)) for _ in range(0, count, group_size)
    ]
    directions = np.hstack([np.linalg.qr(group).Q for group in groups]).T
    return directions[:count] * np.sqrt(dimensions)


def collision_threshold(directions: np.ndarray, miss_rate: float, seed: int) -> int:
    """Estimate the collision count reached by all but `miss_rate` of vectors at the radius."""
    offsets = np.random.default_rng(seed + 1).normal(
        size=(SIMULATED_OFFSETS, directions.shape[1])
    )
    offsets /= np.linalg.norm(offsets, axis=1, keepdims=True)
    collisions = (np.abs(offsets @ directions.T) <= WINDOW).sum(axis=1)
    return max(int(np.quantile(collisions, miss_rate)), 1)


class CollisionIndex:
    """An index of sorted projections of `vectors`, whose rows are identified by `ids`."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        arrays: int,
        miss_rate: float,
        seed: int = 0,
    ):
        self._ids, self._vectors = ids, vectors
        self._directions = random_directions(vectors.shape[1], arrays, seed)
        self._threshold = collision_threshold(self._directions, miss_rate, seed)
        projections = self._directions @ vectors.T
        order = np.argsort(projections, axis=1)
        self._rows = order.ravel().astype(np.min_scalar_type(len(ids)))
        # Complex keys sort by (array, projection), so one searchsorted call covers all arrays.
        self._entries = self._in_arrays(
            np.take_along_axis(projections, order, axis=1)
        ).ravel()

    @staticmethod
    def _in_arrays(projections: np.ndarray) -> np.ndarray:
        entries = np.empty(projections.shape, complex)
        entries.T.real, entries.imag = np.arange(len(projections)), projections
        return entries

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of all verified vectors except `query_id`, nearest first.

        The radius grows until `k` verified vectors lie within it, or all vectors are verified.
        """
        centres = self._directions @ query
        starts = ends = np.searchsorted(self._entries, self._in_arrays(centres))
        collisions = np.zeros(len(self._ids), np.int64)
        distances = np.full(len(self._ids), np.inf)
        is_eligible = self._ids != query_id
        is_pending = is_eligible.copy()
        # Look one position past the k-th to allow for the query's own row.
        cutoff = min(k, len(self._ids) - 1)
        radius = self._first_radius(centres, starts, cutoff)
        while is_pending.any():
            low, high = (
                self._in_arrays(centres + sign * WINDOW * radius) for sign in (-1, 1)
            )
            new_starts = np.searchsorted(self._entries, low, side="left")
            new_ends = np.searchsorted(self._entries, high, side="right")
            collisions += self._count(
                np.append(new_starts, ends), np.append(starts, new_ends)
            )
            starts, ends = new_starts, new_ends

            is_candidate = (collisions >= self._threshold) | ~np.isfinite(radius)
            candidates = np.flatnonzero(is_pending & is_candidate)
            distances[candidates] = np.sqrt(
                ((self._vectors[candidates] - query) ** 2).sum(axis=1)
            )
            is_pending[candidates] = False
            sorted_distances = np.sort(distances[is_eligible & ~is_pending])
            kth_distance = (
                sorted_distances[k - 1] if len(sorted_distances) >= k else np.inf
            )
            if kth_distance <= radius:
                break
            # Collision counts grow no faster than the radius, so this step rarely overshoots.
            growth = self._threshold / max(
                -np.partition(-collisions, cutoff)[cutoff], 1
            )
            radius = min(
                radius * np.clip(growth, LEAST_GROWTH, MOST_GROWTH), kth_distance
            )
        verified = np.flatnonzero(is_eligible & ~is_pending)
        verified = verified[np.lexsort((self._ids[verified], distances[verified]))]
        return self._ids[verified], distances[verified]

    def _first_radius(
        self, centres: np.ndarray, positions: np.ndarray, span: int
    ) -> float:
        """Choose an initial radius that typically covers a few entries and exceeds rounding error."""
        starts = np.arange(len(centres)) * len(self._ids)
        bounds = np.clip(
            [positions - span, positions + span], starts, starts + len(self._ids) - 1
        )
        half_width = np.median(np.abs(self._entries[bounds].imag - centres).max(axis=0))
        return max(
            half_width / WINDOW, 1e-12 * np.abs(centres).max(), np.finfo(float).tiny
        )

    def _count(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count each vector's occurrences in the given ranges of the sorted arrays."""
        rows = [
            self._rows[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.bincount(np.concatenate(rows), minlength=len(self._ids))
