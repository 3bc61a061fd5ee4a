"""Approximate nearest neighbour search in low dimensions using space-filling curves.

Nearby points are usually close on a Z-order curve, and using several rotated and shifted curves
compensates for the discontinuities in each (Zhang, Li and Jestes, "Efficient parallel kNN joins
for large data in MapReduce", 2012). Spark sorts the points along each curve and compares them
within short segments. The cost is linear in the number of points, however densely they cluster.
Segments are assigned by global rank along the curve, so partitioning does not affect the result.

The pandas functions are closures, so this package does not have to be installed on executors.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, xxhash64

from tunemill.operators.ranking import running_totals, top_per_group
from tunemill.operators.sizes import cpu_bound_partitions

NUM_CURVES = 8
POINTS_PER_SEGMENT = 512
MAX_SHIFT = 0.3
# Number of points, sampled by id hash, used to centre and scale the curves.
SCALING_SAMPLE_SIZE = 4096
CANDIDATE_SCHEMA = "id bigint, other_id bigint, distance double"

Batches = Iterator[pd.DataFrame]


def _make_curve_mapper(
    axes: list[str], quantiles: np.ndarray
) -> Callable[[Batches], Batches]:
    """Build a mapper that emits one row per point and `curve`, with its Z-order `position`."""
    num_dims = len(axes)
    low, median, high = quantiles.T
    radius = np.linalg.norm(high - low) / 3 or 1.0
    rng = np.random.default_rng(0)
    rotations = (
        np.linalg.qr(rng.normal(size=(NUM_CURVES, num_dims, num_dims))).Q / radius
    )
    shifts = rng.uniform(-MAX_SHIFT, MAX_SHIFT, (NUM_CURVES, num_dims))
    # `spread_bits[cell]` is the cell index with its bits spaced out to interleave the other axes.
    bits = min(63 // num_dims, 16)
    spread_bits = sum(
        ((np.arange(1 << bits) >> bit) & 1) << (bit * num_dims) for bit in range(bits)
    )

    def map_to_curves(batches: Batches) -> Batches:
        for points in batches:
            centred = points[axes].to_numpy() - median
            for curve, (rotation, shift) in enumerate(
                zip(rotations, shifts, strict=True)
            ):
                unit_coords = (np.tanh(centred @ rotation + shift) + 1) / 2
                cells = (unit_coords * (len(spread_bits) - 1)).astype(int)
                position = (spread_bits[cells] << np.arange(num_dims)).sum(axis=1)
                yield points.assign(curve=curve, position=position)

    return map_to_curves


def _make_segment_search(
    axes: list[str], k: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a function that finds each point's `k` nearest neighbours within a segment."""

    def search_segment(segment: pd.DataFrame) -> pd.DataFrame:
        segment = segment.sort_values("id")
        ids = segment["id"].to_numpy()
        points = segment[axes].to_numpy()
        centred = points - np.median(points, axis=0)
        # Equal to the squared distances up to a per-row constant, so the ranking is the same.
        distance_scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
        np.fill_diagonal(distance_scores, np.inf)
        effective_k = min(k, len(ids) - 1)
        query_idx = np.repeat(np.arange(len(ids)), effective_k)
        knn_idx = np.argpartition(distance_scores, effective_k, axis=1)[
            :, :effective_k
        ].ravel()
        distance = np.linalg.norm(points[query_idx] - points[knn_idx], axis=1)
        return pd.DataFrame(
            {"id": ids[query_idx], "other_id": ids[knn_idx], "distance": distance}
        )

    return search_segment


def _candidates(points: DataFrame, axes: list[str], k: int) -> DataFrame:
    point_count = points.count()
    if point_count == 0:
        return points.sparkSession.createDataFrame([], CANDIDATE_SCHEMA)
    sample = (
        points.orderBy(xxhash64("id"))
        .limit(SCALING_SAMPLE_SIZE)
        .select(*axes)
        .collect()
    )
    quantiles = np.quantile(np.array(sample), [0.05, 0.5, 0.95], axis=0).T
    schema = f"{points.schema.toDDL()}, curve bigint, position bigint"
    curve_points = points.mapInPandas(_make_curve_mapper(axes, quantiles), schema)
    ranked = running_totals(curve_points, ["curve", "position", "id"], {"rank": lit(1)})
    # Merge the remainder into each curve's last segment so that no segment is too short.
    segment_size = max(POINTS_PER_SEGMENT, k + 1)
    last_segment = max(point_count // segment_size - 1, 0)
    segment = least(
        expr(f"(rank - 1) % {point_count} div {segment_size}"), lit(last_segment)
    )
    return (
        ranked.select("curve", segment.alias("stretch"), *points.columns)
        .repartition(cpu_bound_partitions(points), "curve", "stretch")
        .groupBy("curve", "stretch")
        .applyInPandas(_make_segment_search(axes, k), CANDIDATE_SCHEMA)
    )


def nearest_neighbours(points: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each point.

    Requires a unique bigint `id` and finite values in the `axes` columns.
    Returns `(id, place, other_id, distance)`, with the exact Euclidean distance of each pair.
    """
    points = points.select("id", *[col(axis).cast("double") for axis in axes])
    candidates = (
        _candidates(points, list(axes), k)
        .repartition("id")
        .groupBy("id", "other_id")
        .agg(F.min("distance").alias("distance"))
    )
    nearest = top_per_group(candidates, ["id"], ["distance", "other_id"], k)
    return nearest.select("id", "place", "other_id", "distance")
