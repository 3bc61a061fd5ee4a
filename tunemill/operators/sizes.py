"""Size-based heuristics for broadcasting, materialization and partitioning."""

from pyspark.sql import DataFrame

from tunemill.scratch import materialize
from tunemill.session import broadcast_threshold, shuffle_partitions

CPU_BOUND_TASK_BYTES = 1 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: on-disk size for stored tables, an overestimate after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(df) <= broadcast_threshold(df.sparkSession)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` to get accurate size statistics, unless it can already be broadcast.

    Spark estimates an aggregate to be about as large as its input, which would prevent many small
    aggregates from being broadcast.
    """
    return df if fits_broadcast(df) else materialize(df)


def cpu_bound_partitions(df: DataFrame) -> int:
    """Return the partition count for work that is CPU-intensive relative to its input size.

    Without an explicit count, Spark would coalesce these partitions because they are small.
    """
    spark = df.sparkSession
    target = max(
        spark.sparkContext.defaultParallelism,
        estimated_bytes(df) // CPU_BOUND_TASK_BYTES,
    )
    return min(target, shuffle_partitions(spark))
