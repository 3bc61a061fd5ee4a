"""Top-N selection, deduplication and running totals over ordered rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from tunemill.scratch import materialize

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, top_n: int
) -> DataFrame:
    """Return the first `top_n` rows of each group, with a 1-based rank in `place`.

    Spark applies the `row_number` limit in each map task before the shuffle, so even a very large
    group shuffles at most `top_n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= top_n)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`."""
    # Spark's fast sort comparison uses an 8-byte prefix; a leading hash makes that prefix selective.
    hashed = df.withColumn("_key_hash", xxhash64(*keys))
    return top_per_group(hashed, ["_key_hash", *keys], order_by, 1).drop(
        "_key_hash", "place"
    )


def keep_latest(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the highest `precedence` values (nulls last)."""
    return keep_first(df, keys, [desc(name) for name in precedence])


def running_totals(
    df: DataFrame, order_by: Order, totals: Mapping[str, Column]
) -> DataFrame:
    """Add global cumulative sums over a total ordering. Summing ones gives row numbers.

    Rows are range-partitioned and the partitions are summed in parallel. Only the subtotals, one
    row per shuffle partition, pass through a single task and are then broadcast as offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_cols = [
        coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
        for name in totals
    ]
    offsets = (
        partitioned.groupBy("_slice")
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select("_slice", struct(*offset_cols).alias("_before"))
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: col("_before")[name] + F.sum(value).over(window)
        for name, value in totals.items()
    }
    return (
        partitioned.join(broadcast(offsets), "_slice")
        .withColumns(sums)
        .drop("_slice", "_before")
    )
