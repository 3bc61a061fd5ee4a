"""Skew-aware joins to a lookup table, where a few hot keys may account for most of the rows."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tunemill.operators.sizes import (
    cpu_bound_partitions,
    estimated_bytes,
    fits_broadcast,
)
from tunemill.scratch import materialize
from tunemill.session import broadcast_threshold, shuffle_partitions

# Hot keys are split into salt buckets, sized so that this many make up one task's share of rows.
PARTITIONS_PER_TASK = 4
FILTER_WORDS = 1 << 18


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the `_hot_hash` and salt bucket count (`_pieces`) of keys too large for one bucket.

    Hot keys cannot outnumber the buckets (a few per task), so the result is safe to broadcast.
    """
    total_buckets = PARTITIONS_PER_TASK * shuffle_partitions(rows.sparkSession)
    counts = rows.groupBy(xxhash64(*on).alias("_hot_hash")).count()
    num_salts = ceil(
        col("count") / (counts.agg(F.sum("count")).scalar() / total_buckets + 1)
    )
    return materialize(
        counts.select("_hot_hash", num_salts.alias("_pieces")).where("_pieces > 1")
    )


class SkewedJoinInput:
    """The large, skewed side of one or more joins; see `skew_join` and `joined_repeatedly`."""

    def __init__(self, rows: DataFrame, on: Sequence[str], keep_shuffled: bool = False):
        self._rows = rows
        self._on = list(on)
        self._keep_shuffled = keep_shuffled
        self._kept: DataFrame | None = None
        self._broadcast_room = broadcast_threshold(rows.sparkSession)

    @cached_property
    def _hot_keys(self) -> DataFrame:
        return broadcast(find_hot_keys(self._rows, self._on))

    def _with_salt(self, side: DataFrame, salt: Column) -> DataFrame:
        """Add a `_salt` column; `salt` may reference `_pieces`, the key's salt bucket count."""
        return (
            side.withColumn("_hot_hash", xxhash64(*self._on))
            .join(self._hot_keys, "_hot_hash", "left")
            .fillna(1, ["_pieces"])
            .select(*side.columns, salt.alias("_salt"))
        )

    def _salted(self) -> DataFrame:
        if self._kept is not None:
            return self._kept
        # The salt is deterministic, so a retried task sends each row to the same partition.
        # Including the partition ID spreads out exact duplicates.
        row_hash = xxhash64(spark_partition_id(), *self._rows.columns)
        salted = self._with_salt(self._rows, pmod(row_hash, "_pieces"))
        if self._keep_shuffled:
            key = [*self._on, "_salt"]
            num_partitions = cpu_bound_partitions(self._rows)
            salted = self._kept = (
                salted.repartition(num_partitions, *key)
                .sortWithinPartitions(*key)
                .cache()
            )
        return salted

    def _may_broadcast(self, side: DataFrame) -> bool:
        """Return whether `side` fits the remaining broadcast budget, and deduct its size if so."""
        size = estimated_bytes(side)
        if size > self._broadcast_room:
            return False
        self._broadcast_room -= size
        return True

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join to `table` using the strategy described in `skew_join`."""
        if self._may_broadcast(table):
            return self._rows.join(broadcast(table), self._on, how)
        if self._may_broadcast(self._rows):
            return self._rows.join(table, self._on, how)
        replicated = self._with_salt(
            table, explode(sequence(lit(0), col("_pieces") - 1))
        )
        if self._keep_shuffled:
            # Spark plans each join independently and would otherwise broadcast on every iteration.
            replicated = replicated.hint("merge")
        return self._salted().join(replicated, [*self._on, "_salt"], how).drop("_salt")

    def release(self) -> None:
        """Unpersist the shuffled rows, if they were cached."""
        if self._kept is not None:
            self._kept.unpersist()


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join that spreads hot keys in `rows` across tasks.

    `table` is broadcast if it is small enough. Otherwise the keys of `rows` are counted, each hot
    key is salted across as many tasks as it needs, and only the matching rows of `table` are
    replicated to those tasks. This reads `rows` twice, so set `costly` to materialize them first if
    they are expensive to compute. The join keys must have the same types on both sides.
    """
    if costly and not fits_broadcast(table):
        rows = materialize(rows)
    return SkewedJoinInput(rows, on).join(table, how)


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter `rows` with a Bloom filter of the keys in `keys_df`, without shuffling `rows`.

    The keys are hashed into a broadcast bitmap of at most `FILTER_WORDS` words. The false positive
    rate grows with the number of keys, but there are no false negatives. The key columns must have
    the same types on both sides.
    """
    word = pmod(shiftright(xxhash64(*on), 6), FILTER_WORDS)
    bit = call_function("shiftleft", lit(1).cast("long"), pmod(xxhash64(*on), 64))
    bitmap = keys_df.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    is_set = (word == col("_word")) & (col("_bits").bitwiseAND(bit) != 0)
    return rows.join(broadcast(bitmap), is_set, "semi")


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a micro-batch like `skew_join`, but without materializing data or counting keys.

    Every row is salted, and `table` rows are replicated once per distinct key and salt in `rows`.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("_salt", pmod(xxhash64(*rows.columns), num_partitions))
    replicated = salted.select(*on, "_salt").distinct().join(table, list(on))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


@contextmanager
def standing_lookup(
    table: DataFrame, on: Sequence[str], how: str = "inner"
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins each micro-batch to a static table that is read only once.

    A table too large to broadcast is partitioned by the join key once and cached on the executors.
    Each batch then shuffles only its own rows and the matching table rows.
    """
    table = materialize(table)
    if fits_broadcast(table):
        yield lambda rows: rows.join(broadcast(table), list(on), how)
        return
    num_partitions = shuffle_partitions(table.sparkSession)
    cached = table.repartition(num_partitions, *on).sortWithinPartitions(*on).cache()
    try:
        cached.count()
        yield lambda rows: salted_join(rows, cached.hint("merge"), on, how)
    finally:
        cached.unpersist()


@contextmanager
def joined_repeatedly(rows: DataFrame, on: Sequence[str]) -> Iterator[SkewedJoinInput]:
    """Yield a reusable input for iterative joins, so `rows` is counted and shuffled only once.

    The session's broadcast threshold is a budget shared by all iterations.
    """
    skewed = SkewedJoinInput(rows, on, keep_shuffled=True)
    try:
        yield skewed
    finally:
        skewed.release()
