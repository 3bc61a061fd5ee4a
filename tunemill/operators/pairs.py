"""Self-joins within groups, splitting large groups into tiles of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tunemill.operators.joins import skew_join
from tunemill.operators.sizes import cpu_bound_partitions
from tunemill.scratch import materialize

TILE_ROWS = 512


def find_oversized_groups(
    df: DataFrame, group_cols: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the groups larger than one tile, with their `group_size` and number of `tiles`."""
    group_sizes = df.groupBy(*group_cols).agg(count("*").alias("group_size"))
    oversized = group_sizes.where(col("group_size") > tile_rows)
    return materialize(
        oversized.withColumn("tiles", ceil(col("group_size") / tile_rows))
    )


def match_within(
    df: DataFrame,
    group_cols: Sequence[str],
    condition: Column,
    oversized: DataFrame | None = None,
) -> DataFrame:
    """Self-join on `group_cols` and return the row pairs that satisfy `condition`.

    Right-side non-key columns are prefixed with `other_` in both the condition and the result.
    Groups listed in `oversized` are split into tiles, and each pair of tiles is joined separately.
    """
    value_cols = [name for name in df.columns if name not in group_cols]
    left = right = df
    join_keys = list(group_cols)
    if oversized is not None and not oversized.isEmpty():
        with_tiles = skew_join(
            df, oversized.select(*group_cols, "tiles"), group_cols, "left"
        )
        num_tiles = coalesce("tiles", lit(1))
        tile = pmod(xxhash64(*value_cols), num_tiles)
        all_tiles = explode(sequence(lit(0), num_tiles - 1))
        left = with_tiles.select(
            *df.columns, tile.alias("_tile"), all_tiles.alias("_other_tile")
        )
        right = with_tiles.select(
            *df.columns, all_tiles.alias("_tile"), tile.alias("_other_tile")
        )
        join_keys += ["_tile", "_other_tile"]
    num_partitions = cpu_bound_partitions(df)
    prefixed = right.repartition(num_partitions, *join_keys).withColumnsRenamed(
        {c: f"other_{c}" for c in value_cols}
    )
    joined = left.repartition(num_partitions, *join_keys).join(
        prefixed.hint("merge"), join_keys
    )
    return joined.where(condition).drop("_tile", "_other_tile")
