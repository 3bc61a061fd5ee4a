"""Skew-resistant window operations over each key's ordered rows.

A standard window sends all rows of a key to one task. These operators first work within *blocks*,
short ranges of a key's rows such as one minute, and then combine the blocks using only their
boundary rows. `block` must be non-decreasing in the sort order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lag, lead, lit, struct, when

from tunemill.functions.times import minutes, time_slot
from tunemill.operators.joins import skew_join


def _boundary_partition_key(is_boundary: Column) -> Column:
    """Return null for boundary rows, so they share one partition per key, and `_block` otherwise."""
    return when(~is_boundary, col("_block"))


def _with_lagged(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    block: Column,
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Lag `columns` within each block, then fill in each block's first row from boundary rows."""
    lagged = lag(struct(*columns))
    block_window = Window.partitionBy("_block", *keys).orderBy(*order_by)
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(*order_by)
    return (
        df.withColumn("_block", block)
        .withColumns(
            {
                output_col: lagged.over(block_window),
                "_more": lead(lit(True)).over(block_window),
            }
        )
        .withColumn(
            "_lane",
            _boundary_partition_key(col(output_col).isNull() | col("_more").isNull()),
        )
        .withColumn(output_col, coalesce(output_col, lagged.over(boundary_window)))
        .drop("_block", "_more", "_lane")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the preceding row (null on a key's first row)."""
    return _with_lagged(
        df, keys, [asc(name) for name in order_by], block, columns, "previous"
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add `next`, a struct of `columns` from the following row (null on a key's last row)."""
    return _with_lagged(
        df, keys, [desc(name) for name in order_by], block, columns, "next"
    )


def with_session_start(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_minutes: int
) -> DataFrame:
    """Add `session_start`, starting a new session when a key is inactive for over `gap_minutes`.

    Blocks are as long as the gap, so a block's rows share a session and only its first and last
    timestamps are needed. The input is read twice; materialize it first if it is expensive.
    """
    block_keys = [*keys, "_block"]
    df = df.withColumn("_block", time_slot(col(time_col), 60 * gap_minutes))
    key_window = Window.partitionBy(*keys).orderBy("_block")
    gap = col("first") - lag("last").over(key_window)
    start = when(gap.isNull() | (gap > minutes(gap_minutes)), col("first"))
    sessions = (
        df.groupBy(*block_keys)
        .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
        .withColumn("start", start)
        .select(*block_keys, F.max("start").over(key_window).alias("session_start"))
    )
    return skew_join(df, sessions, block_keys).drop("_block")


def _merge_adjacent_segments(
    segments: DataFrame, window: WindowSpec, continues_run: Column
) -> DataFrame:
    """Merge consecutive segments of a run, keeping the last row with the total `run_length`.

    `_start` and `_end` are the run's cumulative offsets within the window partition. `_goes_on` is
    null on the partition's last row.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    start = when(~col("_continues"), col("_end") - col("run_length"))
    return (
        segments.withColumns(
            {
                "_continues": continues_run,
                "_end": F.sum("run_length").over(running_window),
            }
        )
        .withColumns(
            {
                "_start": F.max(start).over(running_window),
                "_goes_on": lead("_continues").over(window),
            }
        )
        .where(~col("_goes_on").eqNullSafe(True))
        .withColumn("run_length", col("_end") - col("_start"))
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    value_col: str,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null `value_col` into the last one.

    Input rows need a positive `run_length`, which is 1 unless the row represents an already
    collapsed run. The output `run_length` is the sum over the run.
    """
    block_window = Window.partitionBy("_block", *keys).orderBy(*order_by)
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(*order_by)

    def equals_previous(window: WindowSpec) -> Column:
        return lag(value_col).over(window).eqNullSafe(col(value_col))

    segments = (
        _merge_adjacent_segments(
            df.withColumn("_block", block), block_window, equals_previous(block_window)
        )
        .withColumn("_opens_block", col("_start") == 0)
        .withColumn(
            "_lane",
            _boundary_partition_key(col("_opens_block") | col("_goes_on").isNull()),
        )
    )
    runs = _merge_adjacent_segments(
        segments,
        boundary_window,
        col("_opens_block") & equals_previous(boundary_window),
    )
    return runs.select(*df.columns)
