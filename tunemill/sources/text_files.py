"""Text file I/O: line readers, sorted key-value files and small TSV exports."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    monotonically_increasing_id,
    regexp_extract,
    xxhash64,
)

from tunemill import files
from tunemill.functions.times import from_instant
from tunemill.schemas import DELIVERED_LINE_SCHEMA
from tunemill.scratch import materialize

log = logging.getLogger(__name__)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` into a `line_text` column, one row per line."""
    return spark.read.text(path).toDF("line_text")


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `(file, split, serial, delivered_at, line_text)`.

    Large files are read in splits, and `serial` increases within each split. `file` is the file's
    path and `delivered_at` is its modification time.
    """
    return spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        from_instant(col("_metadata.file_modification_time")).alias("delivered_at"),
        col("value").alias("line_text"),
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add `line_no` to materialized `scan_lines` output, using cumulative split line counts."""
    cumulative_lines = F.sum("lines").over(Window.partitionBy("file").orderBy("split"))
    split_offsets = materialize(
        lines.groupBy("file", "split")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select("file", "split", (cumulative_lines - col("last_serial")).alias("shift"))
    )
    joined = lines.join(split_offsets, ["file", "split"])
    return joined.withColumn("line_no", col("serial") + col("shift")).drop("shift")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `(file, delivered_at, line_text, line_no)`."""
    return with_line_numbers(materialize(scan_lines(spark, path))).drop(
        "split", "serial"
    )


def read_delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines, replacing the file path with its hash, `file_id`."""
    lines = read_numbered_lines(spark, path)
    return lines.withColumn("file_id", xxhash64("file")).select(*DELIVERED_LINE_SCHEMA)


def validate_output_path(
    spark: SparkSession, input_path: str, output_path: str, overwrite: bool
) -> None:
    """Fail fast if `output_path` is not a valid destination.

    An existing directory requires `overwrite` and must not contain the input.
    """
    if not files.exists(spark, output_path):
        return
    if not overwrite:
        raise FileExistsError(
            f"{output_path} exists; ask to replace it or choose another folder"
        )
    output_dir = files.qualify_path(spark, output_path).rstrip("/") + "/"
    if (files.qualify_path(spark, input_path) + "/").startswith(output_dir):
        raise ValueError(f"{output_path} holds the input and cannot be replaced")


def write_key_values(
    pairs: DataFrame,
    order_by: Sequence[Column | str],
    path: str,
    overwrite: bool = False,
) -> None:
    """Write the first two columns as `key<TAB>value` lines, globally sorted across part files.

    With `overwrite`, the output is staged and swapped in only once complete, so a failed write
    leaves the existing output intact. The old directory is kept as `<path>.replaced-<id>`.
    """
    spark = pairs.sparkSession
    key, value = pairs.columns[:2]
    lines = pairs.orderBy(*order_by).select(concat_ws("\t", key, value))
    if not (overwrite and files.exists(spark, path)):
        lines.write.text(path)
        return
    output_dir = files.qualify_path(spark, path)
    run_id = files.unique_suffix()
    staging_dir = f"{output_dir}.draft-{run_id}"
    backup_dir = f"{output_dir}.replaced-{run_id}"
    lines.write.text(staging_dir)
    files.rename(spark, output_dir, backup_dir)
    files.rename(spark, staging_dir, output_dir)
    log.info("the earlier output is now at %s", backup_dir)


def read_key_values(
    spark: SparkSession, path: str, key_pattern: str = r"[^\t]*"
) -> DataFrame:
    """Read `key<TAB>value` lines. Keys that may contain tabs need a custom `key_pattern`."""
    line_pattern = rf"(?s)\A({key_pattern})\t(.*)"
    return spark.read.text(path).select(
        regexp_extract("value", line_pattern, 1).alias("key"),
        regexp_extract("value", line_pattern, 2).alias("value"),
    )


def export_text(
    df: DataFrame, order_by: Sequence[Column | str], path: str | None
) -> DataFrame:
    """Sort a small DataFrame and, if `path` is set, write it as one TSV file with a header."""
    sorted_df = materialize(df).coalesce(1).sortWithinPartitions(*order_by)
    if path is not None:
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        sorted_df.write.csv(
            path, sep="\t", header=True, escape='"', **whitespace_options
        )
    return sorted_df
