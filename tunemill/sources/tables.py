"""Readers for the input tables, stored in one folder as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tunemill.operators.sizes import estimated_bytes
from tunemill.schemas import LINE_KEY, MESSAGE_KEY, TABLE_SCHEMAS, to_ddl

ROW_KEYS = {
    "book_lines": ["book_id", "byte_offset"],
    "documents": ["doc_id"],
    "chart_lines": LINE_KEY,
    "songs": ["song_id"],
    "song_lines": LINE_KEY,
    "play_messages": MESSAGE_KEY,
    "listening_history": ["listener", "play_time"],
    "history_requests": ["request_id"],
}
SMALLEST_WORTH_SPREADING = 512 << 10
ROW_GROUP_BYTES = 128 << 20


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files using the declared schema of the named table."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir`."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", name)


def read_in_parallel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table so that expensive per-row work, such as parsing, runs on all cores.

    A Parquet row group is not splittable, so a table smaller than one row group is repartitioned.
    Larger tables already scan in parallel and need no shuffle.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = SMALLEST_WORTH_SPREADING <= estimated_bytes(df) < ROW_GROUP_BYTES
    if is_small and len(df.inputFiles()) < parallelism:
        return df.repartition(parallelism, *ROW_KEYS[name])
    return df
