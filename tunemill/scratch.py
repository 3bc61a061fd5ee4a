"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

import tempfile
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tunemill import files
from tunemill.session import temporary_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Without this, a materialized table's shuffle files fill the disks until garbage collection runs.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


@cache
def _working_folder(spark: SparkSession, parent: str) -> str:
    return files.make_temporary_folder(spark, parent)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Its contents last until the program exits."""
    return f"{_working_folder(spark, shared_folder(spark))}/{prefix}-{files.unique_suffix()}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet directory and return a DataFrame that reads it back."""
    with temporary_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into a temporary Parquet table, truncating its lineage.

    Unlike a checkpoint, a Parquet table has accurate size statistics for join planning and
    supports column pruning.
    """
    return write_table(df, scratch_path(df.sparkSession, "rows"))
