"""Append-only Parquet tables with exactly-once writes of streaming micro-batches."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tunemill import files
from tunemill.schemas import to_ddl


class Batch(NamedTuple):
    """Identifier of a stream's micro-batch. Spark replays a batch if its write did not finish."""

    stream: str
    number: int


class BatchTable:
    """A Parquet table with one subdirectory per batch, compatible with any Parquet reader.

    Each batch is written to a staging directory that readers ignore, then committed by renaming.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = columns

    def _folder(self, batch: Batch) -> str:
        return f"{self.path}/batch={batch.stream}-{batch.number:010d}"

    def holds(self, batch: Batch) -> bool:
        """Return whether the batch has already been committed."""
        return files.exists(self.spark, self._folder(batch))

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Cast `df` to the table's schema and append it, unless the batch is already committed."""
        if not self.holds(batch):
            casts = [
                f"CAST(`{name}` AS {data_type})"
                for name, data_type in self.columns.items()
            ]
            with files.new_folder(self.spark, self.path, "_draft") as staging_dir:
                df.selectExpr(*casts).write.parquet(staging_dir)
                files.rename(self.spark, staging_dir, self._folder(batch))

    def read(self) -> DataFrame:
        """Read all committed batches, returning an empty DataFrame if there are none."""
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return self.spark.read.schema(to_ddl(self.columns)).parquet(
            *paths, recursiveFileLookup=True
        )
