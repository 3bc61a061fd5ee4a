"""Write valid rows to a typed table and quarantine invalid rows with their rejection reason."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tunemill import files

OK = "ok"


class ValidationResult(NamedTuple):
    """The accepted and quarantined tables written by a validation run."""

    accepted: DataFrame
    quarantined: DataFrame

    def with_verdicts(self) -> DataFrame:
        """Union both tables with a `verdict` for every row, filling missing columns with null."""
        accepted_df = self.accepted.withColumn("verdict", lit(OK))
        return accepted_df.unionByName(self.quarantined, allowMissingColumns=True)


def write_validated_rows(
    df: DataFrame,
    key_columns: Sequence[str],
    typed_columns: Sequence[str],
    raw_column: str,
    path: str,
) -> ValidationResult:
    """Sort rows by their `verdict` into `path/status=accepted` and `path/status=quarantined`.

    Both keep the `address` columns. Accepted rows add the `typed` ones, quarantined rows the
    verdict and their `raw` input. One write makes both, so the input is parsed once.
    """
    spark = df.sparkSession
    is_valid = col("verdict") == OK
    df.select(
        *key_columns,
        *[when(is_valid, col(name)).alias(name) for name in typed_columns],
        *[when(~is_valid, col(name)).alias(name) for name in ("verdict", raw_column)],
        when(is_valid, "accepted").otherwise("quarantined").alias("status"),
    ).write.partitionBy("status").parquet(path)

    def read_partition(status: str, columns: Sequence[str]) -> DataFrame:
        folder = f"{path}/status={status}"
        folders = [folder] if files.exists(spark, folder) else []
        return spark.read.schema(df.select(*key_columns, *columns).schema).parquet(
            *folders
        )

    return ValidationResult(
        read_partition("accepted", typed_columns),
        read_partition("quarantined", ["verdict", raw_column]),
    )
