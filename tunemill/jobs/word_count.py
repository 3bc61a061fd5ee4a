"""Full and incremental word counts over a directory of text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tunemill.plans.words import count_words
from tunemill.sources.batch_table import Batch
from tunemill.sources.feed import stream_text_files
from tunemill.sources.keyed_table import KeyedTable, TableLayout
from tunemill.sources.text_files import (
    validate_output_path,
    read_key_values,
    read_lines,
    write_key_values,
)
from tunemill.streaming.runner import DRAIN, run_stream

COUNTS_LAYOUT = TableLayout(
    {"word": "string", "occurrences": "bigint", "added": "bigint"}, key=["word"]
)


def run_word_count(
    spark: SparkSession, input_path: str, output_path: str, replace: bool = False
) -> DataFrame:
    """Write `word<TAB>count` lines sorted in byte order, then read them back."""
    validate_output_path(spark, input_path, output_path, replace)
    write_key_values(
        count_words(read_lines(spark, input_path)), ["word"], output_path, replace
    )
    return read_key_values(spark, output_path).select(
        col("key").alias("word"), col("value").cast("bigint").alias("occurrences")
    )


def update_word_counts(
    spark: SparkSession, input_path: str, table_path: str, checkpoint_path: str
) -> DataFrame:
    """Update the stored word counts from unprocessed files and return the updated counts.

    `added` is the increment contributed by the latest batch of files. A run with no new files
    is a no-op.
    """
    table = KeyedTable.create(spark, table_path, COUNTS_LAYOUT)

    def merge_batch(lines: DataFrame, batch: Batch) -> None:
        batch_counts = count_words(lines).withColumn("added", col("occurrences"))
        combined = table.read().withColumn("added", lit(0)).unionByName(batch_counts)
        sum_exprs = [F.sum(name).alias(name) for name in ("occurrences", "added")]
        table.replace(combined.groupBy("word").agg(*sum_exprs), batch)

    run_stream(
        stream_text_files(spark, input_path), merge_batch, checkpoint_path, DRAIN
    )
    return table.read()
