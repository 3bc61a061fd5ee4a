"""An inverted index mapping terms to the books and lines that contain them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    xxhash64,
)

from tunemill.functions.text import terms_of
from tunemill.plans.terms import SECTION_BITS
from tunemill.scratch import scratch_path
from tunemill.sources.tables import read_in_parallel

NUM_BUCKETS = 16
INDEX_SCHEMA = "term string, book_id bigint, occurrences bigint, line_offsets array<bigint>, shelf bigint"


def _term_bucket(term: Column) -> Column:
    return pmod(xxhash64(term), NUM_BUCKETS)


def build_index(lines: DataFrame, path: str) -> None:
    """Build an inverted index from `(book_id, byte_offset, line_text)` rows and write it to `path`.

    Each row holds a term's postings for one section of a book, which bounds row size regardless of
    book length. The index is partitioned by term hash and sorted by term within each file.
    """
    section = shiftright("byte_offset", SECTION_BITS).alias("section")
    postings = (
        lines.withColumn("term", explode(terms_of(col("line_text"))))
        .groupBy("term", "book_id", section)
        .agg(
            count("*").alias("occurrences"),
            collect_set("byte_offset").alias("line_offsets"),
        )
        .drop("section")
    )
    bucketed = postings.withColumn("shelf", _term_bucket(col("term"))).hint(
        "rebalance", "shelf"
    )
    bucketed.sortWithinPartitions("shelf", "term").write.partitionBy("shelf").parquet(
        path
    )


def read_index(spark: SparkSession, path: str, word: str | None = None) -> DataFrame:
    """Return one row per term and book with all its `line_offsets`, optionally filtered to `word`.

    `word` is normalised the same way as the indexed text. The lookup is pruned to one partition
    and reads only the Parquet pages whose term range includes it.
    """
    postings = spark.read.schema(INDEX_SCHEMA).parquet(path)
    if word is not None:
        term = get(terms_of(lit(word)), 0)
        postings = postings.where(
            (col("shelf") == _term_bucket(term)) & (col("term") == term)
        )
    return postings.groupBy("term", "book_id").agg(
        F.sum("occurrences").alias("occurrences"),
        sort_array(flatten(collect_list("line_offsets"))).alias("line_offsets"),
    )


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index of the books, then read it back."""
    path = scratch_path(spark, "word-index")
    build_index(read_in_parallel(spark, data_dir, "book_lines"), path)
    return read_index(spark, path)
