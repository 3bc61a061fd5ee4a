"""Word counts over raw tokens, preserving case and punctuation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    row_number,
    spark_partition_id,
)

from tunemill.functions.sketches import distinct_sketch
from tunemill.functions.text import lines_of, words_of
from tunemill.operators.ranking import running_totals
from tunemill.scratch import materialize
from tunemill.sources.tables import read_in_parallel

PREVIEW_WORDS = 100
FREQUENT_ONE_IN = 1000
# Frequent-items sketches are merged in this many groups before the final merge.
SKETCH_GROUPS = 256


def split_words(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode `line_text` into one row per `word`, retaining `keep_cols`."""
    return lines.select(*keep_cols, explode(words_of(col("line_text"))).alias("word"))


def count_words(lines: DataFrame, *keys: str) -> DataFrame:
    """Count the `occurrences` of each word, grouped by `keys`. A blank line counts as a word."""
    return (
        split_words(lines, *keys)
        .groupBy(*keys, "word")
        .agg(count("*").alias("occurrences"))
    )


def preview_word_counts(counts: DataFrame, limit: int = PREVIEW_WORDS) -> DataFrame:
    """Return the first `limit` counts in word order, avoiding a full sort."""
    rank = row_number().over(Window.orderBy("word"))
    return (
        counts.orderBy("word")
        .limit(limit)
        .select(rank.alias("place"), "word", "occurrences")
    )


def count_document_words(documents: DataFrame) -> DataFrame:
    """Count words per `lang`, splitting each document into lines as a text file reader would."""
    lines = documents.select("lang", explode(lines_of(col("text"))).alias("line_text"))
    return count_words(lines, "lang")


def rank_vocabulary(lines: DataFrame) -> DataFrame:
    """Compute each word's frequency rank (`place`) and the cumulative share of text covered."""
    counts = materialize(count_words(lines).where(col("word") != ""))
    totals = {"place": lit(1), "covered": col("occurrences")}
    coverage = col("covered") / counts.agg(F.sum("occurrences")).scalar()
    ranked = running_totals(counts, [desc("occurrences"), "word"], totals)
    return ranked.select("word", "occurrences", "place", coverage.alias("coverage"))


def estimate_vocabulary(lines: DataFrame) -> DataFrame:
    """Estimate distinct words per book, and for the corpus by merging the books' HLL sketches."""
    book_sketches = (
        split_words(lines, "book_id")
        .where(col("word") != "")
        .groupBy("book_id")
        .agg(count("*").alias("total_words"), distinct_sketch("word").alias("sketch"))
    )
    corpus_sketch = book_sketches.agg(
        coalesce(F.sum("total_words"), lit(0)).alias("total_words"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return (
        book_sketches.withColumn("grain", lit("book"))
        .unionByName(
            corpus_sketch.withColumn("grain", lit("all")), allowMissingColumns=True
        )
        .withColumn("distinct_words", hll_sketch_estimate("sketch"))
        .select("grain", "book_id", "total_words", "distinct_words")
    )


def estimate_frequent_words(
    lines: DataFrame, inverse_support: int = FREQUENT_ONE_IN
) -> DataFrame:
    """Estimate the words with a relative frequency of at least `1 / inverse_support`.

    Each task keeps a fixed-size frequent-items sketch to avoid shuffling the vocabulary. Counts
    are never underestimated, and overestimated by less than a fifth of the threshold count.
    """
    capacity = 20 * inverse_support
    top_k = 2 * inverse_support
    sketches = (
        split_words(lines)
        .where(col("word") != "")
        .withColumn("task_group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("task_group")
        .agg(
            count("*").alias("words"),
            expr(f"approx_top_k_accumulate(word, {capacity})").alias("summary"),
        )
    )
    top_words = expr(
        f"approx_top_k_estimate(approx_top_k_combine(summary, {capacity}), {top_k})"
    )
    # Spark cannot combine zero sketches, so group by a constant to return no rows on empty input.
    return (
        sketches.groupBy(lit(True))
        .agg(F.sum("words").alias("total_words"), top_words.alias("leaders"))
        .select(inline("leaders").alias("word", "estimate"), "total_words")
        .where(col("estimate") * inverse_support >= col("total_words"))
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all books."""
    return count_words(read_in_parallel(spark, data_dir, "book_lines"))


def word_count_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the books' word counts: the first 100 words in byte order."""
    return preview_word_counts(word_count(spark, data_dir))


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents, by language."""
    return count_document_words(read_in_parallel(spark, data_dir, "documents"))


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the books' full vocabulary by frequency, with cumulative text coverage."""
    return rank_vocabulary(read_in_parallel(spark, data_dir, "book_lines"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size per book and across all books."""
    return estimate_vocabulary(read_in_parallel(spark, data_dir, "book_lines"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up at least 0.1% of the books, with estimated counts."""
    return estimate_frequent_words(read_in_parallel(spark, data_dir, "book_lines"))
