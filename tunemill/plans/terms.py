"""Statistics on index terms: ASCII case-folded words with surrounding punctuation stripped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    element_at,
    explode,
    inline,
    log,
    shiftright,
    size,
)

from tunemill.functions.columns import evaluated_once
from tunemill.functions.text import terms_of
from tunemill.operators.joins import skew_join
from tunemill.operators.ranking import top_per_group
from tunemill.operators.sequences import with_previous
from tunemill.operators.sizes import materialize_if_large
from tunemill.scratch import materialize
from tunemill.sources.tables import read_in_parallel

KEYWORDS_PER_BOOK = 10
MIN_BIGRAM_OCCURRENCES = 5
# Long books are partitioned into sections of 2^20 bytes.
SECTION_BITS = 20


def count_terms(lines: DataFrame) -> DataFrame:
    """Count the `occurrences` of each `term` per `book_id`."""
    terms = lines.select("book_id", explode(terms_of(col("line_text"))).alias("term"))
    return terms.groupBy("book_id", "term").agg(count("*").alias("occurrences"))


def find_keywords(lines: DataFrame, top_n: int = KEYWORDS_PER_BOOK) -> DataFrame:
    """Return each book's top terms by TF-IDF, excluding terms that appear in every book."""
    counts = materialize(count_terms(lines))
    num_books = counts.agg(count_distinct("book_id")).first()[0]
    doc_freq = counts.groupBy("term").agg(count("*").alias("books"))
    candidates = materialize_if_large(doc_freq.where(col("books") < num_books))
    tf_idf = col("occurrences") * log(num_books / col("books"))
    scored = skew_join(counts, candidates, ["term"]).withColumn("score", tf_idf)
    top_terms = top_per_group(
        scored, ["book_id"], [F.round("score", 6).desc(), "term"], top_n
    )
    return top_terms.select("book_id", "place", "term", "occurrences", "books", "score")


def extract_bigrams(lines: DataFrame) -> DataFrame:
    """Extract each book's bigrams, including those spanning line breaks and blank lines.

    Bigrams within a line are built map-side; only each line's first and last terms are shuffled.
    """
    terms = col("terms")
    tokenized = lines.withColumn("terms", evaluated_once(terms_of(col("line_text"))))
    tokenized = tokenized.where(size(terms) > 0)
    shifted = [F.slice(terms, start, size(terms) - 1) for start in (1, 2)]
    within_line = tokenized.select(
        "book_id", inline(arrays_zip(*shifted)).alias("first_term", "second_term")
    )
    boundary_terms = tokenized.select(
        "book_id",
        "byte_offset",
        terms[0].alias("first"),
        element_at(terms, -1).alias("last"),
    )
    section = shiftright("byte_offset", SECTION_BITS)
    cross_line = with_previous(
        boundary_terms, ["book_id"], ["byte_offset"], section, ["last"]
    )
    return within_line.union(
        cross_line.select("book_id", "previous.last", "first").dropna()
    )


def score_bigrams(
    lines: DataFrame, min_occurrences: int = MIN_BIGRAM_OCCURRENCES
) -> DataFrame:
    """Score frequent bigrams by `lift`: observed count over the count expected by chance."""
    term_cols = ["first_term", "second_term"]
    counts = materialize(
        extract_bigrams(lines)
        .groupBy(*term_cols)
        .agg(count("*").alias("occurrences"), count_distinct("book_id").alias("books"))
    )
    total = F.sum("occurrences").cast("double")
    frequent = counts.where(col("occurrences") >= min_occurrences)
    for key in term_cols:
        frequent = skew_join(
            frequent,
            materialize_if_large(counts.groupBy(key).agg(total.alias(f"by_{key}"))),
            [key],
        )
    marginal_product = col("by_first_term") * col("by_second_term")
    lift = col("occurrences") * counts.agg(total).scalar() / marginal_product
    return frequent.select(*term_cols, "occurrences", "books", lift.alias("lift"))


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms of each book by TF-IDF."""
    return find_keywords(read_in_parallel(spark, data_dir, "book_lines"))


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams that occur at least five times across all books."""
    return score_bigrams(read_in_parallel(spark, data_dir, "book_lines"))
