"""Topic modelling for a book corpus using latent Dirichlet allocation (LDA).

Every task holds the topic-term matrix in memory, so terms are hashed into a fixed number of
buckets. No terms or books are dropped: each iteration uses the full corpus, and common terms are
down-weighted by inverse document frequency.
"""

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tunemill.models.common import report_metrics
from tunemill.operators.joins import skew_join
from tunemill.operators.lda import log_likelihood
from tunemill.operators.pairs import match_within
from tunemill.plans.terms import count_terms
from tunemill.scratch import materialize, scratch_path, write_table
from tunemill.session import shuffle_partitions
from tunemill.sources.tables import read_in_parallel

NUM_TOPICS = 12
TERM_BUCKETS = 1 << 16
TOP_TERMS_PER_TOPIC = 8
ITERATIONS = 12
TRIAL_STARTS, TRIAL_ITERATIONS = 3, 2
TOPIC_MIX_SCHEMA = (
    "book_id bigint, topic_mix array<double>, main_topic int, topic_terms array<string>"
)


def _term_weights(
    term_counts: DataFrame, num_books: int, num_buckets: int
) -> DataFrame:
    """Compute each term's hash bucket, document frequency, total count and IDF (`rarity`)."""
    return materialize(
        term_counts.groupBy("term").agg(
            pmod(xxhash64("term"), num_buckets).cast("int").alias("bucket"),
            count("*").alias("books"),
            F.sum("occurrences").alias("total"),
            log((num_books + 1) / count("*")).alias("rarity"),
        )
    )


def _book_vectors(
    term_counts: DataFrame, term_stats: DataFrame, num_buckets: int
) -> DataFrame:
    """Build a sparse TF-IDF vector of size `num_buckets` for each book."""
    spark = term_counts.sparkSession
    entries = sort_array(collect_list(struct("bucket", "weight")))
    # Match VectorUDT's Parquet layout so the structs can be read back as vectors without a UDF.
    vector_struct = struct(
        lit(0), lit(num_buckets), entries["bucket"], entries["weight"]
    )
    vector_type = (
        "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
    )
    path = scratch_path(spark, "book-vectors")
    (
        skew_join(term_counts, term_stats.select("term", "bucket", "rarity"), ["term"])
        .groupBy("book_id", "bucket")
        .agg(F.sum(col("occurrences") * col("rarity")).alias("weight"))
        .repartition(shuffle_partitions(spark), "book_id")
        .groupBy("book_id")
        .agg(vector_struct.cast(vector_type).alias("features"))
        .sortWithinPartitions("book_id")
        .write.parquet(path)
    )
    schema = StructType([term_counts.schema["book_id"]]).add("features", VectorUDT())
    return spark.read.schema(schema).parquet(path)


def _fit_lda(vectors: DataFrame, num_topics: int) -> LDAModel:
    """Fit LDA with the best of several trial seeds, as poor initialisation can merge two topics."""

    def fit(seed: int, iterations: int) -> LDAModel:
        lda = LDA(
            k=num_topics,
            subsamplingRate=1.0,
            learningOffset=1.0,
            docConcentration=[1.0],
        )
        return lda.setSeed(seed).setMaxIter(iterations).fit(vectors)

    scores = [
        log_likelihood(fit(seed, TRIAL_ITERATIONS), vectors)
        for seed in range(TRIAL_STARTS)
    ]
    return fit(scores.index(max(scores)), ITERATIONS)


def _top_terms(model: LDAModel, term_stats: DataFrame) -> DataFrame:
    """Return `(topic, place, term, books)`: the highest TF-IDF term in each top topic bucket."""
    ranked_buckets = posexplode("termIndices").alias("place", "bucket")
    top_buckets = model.describeTopics(TOP_TERMS_PER_TOPIC).select(
        "topic", ranked_buckets
    )
    sort_key = struct(col("total") * col("rarity"), "term")
    return materialize(
        term_stats.join(broadcast(top_buckets), "bucket")
        .groupBy("topic", "place")
        .agg(*[max_by(name, sort_key).alias(name) for name in ("term", "books")])
    )


def _infer_topic_distributions(
    model: LDAModel, vectors: DataFrame, top_terms: DataFrame
) -> DataFrame:
    probs = col("topic_mix")
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    topic_terms = (
        top_terms.groupBy("topic").agg(sorted_terms).toDF("main_topic", "topic_terms")
    )
    return (
        model.transform(vectors)
        .select("book_id", vector_to_array(col("topicDistribution")).alias("topic_mix"))
        .withColumn(
            "main_topic", (array_position(probs, array_max(probs)) - 1).cast("int")
        )
        .join(broadcast(topic_terms), "main_topic", "left")
        .select("book_id", "topic_mix", "main_topic", "topic_terms")
    )


def _coherence(
    term_counts: DataFrame, top_terms: DataFrame, num_books: int
) -> float | None:
    """Return the mean normalised pointwise mutual information (NPMI) of top-term pairs.

    Terms are paired within each topic, and co-occurrence is counted by book. NPMI is 0 for
    independent terms, 1 if they always co-occur and -1 if they never do.
    """
    pair_key = ["topic", "place", "other_place"]
    is_ordered = col("place") < col("other_place")
    book_terms = term_counts.join(broadcast(top_terms), "term").select(
        "book_id", "topic", "place"
    )
    pair_counts = (
        match_within(materialize(book_terms), ["book_id", "topic"], is_ordered)
        .groupBy(*pair_key)
        .count()
    )
    p_joint = col("count") / num_books
    p_independent = (col("books") / num_books) * (col("other_books") / num_books)
    npmi = coalesce(try_divide(log(p_joint / p_independent), -log(p_joint)), lit(0))
    pairs = match_within(top_terms, ["topic"], is_ordered).join(
        pair_counts, pair_key, "left"
    )
    return pairs.agg(avg(when(p_joint > 0, npmi).otherwise(-1))).first()[0]


def learn_topics(
    lines: DataFrame,
    output_path: str,
    num_topics: int = NUM_TOPICS,
    num_buckets: int = TERM_BUCKETS,
) -> DataFrame:
    """Fit LDA and write each book's `topic_mix` (summing to 1), `main_topic` and `topic_terms`.

    All three columns are null for books with no terms. Topic coherence is reported as a metric.
    """
    term_counts = materialize(count_terms(lines))
    num_books = term_counts.select("book_id").distinct().count()
    term_stats = _term_weights(term_counts, num_books, num_buckets)
    vectors = _book_vectors(term_counts, term_stats, num_buckets)
    if num_books:
        model = _fit_lda(vectors, num_topics)
        top_terms = _top_terms(model, term_stats)
        distributions = _infer_topic_distributions(model, vectors, top_terms)
        coherence = _coherence(term_counts, top_terms, num_books)
    else:
        distributions = lines.sparkSession.createDataFrame([], TOPIC_MIX_SCHEMA)
        coherence = None
    all_books = (
        lines.select("book_id").distinct().join(distributions, "book_id", "left")
    )
    result = write_table(all_books, f"{output_path}/mixes")
    metrics = {"books": num_books, "terms": term_stats.count(), "coherence": coherence}
    report_metrics(lines.sparkSession, output_path, "Book topics", metrics)
    return result


def book_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's distribution over 12 topics learned from the corpus term counts."""
    lines = read_in_parallel(spark, data_dir, "book_lines")
    return learn_topics(lines, scratch_path(spark, "topics"))
