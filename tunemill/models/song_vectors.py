"""Song embeddings for radio and related-song features, learned from session co-occurrence.

The co-occurrence matrix is factorised by alternating least squares (ALS). This keeps the vectors
distributed across the cluster, whereas Word2Vec holds all of them in one process.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    inline,
    lit,
    log1p,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tunemill.operators.joins import skew_join
from tunemill.operators.ranking import running_totals
from tunemill.operators.sequences import with_next
from tunemill.plans.listening import minute_received, with_next_play
from tunemill.schemas import MESSAGE_ORDER
from tunemill.scratch import materialize
from tunemill.sources.messages import parse_original_plays
from tunemill.sources.tables import read_table

DIMENSIONS = 16
NUM_BLOCKS = 4


def count_cooccurrences(plays: DataFrame) -> DataFrame:
    """Count how often each `other_song` occurs within two plays before or after each `song`.

    Every song also has a row with a null `other_song`, which holds its play count.
    """
    with_next_songs = with_next(
        with_next_play(plays),
        ["listener"],
        MESSAGE_ORDER,
        minute_received(),
        ["next_song"],
    )
    song = col("song")
    second_song = col("next_song")
    third_song = when(second_song.isNotNull(), col("next.next_song"))

    def make_pair(target: Column, context: Column) -> Column:
        return struct(target.alias("song"), context.alias("other_song"))

    pairs = [make_pair(song, lit(None))]
    for other in (second_song, third_song):
        pairs += [
            when(song != other, make_pair(*pair))
            for pair in ((song, other), (other, song))
        ]
    contexts = with_next_songs.select(inline(array(*pairs))).where(song.isNotNull())
    return contexts.groupBy("song", "other_song").count()


def _l2_normalize(vector: Column, norm: Column) -> Column:
    return transform(vector, lambda x: coalesce(try_divide(x, norm), lit(0.0)))


def learn_song_vectors(
    plays: DataFrame, dimensions: int = DIMENSIONS, blocks: int = NUM_BLOCKS
) -> DataFrame:
    """Train song embeddings and return `(song, plays, contexts, vector)` for every played song.

    Vectors are L2-normalized, so their dot product is their cosine similarity. A song with no
    co-occurrences (`contexts`) gets a zero vector. ALS runs on `blocks` tasks, and that number also
    affects its random initialization; allow one for every few million song pairs.
    """
    counts = materialize(count_cooccurrences(plays))
    is_context = col("other_song").isNotNull()
    totals = counts.groupBy("song").agg(
        F.sum(when(~is_context, col("count"))).alias("plays"),
        F.sum(when(is_context, col("count")).otherwise(0)).alias("contexts"),
    )
    songs = materialize(running_totals(totals, ["song"], {"id": lit(1)}))
    zeros = array_repeat(lit(0.0), dimensions)
    ratings = counts.where(is_context).withColumn("rating", log1p("count"))
    if ratings.isEmpty():
        return songs.select("song", "plays", "contexts", zeros.alias("vector"))

    for key_col, id_col in (("song", "user"), ("other_song", "item")):
        ratings = skew_join(
            ratings, songs.select("song", "id").toDF(key_col, id_col), [key_col]
        )
    als = ALS(
        rank=dimensions, implicitPrefs=True, alpha=20.0, regParam=1.0, maxIter=6, seed=1
    )
    factors = als.setNumBlocks(blocks).fit(ratings).userFactors
    norm_sq = aggregate("features", lit(0.0), lambda acc, x: acc + x * x)
    vector = coalesce(_l2_normalize(col("features"), sqrt(norm_sq)), zeros).alias(
        "vector"
    )
    return songs.join(factors, "id", "left").select("song", "plays", "contexts", vector)


def song_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each song in the play feed; songs played in similar contexts get similar vectors."""
    return learn_song_vectors(
        parse_original_plays(read_table(spark, data_dir, "play_messages"))
    )
