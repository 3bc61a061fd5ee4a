"""Song co-occurrence, frequent itemsets and listener similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, size, sqrt, struct

from tunemill.operators.baskets import Baskets
from tunemill.operators.minhash import BAND_WIDTH, similar_sets
from tunemill.operators.ranking import top_per_group
from tunemill.schemas import LISTENER_HOUR_KEY
from tunemill.sources.tables import read_table


def find_cooccurring_songs(
    history: DataFrame, min_support: int = 3, top_n: int = 10
) -> DataFrame:
    """Return each song's top co-occurring songs by cosine similarity over listener-hour baskets."""
    pairs = Baskets(history, LISTENER_HOUR_KEY, "song", min_support).frequent_pairs()
    left, right = col("item"), col("other_item")
    directions = [
        struct(source["name"].alias("song"), target["name"].alias("other_song"))
        for source, target in ((left, right), (right, left))
    ]
    scored = pairs.select(
        inline(array(*directions)),
        col("baskets").alias("together"),
        (col("baskets") / sqrt(left.baskets.cast("double") * right.baskets)).alias(
            "similarity"
        ),
    )
    ranked = top_per_group(
        scored, ["song"], [F.round("similarity", 9).desc(), "other_song"], top_n
    )
    return ranked.select("song", "place", "other_song", "together", "similarity")


def find_frequent_song_sets(
    history: DataFrame, min_support: int = 10, min_size: int = 3, max_size: int = 5
) -> DataFrame:
    """Return the song sets that occur in at least `min_support` listener-day baskets."""
    baskets = Baskets(history, ["listener", "play_date"], "song", min_support)
    return baskets.frequent_sets(min_size, max_size).select(
        col("names").alias("song_set"), size("names").alias("set_size"), "baskets"
    )


def lookalike_listeners(
    history: DataFrame,
    min_similarity: float = 0.5,
    min_songs: int = 10,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Find listener pairs whose song sets have a Jaccard similarity of at least `min_similarity`.

    A few pairs may be missed, but there are no false positives.
    """
    listener_songs = (
        history.select("listener", "song").dropna().toDF("set_id", "element")
    )
    pairs = similar_sets(
        listener_songs, min_similarity, min_songs, band_width=band_width
    )
    return pairs.toDF("listener_a", "listener_b", "shared_songs", "similarity")


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's top ten related songs, based on co-occurrence within a listener-hour."""
    return find_cooccurring_songs(read_table(spark, data_dir, "listening_history"))


def frequent_song_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playlist seeds: sets of three to five songs often played in the same listener-day."""
    return find_frequent_song_sets(read_table(spark, data_dir, "listening_history"))


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listeners who play nearly the same songs, such as households or linked accounts."""
    return lookalike_listeners(read_table(spark, data_dir, "listening_history"))
