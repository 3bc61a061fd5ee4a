"""Song clustering and nearest-neighbour search on audio features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, broadcast, col, lit, sqrt, struct

from tunemill.functions.numbers import is_finite
from tunemill.operators.neighbours import nearest_neighbours
from tunemill.sources.tables import read_table

# These features all range from 0 to 1, so they can be compared without scaling.
SOUND_FEATURES = [
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
]
NUM_MOODS = 8
NUM_NEIGHBOURS = 5


def _songs_with_complete_features(songs: DataFrame) -> DataFrame:
    features = songs.select(
        "song_id", *[col(feature).cast("double") for feature in SOUND_FEATURES]
    )
    return features.where(is_finite(sum(col(feature) for feature in SOUND_FEATURES)))


def cluster_moods(songs: DataFrame, num_clusters: int = NUM_MOODS) -> DataFrame:
    """Return the k-means cluster and distance to centroid for each song with complete features."""
    points = _songs_with_complete_features(songs).withColumn(
        "features", array_to_vector(array(*SOUND_FEATURES))
    )
    if points.isEmpty():
        clustered = points.withColumn("mood", lit(0))
    else:
        k_means = KMeans(
            k=num_clusters, predictionCol="mood", maxIter=60, tol=2e-3, seed=1
        )
        clustered = k_means.fit(points).transform(points)
    means = struct(*[avg(feature).alias(feature) for feature in SOUND_FEATURES])
    centroids = clustered.groupBy("mood").agg(means.alias("centre"))
    distance = sqrt(
        sum((col(feature) - col("centre")[feature]) ** 2 for feature in SOUND_FEATURES)
    )
    # Safe to broadcast: there are at most `num_clusters` centroids.
    with_centroids = clustered.join(broadcast(centroids), "mood")
    return with_centroids.select("song_id", "mood", distance.alias("distance"))


def similar_songs(songs: DataFrame, k: int = NUM_NEIGHBOURS) -> DataFrame:
    """Return `k` approximate nearest neighbours for each song with complete features."""
    points = _songs_with_complete_features(songs).withColumnRenamed("song_id", "id")
    neighbours = nearest_neighbours(points, SOUND_FEATURES, k)
    return neighbours.toDF("song_id", "place", "other_song_id", "distance")


def song_mood_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the catalog into eight moods by audio features."""
    return cluster_moods(read_table(spark, data_dir, "songs"))


def approx_similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each catalog song by audio features."""
    return similar_songs(read_table(spark, data_dir, "songs"))
