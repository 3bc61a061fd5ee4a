"""Song recommendations based on what similar listeners play.

Each listener's play counts are factorised into a latent vector, and the vectors are clustered at
several granularities. A listener belongs to one cluster (`circle`) per granularity, plus the global
cluster. Each cluster ranks songs by the share of its members who play them, and a song's score for
a listener is its highest share across their clusters. The cost scales with the number of plays
rather than quadratically with a listener's history, and the results are exact for that score: for a
listener who has played n songs, the top k unplayed songs are within the first n + k of a ranking.
"""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    format_string,
    least,
    lit,
    log1p,
    sequence,
    when,
)

from tunemill.models.common import report_metrics
from tunemill.operators.joins import skew_join
from tunemill.operators.ranking import running_totals, top_per_group
from tunemill.operators.sizes import cpu_bound_partitions
from tunemill.plans.history import dated_song_plays
from tunemill.scratch import materialize, scratch_path, write_table
from tunemill.sources.tables import read_table

RECOMMENDATIONS_PER_LISTENER = 10
ALS_RANK = 16
CLUSTER_COUNTS = (16, 64)
NUM_BLOCKS = 4
GLOBAL_CLUSTER = "everyone"
# Smoothing term added to the cluster size to down-weight scores from very small clusters.
PRIOR_MEMBERS = 5
# For listeners with a long history, the ranking range to scan is split into chunks of this size.
POSITIONS_PER_PARTITION = 1024
LISTENER_SONG_KEY = ["listener", "song"]


def _fit_listener_factors(play_counts: DataFrame, blocks: int) -> DataFrame:
    """Fit ALS and return each `listener`'s L2-normalized factor vector as `taste`."""
    ratings = play_counts.withColumn("rating", log1p("plays"))
    id_mappings = {}
    for key_col, id_col in (("listener", "user"), ("song", "item")):
        keys = play_counts.select(key_col).distinct()
        id_mappings[key_col] = materialize(
            running_totals(keys, [key_col], {id_col: lit(1)})
        )
        ratings = skew_join(ratings, id_mappings[key_col], [key_col])
    als = ALS(
        rank=ALS_RANK, implicitPrefs=True, alpha=10, regParam=1, maxIter=6, seed=1
    )
    factors = als.setNumBlocks(blocks).fit(ratings).userFactors
    vectors = factors.select(col("id").alias("user"), array_to_vector(col("features")))
    normalized = Normalizer(inputCol="factors", outputCol="taste").transform(
        vectors.toDF("user", "factors")
    )
    return materialize(
        normalized.join(id_mappings["listener"], "user").select("listener", "taste")
    )


def cluster_listeners(
    play_counts: DataFrame,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    blocks: int = NUM_BLOCKS,
) -> DataFrame:
    """Assign each listener to the global cluster and to one cluster per k in `cluster_counts`.

    Returns `(listener, circle)` rows. Training runs on `blocks` tasks; allow one for every few
    million rows of `play_counts`.
    """
    clusters = play_counts.select(
        "listener", lit(GLOBAL_CLUSTER).alias("circle")
    ).distinct()
    if play_counts.isEmpty():
        return clusters
    factors = _fit_listener_factors(play_counts, blocks)
    # K-means needs at least k distinct points, and a fixed order for deterministic initialization.
    points = factors.select("taste").distinct()
    points = points.repartition(blocks, "taste").sortWithinPartitions("taste")
    max_k = points.count()
    for k in sorted({min(k, max_k) for k in cluster_counts} - {1}):
        k_means = KMeans(
            k=k, featuresCol="taste", initMode="random", maxIter=10, seed=1
        )
        model = k_means.fit(points)
        cluster_label = format_string(f"%d of {k}", "prediction")
        clusters = clusters.union(
            model.transform(factors).select("listener", cluster_label)
        )
    return clusters


def _rank_songs_per_cluster(
    play_counts: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Rank each cluster's songs by listener count (`players`), with one global `position` index."""
    played = play_counts.select(*LISTENER_SONG_KEY).repartition(
        cpu_bound_partitions(play_counts), *LISTENER_SONG_KEY
    )
    counts = (
        skew_join(played, memberships.drop("depth"), ["listener"])
        .groupBy("circle", "song")
        .agg(count("*").alias("players"))
    )
    # A song with one listener in a cluster scores zero there, and no lower in the global cluster.
    eligible = counts.where((col("players") > 1) | (col("circle") == GLOBAL_CLUSTER))
    return running_totals(
        eligible, ["circle", desc("players"), "song"], {"position": lit(1)}
    )


def unplayed_candidates(
    play_counts: DataFrame, clusters: DataFrame, top_k: int
) -> DataFrame:
    """Return `(listener, song, score, popularity)` candidates that the listener has not played.

    The candidates include each listener's `top_k` songs by both `score` and `popularity`. The
    latter is the song's overall listener count, and is null unless the global cluster proposes it.
    """
    depths = play_counts.groupBy("listener").agg((count("*") + top_k).alias("depth"))
    memberships = materialize(clusters.join(depths, "listener"))
    rankings = materialize(_rank_songs_per_cluster(play_counts, memberships))
    ranges = rankings.groupBy("circle").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    cluster_sizes = memberships.groupBy("circle").agg(count("*").alias("members"))
    chunk_end = least(col("part") + POSITIONS_PER_PARTITION - 1, "last")
    candidate_positions = (
        skew_join(
            memberships, materialize(ranges.join(cluster_sizes, "circle")), ["circle"]
        )
        .withColumn("last", least("last", col("first") + col("depth") - 1))
        .withColumn(
            "part", explode(sequence("first", "last", lit(POSITIONS_PER_PARTITION)))
        )
        .repartition(cpu_bound_partitions(play_counts), "listener", "part")
        .select(
            "listener",
            "members",
            explode(sequence("part", chunk_end)).alias("position"),
        )
    )
    share = (col("players") - 1) / (col("members") + PRIOR_MEMBERS)
    popularity = when(col("circle") == GLOBAL_CLUSTER, col("players"))
    return (
        skew_join(candidate_positions, rankings, ["position"])
        .groupBy(*LISTENER_SONG_KEY)
        .agg(F.max(share).alias("score"), F.max(popularity).alias("popularity"))
        .join(play_counts, LISTENER_SONG_KEY, "left_anti")
    )


def recommend_songs(
    history: DataFrame,
    output_path: str,
    holdout_start: str = "2024-02-26",
    top_k: int = RECOMMENDATIONS_PER_LISTENER,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    blocks: int = NUM_BLOCKS,
) -> DataFrame:
    """Train on plays before `holdout_start` and write `top_k` unplayed songs per listener.

    Held-out plays are only used to count hits for the model and for a popularity baseline.
    The cluster assignments from `cluster_listeners` are also written.
    """
    plays = dated_song_plays(history)
    is_held_out = col("play_day") >= holdout_start
    play_counts = (
        plays.where(~is_held_out)
        .groupBy(*LISTENER_SONG_KEY)
        .agg(count("*").alias("plays"))
    )
    play_counts = materialize(play_counts)
    clusters = write_table(
        cluster_listeners(play_counts, cluster_counts, blocks), f"{output_path}/circles"
    )
    candidates = materialize(unplayed_candidates(play_counts, clusters, top_k))

    def select_top_by(metric: str) -> DataFrame:
        return top_per_group(candidates, ["listener"], [desc(metric), "song"], top_k)

    recommended = select_top_by("score").select("listener", "place", "song", "score")
    recommended = write_table(recommended, f"{output_path}/recommendations")

    predictions = recommended.select(*LISTENER_SONG_KEY, lit(True).alias("is_model"))
    predictions = predictions.union(
        select_top_by("popularity").select(*LISTENER_SONG_KEY, lit(False))
    )
    holdout_plays = plays.where(is_held_out).select(*LISTENER_SONG_KEY).distinct()
    hits = predictions.join(holdout_plays, LISTENER_SONG_KEY, "left_semi").agg(
        count_if("is_model").alias("hits"),
        count_if(~col("is_model")).alias("baseline_hits"),
    )
    report_metrics(
        history.sparkSession, output_path, "Recommendations", hits.first().asDict()
    )
    return recommended


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed songs per listener, holding out the last week of history."""
    history = read_table(spark, data_dir, "listening_history")
    return recommend_songs(history, scratch_path(spark, "recommendations"))
