"""Pairwise correlations between audio features in the song catalog."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    forall,
    get,
    lit,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tunemill.functions.numbers import is_finite
from tunemill.operators.joins import skew_join
from tunemill.operators.ranking import running_totals
from tunemill.schemas import AUDIO_FEATURES
from tunemill.scratch import materialize
from tunemill.sources.tables import read_table

FEATURES = sorted(AUDIO_FEATURES)


def _with_ranks(feature_values: DataFrame) -> DataFrame:
    """Add the average rank of each `value` within its `feature`, plus a per-feature offset.

    Only distinct values are sorted, in one global order. The offset does not affect correlations.
    """
    keys = ["feature", "value"]
    cumulative = running_totals(
        feature_values.groupBy(*keys).count(), keys, {"last": col("count")}
    )
    rank = (col("last") - (col("count") - 1) / 2).alias("rank")
    return skew_join(feature_values, materialize(cumulative.select(*keys, rank)), keys)


def _correlation(measure: str) -> Column:
    x = col("one")[measure]
    y = col("other")[measure]
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(both_vary, try_divide(covar_pop(x, y), stddev_product))


def correlate_features(songs: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations over songs whose features are all finite.

    A correlation is null if either feature has zero variance.
    """
    values = array(*[col(name).cast("double") + 0.0 for name in FEATURES])
    valid_songs = songs.where(forall(values, is_finite))
    feature_values = valid_songs.select(
        "song_id", posexplode(values).alias("feature", "value")
    )
    measures = sort_array(collect_list(struct("feature", "value", "rank")))
    song_measures = (
        _with_ranks(feature_values).groupBy("song_id").agg(measures.alias("measures"))
    )
    # A placeholder row with null measures keeps every pair in the output even if no song is valid.
    placeholder = songs.sparkSession.range(0, 1, numPartitions=1).toDF("song_id")
    pairs = lit([list(pair) for pair in combinations(range(len(FEATURES)), 2)])
    index_a = col("pair")[0]
    index_b = col("pair")[1]
    return (
        song_measures.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("pair", explode(pairs))
        .select(
            get(lit(FEATURES), index_a).alias("feature_a"),
            get(lit(FEATURES), index_b).alias("feature_b"),
            get("measures", index_a).alias("one"),
            get("measures", index_b).alias("other"),
        )
        .groupBy("feature_a", "feature_b")
        .agg(
            count("one").alias("used_songs"),
            _correlation("value").alias("pearson"),
            _correlation("rank").alias("spearman"),
        )
    )


def song_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Pearson and Spearman correlations for each pair of audio features in the catalog."""
    return correlate_features(read_table(spark, data_dir, "songs"))
