"""Predict a song's danceability from its other features to impute missing catalog values."""

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    nullif,
    sqrt,
    when,
)

from tunemill.models.common import build_feature_stages, report_metrics, add_prior_rows
from tunemill.scratch import scratch_path, write_table
from tunemill.sources.tables import read_table

FEATURE_RANGES = {
    "energy": (0, 1),
    "musical_key": (0, 11),
    "loudness": (-60, 5),
    "musical_mode": (0, 1),
    "speechiness": (0, 1),
    "acousticness": (0, 1),
    "instrumentalness": (0, 1),
    "liveness": (0, 1),
    "valence": (0, 1),
    "tempo": (30, 250),
    "duration_ms": (10_000, 900_000),
}
ZERO_AS_MISSING_COLUMNS = ["tempo", "duration_ms"]
TEST_RELEASES_FROM = "2023"


def _regression_metrics(predictions: DataFrame) -> dict:
    train_mean = predictions.where(col("subset") == "train").agg(avg("label")).scalar()
    test_df = predictions.where(col("subset") == "test").withColumn(
        "baseline", train_mean
    )

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("label")) ** 2))

    metrics = test_df.agg(
        count("*").alias("test_rows"),
        rmse("predicted").alias("rmse"),
        rmse("baseline").alias("baseline_rmse"),
    )
    return metrics.first().asDict()


def estimate_danceability(
    songs: DataFrame, output_path: str, test_releases_from: str = TEST_RELEASES_FROM
) -> DataFrame:
    """Fit a ridge regression on older releases, and write a prediction for every song.

    Quadratic terms are included because danceability peaks at a moderate tempo. Test RMSE on
    recent releases is reported alongside a baseline that always predicts the training mean.
    """
    subset = (
        when(~col("danceability").between(0, 1).eqNullSafe(True), "missing")
        .when(col("album_release_date") >= test_releases_from, "test")
        .otherwise("train")
    )
    zero_to_null = {name: nullif(name, lit(0)) for name in ZERO_AS_MISSING_COLUMNS}
    label = col("danceability").cast("double").alias("label")
    dataset = songs.withColumns(zero_to_null).select(
        "song_id", subset.alias("subset"), label, *FEATURE_RANGES
    )

    train_df = dataset.where(col("subset") == "train")
    regression = LinearRegression(solver="normal", regParam=1e-3)
    pipeline = Pipeline(
        stages=[
            *build_feature_stages(train_df, FEATURE_RANGES, powers=(1, 2)),
            regression,
        ]
    )
    scored = pipeline.fit(add_prior_rows(train_df, [0.5])).transform(dataset)

    predicted = least(greatest("prediction", lit(0.0)), lit(1.0)).alias("predicted")
    predictions = write_table(
        scored.select("song_id", "subset", predicted, "label"),
        f"{output_path}/predictions",
    )
    report_metrics(
        songs.sparkSession,
        output_path,
        "Danceability model",
        _regression_metrics(predictions),
    )
    return predictions.drop("label")


def danceability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog song's predicted danceability and subset (train, test or missing)."""
    songs = read_table(spark, data_dir, "songs")
    return estimate_danceability(songs, scratch_path(spark, "danceability"))
