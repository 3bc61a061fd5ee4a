"""Predict from a track's debut on a country's chart whether it will stay on that chart."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lead,
    row_number,
    try_divide,
)

from tunemill.models.common import build_feature_stages, report_metrics, add_prior_rows
from tunemill.operators.joins import skew_join
from tunemill.operators.sizes import materialize_if_large
from tunemill.plans.chart_days import CHART_KEY
from tunemill.scratch import materialize, scratch_path, write_table
from tunemill.sources.chart_lines import ENTRY_KEY, current_entries
from tunemill.sources.tables import read_in_parallel

# A track is labelled `stayed` if it charts on at least `STAY_DAYS` of its first `WATCHED_DAYS` days.
STAY_DAYS, WATCHED_DAYS = 10, 28
DEBUT_COLUMNS = ["country", "track_id", "debut_date", "stayed"]
NUMERIC_CHART_FIELDS = [
    "danceability",
    "energy",
    "valence",
    "popularity",
    "streams",
    "saves",
]
FEATURE_RANGES = {
    "relative_rank": (0, 1),
    "danceability": (0, 1),
    "energy": (0, 1),
    "valence": (0, 1),
    "popularity": (0, 100),
    "save_rate": (0, 0.2),
}


def find_debuts(chart_lines: DataFrame) -> DataFrame:
    """Return each track's first entry per country, with debut-day features and a `stayed` label."""
    entries = current_entries(chart_lines, NUMERIC_CHART_FIELDS)
    entries = materialize(
        entries.select(*ENTRY_KEY, "daily_rank", *NUMERIC_CHART_FIELDS)
    )
    chart_sizes = entries.groupBy(*CHART_KEY).agg(count("*").alias("depth"))
    window = Window.partitionBy("track_id", "country").orderBy("snapshot_date")
    qualifying_date = lead("snapshot_date", STAY_DAYS - 1).over(window)
    stayed = (datediff(qualifying_date, "snapshot_date") < WATCHED_DAYS).eqNullSafe(
        True
    )
    numbered = entries.withColumns({"stayed": stayed, "day": row_number().over(window)})
    ratios = {
        "relative_rank": col("daily_rank") / col("depth"),
        "save_rate": try_divide("saves", "streams"),
    }
    return (
        skew_join(
            numbered.where("day = 1"), materialize_if_large(chart_sizes), CHART_KEY
        )
        .withColumns(ratios)
        .withColumnRenamed("snapshot_date", "debut_date")
        .select(*DEBUT_COLUMNS, *FEATURE_RANGES)
    )


def fit_model(debuts: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts `stayed` from the features in `FEATURE_RANGES`."""
    training = debuts.withColumn("label", col("stayed").cast("double"))
    regression = LogisticRegression(regParam=1e-2, tol=1e-8)
    pipeline = Pipeline(
        stages=[*build_feature_stages(training, FEATURE_RANGES), regression]
    )
    return pipeline.fit(add_prior_rows(training, [0.0, 1.0]))


def score_debuts(model: PipelineModel, debuts: DataFrame) -> DataFrame:
    """Predict each debut's `probability` of staying, using a fitted or loaded model."""
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(debuts).select(*DEBUT_COLUMNS, probability)


def _evaluate_scores(scores: DataFrame) -> dict:
    num_debuts, num_stayed = scores.agg(count("*"), count_if("stayed")).first()
    labelled = scores.withColumn("label", col("stayed").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(labelled) if 0 < num_stayed < num_debuts else None
    return {"debuts": num_debuts, "stayed": num_stayed, "area_under_roc": auc}


def predict_staying_power(
    chart_lines: DataFrame,
    output_path: str,
    train_before: str = "2023-12-15",
    score_from: str = "2024-01-12",
    score_through: str = "2024-02-11",
) -> DataFrame:
    """Train and save a `model` on early debuts, then write and evaluate `scores` for later ones."""
    if (
        date.fromisoformat(score_from) - date.fromisoformat(train_before)
    ).days < WATCHED_DAYS - 1:
        raise ValueError(
            "the training debuts must be watched to the end before scoring begins"
        )
    debuts = materialize(find_debuts(chart_lines))
    fit_model(debuts.where(col("debut_date") < train_before)).save(
        f"{output_path}/model"
    )
    # Reload the model to drop its training summary, which cannot always be serialized to executors.
    model = PipelineModel.load(f"{output_path}/model")
    holdout = debuts.where(col("debut_date").between(score_from, score_through))
    scores = write_table(score_debuts(model, holdout), f"{output_path}/scores")
    report_metrics(
        chart_lines.sparkSession,
        output_path,
        "Staying power model",
        _evaluate_scores(scores),
    )
    return scores


def chart_staying_power_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent chart debut's predicted probability of staying and its actual outcome."""
    chart_lines = read_in_parallel(spark, data_dir, "chart_lines")
    return predict_staying_power(chart_lines, scratch_path(spark, "staying-power"))
