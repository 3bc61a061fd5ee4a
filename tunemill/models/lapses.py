"""Predict churn: which recently active listeners will have no plays in the next two weeks.

The model is trained on a snapshot from two weeks earlier, for which outcomes are already known.
"""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, log1p, when

from tunemill.models.common import build_feature_stages, report_metrics, add_prior_rows
from tunemill.plans.history import dated_plays, filter_date_range
from tunemill.scratch import materialize, scratch_path, write_table
from tunemill.sources.tables import read_table

RECENT_DAYS, SILENT_DAYS = 28, 14
FEATURE_RANGES = {
    "idle_days": (0, RECENT_DAYS),
    "log_idle_days": (0, 4),
    "log_active_days": (0, 4),
    "log_missed_days": (0, 4),
    "log_plays": (0, 10),
    "active_last_week": (0, 7),
}


def build_listener_features(daily_counts: DataFrame, as_of: date) -> DataFrame:
    """Compute the `FEATURE_RANGES` columns and `lapsed` for listeners recently active at `as_of`.

    `daily_counts` holds the play `count` per `listener` and `play_day`.
    """
    days_ago = datediff(lit(as_of), "play_day")
    lookback_days = when(days_ago >= 0, days_ago)
    idle_days = F.min(lookback_days)
    active_days = count(lookback_days)
    # Expected number of active days since the last play, at the listener's previous activity rate.
    missed_days = idle_days * active_days / (F.max(lookback_days) - idle_days + 7)
    return (
        daily_counts.where(days_ago.between(-SILENT_DAYS, RECENT_DAYS - 1))
        .groupBy("listener")
        .agg(
            idle_days.alias("idle_days"),
            log1p(idle_days).alias("log_idle_days"),
            log1p(active_days).alias("log_active_days"),
            log1p(missed_days).alias("log_missed_days"),
            log1p(F.sum(when(days_ago >= 0, col("count")))).alias("log_plays"),
            count_if(lookback_days < 7).alias("active_last_week"),
            (F.min(days_ago) >= 0).alias("lapsed"),
        )
        .where(col("idle_days").isNotNull())
        .withColumn("label", col("lapsed").cast("double"))
    )


def _evaluate_scores(scores: DataFrame) -> dict:
    num_listeners, num_lapsed = scores.agg(count("*"), count_if("lapsed")).first()

    def roc_auc(score_col: str) -> float | None:
        df = scores.selectExpr(
            f"double({score_col}) AS rawPrediction", "double(lapsed) AS label"
        )
        return (
            BinaryClassificationEvaluator().evaluate(df)
            if 0 < num_lapsed < num_listeners
            else None
        )

    auc_metrics = {
        "area_under_roc": roc_auc("probability"),
        "baseline_area": roc_auc("idle_days"),
    }
    return {"listeners": num_listeners, "lapsed": num_lapsed, **auc_metrics}


def predict_churn(
    history: DataFrame, output_path: str, as_of: str = "2024-02-18"
) -> DataFrame:
    """Save a churn `model` and write `scores` for listeners active in the four weeks to `as_of`.

    Later plays are used only to derive `lapsed` and to evaluate against an `idle_days` baseline.
    """
    cutoff = date.fromisoformat(as_of)
    horizon = timedelta(SILENT_DAYS)
    filtered_history = filter_date_range(
        history, cutoff - horizon - timedelta(RECENT_DAYS), cutoff + horizon
    )
    daily_counts = materialize(
        dated_plays(filtered_history).groupBy("listener", "play_day").count()
    )
    train_df = materialize(build_listener_features(daily_counts, cutoff - horizon))
    stages = [
        *build_feature_stages(train_df, FEATURE_RANGES),
        LogisticRegression(regParam=1e-2, tol=1e-8),
    ]
    Pipeline(stages=stages).fit(add_prior_rows(train_df, [0.0, 1.0])).save(
        f"{output_path}/model"
    )
    # Reload the model to drop its training summary, which cannot always be serialized to executors.
    scored = PipelineModel.load(f"{output_path}/model").transform(
        build_listener_features(daily_counts, cutoff)
    )
    probability = vector_to_array(col("probability"))[1].alias("probability")
    scores = scored.select("listener", "idle_days", "lapsed", probability)
    scores = write_table(scores, f"{output_path}/scores")
    report_metrics(
        history.sparkSession, output_path, "Lapse model", _evaluate_scores(scores)
    )
    return scores


def listener_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recently active listener's churn probability for the history's last two weeks."""
    history = read_table(spark, data_dir, "listening_history")
    return predict_churn(history, scratch_path(spark, "lapses"))
