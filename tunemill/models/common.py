"""Shared model utilities for numeric feature preprocessing and metrics reporting."""

import json
from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tunemill import files

Ranges = Mapping[str, tuple[float, float]]


def build_feature_stages(
    train_df: DataFrame, ranges: Ranges, powers: Sequence[int] = (1,)
) -> list[Transformer]:
    """Build pipeline stages that impute the columns in `ranges` and assemble a `features` vector.

    Each feature is clipped to its range, scaled by the range width and centred on the training
    mean. Null and non-finite values are imputed with zero, the mean after centring. Features that
    are constant in training are zeroed too, as their weights would be fitted to rounding errors.
    """
    scaled_exprs = {
        name: f"if(abs({name}) < double('inf'), least(greatest({name}, {low}D), {high}D), NULL)"
        f" / {high - low}D"
        for name, (low, high) in ranges.items()
    }
    means = train_df.selectExpr(
        *[
            f"if(min({expr}) < max({expr}), avg({expr}), NULL)"
            for expr in scaled_exprs.values()
        ]
    ).first()
    centred_exprs = {
        name: "0D" if mean is None else f"coalesce({expr} - ({mean}D), 0D)"
        for (name, expr), mean in zip(scaled_exprs.items(), means, strict=True)
    }
    feature_exprs = {
        f"input_{name}_{power}": f"pow({expr}, {power})"
        for name, expr in centred_exprs.items()
        for power in powers
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
    ]


def add_prior_rows(train_df: DataFrame, labels: Sequence[float]) -> DataFrame:
    """Append a row with null features per prior label, so a model can be fitted on empty input."""
    prior_df = train_df.sparkSession.range(0, 1, numPartitions=1)
    prior_df = prior_df.select(explode(lit(list(labels))).alias("label"))
    return train_df.unionByName(prior_df, allowMissingColumns=True)


def report_metrics(
    spark: SparkSession, output_path: str, title: str, metrics: Mapping
) -> None:
    """Print a model's metrics and keep them as `metrics.json` in its output folder."""
    metrics_json = json.dumps(metrics)
    files.create_text(spark, f"{output_path}/metrics.json", metrics_json)
    print(f"{title}: {metrics_json}")
