"""Tests for LDA inference and log-likelihood, with Spark ML as the likelihood reference."""

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from tunemill.operators import lda


def test_log_likelihood_matches_spark_ml(spark):
    rng = np.random.default_rng(1)
    term_probs = rng.dirichlet(np.ones(3), 40) @ rng.dirichlet(np.full(120, 0.2), 3)
    term_counts = rng.multinomial([1, 2, *rng.integers(5, 900, 38)], term_probs)
    rows = [
        (Vectors.sparse(120, row.nonzero()[0], row[row > 0]),) for row in term_counts
    ]
    features_df = spark.createDataFrame(rows, ["features"])
    model = LDA(k=3, maxIter=2, seed=7, subsamplingRate=1.0, learningOffset=1.0)
    model = model.setDocConcentration([1.0]).fit(features_df)
    expected = model.logLikelihood(features_df)
    assert lda.log_likelihood(model, features_df) == pytest.approx(expected, rel=1e-6)


def test_accelerated_inference_matches_baseline_in_fewer_steps(monkeypatch):
    rng = np.random.default_rng(2)
    original_step = lda._step
    batch_sizes = []
    inputs = (
        rng.gamma(100, 0.01, (10, 800, 12)),
        rng.exponential(8, (10, 800)),
        np.ones(12),
    )

    def spy_step(topic_mixtures, *args):
        batch_sizes.append(len(topic_mixtures))
        return original_step(topic_mixtures, *args)

    monkeypatch.setattr(lda, "_step", spy_step)
    accelerated_params = lda._infer_dirichlet_parameters(*inputs)
    accelerated_steps = sum(batch_sizes)
    monkeypatch.setattr(lda, "LEAPS", 0)
    batch_sizes.clear()
    assert accelerated_params == pytest.approx(
        lda._infer_dirichlet_parameters(*inputs), rel=0.02
    )
    assert accelerated_steps < sum(batch_sizes) / 8
