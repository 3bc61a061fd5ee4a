"""Log-likelihood evaluation for latent Dirichlet allocation (Hoffman, Blei, Bach, 2010).

Spark ML's `logLikelihood` converges slowly on each document's topic mixture, especially while the
topics are still similar. Here each task updates a batch of documents at once and uses extrapolation
to accelerate convergence to the same tolerance.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import LDAModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unwrap_udt

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A topic mixture has converged when one fixed-point update's mean absolute change is at most this.
TOLERANCE = 1e-3
# Maximum SQUAREM extrapolations before falling back to fixed-point updates, which always converge.
LEAPS = 200
BATCH_ENTRIES = 1 << 15


def log_likelihood(model: LDAModel, vectors: DataFrame) -> float:
    """Compute the variational lower bound over `features`, which must be non-empty sparse vectors.

    The model must come from the online optimizer with its default `topicConcentration`.
    """
    topics = model.topicsMatrix().toArray().T
    prior = model.estimatedDocConcentration().toArray()
    # Geometric mean of each term's probability in each topic, plus an epsilon to avoid underflow.
    term_topic_probs = (
        np.ascontiguousarray(np.exp(_dirichlet_expectation(topics)).T) + 1e-100
    )
    broadcast_probs = vectors.sparkSession.sparkContext.broadcast(term_topic_probs)

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for terms, weights in _iter_padded_batches(batches):
            affinities = broadcast_probs.value[terms]
            mixes = _infer_dirichlet_parameters(affinities, weights, prior)
            term_probs = (
                affinities @ np.exp(_dirichlet_expectation(mixes))[..., None]
            )[..., 0]
            bound = np.sum(weights * np.log(term_probs)) - _kl_divergence(mixes, prior)
            yield pa.record_batch([[bound]], names=["bound"])

    docs = vectors.select(unwrap_udt("features").alias("v")).select(
        "v.indices", "v.values"
    )
    try:
        total = (
            docs.mapInArrow(compute_bounds, "bound double")
            .agg(F.sum("bound"))
            .first()[0]
            or 0.0
        )
    finally:
        broadcast_probs.destroy()
    return total - _kl_divergence(topics, np.full(model.vocabSize(), 1 / len(prior)))


def _iter_padded_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket documents by length and yield their terms and weights as zero-padded matrices."""
    for batch in batches:
        lengths = batch["indices"].value_lengths().to_numpy()
        buckets = np.ceil(4 * np.log2(lengths))
        for bucket_rows in (
            np.flatnonzero(buckets == bucket) for bucket in np.unique(buckets)
        ):
            chunk_size = max(BATCH_ENTRIES // lengths[bucket_rows].max(), 1)
            for rows in np.split(
                bucket_rows, range(chunk_size, len(bucket_rows), chunk_size)
            ):
                chunk = batch.take(rows)
                mask = np.arange(lengths[rows].max()) < lengths[rows, None]
                terms = np.zeros(mask.shape, np.int64)
                weights = np.zeros(mask.shape)
                terms[mask] = chunk["indices"].flatten().to_numpy()
                weights[mask] = chunk["values"].flatten().to_numpy()
                yield terms, weights


def _step(
    mixes: np.ndarray, affinities: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Run one fixed-point update of `mixes`: allocate term weights to topics and sum per topic."""
    exp_elog_theta = np.exp(_dirichlet_expectation(mixes))
    term_probs = (exp_elog_theta[:, None] @ affinities)[:, 0]
    return (
        prior
        + exp_elog_theta * (affinities @ (weights / term_probs)[..., None])[..., 0]
    )


def _infer_dirichlet_parameters(
    affinities: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Infer the Dirichlet parameters of each document's topic mixture as a fixed point of `_step`.

    Convergence is accelerated by extrapolating from two updates (Varadhan and Roland's SQUAREM,
    2008). Extrapolation at most halves or doubles each parameter, so no topic collapses to zero.
    """
    affinities = np.ascontiguousarray(affinities.transpose(0, 2, 1))
    result = np.empty((len(weights), len(prior)))
    active = np.arange(len(weights))
    mixes = np.ones_like(result)
    for iteration in count():
        gamma0 = _step(mixes, affinities, weights, prior)
        gamma1 = _step(gamma0, affinities, weights, prior)
        result[active] = mixes = _step(gamma1, affinities, weights, prior)
        is_active = np.abs(mixes - gamma1).mean(axis=1) > TOLERANCE
        if not is_active.any():
            return result
        if not is_active.all():
            arrays = active, affinities, weights, gamma0, gamma1, mixes
            active, affinities, weights, gamma0, gamma1, mixes = (
                arr[is_active] for arr in arrays
            )
        if iteration < LEAPS:
            delta = gamma1 - gamma0
            curvature = mixes - 2 * gamma1 + gamma0
            delta_norm, curvature_norm = np.linalg.norm(
                [delta, curvature], axis=2, keepdims=True
            )
            step = np.maximum(delta_norm / (curvature_norm + 1e-12), 1)
            mixes = np.clip(
                gamma0 + 2 * step * delta + step**2 * curvature, mixes / 2, mixes * 2
            )


def _dirichlet_expectation(parameters: np.ndarray) -> np.ndarray:
    """Return E[log(theta)] for the Dirichlet distribution given by each row of `parameters`."""
    return _digamma(parameters) - _digamma(parameters.sum(axis=-1, keepdims=True))


def _kl_divergence(parameters: np.ndarray, prior: np.ndarray) -> float:
    """Sum the Kullback-Leibler divergence of each row's Dirichlet distribution from `prior`."""
    log_gamma = np.vectorize(math.lgamma)
    log_norm, prior_log_norm = (
        log_gamma(p.sum(-1)) - log_gamma(p).sum(-1) for p in (parameters, prior)
    )
    return np.sum(log_norm - prior_log_norm) + np.sum(
        (parameters - prior) * _dirichlet_expectation(parameters)
    )


def _digamma(x: np.ndarray) -> np.ndarray:
    inv = 1 / (x + 6)
    inv_sq = inv * inv
    series = inv / 2 + inv_sq * (
        1 / 12 - inv_sq * (1 / 120 - inv_sq * (1 / 252 - inv_sq / 240))
    )
    return -np.log(inv) - series - np.sum(1 / np.add.outer(np.arange(6), x), axis=0)
