"""Shared classifier training utilities: bounded sampling of labelled texts and gradient descent."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from tunemill.llm.arrays import Lists, lengths_to_offsets
from tunemill.llm.corpus import prepare_text_column
from tunemill.operators.joins import skew_join
from tunemill.scratch import materialize

MAX_EXAMPLES = 4000
MAX_SAMPLE_BYTES = 24 << 20
MAX_TEXT_FRACTION = 0.1


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_SAMPLE_BYTES,
    extra: Column | None = None,
) -> pa.Table:
    """Collect a stratified `(label, text, extra)` sample, capped at `max_examples` and `max_bytes`.

    `labels` has columns `(doc_id, label)`; null ids and labels are ignored. Texts are deduplicated
    per label, and classes are balanced as far as their sizes allow. Selection and order are based
    on a hash of the text, so they are independent of ids and partitioning. Texts are never
    truncated; those larger than `MAX_TEXT_FRACTION` of `max_bytes` are excluded.
    """
    text = prepare_text_column(docs)
    extra = lit(0) if extra is None else extra
    texts = docs.select(
        "doc_id", xxhash64(text).alias("text_key"), text.alias("text"), extra
    )
    texts = texts.toDF("doc_id", "text_key", "text", "extra")
    examples = materialize(
        texts.select("doc_id", "text_key", octet_length("text").alias("bytes"))
        .join(labels.select("doc_id", "label").dropna(), "doc_id")
        .groupBy("label", "text_key", "bytes")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    # Estimate each text's rank within its label when ordered by hash.
    expected_rank = (col("text_key") / 2.0**64 + 0.5) * col("count")
    sort_keys = ["place", "text_key", "label"]
    candidates = (
        skew_join(examples, materialize(examples.groupBy("label").count()), ["label"])
        .where(col("bytes") <= MAX_TEXT_FRACTION * max_bytes)
        .withColumn("place", expected_rank)
        .orderBy(*sort_keys)
        .limit(max_examples)
        .toArrow()
    )
    selected = candidates.filter(
        _within_budget_mask(candidates["bytes"].to_pylist(), max_bytes)
    )
    sample = (
        texts.join(
            broadcast(docs.sparkSession.createDataFrame(selected)),
            ["doc_id", "text_key"],
        )
        .groupBy(*sort_keys)
        .agg(F.min("text").alias("text"), F.min("extra").alias("extra"))
    )
    return (
        sample.toArrow()
        .sort_by([(name, "ascending") for name in sort_keys])
        .drop(sort_keys[:2])
    )


def _within_budget_mask(sizes: Iterable[int], budget: int) -> pa.Array:
    mask = []
    for size in sizes:
        mask.append(size <= budget)
        budget -= size * mask[-1]
    return pa.array(mask, pa.bool_())


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix holding the feature indices and values of each example."""

    features: Lists
    values: np.ndarray

    @classmethod
    def counting(cls, parts: Sequence[Lists]) -> "SparseRows":
        """Count feature occurrences per example across several feature lists."""
        keys = np.concatenate([part.owners() << 32 | part.values for part in parts])
        keys, counts = np.unique(keys, return_counts=True)
        offsets = np.searchsorted(keys >> 32, np.arange(len(parts[0].offsets)))
        return cls(Lists(keys.astype(np.int32), offsets), counts.astype(np.float32))

    @classmethod
    def stacked(cls, parts: Sequence["SparseRows"]) -> "SparseRows":
        """Concatenate the rows of all parts, preserving order."""
        if not parts:
            return cls(
                Lists(np.empty(0, np.int32), np.zeros(1, np.int64)),
                np.empty(0, np.float32),
            )
        features = np.concatenate([part.features.values for part in parts])
        lengths = np.concatenate([part.features.lengths for part in parts])
        values = np.concatenate([part.values for part in parts])
        return cls(Lists(features, lengths_to_offsets(lengths)), values)

    def shares(self) -> "SparseRows":
        """Normalise each row to sum to 1."""
        row_sums = np.repeat(self.features.reduce(self.values), self.features.lengths)
        return SparseRows(self.features, self.values / row_sums)

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Filter entries by a boolean mask, preserving all rows."""
        return SparseRows(self.features.where(mask), self.values[mask])

    def extended(self, features: np.ndarray, values: np.ndarray) -> "SparseRows":
        """Append features to each example; both arrays must have one row per example."""
        positions = np.repeat(self.features.offsets[1:], features.shape[1])
        offsets = lengths_to_offsets(self.features.lengths + features.shape[1])
        all_features = Lists(
            np.insert(self.features.values, positions, features.ravel()), offsets
        )
        return SparseRows(
            all_features, np.insert(self.values, positions, values.ravel())
        )

    def dense(self, row_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a small batch's active feature indices and a dense matrix of their values."""
        batch = self.features.take(row_indices)
        active_features, column_indices = np.unique(batch.values, return_inverse=True)
        values = Lists(self.values, self.features.offsets).take(row_indices).values
        matrix = np.zeros((len(row_indices), len(active_features)), np.float32)
        matrix[batch.owners(), column_indices] = values
        return active_features, matrix


def minibatches(
    num_examples: int, steps: int, batch_size: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield batches of example indices for at least one full epoch, reshuffling every epoch."""
    rng = np.random.default_rng(seed)
    remaining = np.empty(0, np.int64)
    steps_per_epoch = -(-num_examples // batch_size)
    for _ in range(max(steps, steps_per_epoch) if num_examples else 0):
        if len(remaining) == 0:
            remaining = rng.permutation(num_examples)
        yield remaining[:batch_size]
        remaining = remaining[batch_size:]


class AdaGradOptimizer:
    """Stochastic gradient descent on a parameter array, using AdaGrad learning rates."""

    def __init__(
        self, values: np.ndarray, learning_rate: float, damping: float = 1e-12
    ):
        self.values = values.astype(np.float32)
        self._rate = learning_rate
        self._squares = np.full_like(self.values, damping)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply one gradient descent update to the given rows."""
        squared_grad_sum = self._squares[rows] + gradient**2
        self._squares[rows] = squared_grad_sum
        self.values[rows] -= self._rate * gradient / np.sqrt(squared_grad_sum)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
