"""A linear softmax classifier over the mean embedding of a text's hashed subwords.

Follows fastText (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016). A subword
is a character n-gram of a lowercased word, with the two word boundaries counted as characters.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tunemill.llm.arrays import Lists
from tunemill.llm.texts import (
    pad_with_spaces,
    chunk_slices,
    code_points,
    map_characters,
)
from tunemill.llm.training import AdaGradOptimizer, SparseRows, minibatches, softmax

# Each character starts several subwords, so chunks are kept small enough to fit in the CPU cache.
CHUNK_BYTES = 1 << 17
BATCH_SIZE = 16
SOFTMAX_LEARNING_RATE = 0.3
MAX_VARIETY = 1 << 10


def _normalise_character(character: str) -> int:
    """Return the lowercase code point of a letter, mark or digit, or 0 for a word separator."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes subwords of `shortest` to `longest` characters into `2 ** bits` buckets."""

    shortest: int
    longest: int
    bits: int

    def buckets(self, texts: pa.Array) -> Iterator[Lists]:
        """Yield the hash buckets of each text's subwords, one n-gram length at a time."""
        codes, offsets = code_points(pad_with_spaces(texts))
        normalised = np.pad(
            map_characters(codes, _normalise_character, np.uint32), (0, self.longest)
        )
        in_word = normalised != 0
        hashes = np.ones(len(codes), np.uint32)
        is_subword = np.zeros(len(codes), bool)
        for length in range(1, self.longest + 1):
            hashes ^= hashes >> np.uint32(15)
            hashes += normalised[length - 1 :][: len(codes)]
            hashes *= np.uint32(0x9E3779B1)
            if length <= 2:
                is_subword |= in_word[length - 1 :][: len(codes)]
            else:
                is_subword &= in_word[length - 2 :][: len(codes)]
            if length >= self.shortest:
                yield Lists(hashes >> np.uint32(32 - self.bits), offsets).where(
                    is_subword
                )

    def bags(self, texts: pa.Array) -> Iterator[tuple[slice, SparseRows]]:
        """Yield each chunk's slice and the relative frequency of each subword bucket per text."""
        for chunk in chunk_slices(texts, CHUNK_BYTES):
            yield chunk, SparseRows.counting(list(self.buckets(texts[chunk]))).shares()


class SubwordScores(NamedTuple):
    """Logits and vocabulary coverage, with one row per text.

    `familiar` is the fraction of the text's subwords that are in the model's vocabulary. `variety`
    grows with the number of distinct in-vocabulary subwords and saturates at `MAX_VARIETY`.
    """

    logits: np.ndarray
    familiar: np.ndarray
    variety: np.ndarray


@dataclass(frozen=True)
class SubwordSoftmax:
    """A trained model. Row `i` of `embeddings` is for bucket `known[i]`; other buckets embed to zero."""

    subwords: SubwordHasher
    known: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @cached_property
    def _rows(self) -> np.ndarray:
        bucket_to_row = np.full(1 << self.subwords.bits, -1, np.int32)
        bucket_to_row[self.known] = np.arange(len(self.known))
        return bucket_to_row

    @cached_property
    def _votes(self) -> np.ndarray:
        """Per-bucket logit contributions. The projection is linear, so it can precede the averaging."""
        return np.ascontiguousarray((self.embeddings @ self.weights).T)

    def evidence(self, texts: pa.Array) -> SubwordScores:
        """Score each text. For a text without subwords, the logits equal the bias."""
        logit_sums = np.zeros((len(texts), len(self.bias)))
        counts, known_counts = np.zeros((2, len(texts)))
        is_seen = np.zeros((len(texts), MAX_VARIETY), bool)
        for chunk in chunk_slices(texts, CHUNK_BYTES):
            for buckets in self.subwords.buckets(texts[chunk]):
                rows = self._rows.take(buckets.values).astype(np.intp)
                known_rows = Lists(rows, buckets.offsets).where(rows >= 0)
                counts[chunk] += buckets.lengths
                known_counts[chunk] += known_rows.lengths
                is_seen[chunk][
                    known_rows.owners(), known_rows.values & (MAX_VARIETY - 1)
                ] = True
                for label, bucket_logits in enumerate(self._votes):
                    logit_sums[chunk, label] += known_rows.reduce(
                        bucket_logits.take(known_rows.values)
                    )
        counts = np.maximum(counts, 1)
        return SubwordScores(
            logit_sums / counts[:, None] + self.bias,
            known_counts / counts,
            is_seen.sum(1),
        )


def train_softmax(
    hasher: SubwordHasher,
    bags: SparseRows,
    targets: np.ndarray,
    *,
    dimensions: int,
    steps: int,
    embedding_rate: float,
    bias_rate: float,
    seed: int = 0,
) -> SubwordSoftmax:
    """Train the embeddings and softmax layer jointly. `targets` has one class distribution per bag."""
    known_buckets = np.unique(bags.features.values)
    num_classes = targets.shape[1]
    initial_weights = np.random.default_rng(seed).normal(
        0, dimensions**-0.5, (dimensions, num_classes)
    )
    embeddings = AdaGradOptimizer(
        np.zeros((len(known_buckets), dimensions)), embedding_rate
    )
    weights = AdaGradOptimizer(initial_weights, SOFTMAX_LEARNING_RATE)
    bias = AdaGradOptimizer(np.zeros(num_classes), bias_rate)
    for batch in minibatches(len(targets), steps, BATCH_SIZE, seed):
        batch_buckets, frequencies = bags.dense(batch)
        rows = np.searchsorted(known_buckets, batch_buckets)
        mean_embeddings = frequencies @ embeddings.values[rows]
        errors = softmax(mean_embeddings @ weights.values + bias.values) - targets[
            batch
        ].astype(np.float32)
        embeddings.step(frequencies.T @ (errors @ weights.values.T), rows)
        weights.step(mean_embeddings.T @ errors)
        bias.step(errors.sum(axis=0))
    return SubwordSoftmax(
        hasher, known_buckets, embeddings.values, weights.values, bias.values
    )
