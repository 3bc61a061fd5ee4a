"""Score document quality with a factorisation machine over word, structure and metadata features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, expr, lit, pmod, xxhash64

from tunemill.llm.corpus import is_in_fold, read_table, prepare_text_column
from tunemill.llm.factorisation import FactorisationMachine, train_factorisation_machine
from tunemill.llm.quality_features import (
    STATISTICS,
    WORD_HASH_BITS,
    extract_text_features,
)
from tunemill.llm.texts import chunk_slices
from tunemill.llm.training import (
    MAX_EXAMPLES,
    MAX_SAMPLE_BYTES,
    SparseRows,
    labelled_sample,
)

# Features are indexed in this order: hashed words, statistics, hashed metadata.
STATISTICS_OFFSET = 1 << WORD_HASH_BITS
CATEGORY_OFFSET = STATISTICS_OFFSET + len(STATISTICS)
NUM_CATEGORY_BUCKETS = 1 << 12
# Word features are numerous and sparse, so they are regularised more strongly than the others.
WORD_DECAY, OTHER_DECAY = 0.1, 0.01
LEAST_SPREAD, MOST_DEVIATIONS = 0.05, 4
SIZE_BUCKET_EXPR = "floor(log(4, coalesce(n_chars, length(text))))"


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine with its standardisation parameters and metadata expressions."""

    machine: FactorisationMachine
    mean: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]


def _hash_categorical_features(metadata: Sequence[str]) -> Column:
    """Hash the value of each metadata expression to a feature index. Null is its own category."""
    hashes = [xxhash64(lit(sql), expr(sql).cast("string")) for sql in metadata]
    feature_indices = [
        CATEGORY_OFFSET + pmod(value, NUM_CATEGORY_BUCKETS) for value in hashes
    ]
    return array(*feature_indices).cast("array<int>")


def _described(
    texts: pa.Array, categories: pa.Array
) -> Iterator[tuple[SparseRows, np.ndarray]]:
    """Yield the sparse word and metadata features and the unscaled statistics for each chunk."""
    for chunk in chunk_slices(texts):
        word_features, statistics = extract_text_features(texts[chunk])
        feature_indices = (
            categories[chunk].flatten().to_numpy().reshape(len(statistics), -1)
        )
        yield word_features.extended(
            feature_indices, np.ones(feature_indices.shape)
        ), statistics


def _assemble_features(
    sparse_features: SparseRows,
    statistics: np.ndarray,
    mean: np.ndarray,
    std: np.ndarray,
) -> SparseRows:
    scaled = np.clip((statistics - mean) / std, -MOST_DEVIATIONS, MOST_DEVIATIONS)
    feature_indices = np.broadcast_to(
        np.arange(STATISTICS_OFFSET, CATEGORY_OFFSET), scaled.shape
    )
    return sparse_features.extended(feature_indices, scaled)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> QualityModel:
    """Train on a sample of texts with a `quality` label of 0 or 1, capped as in `labelled_sample`.

    `metadata` lists columns of `docs`, or SQL expressions over them, to use as categorical
    features. If there are no labelled texts, the model scores every document 0.5.
    """
    valid_labels = labels.select("doc_id", col("quality").alias("label")).where(
        "label IN (0, 1)"
    )
    sample = labelled_sample(
        docs,
        valid_labels,
        max_examples,
        max_bytes,
        _hash_categorical_features(metadata),
    )
    chunks = list(
        _described(sample["text"].combine_chunks(), sample["extra"].combine_chunks())
    )
    statistics = np.vstack(
        [chunk_stats for _, chunk_stats in chunks] or [np.zeros(len(STATISTICS))]
    )
    mean = statistics.mean(axis=0)
    std = np.maximum(statistics.std(axis=0), LEAST_SPREAD)
    features = SparseRows.stacked(
        [_assemble_features(*chunk, mean, std) for chunk in chunks]
    )
    weight_decay = np.full(
        CATEGORY_OFFSET + NUM_CATEGORY_BUCKETS, OTHER_DECAY, np.float32
    )
    weight_decay[:STATISTICS_OFFSET] = WORD_DECAY
    fm_model = train_factorisation_machine(
        features, sample["label"].to_numpy(), weight_decay, rank
    )
    return QualityModel(fm_model, mean, std, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` between 0 and 1, and a `predicted` label that is 1 when `score >= 0.5`.

    Each row is scored from its `text` and the model's metadata, without a shuffle, so duplicate rows
    and null ids are preserved. Null text is treated as empty. Existing output columns are overwritten
    and all others preserved. Texts are never truncated, and empty input gives empty output.
    """

    @arrow_udf("double")
    def predict_quality(texts: pa.Array, categories: pa.Array) -> pa.Array:
        scores = [
            model.machine.chances(_assemble_features(*chunk, model.mean, model.spread))
            for chunk in _described(texts, categories)
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    scored = docs.withColumn(
        "score",
        predict_quality(
            prepare_text_column(docs), _hash_categorical_features(model.metadata)
        ),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on two of three folds, flagging the third as `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(folds=3, fold=1)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_quality(docs, fit_quality(docs, labels, metadata=[SIZE_BUCKET_EXPR]))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
