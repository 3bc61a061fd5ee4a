"""Toxicity classification using subword features, which are robust to misspelt insults."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tunemill.llm.corpus import is_in_fold, read_table, prepare_text_column
from tunemill.llm.subwords import SubwordHasher, SubwordSoftmax, train_softmax
from tunemill.llm.training import (
    MAX_EXAMPLES,
    MAX_SAMPLE_BYTES,
    SparseRows,
    labelled_sample,
    softmax,
)

SUBWORDS = SubwordHasher(shortest=3, longest=6, bits=21)
# G-statistic thresholds for selecting a subword as a feature and for giving it full weight.
WEAK_EVIDENCE, FULL_EVIDENCE = 9, 20
# Minimum ratio of a subword's frequency in toxic texts to its frequency in non-toxic texts.
MIN_LIFT = 4
# Cap on a subword's relative frequency per text, so very short texts do not dominate the lift.
MAX_SHARE = 0.002


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> SubwordSoftmax:
    """Train a classifier on a bounded `labelled_sample` of texts whose `toxic` label is 0 or 1.

    If there are no labelled texts, the model scores every input as 0.5.
    """
    valid_labels = labels.select("doc_id", col("toxic").alias("label")).where(
        "label IN (0, 1)"
    )
    sample = labelled_sample(docs, valid_labels, max_examples, max_bytes)
    texts = sample["text"].combine_chunks()
    targets = sample["label"].to_numpy()
    lr_scales = _bucket_learning_rate_scales(texts, targets)
    feature_chunks = []
    for _, bags in SUBWORDS.bags(texts):
        scaled = bags.values * lr_scales[bags.features.values]
        feature_chunks.append(SparseRows(bags.features, scaled).where(scaled > 0))
    model = train_softmax(
        SUBWORDS,
        SparseRows.stacked(feature_chunks),
        np.eye(2)[targets],
        dimensions=8,
        steps=1500,
        embedding_rate=10,
        bias_rate=1,
    )
    return replace(model, embeddings=model.embeddings * lr_scales[model.known, None])


def _bucket_learning_rate_scales(texts: pa.Array, targets: np.ndarray) -> np.ndarray:
    """Return a learning rate multiplier for each hash bucket's embedding; most are 0.

    Insults account for only a few percent of words. Unconstrained training would overfit to the
    other words in toxic examples, so only subwords associated with the toxic label are updated.
    """
    doc_counts = np.zeros((2, 1 << SUBWORDS.bits), np.int32)
    frequency_sums = np.full(doc_counts.shape, 1e-4, np.float32)
    for chunk, bags in SUBWORDS.bags(texts):
        indices = (
            targets[chunk][bags.features.owners()] << SUBWORDS.bits
            | bags.features.values
        )
        np.add.at(doc_counts.ravel(), indices, np.int32(1))
        np.add.at(frequency_sums.ravel(), indices, np.minimum(bags.values, MAX_SHARE))
    buckets = np.flatnonzero(doc_counts[1] > 1)
    class_counts = np.maximum(np.bincount(targets, minlength=2), 1)[:, None]
    clean_rate, toxic_rate = frequency_sums[:, buckets] / class_counts
    lift = toxic_rate / clean_rate
    g_stat = _g_statistic(
        np.stack([doc_counts[:, buckets], class_counts - doc_counts[:, buckets]])
    )
    # A small sample limits the G statistic, even for a subword that separates the classes.
    max_g_stat = _g_statistic(np.eye(2)[:, :, None] * class_counts)[0]
    is_predictive = (g_stat > min(WEAK_EVIDENCE, max_g_stat / 8)) & (lift > MIN_LIFT)
    weight = (
        np.minimum(g_stat / min(FULL_EVIDENCE, max_g_stat / 4), 1) * np.log(lift) / 4
    )
    lr_scales = np.zeros(doc_counts.shape[1], np.float32)
    lr_scales[buckets] = is_predictive * weight**2
    return lr_scales


def _g_statistic(tables: np.ndarray) -> np.ndarray:
    """Compute the G-test of independence for 2x2 contingency tables stacked on the last axis."""
    expected = (
        tables.sum(axis=0) * tables.sum(axis=1, keepdims=True) / tables.sum(axis=(0, 1))
    )
    ratios = np.divide(tables, expected, out=np.ones(tables.shape), where=tables > 0)
    return 2 * (tables * np.log(ratios)).sum(axis=(0, 1))


def score_toxicity(docs: DataFrame, model: SubwordSoftmax) -> DataFrame:
    """Add a toxicity `score` in [0, 1] and a `predicted` label, which is 1 if `score` >= 0.5.

    Rows are scored independently on their full `text`, without a shuffle, so duplicates and null
    ids are preserved. Null and empty texts score the same as a text without insults. Existing
    `score` and `predicted` columns are overwritten; other columns are unchanged. Long texts are
    averaged over their full length, and empty input produces empty output.
    """

    @arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(softmax(model.evidence(texts).logits)[:, 1])

    scored = docs.withColumn("score", score_batch(prepare_text_column(docs)))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four of five folds and score all documents, flagging the `held_out` fold."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(folds=5, fold=0)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")
