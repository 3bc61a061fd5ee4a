"""Subword-based language identification with rejection of low-confidence predictions."""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, when

from tunemill.llm.corpus import is_in_fold, read_table, prepare_text_column
from tunemill.llm.subwords import (
    SubwordScores,
    SubwordHasher,
    SubwordSoftmax,
    train_softmax,
)
from tunemill.llm.training import SparseRows, labelled_sample, softmax

UNDETERMINED = "und"
SUBWORDS = SubwordHasher(shortest=2, longest=4, bits=20)
MAX_EXAMPLES = 2000
MAX_SAMPLE_BYTES = 8 << 20
# Hold out every fifth example for calibration.
CALIBRATION_STRIDE = 5
# Augment examples with excerpts of these lengths, in characters. Full texts are too easy to
# classify to train individual subword weights or to expose the model's errors.
EXCERPT_LENGTHS = (2, 3, 5, 10, 30, 100)
LOGIT_SCALE_GRID = np.geomspace(0.25, 16, 19)
HALF_SATURATION_GRID = (4, 16, 64, 256)
# Assumed fraction of incorrect labels; prevents full confidence even on a perfectly clean sample.
LABEL_NOISE = 0.01
# A prediction must be more likely than not. A higher threshold would reject texts that contain a
# footer or quotation in another language.
THRESHOLD = 0.5


@dataclass(frozen=True)
class Calibration:
    """Scales logits by up to `sharpness`, reaching half of that at `half_trust` distinct subwords.

    Texts with a `familiar` score below `least_familiar` get zero probability for every language.
    """

    sharpness: float = 1.0
    half_trust: float = 1.0
    least_familiar: float = 0.25

    def probabilities(self, scores: SubwordScores) -> np.ndarray:
        """Return the calibrated probability of each language for each text."""
        saturation = scores.variety / (scores.variety + self.half_trust)
        is_familiar = scores.familiar >= self.least_familiar
        return (
            softmax(scores.logits * self.sharpness * saturation[:, None])
            * is_familiar[:, None]
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier over `languages` and the calibration that maps its logits to probabilities."""

    languages: tuple[str, ...]
    classifier: SubwordSoftmax
    calibration: Calibration


def _has_letter(docs: DataFrame) -> Column:
    return prepare_text_column(docs).rlike(r"\p{L}")


def fit_languages(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES, max_bytes: int = MAX_SAMPLE_BYTES
) -> LanguageIdentifier:
    """Train a language identifier on a sample of texts that contain a letter and have a `lang`.

    The sample is bounded as in `labelled_sample`. The softmax has no bias term, to avoid favouring
    frequent languages.
    """
    labels = docs.where(_has_letter(docs)).select("doc_id", col("lang").alias("label"))
    sample = labelled_sample(docs, labels, max_examples, max_bytes)
    languages = sorted(set(sample["label"].to_pylist())) or [UNDETERMINED]
    label_ids = np.array(
        [languages.index(label) for label in sample["label"].to_pylist()], int
    )
    texts = sample["text"].combine_chunks()
    is_held_out = np.zeros(len(label_ids), bool)
    for language in range(len(languages)):
        indices = np.flatnonzero(label_ids == language)
        is_held_out[indices[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]] = True

    train_texts, train_labels = _with_excerpts(
        texts.filter(~is_held_out), label_ids[~is_held_out]
    )
    classifier = train_softmax(
        SUBWORDS,
        SparseRows.stacked([bags for _, bags in SUBWORDS.bags(train_texts)]),
        _smooth_probabilities(np.eye(len(languages))[train_labels]),
        dimensions=16,
        steps=1500,
        embedding_rate=0.5,
        bias_rate=0,
    )
    calib_texts, calib_labels = _with_excerpts(
        texts.filter(is_held_out), label_ids[is_held_out]
    )
    calibration = _calibrate(classifier.evidence(calib_texts), calib_labels)
    return LanguageIdentifier(tuple(languages), classifier, calibration)


def _smooth_probabilities(probs: np.ndarray) -> np.ndarray:
    return probs * (1 - LABEL_NOISE) + LABEL_NOISE / probs.shape[1]


def _with_excerpts(texts: pa.Array, labels: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    augmented = []
    for text in texts.to_pylist():
        augmented += [
            text,
            *(text[len(text) // 2 :][:length] for length in EXCERPT_LENGTHS),
        ]
    return pa.array(augmented, pa.string()), np.repeat(labels, 1 + len(EXCERPT_LENGTHS))


def _calibrate(scores: SubwordScores, labels: np.ndarray) -> Calibration:
    """Grid-search for the calibration that minimises cross-entropy on smoothed labels."""
    if len(labels) == 0:
        return Calibration()
    baseline = min(
        np.median(scores.familiar[labels == language]) for language in set(labels)
    )

    def log_loss(calibration: Calibration) -> float:
        probs = calibration.probabilities(scores)
        targets = _smooth_probabilities(np.eye(probs.shape[1])[labels])
        return -(targets * np.log(probs + 1e-6)).sum()

    param_grid = product(LOGIT_SCALE_GRID.tolist(), HALF_SATURATION_GRID)
    return min(
        (Calibration(*params, float(baseline) / 2) for params in param_grid),
        key=log_loss,
    )


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and an `accepted` flag.

    A prediction is accepted if its score exceeds `threshold` by more than its standard error,
    treating each distinct subword as one observation. A small margin is therefore enough for a long
    text, but not for a word or two.

    Each row is classified from its full `text` alone, without a shuffle, so duplicate rows and null
    ids are kept. Ties are broken by language name. Texts that are null or have no letters get `und`
    with a score of 0 and are rejected, as are all texts if the model had no training data. Existing
    columns with the three output names are overwritten; all others are kept. Very long texts are
    scored by averaging over the full text. Empty input returns no rows.
    """

    @arrow_udf("language string, score double, error double")
    def predict_language(texts: pa.Array) -> pa.Array:
        subword_scores = model.classifier.evidence(texts)
        probs = model.calibration.probabilities(subword_scores)
        language = pa.array(model.languages).take(subword_scores.logits.argmax(axis=1))
        score = probs.max(axis=1)
        error = np.sqrt(score * (1 - score) / np.maximum(subword_scores.variety, 1))
        return pa.StructArray.from_arrays(
            [language, score, error], ["language", "score", "error"]
        )

    prediction = col("lang_pred")
    is_known = _has_letter(docs) & (prediction["language"] != UNDETERMINED)
    return docs.withColumn(
        "lang_pred", predict_language(prepare_text_column(docs))
    ).withColumns(
        {
            "lang_pred": when(is_known, prediction["language"]).otherwise(UNDETERMINED),
            "score": when(is_known, prediction["score"]).otherwise(0.0),
            "accepted": is_known
            & (prediction["score"] - prediction["error"] > threshold),
        }
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, excluding the `held_out` fold (20%) from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_in_fold(folds=5, fold=0)
    )
    predictions = identify_languages(docs, fit_languages(docs.where("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")
