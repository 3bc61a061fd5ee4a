"""Tests for the toxicity, language and quality classifiers: held-out accuracy and edge cases."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_column_by_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import get_physical_plan, collect_sorted_rows, make_df
from tunemill.llm.arrays import Lists
from tunemill.llm.corpus import is_in_fold, read_table
from tunemill.llm.factorisation import FactorisationMachine, train_factorisation_machine
from tunemill.llm.language import document_languages, fit_languages, identify_languages
from tunemill.llm.quality import document_quality, fit_quality, score_quality
from tunemill.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity
from tunemill.llm.training import SparseRows

# Synthetic insults used as toxic terms in these tests.
INSULTS = ["grumbleworth", "dunderhead", "fizzwhack"]
LABELLED_SCHEMA = "doc_id long, text string, lang string, toxic int, quality int"


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts in three languages; every fourth is toxic and every seventh is low-quality all caps."""
    rows = []
    for doc_id in range(240):
        language = list(SYLLABLES)[doc_id % 3]
        words = random_words(doc_id, 80, language)
        if doc_id % 4 == 0:
            words[5], words[50] = INSULTS[doc_id % 3], INSULTS[doc_id // 4 % 3]
        text = " ".join(words) if doc_id % 7 else "!! ".join(words).upper()
        rows.append((doc_id, text, language, int(doc_id % 4 == 0), int(doc_id % 7 > 0)))
    edge_cases = [
        (None, "x", "aa", 1, 0),
        (900, None, "aa", 0, 0),
        (901, "y", None, None, 7),
        rows[1],
    ]
    return make_df(spark, LABELLED_SCHEMA, rows + edge_cases)


@pytest.fixture(scope="module")
def scorers(labelled):
    """Train each classifier and return the scoring functions, keyed by name."""
    docs = with_conflicting_columns(labelled)
    toxicity_model = fit_toxicity(docs, docs)
    quality_model = fit_quality(docs, docs)
    language_model = fit_languages(docs)
    return {
        "toxicity": lambda df: score_toxicity(df, toxicity_model),
        "quality": lambda df: score_quality(df, quality_model),
        "language": lambda df: identify_languages(df, language_model),
    }


@pytest.mark.parametrize("name", ["toxicity", "quality", "language"])
def test_every_row_is_scored_independently(spark, scorers, name):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "ka lo"), (7, "ka lo"), (7, "ka lo")]
    docs = with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))
    scored = scorers[name](docs)
    scores = collect_column_by_id(scored, "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[1] == scores[2]
    single_row_score = scorers[name](make_documents_df(spark, ["ka lo"])).first().score
    assert scores[0] == scores[-1] == scores[-2] == single_row_score
    assert scored.columns == docs.columns and scored.first().label == "label"
    assert "Exchange" not in get_physical_plan(scored)
    assert scorers[name](docs.limit(0)).collect() == []


def test_detects_unseen_misspellings_of_insults(spark, scorers):
    misspelt = [
        "grumbelworth dunderhed",
        "GRUMBLEW0RTH fizzwhackk",
        "dundderhead, fizwhack",
    ]
    texts = [f"{random_text(insults, 25)} {insults}" for insults in misspelt] + [
        random_text("clean"),
        None,
    ]
    scored = scorers["toxicity"](make_documents_df(spark, texts))
    assert collect_column_by_id(scored, "predicted") == [1, 1, 1, 0, 0]


def test_long_text_is_not_truncated(spark, scorers):
    text = (
        random_text(1, 20_000)
        + " "
        + random_text(2, 60_000, "bb")
        + " dunderhead" * 3000
    )
    docs = make_documents_df(spark, [text])
    assert scorers["toxicity"](docs).first().predicted == 1
    assert scorers["language"](docs).first().lang_pred == "bb"


def test_rejects_texts_in_unknown_languages(spark, scorers):
    known = [random_text("new", 12, language) for language in SYLLABLES]
    unknown = ["съешь ещё этих мягких булок " * 20, "日本語の文章です", "en"]
    identified = scorers["language"](
        make_documents_df(spark, [*known, None, "", "12 + 3", *unknown])
    )
    predictions = collect_column_by_id(identified, "lang_pred")
    assert predictions[:6] == [*SYLLABLES, "und", "und", "und"] and set(
        predictions[6:]
    ) <= set(SYLLABLES)
    assert collect_column_by_id(identified, "accepted") == [True] * 3 + [False] * 6


def test_language_scores_are_calibrated(spark, scorers):
    rows = [
        (n, random_words(f"one {n}", 1, lang)[0][:3], lang)
        for n in range(300)
        for lang in SYLLABLES
    ]
    identified = scorers["language"](
        make_df(spark, "doc_id long, text string, lang string", rows)
    )
    mean_score, accuracy = identified.selectExpr(
        "avg(score)", "avg(int(lang = lang_pred))"
    ).first()
    assert abs(mean_score - accuracy) < 0.1


def test_models_trained_on_empty_data_return_neutral_predictions(spark, labelled):
    empty_df = labelled.limit(0)
    docs = make_documents_df(spark, ["ka lo", None])
    assert (
        collect_column_by_id(
            score_toxicity(docs, fit_toxicity(empty_df, empty_df)), "score"
        )
        == [0.5] * 2
    )
    assert (
        collect_column_by_id(
            score_quality(docs, fit_quality(empty_df, empty_df)), "score"
        )
        == [0.5] * 2
    )
    identified = identify_languages(docs, fit_languages(empty_df))
    assert (
        collect_sorted_rows(identified.select("lang_pred", "score", "accepted"))
        == [("und", 0, False)] * 2
    )


def test_models_trained_on_single_class_predict_that_class(spark, labelled):
    train_df = labelled.where("toxic = 0 AND quality = 1 AND lang = 'aa'")
    docs = make_documents_df(spark, [random_text("new", 80)])
    assert score_toxicity(docs, fit_toxicity(train_df, train_df)).first().predicted == 0
    assert score_quality(docs, fit_quality(train_df, train_df)).first().predicted == 1
    assert identify_languages(docs, fit_languages(train_df)).first()[-3:] == (
        "aa",
        1.0,
        True,
    )


def test_factorisation_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    features = np.array([1, 4, 5, 8])
    values = rng.normal(size=4)
    interactions = sum(
        model.factors[features[i]] @ model.factors[features[j]] * values[i] * values[j]
        for i, j in combinations(range(4), 2)
    )
    rows = SparseRows(Lists(features, np.array([0, 4, 4])), values)
    expected = [0.3 + model.linear[features] @ values + interactions, 0.3]
    assert model.logits(rows) == pytest.approx(expected)


def test_factorisation_machine_learns_xor():
    x1, x2 = np.tile([[0, 0, 1, 1], [0, 1, 0, 1]], 20)
    features = np.column_stack([x1, 2 + x2]).ravel()
    rows = SparseRows(Lists(features, np.arange(0, 161, 2)), np.ones(160, np.float32))
    model = train_factorisation_machine(
        rows, x1 ^ x2, decay=np.zeros(4, np.float32), rank=4
    )
    assert ((model.chances(rows) > 0.5) == (x1 ^ x2)).all()


def test_quality_model_uses_metadata_features(spark):
    rows = [
        (n, random_text(n), ["spam", "wiki", None][n % 3], int(n % 3 > 0))
        for n in range(150)
    ]
    docs = make_df(spark, "doc_id long, text string, site string, quality int", rows)
    model = fit_quality(docs, docs.where("doc_id < 120"), metadata=["site"])
    assert score_quality(docs, model).where("predicted != quality").count() == 0


@pytest.mark.parametrize(
    "query, table, column, guess, fold, least_accuracy",
    [
        (document_toxicity, "labels", "toxic", "predicted", (5, 0), 0.95),
        (document_quality, "labels", "quality", "predicted", (3, 1), 0.98),
        (document_languages, "documents", "lang", "lang_pred", (5, 0), 0.98),
    ],
)
def test_held_out_accuracy_meets_threshold_without_label_leakage(
    spark, sample_dir, tmp_path, query, table, column, guess, fold, least_accuracy
):
    result = query(spark, sample_dir)
    held_out = result.where("held_out").join(
        read_table(spark, sample_dir, table), "doc_id"
    )
    assert (
        held_out.selectExpr(f"avg(int({column} = {guess}))").first()[0]
        >= least_accuracy
    )

    for name in ("documents", "labels"):
        df = read_table(spark, sample_dir, name)
        if name == table:
            dummy_label = lit("1").cast(df.schema[column].dataType)
            df = df.withColumn(
                column, when(is_in_fold(*fold), dummy_label).otherwise(col(column))
            )
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        result
    )
