"""Tests for saving and loading classifiers, using synthetic texts and labels."""

from functools import partial

import pytest
from pyspark.errors import AnalysisException

from tests.llm.prose import SYLLABLES, random_text
from tests.support import collect_sorted_rows, make_df
from tunemill.llm.language import LanguageIdentifier, fit_languages, identify_languages
from tunemill.llm.model_files import load_model, save_model
from tunemill.llm.quality import QualityModel, fit_quality, score_quality
from tunemill.llm.subwords import SubwordSoftmax
from tunemill.llm.toxicity import fit_toxicity, score_toxicity


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (
            n,
            random_text(n, 30, language) + " fizzwhack" * (n % 2),
            language,
            n % 2,
            1 - n % 2,
        )
        for n, language in enumerate([*SYLLABLES] * 12)
    ]
    return make_df(
        spark, "doc_id long, text string, lang string, toxic int, quality int", rows
    )


@pytest.mark.parametrize(
    "kind, fit, score",
    [
        (SubwordSoftmax, fit_toxicity, score_toxicity),
        (
            QualityModel,
            partial(fit_quality, metadata=["length(text) > 250"]),
            score_quality,
        ),
        (LanguageIdentifier, lambda docs, _: fit_languages(docs), identify_languages),
    ],
)
def test_save_load_round_trip_preserves_scores(spark, docs, tmp_path, kind, fit, score):
    model = fit(docs, docs)
    path = str(tmp_path / "model")
    save_model(spark, model, path)
    assert collect_sorted_rows(
        score(docs, load_model(spark, kind, path))
    ) == collect_sorted_rows(score(docs, model))


def test_rejects_overwrite_and_wrong_model_type(spark, docs, tmp_path):
    untrained = fit_quality(docs.limit(0), docs.limit(0))
    path = str(tmp_path / "model")
    save_model(spark, untrained, path)
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, untrained, path)
    with pytest.raises(ValueError, match="has no LanguageIdentifier"):
        load_model(spark, LanguageIdentifier, path)
    assert (
        score_quality(docs, load_model(spark, QualityModel, path)).first().score == 0.5
    )
