"""Save and load trained classifiers so that later batches are scored exactly like the first.

A model is stored as a Parquet table with one row per parameter, in NumPy's .npy format. Its size
depends on the number of hashed features, not on the corpus. Nothing is pickled.
"""

import io
from collections.abc import Iterator, Mapping
from dataclasses import fields, is_dataclass
from typing import Any, TypeVar

import numpy as np
from pyspark.sql import SparkSession

from tunemill.llm.language import LanguageIdentifier
from tunemill.llm.quality import QualityModel
from tunemill.llm.subwords import SubwordSoftmax

Model = TypeVar("Model", LanguageIdentifier, QualityModel, SubwordSoftmax)
PARAMETER_SCHEMA = "name string, value binary"


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model from `fit_languages`, `fit_quality` or `fit_toxicity` to a new directory."""
    parameters = list(_serialise_parameters(model, type(model).__name__))
    spark.createDataFrame(parameters, PARAMETER_SCHEMA).repartition(1).write.parquet(
        path
    )


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model of the given class. Raise `ValueError` if the stored model has another class."""
    parameters = dict(
        spark.read.schema(PARAMETER_SCHEMA).parquet(path).dropna().collect()
    )
    return _deserialise_parameters(model_class, model_class.__name__, parameters)


def _serialise_parameters(value: Any, name: str) -> Iterator[tuple[str, bytes]]:
    if is_dataclass(value):
        for field in fields(value):
            yield from _serialise_parameters(
                getattr(value, field.name), f"{name}.{field.name}"
            )
    else:
        buffer = io.BytesIO()
        np.save(buffer, value, allow_pickle=False)
        yield name, buffer.getvalue()


def _deserialise_parameters(
    cls: type, name: str, parameters: Mapping[str, bytes]
) -> Any:
    if is_dataclass(cls):
        return cls(
            *(
                _deserialise_parameters(field.type, f"{name}.{field.name}", parameters)
                for field in fields(cls)
            )
        )
    if name not in parameters:
        raise ValueError(f"the stored model has no {name}")
    array = np.load(io.BytesIO(parameters[name]), allow_pickle=False)
    return array if cls is np.ndarray else cls(array.tolist())
