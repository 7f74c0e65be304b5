"""Save and load fitted models, so a model trained in one application can be reused in others.

Model files contain only named arrays. Unlike pickles, they cannot execute code when loaded.
"""

import io
from collections.abc import Iterator, Mapping
from typing import TypeVar, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from cabcordon.storage import Storage

Model = TypeVar("Model")

_NUMERIC_TYPES = (np.ndarray, int, float)


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a model to a new file. Its fields must be arrays, numbers or nested models."""
    storage, buffer = Storage(spark), io.BytesIO()
    if storage.exists(path):
        raise FileExistsError(path)
    np.savez_compressed(buffer, **dict(_flatten_model(model, type(model).__name__)))
    storage.write_bytes(path, buffer.getvalue())


def load_model(spark: SparkSession, model_type: type[Model], path: str) -> Model:
    """Load a model of type ``model_type``, raising ``ValueError`` if the file contains a different type."""
    with np.load(
        io.BytesIO(Storage(spark).read_bytes(path)), allow_pickle=False
    ) as arrays:
        try:
            return _unflatten_model(model_type, model_type.__name__, arrays)
        except KeyError as exc:
            raise ValueError(f"{path} holds no {model_type.__name__}") from exc


def _flatten_model(model: object, key: str) -> Iterator[tuple[str, np.ndarray]]:
    for field, field_type in get_type_hints(type(model)).items():
        if field_type in _NUMERIC_TYPES:
            yield f"{key}.{field}", np.asarray(getattr(model, field))
        else:
            yield from _flatten_model(getattr(model, field), f"{key}.{field}")


def _unflatten_model(
    model_type: type[Model], key: str, arrays: Mapping[str, np.ndarray]
) -> Model:
    if model_type in _NUMERIC_TYPES:
        return arrays[key] if model_type is np.ndarray else model_type(arrays[key])
    fields = get_type_hints(model_type)
    return model_type(
        **{
            field: _unflatten_model(field_type, f"{key}.{field}", arrays)
            for field, field_type in fields.items()
        }
    )
