"""Save and load a fitted model, a named tuple of arrays, lists and numbers, as a single NumPy archive."""

from __future__ import annotations

import io
import posixpath
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import SparkSession

from eurotally.sources.files import Folder

Model = TypeVar("Model", bound=NamedTuple)


def save_model(spark: SparkSession, model: NamedTuple, path: str) -> None:
    """Save ``model`` in a single write to ``path``, on any file system that the session can access."""
    folder, filename = posixpath.split(path)
    archive = io.BytesIO()
    np.savez_compressed(archive, **model._asdict())
    Folder(spark, folder or ".").write(filename, archive.getvalue())


def load_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a ``model_cls`` instance written by ``save_model``. Pickle is disabled, so loading executes no code."""
    folder, filename = posixpath.split(path)
    with np.load(
        io.BytesIO(Folder(spark, folder or ".").read(filename)), allow_pickle=False
    ) as archive:
        values = [archive[field] for field in model_cls._fields]
    return model_cls(
        *(
            value if value.ndim and value.dtype.kind != "U" else value.tolist()
            for value in values
        )
    )
