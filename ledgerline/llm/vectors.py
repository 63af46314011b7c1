"""Reading vectors as whole numbers, shared by the embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scaled_vectors(vectors: DataFrame, vector_col: str, dimensions: int, scale: int, **others: Column) -> DataFrame:
    """Rows of ``others`` and ``x``: each component as floor(scale * component).

    Vectors that are null, have another number of components, or hold a null
    or non-finite one are left out.
    """
    vector = F.col(vector_col)

    def finite(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))

    return vectors.where((F.size(vector) == dimensions) & F.forall(vector, finite)).select(
        *(column.alias(name) for name, column in others.items()),
        F.transform(vector, lambda c: F.floor(c.cast("double") * scale)).alias("x"),
    )


def matrix(batch: pa.RecordBatch, dimensions: int, column: str = "x") -> np.ndarray:
    """A column of equally long vectors as one matrix, a row each."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, dimensions)


def list_column(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of vectors."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def summed(parts: DataFrame, *keys: str) -> DataFrame:
    """Sum the vectors in ``sums`` by key and component ``j``."""
    return parts.select(*keys, F.posexplode("sums").alias("j", "value")).groupBy(*keys, "j").agg(F.sum("value").alias("value"))
