"""Whitening embeddings: their main components, uncorrelated and of equal variance.

Equal vectors are grouped first.  Sums, covariance and the whitened values are
computed once for each distinct vector, which counts once or as often as it
occurs, and join the rows again at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.vectors import list_column, matrix, scaled_vectors, summed
from ledgerline.workspace import cut_lineage

# Variance below this share of the total is rounding, and nothing to divide by.
LEAST_SHARE = 1e-13
# Up to this size a product of whole numbers surely fits 64 bits.
LARGEST = 1 << 62


def _collected(distinct: DataFrame, partial, kind: str, *keys: str) -> np.ndarray:
    """Partial sums of every task, added up; as many numbers as components or pairs of them."""
    rows = summed(distinct.mapInArrow(partial, f"{''.join(f'{k} int, ' for k in keys)}sums array<{kind}>"), *keys).collect()
    return np.array([row.value for row in sorted(rows)])


def component_totals(distinct: DataFrame, dimensions: int) -> np.ndarray:
    """The weights' sum, then the weighted sum of each component."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((1, dimensions + 1), np.int64)
        for batch in batches:
            weight, x = batch.column("weight").to_numpy(), matrix(batch, dimensions)
            totals[0] += np.concatenate([[weight.sum()], weight @ x])
        yield pa.RecordBatch.from_arrays([list_column(totals)], ["sums"])

    totals = _collected(distinct, partial, "long")
    return totals if len(totals) else np.zeros(dimensions + 1, np.int64)


def covariance(distinct: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Weighted covariance with divisor ``n``, centred before multiplying."""
    dimensions = len(mean)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((dimensions, dimensions))
        for batch in batches:
            centred = matrix(batch, dimensions) - mean
            products += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions), pa.int32()), list_column(products)], ["i", "sums"])

    products = _collected(distinct, partial, "double", "i")
    return products.reshape(dimensions, dimensions) / n if len(products) else np.zeros((dimensions, dimensions))


def exact_deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum of (n * x - sums)^2 of each row; null where it does not fit 64 bits."""
    largest = n * max(abs(int(x.min(initial=0))), abs(int(x.max(initial=0)))) + max(map(abs, sums))
    if largest * largest * len(sums) > LARGEST:
        x = x.astype(object)
    gap = x * n - np.array(sums, dtype=x.dtype)
    return [value if value < 1 << 63 else None for value in (gap * gap).sum(axis=1).tolist()]


def whitened_vectors(
    vectors: DataFrame,
    id_col: str,
    vector_col: str,
    *,
    components: int = 4,
    dimensions: int = 64,
    scale: int = 256,
    count_copies: bool = False,
) -> DataFrame:
    """One row per vector and component, from the one with most variance on.

    Values count as whole numbers floor(scale * value).  The fit takes each
    distinct vector once, or with ``count_copies`` as often as it occurs; ``n``
    is the number it takes.

    Returns the id, ``component`` (from 1), ``n``, ``deviation`` (sum of (n * x - sums)^2, exact; null beyond 64
    bits), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error`` (largest entry by which the covariance of the whitened values differs from the identity).
    A component without variance has null for ``whitened``.  Vectors that are null, hold a
    null or non-finite value or have another length are left out; repeated rows
    and null ids stay.  No vectors give no rows.
    """
    rows = scaled_vectors(vectors, vector_col, dimensions, scale, id=F.col(id_col))
    weight = F.count("*") if count_copies else F.lit(1).cast("long")
    distinct = cut_lineage(rows.groupBy("x").agg(weight.alias("weight")))

    n, *sums = map(int, component_totals(distinct, dimensions))
    mean = np.array([total / max(n, 1) for total in sums])
    spread = covariance(distinct, mean, max(n, 1))
    variances, axes = np.linalg.eigh(spread)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    shares = variances / max(np.trace(spread), np.finfo(float).tiny)
    usable = int((shares > LEAST_SHARE).sum())
    projection = axes[:, :usable] / np.sqrt(variances[:usable])

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch, dimensions)
            columns = [
                batch.column("x"),
                batch.column("weight"),
                pa.array(exact_deviation(x, n, sums), pa.int64()),
                list_column((x - mean) @ projection),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["x", "weight", "deviation", "whitened"])

    white = cut_lineage(
        distinct.mapInArrow(projected, "x array<long>, weight long, deviation long, whitened array<double>")
    )
    # Whitened values are centred already.
    check = covariance(white.select(F.col("whitened").alias("x"), "weight"), np.zeros(usable), max(n, 1))
    error = float(np.abs(check - np.eye(usable)).max(initial=0))

    component = F.posexplode(F.array(*(F.lit(float(max(share, 0))) for share in shares))).alias("place", "explained")
    # A vector with very many copies is split over tasks by the adaptive join.
    return rows.join(white.drop("weight"), "x").select("id", "deviation", "whitened", component).select(
        F.col("id").alias(id_col),
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.get("whitened", F.col("place")).alias("whitened"),
        "explained",
        F.lit(error).alias("identity_error"),
    )
