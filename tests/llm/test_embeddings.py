"""Embedding operators against brute force.  All vectors are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import centroids, queries, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, id string"
DIMENSIONS = 6


@pytest.fixture(scope="module")
def table() -> list[tuple]:
    """Random vectors with ties, copies, repeated rows, missing ids and unusable vectors."""
    draw = np.random.default_rng(4)
    vectors = np.round(draw.normal(0, 0.3, (300, DIMENSIONS)) * [3, 2, 1, 1, 1, 0.5], 2).tolist()
    odd = [None, [None] * DIMENSIONS, [float("nan")] * DIMENSIONS, [float("-inf")] * DIMENSIONS, [], [1.0]]
    rows = [(i, v, "clash", None) for i, v in enumerate([*vectors, *odd, *[vectors[7]] * 200])]
    return [*rows, rows[3], rows[3], (None, vectors[9], None, "clash")]


@pytest.fixture(scope="module")
def embeddings(spark, table):
    return spark.createDataFrame(table, SCHEMA).repartition(5)


def whole_numbers(table) -> list[tuple]:
    usable = [(r[0], r[1]) for r in table if r[1] and len(r[1]) == DIMENSIONS and None not in r[1]]
    return [
        (i, tuple(int(np.floor(256 * float(np.float32(c)))) for c in v)) for i, v in usable if np.isfinite(v).all()
    ]


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening(embeddings, table, count_copies):
    rows = whole_numbers(table)
    fit = np.array([x for _, x in rows] if count_copies else sorted({x for _, x in rows}))
    got = whitening.whitened_vectors(
        embeddings, "vec_id", "embedding", dimensions=DIMENSIONS, count_copies=count_copies
    ).collect()
    assert Counter((r.vec_id, r.component) for r in got) == Counter((i, c) for i, _ in rows for c in range(1, 5))

    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    sums = fit.sum(axis=0)
    by_id = dict(rows)
    signs = {}
    for r in got:
        x = np.array(by_id[r.vec_id])
        want = (x - sums / len(fit)) @ axes[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(abs(r.whitened) - abs(want)) < 1e-8
        if abs(want) > 1e-6:
            signs.setdefault(r.component, set()).add(r.whitened * want > 0)
        assert (r.n, r.deviation) == (len(fit), int(((len(fit) * x - sums) ** 2).sum()))
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        assert r.identity_error < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def test_whitening_without_variance(spark, embeddings):
    same = spark.createDataFrame([(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")], SCHEMA)
    got = whitening.whitened_vectors(same, "vec_id", "embedding", dimensions=2).collect()
    assert sorted((r.vec_id, r.component, r.whitened, r.explained) for r in got) == [
        (i, c, None, 0.0) for i in (1, 2) for c in (1, 2)
    ]
    assert whitening.whitened_vectors(embeddings.limit(0), "vec_id", "embedding").count() == 0


def test_large_deviations_are_exact_or_missing():
    x = np.array([[1 << 20, 0]])
    assert whitening.exact_deviation(x, 1 << 11, [0, 1]) == [(1 << 62) + 1]
    assert whitening.exact_deviation(x, 1 << 40, [0, 1]) == [None]


def brute_force_clusters(rows, seeds, rounds):
    x, centres = np.array([v for _, v in rows]), np.array(seeds)

    def nearest():
        distance = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
        return distance.argmin(axis=1), distance.min(axis=1)

    for _ in range(rounds):
        number, _ = nearest()
        for c in set(number.tolist()):
            own = x[number == c]
            centres[c] = own.sum(axis=0) // len(own)
    return *nearest(), centres


@pytest.mark.parametrize("clusters", [1, 7, 40])
def test_clusters(embeddings, table, clusters):
    rows = whole_numbers(table)
    seeds = [x for _, x in sorted((i, x) for i, x in rows if i is not None)][:clusters]
    number, distance, centres = brute_force_clusters(rows, seeds, 3)
    got = centroids.clustered_vectors(
        embeddings, "vec_id", "embedding", F.col("vec_id"), clusters=clusters, rounds=3, dimensions=DIMENSIONS
    ).collect()
    want = Counter((i, int(c), int(d)) for (i, _), c, d in zip(rows, number, distance))
    assert Counter((r.vec_id, r.cluster, r.distance) for r in got) == want
    for r in got:
        assert (r.cluster_inertia, r.inertia) == (distance[number == r.cluster].sum(), distance.sum())
        assert r.centroid == centres[r.cluster].tolist()


def test_nearest_centroid_is_exact_with_ties():
    draw = np.random.default_rng(1)
    for spread in (2, 50):
        centres, x = draw.integers(-spread, spread, (25, 4)), draw.integers(-spread, spread, (2000, 4))
        number, distance = centroids.NearestCentroid(centres).assign(x)
        want = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
        assert (number == want.argmin(axis=1)).all() and (distance == want.min(axis=1)).all()


def test_clusters_of_nothing(embeddings):
    assert centroids.clustered_vectors(embeddings.limit(0), "vec_id", "embedding", F.col("vec_id")).count() == 0


def test_jobs_over_stored_embeddings(spark, sf0001):
    n = spark.read.parquet(f"{sf0001}/embeddings.parquet").count()
    assert queries.embedding_clusters(spark, sf0001).count() == n
    assert queries.whitened_embeddings(spark, sf0001).count() == 4 * n
