"""Whitening against a full eigendecomposition, and its exact parts against whole-number sums."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysift.llm import queries, whitening


def expected(rows):
    """x-vectors by id, exact deviations, and eigenvalues and eigenvectors of the covariance by a full decomposition."""
    kept = {i: [math.floor(1024 * float(c)) + 100000 for c in v] for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    x, n = np.array(list(kept.values()), object), len(kept)
    sums = x.sum(0)
    deviation = dict(zip(kept, ((n * x - sums) ** 2).sum(1), strict=True))
    centred = ((n * x - sums) / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    return deviation, dict(zip(kept, centred, strict=True)), values[::-1], vectors[:, ::-1]


def check(found, rows):
    deviation, centred, values, vectors = expected(rows)
    wanted = int((values[:8] > 1e-9 * values.sum()).sum())
    assert len(found) == wanted * len(deviation)
    signs = {}
    for r in found:
        k = r.component - 1
        plain = centred[r.vec_id] @ vectors[:, k] / math.sqrt(values[k])
        if abs(plain) > 1e-3:
            assert signs.setdefault(k, np.sign(plain * r.whitened)) == np.sign(plain * r.whitened)
        assert abs(r.whitened) == pytest.approx(abs(plain), abs=1e-8)
        assert (r.n, r.deviation) == (len(deviation), deviation[r.vec_id])
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_query_matches_full_decomposition(spark, sf_dir):
    for folder in (sf_dir, os.path.join(os.path.dirname(sf_dir), "odd")):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
        check(queries.whitened_vectors(spark, folder).collect(), rows)


def test_few_directions_and_rows_that_take_no_part(spark, tmp_out):
    # Made-up vectors in a plane of a five-dimensional space.
    rows = [(i, [float(i % 7), 0.5 * (i % 5), float(i % 7), 0.0, 2.0]) for i in range(140)]
    rows += [(200, None), (201, [float("nan")] * 5), (202, [None] * 5), (203, [float("inf"), 0.0, 0.0, 0.0, 0.0])]
    spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, n int, component string").write.parquet(f"{tmp_out}/embeddings.parquet")
    found = queries.whitened_vectors(spark, tmp_out).collect()
    assert {r.component for r in found} == {1, 2}
    check(found, rows)


def test_without_variance(spark):
    equal = spark.createDataFrame([(1, [3, 4]), (2, [3, 4]), (3, None)], "vec_id long, codes array<long>")
    for df in (equal, equal.limit(1), equal.where("vec_id = 3"), equal.limit(0)):
        assert whitening.whiten(df, F.col("codes"), 8).count() == 0


@pytest.mark.parametrize("spectrum", [[5, 5, 5, 1, 1], [1] * 40, list(range(1, 90)), [1e9, 1, 1e-3], [4, 4 - 1e-7, 4 - 2e-7, 3], [0, 0, 2]])
def test_contour_integration_finds_every_component(spectrum):
    rng = np.random.default_rng(len(spectrum))
    turned, _ = np.linalg.qr(rng.standard_normal((len(spectrum),) * 2))
    matrix = (turned * np.array(spectrum, float)) @ turned.T
    matrix = (matrix + matrix.T) / 2
    for wanted in (1, 3, 30):
        values, vectors = whitening.leading_components(matrix, wanted)
        plain = [v for v in sorted(spectrum, reverse=True)[:wanted] if v > 1e-10 * sum(spectrum)]
        assert np.allclose(values, plain, rtol=1e-7, atol=1e-12 * max(spectrum))
        assert np.allclose(vectors.T @ vectors, np.eye(len(plain)), atol=1e-12)
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * max(spectrum)


def test_deviation_beyond_64_bits_is_null():
    rows = np.array([[2**40, 0], [1, 1]])
    assert whitening._deviations(rows, 10, np.array([3, 4])) == [None, 7**2 + 6**2]
