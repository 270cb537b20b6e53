"""Hard negatives against brute force, and scores from remainders against whole-number sums."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysift.llm import hard_negatives, queries


def brute_force(rows):
    """The rows that the query should return, by plain sums over all pairs."""
    kept = {}
    for i, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            kept[i] = ([math.floor(256 * float(x)) for x in vector], (label + 1) % 10 if i % 7 == 0 else label)
    out = []
    for a in (i for i in kept if i % 100 == 0):
        scores = sorted((-sum(x * y for x, y in zip(kept[a][0], v, strict=True)), i) for i, (v, _) in kept.items() if i != a)
        for positive, p in [(-s, i) for s, i in scores if kept[i][1] == kept[a][1]][:5]:
            fitting = [(-s, i) for s, i in scores if kept[i][1] != kept[a][1] and 80 * positive <= -100 * s <= 100 * positive]
            out += [(a, p, rank, i, positive, s) for rank, (s, i) in enumerate(fitting[:5], 1)]
    return sorted(out)


def test_query_matches_brute_force(spark, sf_dir):
    for folder in (sf_dir, os.path.join(os.path.dirname(sf_dir), "sf0.1")):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
        assert sorted(map(tuple, queries.hard_negatives_of_anchors(spark, folder).collect())) == brute_force(rows)


def test_ties_nulls_and_repeated_rows(spark, tmp_out):
    # Made-up vectors: few directions, so most scores are tied, and some rows that take no part.
    rows = [(i, [1.0, 0.25 * (i % 4)], i % 3) for i in range(700)]
    rows += [(800, None, 1), (900, [float("nan"), 1.0], 1), (1000, [None, 1.0], 1), (1100, [1.0, 1.0], None), (1200, [float("inf"), 1.0], 2)]
    rows += [(1300, [-1.0, 0.0], 7), (1301, [0.0, 1.0], 7)]
    given = [(*r, "kept out", 0) for r in [*rows, rows[100], rows[100], rows[5]]]
    spark.createDataFrame(given, "vec_id long, embedding array<double>, label int, codes string, rank int").write.parquet(f"{tmp_out}/embeddings.parquet")
    assert sorted(map(tuple, queries.hard_negatives_of_anchors(spark, tmp_out).collect())) == brute_force(rows)


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, label int, codes array<long>")
    assert hard_negatives.mine(none, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, 1, [1, 2]), (None, 1, [1, 2])], "vec_id long, label int, codes array<long>")
    assert hard_negatives.mine(alone, F.lit(True)).count() == 0


@pytest.mark.parametrize(("width", "largest"), [(1, 3), (64, 300), (700, 2**20), (3, 2**30)])
def test_products_are_exact(width, largest):
    rng = np.random.default_rng(width)
    a, b = rng.integers(-largest, largest, (40, width), endpoint=True), rng.integers(-largest, largest, (50, width), endpoint=True)
    a[0], b[0], b[1] = largest, largest, -largest
    assert np.array_equal(hard_negatives.exact_products(a, b), a @ b.T)
