"""Top products against brute force."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from paysift.llm import queries, vector_topk


def brute_force(rows, k):
    """Best k (score, id) of every fiftieth row by plain sums."""
    codes = {i: [math.floor(256 * float(x)) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = {}
    for q in (i for i in codes if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(codes[q], v, strict=True)), i) for i, v in codes.items() if i != q)
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def got(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_query_matches_brute_force(spark, sf_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(sf_dir, "embeddings.parquet")).collect()]
    assert got(queries.nearest_vectors(spark, sf_dir)) == brute_force(rows, 5)


def test_ties_nulls_and_few_rows(spark, tmp_out):
    rows = [(i, [1.0, -0.5] if i % 3 else [0.25 * (i % 7), 1.0]) for i in range(300)]
    rows += [(350, None), (400, [float("nan"), 1.0]), (450, [None, 1.0]), (500, [float("inf"), 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_out}/embeddings.parquet")
    assert got(queries.nearest_vectors(spark, tmp_out)) == brute_force(rows, 5)
    few = spark.createDataFrame([(0, [1, 2]), (50, [3, 4])], "vec_id long, codes array<long>")
    assert got(vector_topk.top_products(few, F.col("vec_id") % 50 == 0, 5)) == {0: [(50, 11)], 50: [(0, 11)]}
    assert vector_topk.top_products(few.limit(0), F.lit(True), 5).count() == 0


def test_blocks_stop_early_without_losing_results():
    rng = np.random.default_rng(1)
    vectors = np.sort(rng.integers(-99, 99, (3000, 6)), axis=0)
    queries_ = rng.integers(-99, 99, (40, 6))
    ids = rng.permutation(3000)
    scores, found = vector_topk.search_range(queries_, np.full(40, -1), np.full(40, -(2**62)), vectors, ids, 5)
    order = np.lexsort((np.broadcast_to(ids, (40, 3000)), -(queries_ @ vectors.T)), axis=1)[:, :5]
    assert np.array_equal(found, ids[order])


def test_large_numbers_stay_exact():
    a = np.array([[2**31, 1], [3, -(2**30)]])
    assert vector_topk.products(a, a)[0, 0] == 2**62 + 1
