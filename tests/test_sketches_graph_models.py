"""Sketches within their error budgets, components against union-find, models' quality and determinism."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from paysift.functions.rules import cents_rule, key_upper, utc_day
from paysift.operators import graph
from paysift.operators.cleaning import location_scope_split
from paysift.plans import approx
from paysift.sources import tables as T


def _relative_errors(pairs):
    return [abs(a - e) / e for a, e in pairs]


def test_distinct_clients_within_budget(spark, sf_dir):
    got = {r["city"]: (r["approx_clients"], r["txn_count"]) for r in approx.approx_distinct_clients_by_city(spark, sf_dir).collect()}
    exact = (
        T.card_txns(spark, sf_dir).where(F.col("client_id").isNotNull())
        .groupBy(key_upper("merchant_city").alias("city"))
        .agg(F.count_distinct("client_id").alias("e"), F.count(F.lit(1)).alias("n")).collect()
    )
    assert {r["city"] for r in exact} == set(got)
    errs = _relative_errors([(got[r["city"]][0], r["e"]) for r in exact])
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(got[r["city"]][1] == r["n"] for r in exact)


def test_daily_cards_within_budget(spark, sf_dir):
    got = {r["day"]: r["approx_cards"] for r in approx.approx_daily_active_cards(spark, sf_dir).collect()}
    exact = (
        T.card_txns(spark, sf_dir).where(F.col("txn_ts").isNotNull() & F.col("card_id").isNotNull())
        .groupBy(utc_day("txn_ts").alias("day")).agg(F.count_distinct("card_id").alias("e")).collect()
    )
    errs = _relative_errors([(got[r["day"]], r["e"]) for r in exact])
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_quantiles_rank_within_one_percent(spark, sf_dir):
    rows = approx.approx_amount_quantiles_by_state(spark, sf_dir).collect()
    domestic = location_scope_split(T.card_txns(spark, sf_dir), T.us_states(spark, sf_dir)).where("scope = 'domestic'")
    cents = (
        domestic.select("state", cents_rule("amount").alias("c"))
        .where(F.col("c").isNotNull()).groupBy("state").agg(F.sort_array(F.collect_list("c")).alias("v")).collect()
    )
    values = {r["state"]: r["v"] for r in cents}
    for r in rows:
        v, n = values[r["state"]], r["n"]
        assert len(v) == n
        assert r["p50_cents"] <= r["p90_cents"] <= r["p99_cents"]
        for q, got in ((0.5, r["p50_cents"]), (0.9, r["p90_cents"]), (0.99, r["p99_cents"])):
            target = -(-int(q * n * 1000) // 1000)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_merchants_exact_threshold(spark):
    # Made-up feed: merchant 1 is heavy, merchant 2 is just below the line.
    rows = [(1,)] * 30 + [(2,)] * 8 + [(i,) for i in range(100, 10_062)] + [(None,)] * 10
    df = spark.createDataFrame(rows, "merchant_id long")
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    full = df.select(
        F.lit(1).cast("long").alias("txn_id"), F.lit(None).cast("timestamp").alias("txn_ts"),
        F.lit(None).cast("string").alias("client_id"), F.lit(None).cast("long").alias("card_id"),
        F.lit("$1").alias("amount"), F.lit(None).cast("string").alias("use_chip"), "merchant_id",
        *[F.lit(None).cast("string").alias(c) for c in ("merchant_city", "merchant_state", "zip", "mcc", "errors")],
        F.current_timestamp().alias("ingest_ts"),
    )
    full.write.parquet(os.path.join(folder, "card_txns.parquet"))
    got = {r["merchant_id"]: r["est_count"] for r in approx.approx_heavy_merchants(spark, folder).collect()}
    assert got == {1: 30}


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, m in edges:
        a, b = find(("c", c)), find(("m", m))
        if a != b:
            parent[a] = b
    return find


@pytest.fixture(scope="module")
def big_dir():
    from tests.conftest import data_root

    return os.path.join(data_root(), "sf0.1")


def _chain_order(kind: str, n: int) -> list[int]:
    order = list(range(n))
    if kind == "falling away":  # the least id at one end, the others falling towards it from the far end
        order = [0, *range(n - 1, 0, -1)]
    if kind == "shuffled":
        random.Random(7).shuffle(order)
    return order


@pytest.mark.parametrize("kind", ["rising", "falling away", "shuffled"])
def test_components_on_a_long_chain(spark, kind):
    # Made-up path graph: each client shares one merchant with the next client of the order.
    n = 150
    order = _chain_order(kind, n)
    rows = [(f"c{order[i + k]:03d}", i) for i in range(n - 1) for k in (0, 1)]
    txns = spark.createDataFrame(rows, "client_id string, merchant_id long")
    got = graph.components(txns).collect()
    assert {r["component_id"] for r in got} == {"c000"}
    assert {r["component_clients"] for r in got} == {n}
    assert {r["component_merchants"] for r in got} == {n - 1}


def test_connected_components_on_random_graphs(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(500, 500), (None, 3), (7, None)]
    least = {}

    def find(x):
        while least.setdefault(x, x) != x:
            x = least[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            a, b = sorted((find(a), find(b)))
            least[b] = a
    got = graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["vertex"]: r["component"] for r in got} == {x: find(x) for x in least}
    assert len(got) == len(least)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_heavy_merchants_match_reference_sql(spark, scale):
    from tests.compare import assert_same
    from tests.conftest import data_root, duck_for

    folder = os.path.join(data_root(), scale)
    con = duck_for(folder)
    try:
        assert_same(approx.approx_heavy_merchants(spark, folder), con, approx.APPROX_HEAVY_MERCHANTS_SQL)
    finally:
        con.close()
