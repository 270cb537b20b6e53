"""Invariants between queries, and results that do not depend on how the input is split."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from paysift.operators.cleaning import domestic, international, location_scope_split
from paysift.plans import analytics as A
from paysift.plans import reports as R
from paysift.plans import versions as V
from paysift.sources import tables as T
from tests.compare import spark_rows


def test_domestic_and_international_partition_the_usable_rows(spark, sf_dir):
    txns, states = T.card_txns(spark, sf_dir), T.us_states(spark, sf_dir)
    split = location_scope_split(txns, states)
    assert domestic(txns, states).count() + international(txns, states).count() == split.count()
    assert split.where(F.col("scope").isin("domestic", "international")).count() == split.count()


def test_global_statistics_equal_the_sum_of_cities(spark, sf_dir):
    cities = R.city_statistics_report(spark, sf_dir).agg(
        F.count(F.lit(1)).alias("n"), F.sum("txn_count").alias("t"), F.sum("total_amount").alias("a")
    ).first()
    row = R.city_statistics_global(spark, sf_dir).first()
    assert (row["city_count"], row["txn_count"], row["total_amount"]) == (cities["n"], cities["t"], cities["a"])


def test_location_totals_sum_to_scope_rows(spark, sf_dir):
    totals = {r["scope"]: r["s"] for r in R.location_totals(spark, sf_dir).groupBy("scope").agg(F.sum("total_count").alias("s")).collect()}
    counts = {r["scope"]: r["s"] for r in R.category_counts(spark, sf_dir).groupBy("scope").agg(F.sum("txn_count").alias("s")).collect()}
    assert totals == counts
    assert totals["city"] == T.card_txns(spark, sf_dir).count()
    split = R.location_scope_split(spark, sf_dir)
    assert totals["state"] + totals["country"] == split.count()


def test_spend_kinds_share_one_grand_total(spark, sf_dir):
    got = {r["kind"]: r["s"] for r in R.spend_by_city_and_client_exact(spark, sf_dir).groupBy("kind").agg(F.sum("total_cents").alias("s")).collect()}
    assert got["city"] == got["client"]


def test_copies_sum_to_the_feed(spark, sf_dir):
    assert V.dedup_exact_repeats(spark, sf_dir).agg(F.sum("copies")).first()[0] == T.card_txns(spark, sf_dir).count()


@pytest.fixture(scope="module")
def many_files_dir(spark, sf_dir):
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("card_txns", "txn_lines", "txn_disputes"):
        T.read_table(spark, sf_dir, name).repartition(13).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for name in ("mcc_codes", "us_states"):
        T.read_table(spark, sf_dir, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("query", [
    R.spend_by_city_report, R.top_categories_by_city_report, R.category_scope_summary, R.top_k_categories,
    A.client_running_spend, A.card_velocity_alerts, A.client_impossible_travel, A.merchant_summary,
    A.amount_outliers_by_client, V.latest_txn_versions, V.conflicting_txn_versions,
], ids=lambda q: q.__name__)
def test_results_do_not_depend_on_input_split(spark, sf_dir, many_files_dir, query):
    assert spark_rows(query(spark, sf_dir)) == spark_rows(query(spark, many_files_dir))


def test_spend_rollup_has_a_total_without_any_spend(spark, small_dir, tmp_out):
    for name in ("card_txns", "us_states", "mcc_codes"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0 if name == "card_txns" else 100).write.parquet(f"{tmp_out}/{name}.parquet")
    rows = [tuple(r) for r in A.spend_rollup_state_city(spark, tmp_out).collect()]
    assert rows == [("all", None, None, 0, 0)]
