"""Category affinity and the spend forecast, by SQL, by hand and by what they promise."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paysift.functions.rules import cents_rule, utc_month
from paysift.operators.cleaning import domestic
from paysift.plans import planning
from paysift.plans.analytics import current_txns
from paysift.sources import tables as T
from tests.compare import assert_same


def write_feed(spark, folder, rows):
    """A data folder with transactions given as (client_id, state, mcc, amount, time)."""
    full = [(i, t, c, 1, a, "Y", 1, "X", s, None, m, None, dt.datetime(2021, 1, 1)) for i, (c, s, m, a, t) in enumerate(rows)]
    spark.createDataFrame(full, T.CARD_TXNS_SCHEMA).write.parquet(f"{folder}/card_txns.parquet")
    spark.createDataFrame([("TX", "Texas"), ("OH", "Ohio")], T.US_STATES_SCHEMA).write.parquet(f"{folder}/us_states.parquet")
    return folder


def test_affinity_matches_reference_sql(spark, sf_dir, duck):
    assert_same(planning.category_affinity(spark, sf_dir), duck, planning.CATEGORY_AFFINITY_SQL)


def test_affinity_by_hand(spark, tmp_out):
    # Made-up clients: a uses 1 and 2 (twice), b uses 1 and 2, c uses 2 only, d only a missing category.
    used = [("a", "1"), ("a", "2"), ("a", " 2 "), ("b", "1"), ("b", "2"), ("c", "2"), ("d", "N/A"), (None, "1")]
    data = write_feed(spark, tmp_out, [(c, "TX", m, "$1.00", dt.datetime(2020, 1, 1)) for c, m in used])
    assert [tuple(r) for r in planning.category_affinity(spark, data).collect()] == [("1", "2", 2, 3, 2, 1.0)]


def test_forecast_of_steady_and_new_states(spark, tmp_out):
    # Made-up spend: Texas has $10 in each of 14 months, Ohio began last month, and October must not count.
    months = [dt.datetime(2019 + m // 12, m % 12 + 1, 15) for m in range(7, 21)]
    rows = [("a", "TX", "1", "$10.00", t) for t in months] + [("a", "OH", "1", "$7.00", months[-1]), ("a", "TX", "1", "$999.00", dt.datetime(2020, 10, 1))]
    found = planning.state_spend_forecast(spark, write_feed(spark, tmp_out, rows)).collect()
    ahead = [dt.date(2020, m, 1) for m in (10, 11, 12)]
    assert sorted(map(tuple, found)) == [("OH", m, 700) for m in ahead] + [("TX", m, 1000) for m in ahead]


def test_forecast_beats_repeating_the_last_month(spark, sf_dir):
    rows = domestic(current_txns(spark, sf_dir), T.us_states(spark, sf_dir)).groupBy("state", utc_month("txn_ts").alias("month")).agg(F.sum(cents_rule("amount")).alias("cents"))
    real = {(r["state"], r["month"]): r["cents"] or 0 for r in rows.collect()}
    last = dt.date(2020, 9, 1)
    forecast = repeated = 0
    for r in planning.state_spend_forecast(spark, sf_dir).collect():
        spent = real.get((r["state"], r["month"]), 0)
        forecast += abs(r["forecast_cents"] - spent)
        repeated += abs(real.get((r["state"], last), 0) - spent)
    assert forecast <= repeated
