"""Lifecycle queries: reference SQL on the test tables, and small feeds worked out by hand."""

from __future__ import annotations

import os
from datetime import date

import pytest

from paysift.plans import lifecycle
from tests.compare import assert_same, at, rows
from tests.conftest import data_root, duck_for

NAMES = [
    "city_category_drift", "client_first_foreign_use", "client_cohort_retention",
    "duplicate_charges", "monthly_spend_restatement", "common_purchase_points",
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, tables):
    folder = os.path.join(data_root(), tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    with duck_for(folder) as con:
        assert_same(getattr(lifecycle, name)(spark, folder), con, getattr(lifecycle, name.upper() + "_SQL"))


def test_category_drift_compares_neighbouring_months_only(spark, feed):
    folder = feed(
        {"txn_ts": at("2020-01-31T23:59:59")}, {"txn_ts": at("2020-02-01"), "mcc": "5812"}, {"txn_ts": at("2020-02-02")},
        {"txn_ts": at("2020-04-01")}, {"txn_ts": None},
    )
    feb = date(2020, 2, 1)
    assert rows(lifecycle.city_category_drift(spark, folder)) == [(feb, "ROME", "5411", 1, 1, 0.5, 1.0, -0.5), (feb, "ROME", "5812", 1, 0, 0.5, 0.0, 0.5)]


def test_first_foreign_use_counts_a_week_of_all_spend(spark, feed):
    folder = feed(
        {"txn_ts": at("2020-01-01"), "merchant_state": "CA"}, {"txn_ts": at("2020-01-02")}, {"txn_ts": at("2020-01-02"), "amount": "$9.00"},
        {"txn_ts": at("2020-01-09"), "merchant_state": "CA", "amount": "$-2.00"}, {"txn_ts": at("2020-01-09T00:00:01")},
        {"txn_ts": at("2020-01-05"), "client_id": "home", "merchant_state": "CA"},
    )
    got = lifecycle.client_first_foreign_use(spark, folder).drop("first_txn_ts")
    assert rows(got) == [("c1", 1, "ITALY", 100, 1, -200)]


def test_retention_lists_months_without_active_clients(spark, feed):
    folder = feed({"txn_ts": at("2020-01-05")}, {"txn_ts": at("2020-03-05")}, {"txn_ts": at("2020-01-06"), "client_id": "c2"})
    jan = date(2020, 1, 1)
    assert rows(lifecycle.client_cohort_retention(spark, folder)) == [(jan, 0, 2, 2, 1.0), (jan, 1, 2, 0, 0.0), (jan, 2, 2, 1, 0.5)]


def test_duplicate_charges_skip_declines_and_later_days(spark, feed):
    folder = feed(
        {"txn_ts": at("2020-01-01")}, {"txn_ts": at("2020-01-01T12:00:00"), "errors": "Bad PIN"}, {"txn_ts": at("2020-01-02")},
        {"txn_ts": at("2020-01-03T00:00:01")}, {"txn_ts": at("2020-01-02"), "amount": "$2.00"},
    )
    assert rows(lifecycle.duplicate_charges(spark, folder)) == [(2, 1, 7, 100, 0, 86400)]


def test_restatement_separates_late_rows_from_corrections(spark, feed):
    folder = feed(
        {"txn_ts": at("2020-01-10")},
        {"txn_ts": at("2020-01-10"), "txn_id": 0, "ingest_ts": at("2020-02-01"), "amount": "$4.00"},
        {"txn_ts": at("2020-01-31"), "ingest_ts": at("2020-02-03"), "amount": "$5.00"},
    )
    assert rows(lifecycle.monthly_spend_restatement(spark, folder)) == [(date(2020, 1, 1), 1, 100, 2, 900, 500, 300)]


def test_purchase_points_need_a_use_before_the_fraud(spark, feed):
    folder = feed(
        {"txn_ts": at("2020-01-01")}, {"txn_ts": at("2020-01-02")}, {"txn_ts": at("2020-01-01"), "card_id": 2},
        {"txn_ts": at("2020-01-03"), "merchant_id": 8}, {"txn_ts": at("2020-01-04"), "merchant_id": 9},
    )
    assert rows(lifecycle.common_purchase_points(spark, folder)) == [(7, 1, 2, 0.5)]
