"""Card sessions and last uses: reference SQL on the test tables, and small feeds worked out by hand."""

from __future__ import annotations

import os

import pytest

from paysift.plans import card_use
from tests.compare import assert_same, at, rows
from tests.conftest import data_root, duck_for


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["card_sessions", "last_card_use_before_dispute"])
def test_matches_reference_sql(spark, name, tables):
    folder = os.path.join(data_root(), tables)
    with duck_for(folder) as con:
        assert_same(getattr(card_use, name)(spark, folder), con, getattr(card_use, name.upper() + "_SQL"))


def test_sessions_cross_midnight_and_end_after_half_an_hour(spark, feed):
    folder = feed(
        {"txn_ts": at("2020-01-01T23:20:00"), "merchant_id": None, "amount": "x"}, {"txn_ts": at("2020-01-01T23:50:00")},
        {"txn_ts": at("2020-01-02T00:20:00"), "amount": "$-3.00"}, {"txn_ts": at("2020-01-02T00:20:00"), "merchant_id": 8},
        {"txn_ts": at("2020-01-02T00:50:00.000001")}, {"txn_ts": at("2020-01-02T00:30:00"), "card_id": 2, "amount": None},
        {"txn_ts": at("2020-01-02T00:30:00"), "card_id": None}, {"txn_ts": None},
    )
    late = at("2020-01-02T00:50:00.000001")
    expected = [(1, at("2020-01-01T23:20:00"), at("2020-01-02T00:20:00"), 4, 2, -100), (1, late, late, 1, 1, 100), (2, at("2020-01-02T00:30:00"), at("2020-01-02T00:30:00"), 1, 1, 0)]
    assert [tuple(v.timestamp() if hasattr(v, "timestamp") else v for v in r) for r in rows(card_use.card_sessions(spark, folder))] == [
        tuple(v.timestamp() if hasattr(v, "timestamp") else v for v in r) for r in expected
    ]


def test_last_use_is_strictly_before_the_dispute(spark, feed):
    # The dispute was opened on 2020-03-01 and concerns transaction 3.
    folder = feed(
        {"txn_ts": at("2020-02-01")}, {"txn_ts": at("2020-02-01"), "errors": "Bad PIN"}, {"txn_ts": at("2020-03-01")},
        {"txn_ts": at("2020-01-05")}, {"txn_ts": at("2020-02-20"), "card_id": 2}, {"txn_ts": None},
    )
    (row,) = card_use.last_card_use_before_dispute(spark, folder).collect()
    assert (row.card_id, row.last_txn_id, row.idle_hours, row.is_disputed_txn) == (1, 1, 29 * 24, False)
