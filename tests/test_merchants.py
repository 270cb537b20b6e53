"""Merchants under watch: brute force over the test tables, and small feeds worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import random
from fractions import Fraction

import numpy as np
import pytest

from paysift.operators.shifts import level_shifts
from paysift.operators.spelling import likely_spellings
from paysift.plans import duckdb_rules as D
from paysift.plans import merchants
from tests.compare import at, rows
from tests.conftest import data_root, duck_for


def close(a: str, b: str) -> bool:
    """One character added, dropped or replaced, or two neighbours swapped."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    if len(a) != len(b):
        return a[i + (len(a) > len(b)) :] == b[i + (len(b) > len(a)) :]
    return a[i + 1 :] == b[i + 1 :] or (a[i : i + 2] == b[i : i + 2][::-1] and a[i + 2 :] == b[i + 2 :])


def best_spellings(counts: dict[tuple[str, str], int], times: int) -> list[tuple]:
    out = []
    for (s, a), n in counts.items():
        near = [(-m, b) for (t, b), m in counts.items() if a and b and s == t and m >= times * n and close(a, b)]
        if near:
            less, likely = min(near)
            out.append((s, a, n, likely, -less))
    return sorted(out)


def test_spellings_match_brute_force_on_short_names(spark):
    rng = random.Random(3)
    counts = {(rng.choice("xy"), "".join(rng.choices("abÉ😀 ", k=rng.randint(0, 5)))): rng.choice([1, 2, 3, 10, 20, 30]) for _ in range(900)}
    table = spark.createDataFrame([(s, a, n) for (s, a), n in counts.items()], "s string, a string, n long")
    expected = best_spellings(counts, 10)
    assert len(expected) > 100
    assert rows(likely_spellings(table, "s", "a", "n")) == expected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_misspelled_cities_match_brute_force(spark, tables):
    folder = os.path.join(data_root(), tables)
    with duck_for(folder) as con:
        found = con.sql(f"SELECT {D.key_upper('merchant_state')}, {D.key_upper('merchant_city')}, count(*) FROM {D.latest_txns()} GROUP BY ALL").fetchall()
    expected = best_spellings({(s, c): n for s, c, n in found}, 10)
    got = merchants.misspelled_cities(spark, folder)
    assert got.columns == ["state", "city", "likely_city", "txn_count", "likely_count"]
    assert rows(got.select("state", "city", "txn_count", "likely_city", "likely_count")) == expected


@pytest.mark.parametrize("tables", ["sf0.001"])
def test_fraud_proximity_solves_its_equations(spark, tables):
    folder = os.path.join(data_root(), tables)
    with duck_for(folder) as con:
        txns = con.sql(
            f"SELECT merchant_id, card_id, txn_id IN (SELECT txn_id FROM txn_disputes WHERE is_fraud) FROM {D.latest_txns()} WHERE merchant_id IS NOT NULL AND card_id IS NOT NULL"
        ).fetchall()
    m_at = {m: i for i, m in enumerate(sorted({t[0] for t in txns}))}
    c_at = {c: i for i, c in enumerate(sorted({t[1] for t in txns}))}
    uses, fraud = np.zeros((len(m_at), len(c_at))), np.zeros(len(m_at))
    for m, c, f in txns:
        uses[m_at[m], c_at[c]] += 1
        fraud[m_at[m]] += f
    total = uses.sum(1)
    passed = (uses / total[:, None]) @ (uses / uses.sum(0)).T
    exact = np.linalg.solve(np.eye(len(total)) - passed / 2, fraud / total / 2)
    got = {r.merchant_id: r for r in merchants.merchant_fraud_proximity(spark, folder).collect()}
    assert fraud.sum() > 0 and got.keys() == m_at.keys()
    for m, i in m_at.items():
        assert (got[m].txn_count, got[m].fraud_share) == (total[i], pytest.approx(fraud[i] / total[i]))
        assert abs(got[m].score - exact[i]) <= 1e-9


def test_fraud_reaches_merchants_through_shared_cards(spark, feed):
    # Transaction 3 is confirmed fraud: card 1 at merchant 7. Merchant 8 shares the card, merchant 9 shares nothing.
    folder = feed({"card_id": 2, "merchant_id": 9}, {"card_id": None}, {"merchant_id": 8}, {})
    got = {r.merchant_id: (r.txn_count, r.fraud_share, round(r.score, 9)) for r in merchants.merchant_fraud_proximity(spark, folder).collect()}
    # With a for merchant 7, b for 8 and the card's score (a + b) / 2: a = 1/2 + (a + b) / 4 and b = (a + b) / 4.
    assert got == {7: (1, 1.0, 0.75), 8: (1, 0.0, 0.25), 9: (1, 0.0, 0.0)}


def shifts_by_definition(x: list[int], start: int = 0) -> list[tuple]:
    n = len(x)
    mean = Fraction(sum(x), n)
    variance = sum((v - mean) ** 2 for v in x) / n
    if not variance:
        return []
    away = [abs(sum(x[: d + 1]) - (d + 1) * mean) for d in range(n)]
    d = away.index(max(away)) + 1
    strength = float(away[d - 1]) / (float(variance) * n) ** 0.5
    if strength <= 1.36:
        return []
    own = (start + d, sum(x[:d]) / d, sum(x[d:]) / (n - d), pytest.approx(strength))
    return [*shifts_by_definition(x[:d], start), own, *shifts_by_definition(x[d:], start + d)]


@pytest.mark.parametrize("scale", [1, 10**16])
def test_level_shifts_match_their_definition(scale):
    rng, found = random.Random(8), 0
    for _ in range(200):
        x = [scale * rng.randint(-3, 9) * (rng.random() < 0.7) + scale * level for level in rng.choices([0, 4, 20], k=rng.randint(1, 5)) for _ in range(rng.randint(1, 25))]
        expected = shifts_by_definition(x)
        found += len(expected)
        assert level_shifts(np.array(x, np.int64)) == expected
    assert found > 100


def test_spend_shift_of_a_merchant(spark, feed):
    day = lambda n: at("2020-01-01") + dt.timedelta(days=n)
    steady = [{"txn_ts": day(n), "amount": "$1.00" if n < 10 else "$5.00"} for n in range(20)]
    # Merchant 8 sells on one day of many only, and merchant 9 has no readable amount.
    others = [{"txn_ts": day(0), "merchant_id": 8, "amount": "$0.00"}, {"txn_ts": day(30), "merchant_id": 8}, {"txn_ts": day(1), "merchant_id": 9, "amount": "x"}, {"txn_ts": None}]
    (row,) = merchants.merchant_spend_shifts(spark, feed(*steady, *others)).collect()
    assert tuple(row) == (7, dt.date(2020, 1, 11), 100.0, 500.0, pytest.approx(20 / (2 * 20**0.5)))
