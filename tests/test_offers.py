"""Categories taken up in order or bought together, and clients over ranges of days, against brute force."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from paysift.plans import approx, offers
from paysift.plans import duckdb_rules as D
from tests.compare import at, rows
from tests.conftest import data_root, duck_for

USES = f"""(SELECT client_id, txn_ts, txn_id, {D.key_text('mcc')} AS mcc FROM {D.latest_txns()}
  WHERE client_id IS NOT NULL AND txn_ts IS NOT NULL AND {D.key_text('mcc')} NOT IN ('', 'NULL', 'N/A'))"""


def followed(sequences: list[list[str]], one_in: int) -> dict[tuple, int]:
    """Every path that one in so many sequences contains in order, grown one step at a time."""
    out = {}

    def grow(path: tuple, rest: list[list[str]]) -> None:
        for item in {x for s in rest for x in s}:
            after = [s[s.index(item) + 1 :] for s in rest if item in s]
            if len(after) * one_in >= len(sequences):
                out[(*path, item)] = len(after)
                grow((*path, item), after)

    grow((), sequences)
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_adoption_paths_match_brute_force(spark, tables):
    folder = os.path.join(data_root(), tables)
    with duck_for(folder) as con:
        found = con.sql(f"SELECT list(mcc ORDER BY f) FROM (SELECT client_id, mcc, min({{'t': txn_ts, 'i': txn_id}}) AS f FROM {USES} GROUP BY ALL) GROUP BY client_id").fetchall()
    expected = {p: n for p, n in followed([s for (s,) in found], 20).items() if len(p) > 1}
    got = offers.category_adoption_paths(spark, folder).collect()
    assert len(got) == len(expected) > 0
    assert {tuple(r.path): r.client_count for r in got} == expected
    assert all(r.client_share == r.client_count / len(found) for r in got)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_categories_bought_together_match_brute_force(spark, tables):
    folder = os.path.join(data_root(), tables)
    with duck_for(folder) as con:
        found = con.sql(f"SELECT list(DISTINCT mcc) FROM {USES} GROUP BY client_id, {D.utc_month('txn_ts')}").fetchall()
    # A set is a path through categories in ascending order.
    expected = {p: n for p, n in followed([sorted(s) for (s,) in found], 200).items() if len(p) > 2}
    got = offers.categories_bought_together(spark, folder).collect()
    assert len(got) == len(expected) > 0
    assert {tuple(r.categories): r.basket_count for r in got} == expected
    assert all(r.basket_share == r.basket_count / len(found) for r in got)


def test_paths_follow_first_uses(spark, feed):
    use = lambda client, day, mcc: {"client_id": client, "txn_ts": at(f"2020-01-{day:02}"), "mcc": mcc}
    # The second use of a category counts for nothing; uses at the same time follow their ids.
    folder = feed(use("a", 1, "1"), use("a", 2, " 2"), use("a", 3, "1"), use("b", 1, "2"), use("b", 1, "1"), use("b", 1, "N/A"), use("c", 1, None), use(None, 1, "1"))
    assert rows(offers.category_adoption_paths(spark, folder)) == [(["1", "2"], 1, 0.5), (["2", "1"], 1, 0.5)]


def test_rolling_clients_stay_near_exact_counts(spark, sf_dir, duck):
    exact = duck.sql(f"""
        WITH u AS (SELECT DISTINCT {D.utc_day('txn_ts')} AS day, client_id FROM card_txns WHERE txn_ts IS NOT NULL AND client_id IS NOT NULL)
        SELECT d.day, count(DISTINCT client_id) FILTER (WHERE u.day > d.day - 7), count(DISTINCT client_id) FILTER (WHERE u.day > d.day - 30), count(DISTINCT client_id)
        FROM (SELECT DISTINCT day FROM u) d JOIN u ON u.day BETWEEN d.day - 364 AND d.day GROUP BY d.day ORDER BY d.day""").fetchall()
    got = rows(approx.approx_rolling_clients(spark, sf_dir))
    assert [r[0] for r in got] == [r[0] for r in exact]
    for column in (1, 2, 3):
        errors = sorted(abs(g[column] / e[column] - 1) for g, e in zip(got, exact))
        assert errors[int(0.95 * len(errors))] <= 0.05 and errors[-1] <= 0.15


def test_rolling_clients_end_with_their_range(spark, feed):
    use = lambda client, day: {"client_id": client, "txn_ts": at(day)}
    folder = feed(use("a", "2020-01-01"), use("b", "2020-01-07"), use("c", "2020-01-08"), use("c", "2020-01-08"), use("d", "2020-01-31"), use("a", "2020-12-31"), use(None, "2020-02-02"), {"txn_ts": None})
    assert rows(approx.approx_rolling_clients(spark, folder)) == [
        (dt.date(2020, 1, 1), 1, 1, 1), (dt.date(2020, 1, 7), 2, 2, 2), (dt.date(2020, 1, 8), 2, 3, 3), (dt.date(2020, 1, 31), 1, 3, 4), (dt.date(2020, 12, 31), 1, 1, 4),
    ]
