"""Version, merge and ingest queries equal their DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import pytest
from paysift.plans import versions as V


def test_replaying_the_merge_changes_nothing(spark, sf_dir, tmp_out):
    from paysift.sources import tables as T
    from tests.compare import spark_rows

    txns = T.card_txns(spark, sf_dir)
    first = spark_rows(V.run_merge_txn_corrections(spark, txns, f"{tmp_out}/current"))
    again = spark_rows(V.run_merge_txn_corrections(spark, txns, f"{tmp_out}/current"))
    assert first == again == spark_rows(V.latest_txn_versions(spark, sf_dir))


def test_upsert_keeps_newer_rows(spark):
    from paysift.operators.versions import upsert

    # Made-up versions of ids 1 and 2; id 3 only arrives in the batch.
    schema = "txn_id long, amount string, ingest_ts long"
    target = spark.createDataFrame([(1, "$1", 10), (2, "$2", 30)], schema)
    batch = spark.createDataFrame([(1, "$1.5", 20), (2, "$0", 5), (3, "$3", 7), (3, "$3.5", 9)], schema)
    got = sorted(tuple(r) for r in upsert(target, batch).collect())
    assert got == [(1, "$1.5", 20), (2, "$2", 30), (3, "$3.5", 9)]
    assert sorted(tuple(r) for r in upsert(upsert(target, batch), batch).collect()) == got


def test_huge_group_of_copies_collapses_before_ordering(spark):
    from paysift.operators.versions import conflicting_versions, latest_versions
    from paysift.sources.tables import CARD_TXNS_SCHEMA
    import datetime as dt

    # Made-up feed: one transaction copied 3000 times, plus a later correction.
    t0 = dt.datetime(2020, 1, 1)
    row = (1, t0, "c", 1, "$1", "Y", 2, "Reno", "NV", None, "5812", None, t0)
    fix = (1, t0, "c", 1, "$2", "Y", 2, "Reno", "NV", None, "5812", None, t0 + dt.timedelta(days=1))
    df = spark.createDataFrame([row] * 3000 + [fix, (2,) + row[1:]], CARD_TXNS_SCHEMA).repartition(8)
    latest = {r["txn_id"]: r["amount"] for r in latest_versions(df).collect()}
    assert latest == {1: "$2", 2: "$1"}
    plan = latest_versions(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    conflicts = conflicting_versions(df).collect()
    assert [(r["txn_id"], r["versions"], r["changed"]) for r in conflicts] == [(1, 2, ["amount"])]
