"""Replay safety of the micro-batch steps and atomic snapshot commits."""

from __future__ import annotations

import datetime as dt

import pytest
from paysift.sources.tables import CARD_TXNS_SCHEMA, TXN_DISPUTES_SCHEMA
from paysift.streaming import jobs


def _txns(spark, rows):
    # Made-up feed rows: (txn_id, amount, ingest minute).
    base = dt.datetime(2020, 1, 1)
    full = [
        (i, base, "c1", 1, amt, "Y", 7, "Reno", "NV", None, "5812", None, base + dt.timedelta(minutes=m))
        for i, amt, m in rows
    ]
    return spark.createDataFrame(full, CARD_TXNS_SCHEMA)


def _ids_amounts(df):
    return sorted((r["txn_id"], r["amount"]) for r in df.collect())


def test_each_id_passes_once_across_restarts(spark, tmp_out):
    dirs = f"{tmp_out}/source/*", f"{tmp_out}/passed", f"{tmp_out}/checkpoint"
    arrivals = [[(2, "$2.5", 3), (1, "$1", 1), (2, "$2", 2)], [(2, "$9", 10), (3, "$3", 11), (1, "$1", 1)], [(3, "$4", 12)]]
    for k, rows in enumerate(arrivals):
        _txns(spark, rows).write.parquet(f"{tmp_out}/source/{k}")
        jobs.start_dedup_txns(spark, *dirs).awaitTermination()
        jobs.start_dedup_txns(spark, *dirs).awaitTermination()
    got = jobs.read_dedup_txns(spark, dirs[1])
    assert _ids_amounts(got) == [(1, "$1"), (2, "$2"), (3, "$3")]
    assert sorted(got.collect()) == sorted(_txns(spark, [(1, "$1", 1), (2, "$2", 2), (3, "$3", 11)]).collect())


def test_passing_ids_once_takes_no_python_call_for_each_id(spark, tmp_out):
    _txns(spark, [(1, "$1", 1)]).write.parquet(f"{tmp_out}/source/0")
    passed = jobs.first_arrivals(jobs.read_feed(spark, f"{tmp_out}/source/*"))
    assert "Pandas" not in passed._jdf.queryExecution().analyzed().toString()


def _disputes(spark, rows):
    # Made-up disputes: (dispute_id, txn_id, days after the first of January 2020).
    opened = [(d, t, "c1", dt.datetime(2020, 1, 1) + dt.timedelta(days=after), "r", False) for d, t, after in rows]
    return spark.createDataFrame(opened, TXN_DISPUTES_SCHEMA)


@pytest.mark.parametrize("order", ["txns first", "disputes first", "in turn"])
def test_disputes_match_whichever_side_comes_first(spark, tmp_out, order):
    txns = [[(1, "$1", 0), (1, "$1", 0), (2, "$2", 1)], [(1, "$1.5", 1440 * 30), (3, "$3", 1440 * 200)]]
    disputes = [[(10, 1, 2), (11, 2, 120)], [(12, 1, 120), (15, 2, 121), (13, 3, 130), (14, 9, 140)]]
    sides = {"t": [("txns", _txns(spark, x)) for x in txns], "d": [("disputes", _disputes(spark, x)) for x in disputes]}
    turns = {"txns first": ["t", "t", "d", "d"], "disputes first": ["d", "d", "t", "t"], "in turn": ["t", "d", "t", "d"]}[order]
    for folder, schema in (("txns", CARD_TXNS_SCHEMA), ("disputes", TXN_DISPUTES_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_out}/{folder}/none")
    for k, side in enumerate(turns):
        folder, rows = sides[side].pop(0)
        rows.write.parquet(f"{tmp_out}/{folder}/{k}")
        jobs.start_match_disputes(spark, f"{tmp_out}/txns/*", f"{tmp_out}/disputes/*", f"{tmp_out}/out", f"{tmp_out}/checkpoint").awaitTermination()
    found = sorted((r.dispute_id, r.txn_id, r.amount) for r in jobs.read_matched_disputes(spark, f"{tmp_out}/out").collect())
    assert found == [(10, 1, "$1"), (10, 1, "$1.5"), (11, 2, "$2"), (12, 1, "$1"), (12, 1, "$1.5"), (13, 3, "$3")]


def test_waiting_disputes_and_txns_are_kept_on_disk(spark, tmp_out):
    _txns(spark, [(1, "$1", 0)]).write.parquet(f"{tmp_out}/txns/0")
    _disputes(spark, [(10, 1, 2)]).write.parquet(f"{tmp_out}/disputes/0")
    query = jobs.start_match_disputes(spark, f"{tmp_out}/txns/*", f"{tmp_out}/disputes/*", f"{tmp_out}/out", f"{tmp_out}/checkpoint")
    query.awaitTermination()
    states = query.recentProgress[0].stateOperators
    assert len(states) == 2 and all(any(name.startswith("rocksdb") for name in s.customMetrics) for s in states)


def test_upsert_micro_batches_survive_replays(spark, tmp_out):
    table = f"{tmp_out}/current"
    b0 = _txns(spark, [(1, "$1", 1), (2, "$2", 2)])
    b1 = _txns(spark, [(2, "$2.5", 5), (3, "$3", 6), (1, "$0.5", 0)])
    for batch, batch_id in ((b0, 0), (b1, 1), (b1, 1), (b0, 0)):
        jobs.merge_micro_batch(batch, batch_id, table)
    got = _ids_amounts(jobs.read_upsert_current_txns(spark, table))
    assert got == [(1, "$1"), (2, "$2.5"), (3, "$3")]


def test_compaction_keeps_results_and_later_batches(spark, tmp_out):
    current = f"{tmp_out}/current"
    batches = [
        _txns(spark, [(1, "$1", 1), (2, "$2", 2)]),
        _txns(spark, [(2, "$2.5", 5), (3, "$3", 6)]),
        _txns(spark, [(4, "$4", 7), (1, "$1.5", 8)]),
        _txns(spark, [(5, "$5", 9), (3, "$3.5", 10)]),
    ]
    for i, b in enumerate(batches[:3]):
        jobs.merge_micro_batch(b, i, current)
    before = _ids_amounts(jobs.read_upsert_current_txns(spark, current))
    jobs.compact_upsert_current_txns(spark, current, 2)
    assert _ids_amounts(jobs.read_upsert_current_txns(spark, current)) == before
    jobs.merge_micro_batch(batches[3], 3, current)
    assert _ids_amounts(jobs.read_upsert_current_txns(spark, current)) == [
        (1, "$1.5"), (2, "$2.5"), (3, "$3.5"), (4, "$4"), (5, "$5"),
    ]


def test_compacting_nothing_hides_no_batch(spark, tmp_out):
    from paysift.sinks import batches as sinks

    # Made-up counts: only batch 5 exists, so compacting up to batch 2 folds nothing.
    table = f"{tmp_out}/counts"
    schema = "city string, txn_count long"
    df = spark.createDataFrame([("a", 1)], schema)
    sinks.write_batch(df, table, 5)
    sinks.compact(spark, table, schema, 2, keys=["city"])
    assert sinks.read_latest(spark, table, ["city"], schema).count() == 1
