"""Shard placement: shares by weight, few moves, gapless slots."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from paysift.llm import queries, shards


def test_only_the_new_shard_gains_rows(spark):
    tree = shards.even_tree(8)
    df = spark.range(20_000).select("id", shards.place(F.col("id"), tree).alias("a"), shards.place(F.col("id"), shards.with_new_region(tree, 8)).alias("b"))
    rows = df.collect()
    assert all(r.b == r.a or r.b == 8 for r in rows)
    moved = sum(r.b == 8 for r in rows)
    assert abs(moved - 20_000 / 9) < 300
    assert max(abs(n - 2500) for n in Counter(r.a for r in rows).values()) < 300


def test_shares_follow_weights(spark):
    light = shards.Node("light", shard=0, own_weight=1.0)
    heavy = shards.Node("heavy", shard=1, own_weight=3.0)
    share = spark.range(20_000).select(F.avg(shards.place(F.col("id"), shards.Node("root", (light, heavy))))).first()[0]
    assert abs(share - 0.75) < 0.02


def test_slots_are_gapless_with_odd_rows(spark, corpus_dir):
    rows = queries.shard_documents(spark, corpus_dir).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == 11
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()}
    assert all(r.size == len(texts[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in rows)


def test_empty_table(spark, empty_dir):
    assert queries.shard_documents(spark, empty_dir).count() == 0
