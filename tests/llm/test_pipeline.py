"""The corpus pipeline on odd rows and on documents made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from paysift.llm import secrets


def run_stages(spark, docs, data_dir, last):
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir)
        if name == last:
            return docs
    return docs


def test_each_stage_takes_effect(spark, tmp_out):
    prose = lambda k, n=60: " ".join(f"w{k}x{i}" for i in range(n))
    rows = [(i, prose(i)) for i in range(40)]
    rows += [(100 + i, f"{prose(100 + i)} nitwit dunderhead you nitwit") for i in range(40)]
    rows += [(200, prose(3)), (201, prose(3) + " more"), (202, "too short"), (203, prose(203) + " token=abcdef123456")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"), F.lit("x").alias("kept"))
    docs.write.parquet(f"{tmp_out}/documents.parquet")
    spark.createDataFrame([(i, 0, int(100 <= i < 140)) for i, _ in rows if i < 200], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_out}/labels.parquet")
    masked = run_stages(spark, docs, tmp_out, "secret scan")
    assert masked.columns == docs.columns
    left = {r.doc_id: r for r in masked.collect()}
    assert sorted(left) == [*range(40), 203]
    assert left[203].text.endswith(" [SECRET]") and left[203].n_chars == len(left[203].text)
    assert not any(secrets.find_secrets(r.text) for r in left.values())
    packed = corpus_pipeline.run(spark, tmp_out)
    assert {r.doc_id for r in packed.collect()} == set(left)


def test_odd_rows_and_no_rows(spark, corpus_dir, odd_docs):
    spark.createDataFrame([(3, 1, 0), (4, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{corpus_dir}/labels.parquet")
    masked = run_stages(spark, odd_docs, corpus_dir, "secret scan")
    assert masked.columns == odd_docs.columns
    assert run_stages(spark, odd_docs.limit(0), corpus_dir, "packing").count() == 0
