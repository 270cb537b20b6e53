"""Groups of near copies against brute force over all pairs."""

from __future__ import annotations

import logging
import os
import random

import pytest

from paysift.llm import jaccard_join, queries
from paysift.llm.set_links import Likeness
from tests.llm.similar import brute_force, edited


def got(spark, texts, like):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return {r[0]: (r[1], r[2]) for r in jaccard_join.similar_groups(docs, like).select("row.doc_id", "n_shingles", "component").collect()}


@pytest.mark.parametrize(("like", "seed"), [(Likeness(3, 9, 10), 1), (Likeness(5, 4, 5), 2), (Likeness(1, 3, 5), 3)])
def test_dense_groups_match_brute_force(spark, like, seed):
    # Made-up texts: families of one original, variants of it, and copies of both with few edits.
    rng = random.Random(seed)
    texts = {}
    for family in range(4):
        original = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([30, 80, 150]))]
        variants = [original, *(edited(rng, original, rng.randint(2, 6)) for _ in range(3))]
        for _ in range(110 if family == 0 else 25):
            texts[len(texts)] = " ".join(edited(rng, rng.choice(variants), rng.choice([0, 0, 1, 1, 2, 3, 4])))
    for _ in range(60):
        texts[len(texts)] = " ".join(rng.choices(["a", "b", "c", "d"], k=rng.randint(0, 12)))
    keys = list(texts)
    rng.shuffle(keys)
    texts = dict(zip(keys, texts.values(), strict=True))
    assert got(spark, texts, like) == brute_force(texts, like)


def test_many_variants_of_one_page_fall_apart_quickly(spark, caplog):
    # Made-up page of 120 words in which every copy has two words replaced, so few copies link directly.
    rng = random.Random(4)
    texts = {}
    for key in range(3000):
        words = [f"w{i}" for i in range(120)]
        for at in rng.sample(range(120), 2):
            words[at] = f"n{rng.randrange(5)}"
        texts[key] = " ".join(words)
    with caplog.at_level(logging.INFO, "paysift.llm.set_links"):
        found = got(spark, texts, Likeness(3, 9, 10))
    levels = [r.args[0] for r in caplog.records if r.msg.startswith("links found")]
    assert len(levels) == 1 and levels[0] < 10
    assert found == brute_force(texts, Likeness(3, 9, 10))


def test_query_matches_brute_force_on_documents(spark, sf_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(os.path.dirname(sf_dir), "sf0.001", "documents.parquet")).collect()}
    rows = queries.near_duplicate_groups(spark, os.path.join(os.path.dirname(sf_dir), "sf0.001")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts, Likeness(3, 9, 10))


def test_odd_rows(spark, corpus_dir, odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect() if r.doc_id is not None}
    rows = queries.near_duplicate_groups(spark, corpus_dir).collect()
    assert len(rows) == 11
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == brute_force(texts, Likeness(3, 9, 10))


def test_different_texts_under_one_key_all_stay(spark):
    prose = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    rows = [(1, prose(1)), (1, prose(2)), (2, prose(1) + " more"), (2, prose(3)), (3, prose(4)), (3, prose(4)), (None, prose(5)), (None, prose(5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = jaccard_join.without_near_duplicates(docs, Likeness(5, 4, 5))
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([rows[0], rows[1], rows[3], rows[4], rows[6]], key=str)


def test_empty_table(spark, empty_dir):
    assert queries.near_duplicate_groups(spark, empty_dir).count() == 0
