"""Near-duplicate groups by MinHash against brute force over all pairs."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from paysift.llm import minhash, queries, set_links
from paysift.llm.set_links import Likeness
from paysift.llm.tables import stored
from tests.llm.similar import brute_force, edited

LIKE = Likeness(3, 17, 20)


@pytest.mark.parametrize("seed", [1, 2])
def test_dense_groups_match_brute_force(spark, seed):
    # Made-up families of texts: variants of an original, and copies of them with few edits.
    rng = random.Random(seed)
    texts = {}
    for family in range(4):
        original = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([30, 80, 150]))]
        variants = [original, *(edited(rng, original, rng.randint(2, 8)) for _ in range(3))]
        for _ in range(400 if family == 0 else 40):
            texts[len(texts)] = " ".join(edited(rng, rng.choice(variants), rng.choice([0, 0, 1, 2, 3, 5])))
    for _ in range(60):
        texts[len(texts)] = " ".join(rng.choices(["a", "b", "c", "d"], k=rng.randint(0, 12)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r[0]: (r[1], r[2]) for r in minhash.near_duplicates(docs, LIKE).select("row.doc_id", "n_shingles", "component").collect()}
    assert found == brute_force(texts, LIKE)


def test_query_matches_brute_force_on_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    rows = queries.near_duplicates_by_minhash(spark, small_dir).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts, LIKE)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_odd_rows(spark, corpus_dir, odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect() if r.doc_id is not None}
    rows = queries.near_duplicates_by_minhash(spark, corpus_dir).collect()
    assert len(rows) == 11
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == brute_force(texts, LIKE)


def test_empty_table(spark, empty_dir):
    assert queries.near_duplicates_by_minhash(spark, empty_dir).count() == 0


def test_similar_sets_meet_as_often_as_designed():
    rng = np.random.default_rng(5)
    keys = minhash.short_keys(LIKE)
    factors = minhash.hash_factors(keys)
    met = {0.85: 0, 0.2: 0}
    for similarity in met:
        for _ in range(2000):
            shared = int(200 * similarity)
            x = rng.integers(0, 2**64, 400 - shared, np.uint64, endpoint=False)
            own = (200 - shared) // 2
            a, b = x[: shared + own], np.concatenate([x[:shared], x[shared + own : shared + 2 * own]])
            first, second = minhash.table_keys(np.array([minhash.minhashes(s, factors) for s in (a, b)]), keys)
            met[similarity] += bool((first == second).any())
    assert met[0.85] >= 1998
    assert met[0.2] < 400


def test_a_group_that_links_have_connected_is_not_searched_again(spark, monkeypatch):
    # Made-up page whose copies all differ in the same word.
    words = [f"w{i}" for i in range(120)]
    docs = spark.createDataFrame([(k, " ".join([*words[:60], f"x{k}", *words[61:]])) for k in range(12)], "doc_id long, text string")
    searched = []

    def counted(df, purpose):
        rows = stored(df, purpose)
        if purpose == "shared":
            searched.append(rows.count())
        return rows

    monkeypatch.setattr(set_links, "stored", counted)
    found = minhash.near_duplicates(docs, LIKE)
    assert {r["component"] for r in found.collect()} == {0}
    assert searched[0] > 0 and not any(searched[1:])


def test_sets_that_share_less_than_half_rarely_meet():
    rng = np.random.default_rng(6)
    keys = minhash.short_keys(LIKE)
    factors = minhash.hash_factors(keys)
    met = 0
    for _ in range(1000):
        # Two sets of 200 elements, 114 of them shared: a similarity of 0.4.
        x = rng.integers(0, 2**64, 286, np.uint64, endpoint=False)
        first, second = minhash.table_keys(np.array([minhash.minhashes(s, factors) for s in (x[:200], x[86:])]), keys)
        met += bool((first == second).any())
    assert met < 200


def test_distant_variants_are_compared_without_listing_their_differences(spark, monkeypatch):
    # Made-up page whose variants differ too much from each other to link.
    rng = random.Random(7)
    words = [f"w{i}" for i in range(200)]
    texts = {}
    for k in range(40):
        places = set(rng.sample(range(200), 7))
        texts[k] = " ".join(f"x{k}" if i in places else w for i, w in enumerate(words))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    searched = []

    def counted(df, purpose):
        rows = stored(df, purpose)
        if purpose == "shared":
            searched.append(rows.count())
        return rows

    monkeypatch.setattr(set_links, "stored", counted)
    found = {r[0]: (r[1], r[2]) for r in minhash.near_duplicates(docs, LIKE).select("row.doc_id", "n_shingles", "component").collect()}
    assert found == brute_force(texts, LIKE)
    assert searched[0] > 0 and not any(searched[1:])


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(8)
    for shared, own in [(0, 1), (50, 3), (60, 60), (500, 400)]:
        x = rng.integers(0, 2**64, shared + 2 * own, np.uint64, endpoint=False)
        bits = np.bitwise_count((set_links.sketch(x[: shared + own]) ^ set_links.sketch(np.concatenate([x[:shared], x[shared + own :]]))).view(np.uint64)).sum()
        assert 0 < bits <= 2 * own


def test_rows_with_wanted_keys_are_found(spark):
    rows = spark.createDataFrame([(None if k % 9 == 0 else f"k{k % 700}", k) for k in range(1000)], "key string, n int")
    wanted = spark.createDataFrame([(f"k{k}",) for k in range(0, 2000, 3)], "key string")
    found = set_links.rows_with_keys(rows, wanted)
    assert found.columns == ["key", "n"]
    assert sorted(r["n"] for r in found.collect()) == [k for k in range(1000) if k % 9 and k % 700 % 3 == 0]
