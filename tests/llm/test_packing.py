"""Packing: every token placed once, no overlaps, and as few sequences as one-by-one best fit."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from paysift.llm import packing, queries


def one_by_one(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
            rooms.append(min(fits) - n)
        else:
            rooms.append(capacity - n)
    return len(rooms)


def check_sequences(rows, capacity):
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(places)


def test_plan_needs_no_more_sequences_than_single_pieces():
    rng = random.Random(1)
    for _ in range(60):
        capacity = rng.randint(5, 60)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 200))]
        slots = packing.plan(Counter(lengths), capacity)
        used = {s[3] + k // s[4] for s in slots for k in range(s[2] - s[1])}
        assert len(used) == one_by_one(lengths, capacity)


def test_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(2)
    rows = [(i, min(16, 1 + int(rng.expovariate(0.2)))) for i in range(3000)] + [(7, 3)] * 4
    pieces = spark.createDataFrame(rows, "key long, length int").checkpoint()
    packed = packing.pack(pieces, ["key"], 16).collect()
    assert Counter((r.key, r.length) for r in packed) == Counter(rows)
    assert check_sequences(packed, 16) == one_by_one([n for _, n in rows], 16)


def test_query_places_whole_odd_texts(spark, corpus_dir):
    rows = queries.packed_documents(spark, corpus_dir).collect()
    check_sequences(rows, queries.SEQUENCE_TOKENS)
    assert sorted(r.length for r in rows if r.doc_id in (0, 1, 2)) == [1, 1, 1]
    long_text = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == 8)
    assert [(p, s) for p, s, _ in long_text] == [(k, 2048 * k) for k in range(20)]
    assert sum(n for *_, n in long_text) == 40_001


def test_empty_table(spark, empty_dir):
    assert queries.packed_documents(spark, empty_dir).count() == 0
