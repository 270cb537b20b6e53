"""The automaton against plain edit distances, context weights, and held-out accuracy."""

from __future__ import annotations

import os
import random

from paysift.llm import queries, toxicity
from paysift.llm.tables import read

# The abusive words here are made up or mild, for the tests.


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_automaton_agrees_with_edit_distance():
    rng = random.Random(6)
    word = lambda a, b: "".join(rng.choices("abc", k=rng.randint(a, b)))
    for _ in range(40):
        terms = sorted({word(2, 7) for _ in range(6)})
        automaton = toxicity.TermAutomaton(terms)
        for w in {word(0, 8) for _ in range(60)}:
            near = [d for t in terms if (d := distance(w, t)) <= (len(t) >= toxicity.EDIT_LENGTH)]
            assert automaton.edits(w) == min(near, default=None), (terms, w)


def test_stems_take_any_ending():
    automaton = toxicity.TermAutomaton(["grumbl*"])
    assert automaton.edits("grumblings") == 0 and automaton.edits("grumbl") == 0
    assert automaton.edits("grumpy") is None


def test_quoted_terms_count_less():
    model = toxicity.ToxicityModel(["nitwit"])
    used, quoted = model.score("you are a nitwit"), model.score('he wrote "nitwit" on the board')
    assert used > quoted > model.score("a fine day") == model.score(None) == model.score("")
    assert model.score("you are a nitwitt") > model.score("a fine day")


def test_held_out_accuracy(spark, sf_dir):
    folder = os.path.join(os.path.dirname(sf_dir), "sf0.1")
    labels = {r.doc_id: r.toxic for r in read(spark, folder, "labels").collect()}
    rows = [r for r in queries.toxicity_scores(spark, folder).where("held_out").collect() if labels.get(r.doc_id) is not None]
    toxic = [r.score for r in rows if labels[r.doc_id] == 1]
    clean = [r.score for r in rows if labels[r.doc_id] == 0]
    wins = sum((t > c) + (t == c) / 2 for t in toxic for c in clean)
    assert wins / (len(toxic) * len(clean)) > 0.9
    assert sum(s >= 0.5 for s in clean) <= 0.01 * len(clean)


def test_without_labels_nothing_is_toxic(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(odd_docs, labels)
    assert model.terms == [] and model.score("anything") < 0.5
