"""Licence phrases against a word-by-word search, and notices with edits."""

from __future__ import annotations

import random
import re

from paysift.llm import licenses, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def word_by_word(text):
    words = WORD.findall(text.encode().lower().decode())
    places = []
    for phrase, label in licenses.PHRASES.items():
        want = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(want)] == want]
    return len(words), sorted(places)


def test_phrases_match_a_word_by_word_search():
    texts = [
        "MIT License; mit-license, é mit licenses emit license CC-BY cc by 4.0",
        "The GNU General\nPublic License and the Apache License, Version 2.0. mit  license",
        "émit license mité license",
        "",
    ]
    for text in texts:
        n_words, places = word_by_word(text)
        got = licenses.scan(text)
        assert (got["n_words"], got["n_base"]) == (n_words, len(places))
        assert (got["first_word"], got["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert got["base_labels"] == ",".join(sorted({label for _, label in places}))


def test_notices_are_found_with_up_to_three_edits():
    text = "code. Relaesed under teh MlT licence! and so on"
    assert licenses.scan("x Released under the M1T Licence")["labels"] == "mit"
    [(start, end, label, edits)] = licenses.find_notices("x released undr the mit licence y")
    assert (start, end, label, edits) == (2, 31, "mit", 2)
    assert licenses.find_notices(text.lower()) == []  # five edits
    assert licenses.scan("nothing of that kind")["score"] == 0


def test_every_single_edit_is_found():
    for notice, label in licenses.NOTICES.items():
        for at in range(0, len(notice), 7):
            for edited in (notice[:at] + notice[at + 1 :], notice[:at] + "~" + notice[at:], notice[:at] + "~" + notice[at + 1 :]):
                assert label in [n[2] for n in licenses.find_notices(f"start {edited} end")]


def test_notices_close_to_each_other_are_all_found():
    exact, edited = "released under the mit license", "released under the mit licence"
    assert len(licenses.find_notices(f"{edited}.\n" * 50 + exact)) == 51
    rng = random.Random(5)
    for _ in range(300):
        text, want = "", []
        for _ in range(rng.randint(1, 8)):
            notice = rng.choice([exact, edited, "released undr the mit licence", "reIeased under teh mit license", "licensed under the apache license, version 2.O"])
            want.append((len(text), len(text) + len(notice)))
            text += notice + rng.choice([" ", ". ", ";\n", " and ", " -- or -- "])
        got = licenses.find_notices(text)
        assert [(start, end) for start, end, *_ in got] == want, text


def test_query_takes_odd_rows(spark, corpus_dir, odd_docs):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = queries.license_scan(spark, corpus_dir).collect()
    assert len(rows) == 11
    assert all(r.n_words == word_by_word(texts[r.doc_id])[0] and r.n_base == 0 for r in rows)
