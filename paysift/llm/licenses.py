"""Licence notices in texts: exact phrases, and short notices with a few edits.

A notice may differ from its standard wording by up to ``MAX_EDITS`` characters
put in, left out or changed. Split into one part more than that, at least one
part must then stand in the text unchanged. These parts are searched exactly;
around each place where one is found, the regex library looks for the whole
notice within the allowed edits and reports where it begins and ends. Each place
is searched by itself, so that a notice does not hide another one close to it.

Texts are compared with A-Z in lower case. Words are runs of digits, letters and
characters beyond ASCII. A null text counts as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases that are found word by word, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Standard wordings of short notices, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted, free of charge, to any person": "mit",
    "licensed under the apache license, version 2.0": "apache",
    "under the terms of the gnu general public license": "gpl",
    "licensed under a creative commons attribution 4.0 international license": "cc-by",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
MAX_EDITS = 3

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_PLACES = [
    (re.compile(rb"(?<![0-9a-z\x80-\xff])" + rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+".join(p.encode().split()) + rb"(?![0-9a-z\x80-\xff])"), label)
    for p, label in PHRASES.items()
]


@lru_cache(1)
def _seeds() -> tuple[ahocorasick.Automaton, dict[str, regex.Pattern]]:
    """Automaton of the exact parts, each with its notices and places there, and the patterns."""
    found: dict[str, list[tuple[str, int]]] = {}
    for notice in NOTICES:
        cuts = [len(notice) * k // (MAX_EDITS + 1) for k in range(MAX_EDITS + 2)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            found.setdefault(notice[a:b], []).append((notice, a))
    automaton = ahocorasick.Automaton()
    for seed, uses in found.items():
        automaton.add_word(seed, (len(seed), uses))
    automaton.make_automaton()
    return automaton, {n: regex.compile(rf"(?b)(?:{regex.escape(n)}){{e<={MAX_EDITS}}}") for n in NOTICES}


def find_notices(text: str) -> list[tuple[int, int, str, int]]:
    """(start, end, label, edits) of every notice in a text with A-Z in lower case, in code points."""
    automaton, patterns = _seeds()
    windows: dict[str, set[int]] = {}
    for last, (size, uses) in automaton.iter(text):
        for notice, at in uses:
            windows.setdefault(notice, set()).add(last + 1 - size - at)
    found = []
    for notice, begins in windows.items():
        spans = []
        for begin in begins:
            m = patterns[notice].search(text, max(0, begin - MAX_EDITS), min(begin + len(notice) + MAX_EDITS, len(text)))
            if m:
                spans.append((m.start(), m.end(), NOTICES[notice], sum(m.fuzzy_counts)))
        kept: list[tuple[int, int, str, int]] = []
        for span in sorted(spans):
            # Neighbours share no more than a few characters taken as edits; what shares more is the same notice.
            if not kept or span[0] >= kept[-1][1] - MAX_EDITS:
                kept.append(span)
            elif span[3] < kept[-1][3]:
                kept[-1] = span
        found += kept
    return sorted(found)


def scan(text: str) -> dict:
    """Phrase places, notices and a score from 0 to 1 for one text."""
    raw = text.encode().lower()  # of bytes, only A-Z change
    hits = [(m.start(), label) for pattern, label in _PLACES for m in pattern.finditer(raw)]
    notices = find_notices(raw.decode())
    labels = {label for _, label in hits}
    n_words = len(_WORD.findall(raw))
    starts = [len(_WORD.findall(raw[:at])) for at in ({min(hits)[0], max(hits)[0]} if hits else ())]
    likeness = max((1 - edits / (end - start) for start, end, _, edits in notices), default=0.0)
    return {
        "n_words": n_words,
        "n_base": len(hits),
        "first_word": min(starts, default=None),
        "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted(labels)),
        "labels": ",".join(sorted(labels | {label for _, _, label, _ in notices})),
        "score": 1.0 if hits else max(likeness, 0.0),
        "notices": [{"start": s, "end": e, "label": label, "edits": k} for s, e, label, k in notices],
    }


_RESULT = pa.struct(
    [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64())]
    + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
    + [("notices", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.string()), ("edits", pa.int32())])))]
)


def license_scan(text: Column) -> Column:
    """What ``scan`` finds in each text, as a struct."""

    def scans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([scan(x.as_py() or "") for x in texts], _RESULT)

    scans.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(
        scans,
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "notices array<struct<start: int, end: int, label: string, edits: int>>",
    )(text)
