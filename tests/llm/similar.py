"""Shingle sets, groups and edited texts worked out plainly, for the tests of near-duplicate search."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text, width):
    words = [w.encode().lower() for w in WORD.findall(text or "")]
    if 0 < len(words) < width:
        return {tuple(words)}
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force(texts, like):
    """Size and component of every key, by comparing all pairs."""
    sets = {k: plain_set(t, like.width) for k, t in texts.items()}
    top = {k: k for k in sets}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if sets[a] and sets[b] and find(a) != find(b) and like.links(len(sets[a] & sets[b]), len(sets[a]), len(sets[b])):
                x, y = sorted((find(a), find(b)))
                top[y] = x
    return {k: (len(sets[k]), find(k)) for k in keys}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        kind = rng.random()
        if kind < 0.6:
            words[at] = rng.choice(["x", "y", f"n{rng.randrange(40)}"])
        elif kind < 0.8:
            del words[at]
        else:
            words.insert(at, f"n{rng.randrange(40)}")
    return words
