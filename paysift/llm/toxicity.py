"""Toxicity scores from a learned lexicon, found despite misspellings and weighed by context.

The lexicon is learned from labelled texts: words, and beginnings shared by
several word forms, that toxic texts hold far more often than clean ones. All
terms form one trie. A Levenshtein automaton runs over it, so a word is matched
in one pass against every term within the allowed edits; the states met are kept
as a table, which makes the automaton deterministic as it is used.

A match counts less if the words around it quote or report it instead of using
it. The score is a logistic function of how much of each kind of match a text
holds. Null and empty texts have no match and get the lowest score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.session import checkpoint_root

#: Labelled texts that the lexicon and the weights are fitted on, at most.
FIT_TEXTS = 12_000
#: A term stands in this share of the toxic texts at least, and this many times likelier there than in clean ones.
MIN_SHARE, MIN_RATIO = 0.01, 20.0
#: Lengths of the beginnings that word forms may share, and how many forms make a beginning a term.
STEM_LENGTHS, MIN_FORMS = range(4, 9), 4
#: Whole words from this length on may have one edit.
EDIT_LENGTH = 5
#: What a quoted or reported match counts, and how many characters around it decide.
QUOTED_WEIGHT, CONTEXT_CHARS = 0.25, 40

_WORDS = re.compile(r"[^\W\d_]+")
_OPEN_QUOTE = re.compile(r"[\"“„«‹‘][^\"”»›’\n]*$")
_CLOSE_QUOTE = re.compile(r"^[^\"“„«‹‘\n]*[\"”“»›’]")
#: Words that report or discuss another's wording.
_REPORT = re.compile(r"\b(?:said|says|called|calls|quoted?|quoting|wrote|words?|terms?|insults?|slurs?|mot|wort|palabra)\b")


class TermAutomaton:
    """Levenshtein automaton over a trie of terms; a term ending in ``*`` takes any ending."""

    def __init__(self, terms: list[str]):
        self._children: list[dict[str, int]] = [{}]
        self._allowed: dict[int, int] = {}
        self._stems: set[int] = set()
        for term in terms:
            node = 0
            for c in term.rstrip("*"):
                if c not in self._children[node]:
                    self._children[node][c] = len(self._children)
                    self._children.append({})
                node = self._children[node][c]
            if term.endswith("*"):
                self._stems.add(node)
            else:
                self._allowed[node] = int(len(term) >= EDIT_LENGTH)
        self._states: list[tuple[dict[int, int], dict[str, int]]] = []
        self._ids: dict[frozenset, int] = {}
        self._start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        for node, edits in list(nodes.items()):  # letters of the term that the word leaves out
            if not edits:
                for child in self._children[node].values():
                    nodes.setdefault(child, 1)
        key = frozenset(nodes.items())
        if key not in self._ids:
            self._ids[key] = len(self._states)
            self._states.append((nodes, {}))
        return self._ids[key]

    def _step(self, nodes: dict[int, int], c: str) -> int:
        after: dict[int, int] = {}
        for node, edits in nodes.items():
            if node in self._stems and not edits:
                return -2
            child = self._children[node].get(c)
            if child is not None:
                after[child] = min(edits, after.get(child, 1))
            if not edits:  # a letter too many, or another letter
                for other in (node, *self._children[node].values()):
                    after.setdefault(other, 1)
        return self._state(after) if after else -1

    def edits(self, word: str) -> int | None:
        """Edits between a word and the nearest term, or None if no term is near."""
        state = self._start
        for c in word:
            nodes, steps = self._states[state]
            after = steps.get(c)
            if after is None:
                after = steps[c] = self._step(nodes, c)
            if after < 0:
                return None if after == -1 else 0
            state = after
        nodes = self._states[state][0]
        ends = [e for n, e in nodes.items() if (n in self._allowed and e <= self._allowed[n]) or (n in self._stems and not e)]
        return min(ends, default=None)


@dataclass
class ToxicityModel:
    """Lexicon, near words that are known to be clean, and the weights of the score."""

    terms: list[str]
    clean_words: frozenset[str] = frozenset()
    weights: list[float] = field(default_factory=lambda: [-4.0, 2.0, 1.0, 1.0])

    def __post_init__(self) -> None:
        self._automaton = TermAutomaton(self.terms)
        self._known: dict[str, int | None] = {}

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "clean_words": self.clean_words, "weights": self.weights}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def near(self, word: str) -> int | None:
        """Edits between a lower-case word and the nearest term; None for clean words."""
        if word not in self._known:
            if len(self._known) > 200_000:
                self._known.clear()
            edits = self._automaton.edits(word)
            self._known[word] = None if edits and word in self.clean_words else edits
        return self._known[word]

    def features(self, text: str | None) -> list[float]:
        """Weight of exact matches, of misspelled ones, and of both for each hundred words; logarithms."""
        low = (text or "").lower()
        words = _WORDS.findall(low)
        hits = {w: edits for w in set(words) if (edits := self.near(w)) is not None}
        mass = [0.0, 0.0]
        if hits:
            for m in re.finditer(rf"(?<![^\W\d_])(?:{'|'.join(map(re.escape, hits))})(?![^\W\d_])", low):
                before, after = low[max(0, m.start() - CONTEXT_CHARS) : m.start()], low[m.end() : m.end() + CONTEXT_CHARS]
                quoted = (_OPEN_QUOTE.search(before) and _CLOSE_QUOTE.search(after)) or _REPORT.search(before)
                mass[hits[m[0]]] += QUOTED_WEIGHT if quoted else 1.0
        return [math.log1p(mass[0]), math.log1p(mass[1]), math.log1p(100 * sum(mass) / max(len(words), 1))]

    def score(self, text: str | None) -> float:
        """Likelihood of toxicity, from 0 to 1."""
        x = self.weights[0] + sum(w * f for w, f in zip(self.weights[1:], self.features(text), strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """``text`` and ``toxic`` of up to ``limit`` labelled rows, drawn by a hash of their id."""
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(limit)
    )
    # ``limit`` bounds the side that is broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def learn_terms(texts: DataFrame) -> list[str]:
    """All terms that set toxic texts apart; each stands in a share of them, so longer corpora don't give more."""
    totals = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not totals.get(1) or not totals.get(0):
        return []
    words = texts.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))).alias("word"))
    counts = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).where("toxic > 0 or clean > 0")
    likelier = (F.col("toxic") / totals[1]) / ((F.col("clean") + 0.5) / totals[0]) >= MIN_RATIO
    telling = likelier & (F.col("toxic") >= max(3.0, MIN_SHARE * totals[1]))
    stems = (
        counts.select("toxic", "clean", F.explode(F.array(*(F.struct(F.substring("word", 1, n).alias("stem"), (F.length("word") >= n).alias("fits")) for n in STEM_LENGTHS))).alias("s"))
        .where("s.fits")
        .groupBy(F.col("s.stem").alias("word"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.sum((F.col("toxic") > 0).cast("int")).alias("forms"))
        .where((F.col("forms") >= MIN_FORMS) & telling)
        .select(F.concat("word", F.lit("*")).alias("word"), "toxic")
    )
    found = counts.where(telling).select("word", "toxic").union(stems).orderBy(F.desc("toxic"), "word")
    return [r["word"] for r in found.collect()]


def _fit_weights(x: np.ndarray, y: np.ndarray, steps: int = 30) -> list[float]:
    """Weights of a logistic score by Newton's method, held back a little towards 0."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    hold = np.diag([1e-3, *[0.1] * (x.shape[1] - 1)])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold, x.T @ (p - y) + hold @ w)
    return w.tolist()


def fit(docs: DataFrame, labels: DataFrame, limit: int = FIT_TEXTS) -> ToxicityModel:
    """Learn a model from ``labels`` (doc_id, toxic) and the texts they name."""
    checkpoint_root(docs.sparkSession)
    texts = labelled_texts(docs, labels, limit).checkpoint()
    model = ToxicityModel(learn_terms(texts))
    if not model.terms:
        return model

    def near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = {w for batch in batches for x in batch["text"] for w in set(_WORDS.findall((x.as_py() or "").lower())) if model.near(w)}
        yield pa.RecordBatch.from_pydict({"word": pa.array(sorted(near), pa.string())})

    # Only words of the labelled texts, whose number is bounded, come back.
    clean = texts.where("toxic = 0").select("text").mapInArrow(near_words, "word string").distinct().collect()
    model = ToxicityModel(model.terms, frozenset(r["word"] for r in clean))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [model.features(x.as_py()) for x in batch["text"]]
            yield pa.RecordBatch.from_pydict({"toxic": batch["toxic"], "x": pa.array(rows, pa.list_(pa.float64()))})

    rows = texts.mapInArrow(features, "toxic int, x array<double>").collect()  # at most ``limit`` short rows
    weights = _fit_weights(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows]))
    return ToxicityModel(model.terms, model.clean_words, weights)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of each text."""

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(x.as_py()) for x in texts], pa.float64())

    scores.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scores, "double")(text)
