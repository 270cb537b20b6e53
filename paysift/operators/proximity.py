"""Scores that spread between two kinds of nodes, such as merchants and cards.

Half of a node's score is its own, and half is the mean score of its neighbours,
whose scores are the means of theirs in turn. These equations have one solution.
Passing scores on again and again halves the error each time; Chebyshev steps
divide it by almost six, since the equations' eigenvalues lie between 1/2 and 1.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import checkpoint_root

#: Centre and half width of the range of eigenvalues, and what an error shrinks by in each step.
CENTRE, HALF_WIDTH = 0.75, 0.25
SHRINKING = (math.sqrt(2) - 1) / (math.sqrt(2) + 1)


def _mean(links: DataFrame, values: DataFrame, at: str, to: str) -> DataFrame:
    """Mean ``value`` of the neighbours that each node of the column ``to`` has in ``at``."""
    return links.join(values, at).groupBy(to).agg((F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("value"))


def spread_scores(links: DataFrame, own: DataFrame, error: float = 1e-10) -> DataFrame:
    """``node, score`` from ``links`` (node, other, n) and ``own`` (node, n, share).

    ``n`` counts what links a pair, and all links of a node. ``share`` is its own
    score from 0 to 1. No score is off by more than ``error``. The number of steps
    follows from the sum of ``share``, and grows with its logarithm only.
    """
    checkpoint_root(links.sparkSession)
    links = links.checkpoint()
    half = F.col("share") / 2
    state = own.select("node", "share", F.lit(0.0).alias("score"), half.alias("rest"), half.alias("step")).checkpoint()
    # The error is measured with each node weighed by its links, so it bounds that of any single node.
    start = math.sqrt(own.agg(F.sum(F.col("n") * F.col("share") * F.col("share"))).first()[0] or 0.0)
    steps = math.ceil(math.log(2 * start / error) / -math.log(SHRINKING)) if start else 0
    length = 1 / CENTRE
    for i in range(steps):
        passed = _mean(links, _mean(links, state.select("node", F.col("step").alias("value")), "node", "other"), "other", "node")
        rest = F.col("rest") - length * (F.col("step") - F.col("value") / 2)
        keep = (HALF_WIDTH * length) ** 2 / (4 if i else 2)
        moved = state.join(passed, "node").select("node", "share", (F.col("score") + length * F.col("step")).alias("score"), rest.alias("rest"), (rest + keep * F.col("step")).alias("step"))
        state = moved.checkpoint()
        length = 1 / (CENTRE - keep / length)
    return state.select("node", F.greatest(half, F.least("score", F.lit(1.0))).alias("score"))
