"""Connected components, and the client-merchant graph built on them.

Components are found by alternating two kinds of star steps. In a large-star
step every vertex links its larger neighbours to the least vertex it knows; in
a small-star step it does so with its smaller neighbours and itself. Both keep
the components as they are, and the edges settle into one star for each
component, around its least vertex, after a number of rounds that grows with
the logarithm of a chain's length. Each step is one aggregate and one join over
the edges, so a vertex with very many neighbours is never gathered in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import checkpoint_root

log = logging.getLogger(__name__)


def _to_least(edges: DataFrame) -> DataFrame:
    """Edges with ``least``, the smallest of ``u`` and all its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return edges.join(least, "u")


def star_round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges ``u, v`` whose ``u`` is larger than ``v``.

    Ends of an edge in the result are in one component, and every component stays connected. One round
    turns a star into edges to its least vertex; callers that only need most of a component told apart
    from others can do with it, where all of it takes several rounds.
    """
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
    small = _to_least(large)
    # ``u`` itself goes to the least vertex, as its smaller neighbours do.
    moved = small.select("u", F.col("least").alias("v")).union(small.select(F.col("v").alias("u"), F.col("least").alias("v")))
    return moved.where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex, component`` for both ends of all edges; a component is named by its least vertex.

    ``edges`` has two columns of one orderable type. Edges with a null end are
    left out; a vertex with an edge to itself alone is a component of its own.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.toDF("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull()).checkpoint()
    current = pairs.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    state, rounds = None, 0
    while True:
        # Steps only ever lower the ends of edges, so equal sums mean that nothing changed.
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state, rounds = now, rounds + 1
        current = star_round(current).checkpoint()
    log.info("components settled after %d rounds", rounds)
    inner = current.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    vertices = pairs.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()
    return vertices.join(inner, "vertex", "left").select("vertex", F.coalesce("component", "vertex").alias("component"))


def client_merchant_edges(txns: DataFrame) -> DataFrame:
    """Distinct (client_id, merchant_id) pairs of rows that have both."""
    return (
        txns.where(F.col("client_id").isNotNull() & F.col("merchant_id").isNotNull())
        .select("client_id", "merchant_id")
        .distinct()
    )


def component_labels(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Client labels and merchant labels; a label is the least client id of the component.

    Each merchant links its clients to the least of them, so only clients are vertices.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint()
    first = edges.groupBy("merchant_id").agg(F.min("client_id").alias("first"))
    clients = connected_components(edges.join(first, "merchant_id").select("client_id", "first")).toDF("client_id", "label").checkpoint()
    merchants = first.join(clients, F.col("first") == F.col("client_id")).select("merchant_id", "label")
    return clients, merchants


def components(txns: DataFrame) -> DataFrame:
    """Per client: component id, clients and merchants in the component."""
    clients, merchants = component_labels(client_merchant_edges(txns))
    client_sizes = clients.groupBy("label").agg(F.count(F.lit(1)).alias("component_clients"))
    merchant_sizes = merchants.groupBy("label").agg(F.count(F.lit(1)).alias("component_merchants"))
    return (
        clients.join(client_sizes, "label")
        .join(merchant_sizes, "label", "left")
        .select(
            "client_id",
            F.col("label").alias("component_id"),
            "component_clients",
            F.coalesce("component_merchants", F.lit(0)).cast("bigint").alias("component_merchants"),
        )
    )
