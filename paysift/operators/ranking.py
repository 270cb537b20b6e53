"""Per-location category counts, top-k ranking and ranking text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.rules import key_text, key_upper
from paysift.operators.cleaning import usable_location, with_scope
from paysift.operators.enrich import with_mcc_description


def scoped_locations(txns: DataFrame, us_states: DataFrame, scopes: Sequence[str] = ("city", "state", "country")) -> DataFrame:
    """Every row once in scope 'city' and, when usable, once in 'state' or 'country'.

    Input columns ``merchant_city, merchant_state, mcc``; output ``scope,
    location, mcc``. One scan feeds all three ranking scopes; ``scopes``
    selects which of them to keep.
    """
    keyed = txns.select(
        key_upper("merchant_city").alias("city"),
        key_upper("merchant_state").alias("state"),
        key_text("mcc").alias("mcc_key"),
    )
    usable = usable_location()
    keyed = keyed.withColumn("_usable", usable)
    scoped = with_scope(keyed, us_states)
    region = F.when(
        F.col("_usable"),
        F.struct(
            F.when(F.col("scope") == "domestic", "state").otherwise("country").alias("scope"),
            F.col("state").alias("location"),
        ),
    )
    pairs = F.array(F.struct(F.lit("city").alias("scope"), F.col("city").alias("location")), region)
    return (
        scoped.select(F.explode(pairs).alias("_p"), "mcc_key")
        .where(F.col("_p").isNotNull() & F.col("_p.scope").isin(list(scopes)))
        .select(F.col("_p.scope").alias("scope"), F.col("_p.location").alias("location"), F.col("mcc_key").alias("mcc"))
    )


def category_counts(rows: DataFrame, keys: Sequence[str] = ("scope", "location")) -> DataFrame:
    """Rows per (keys..., mcc)."""
    return rows.groupBy(*keys, "mcc").agg(F.count(F.lit(1)).alias("txn_count"))


def top_k(counts: DataFrame, k: int = 3, keys: Sequence[str] = ("scope", "location")) -> DataFrame:
    """The first ``min(k, n)`` categories per location with its total.

    Order: count descending, then code ascending; ranks 1..k with no gaps and
    ties never extend the cut. ``total_count`` covers every category of the
    location, computed before the cut. The input already holds one row per
    (location, category), so each window partition is small.
    """
    w = Window.partitionBy(*keys)
    ordered = w.orderBy(F.col("txn_count").desc(), F.col("mcc").asc())
    return (
        counts.withColumn("total_count", F.sum("txn_count").over(w).cast("bigint"))
        .withColumn("rank", F.row_number().over(ordered).cast("bigint"))
        .where(F.col("rank") <= k)
    )


def describe_top(top: DataFrame, mcc_codes: DataFrame) -> DataFrame:
    """Add ``mcc_description`` to ranked rows (only k rows per location are looked up)."""
    return with_mcc_description(top, mcc_codes, "mcc")


def ranking_text(described: DataFrame, keys: Sequence[str] = ("location",)) -> DataFrame:
    """One row per location: 'Top-<rank>: <mcc> (<description>) <count>' joined by ' | '."""
    entry = F.format_string("Top-%d: %s (%s) %d", F.col("rank"), F.col("mcc"), F.col("mcc_description"), F.col("txn_count"))
    grouped = described.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), entry.alias("text")))).alias("_entries"),
        F.first("total_count").alias("total_count"),
    )
    return grouped.select(
        *keys,
        F.array_join(F.transform("_entries", lambda e: e["text"]), " | ").alias("top_categories"),
        "total_count",
    )


def category_summary(counts: DataFrame, keys: Sequence[str] = ("scope",)) -> DataFrame:
    """Distinct locations and distinct categories per scope, before any top-k cut."""
    return counts.groupBy(*keys).agg(
        F.count_distinct("location").alias("location_count"),
        F.count_distinct("mcc").alias("mcc_count"),
    )
