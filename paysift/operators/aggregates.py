"""Grouped aggregations of the reports.

All are exact and plan as hash aggregates with a partial (map-side) phase, so a
hot key such as the ONLINE city is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def amount_by(df: DataFrame, key: str, value_col: str = "amount_value", out_col: str = "total_amount") -> DataFrame:
    """Exact sum of ``value_col`` per raw ``key``, rounded half-up to 2 places, as double.

    Rows with a null value are skipped; keys with no value at all are dropped.
    Filtering after the aggregate keeps the value expression out of the scan's
    filter, so it is computed once per row.
    """
    return (
        df.groupBy(key)
        .agg(F.round(F.sum(value_col), 2).cast("double").alias(out_col), F.count(value_col).alias("_n"))
        .where(F.col("_n") > 0)
        .drop("_n")
    )


def channel_counts(df: DataFrame, label_col: str = "transaction_type") -> DataFrame:
    """Row count per channel label."""
    return df.groupBy(label_col).agg(F.count(F.lit(1)).alias("txn_count"))


def cents_statistics(df: DataFrame, keys: Sequence[str], cents_col: str = "amount_cents") -> DataFrame:
    """Count, total cents and truncated average cents per key over rows with cents."""
    return (
        df.groupBy(*keys)
        .agg(F.count(cents_col).alias("txn_count"), F.sum(cents_col).alias("total_cents"))
        .where(F.col("txn_count") > 0)
        .withColumn("avg_cents", F.expr("total_cents div txn_count"))
    )


def cents_to_dollars(c) -> "F.Column":
    """Whole cents as ``decimal(20,2)`` dollars."""
    return (F.col(c).cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,2)")


def city_statistics(keyed: DataFrame, city_col: str = "city", cents_col: str = "amount_cents") -> DataFrame:
    """Per normalised city: count, total and average ticket (truncated toward zero)."""
    stats = cents_statistics(keyed, [city_col], cents_col)
    return stats.select(
        F.col(city_col).alias("city"),
        "txn_count",
        cents_to_dollars("total_cents").alias("total_amount"),
        cents_to_dollars("avg_cents").alias("avg_amount"),
    )


def global_statistics(per_city: DataFrame) -> DataFrame:
    """One summary row over per-city statistics; the average is rounded, not truncated.

    Always returns exactly one row (zeros and a null average when empty).
    """
    cents = (F.col("total_amount") * 100).cast("bigint")
    agg = per_city.agg(
        F.count(F.lit(1)).alias("city_count"),
        F.coalesce(F.sum("txn_count"), F.lit(0)).cast("bigint").alias("txn_count"),
        F.coalesce(F.sum(cents), F.lit(0)).cast("bigint").alias("total_cents"),
    )
    t, n = F.col("total_cents"), F.col("txn_count")
    half_up = F.expr("(2 * abs(total_cents) + txn_count) div (2 * txn_count)")
    avg_cents = F.when(n > 0, F.when(t < 0, -half_up).otherwise(half_up))
    return agg.select(
        "city_count",
        "txn_count",
        cents_to_dollars("total_cents").alias("total_amount"),
        (avg_cents.cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("avg_amount"),
    )


def location_totals(counts: DataFrame, keys: Sequence[str] = ("scope", "location")) -> DataFrame:
    """Total rows and distinct categories per location, over all its categories."""
    return counts.groupBy(*keys).agg(
        F.sum("txn_count").cast("bigint").alias("total_count"),
        F.count(F.lit(1)).alias("category_count"),
    )
