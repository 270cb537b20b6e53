"""Sketch-based summaries for feeds too large for exact distinct counts.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary (``percentile_approx``); both merge partial
sketches map-side, so a hot key costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.rules import cents_rule, key_upper, utc_day
from paysift.operators.cleaning import location_scope_split
from paysift.session import new_work_dir
from paysift.sources import tables as T

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Buckets of a stored summary of clients, as a power of two: 8 KB at most, about 1% error.
SUMMARY_LG_BUCKETS = 13


def approx_distinct_clients_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count and sketched distinct clients per normalised city."""
    rows = T.card_txns(spark, data_dir).where(F.col("client_id").isNotNull()).select(
        key_upper("merchant_city").alias("city"), "client_id"
    )
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.greatest(F.approx_count_distinct("client_id", DISTINCT_RSD), F.lit(1)).cast("bigint").alias("approx_clients"),
    )


def approx_amount_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched median, 90th and 99th percentile cents per US state."""
    scoped = location_scope_split(T.card_txns(spark, data_dir), T.us_states(spark, data_dir))
    rows = scoped.where(F.col("scope") == "domestic").select("state", cents_rule("amount").alias("cents")).where(
        F.col("cents").isNotNull()
    )
    agg = rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("cents", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "state", "n",
        F.col("_q")[0].cast("bigint").alias("p50_cents"),
        F.col("_q")[1].cast("bigint").alias("p90_cents"),
        F.col("_q")[2].cast("bigint").alias("p99_cents"),
    )


def approx_heavy_merchants(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Merchants carrying at least ``share`` of all rows.

    Per-merchant counts are combined map-side before the shuffle, so the
    exchange carries at most one row per merchant per task; the counts
    reported are exact, which is within any error budget.
    """
    txns = T.card_txns(spark, data_dir).select("merchant_id")
    n = txns.count()
    per_merchant = txns.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    return per_merchant.where(F.col("est_count") >= F.lit(share * n)).select("merchant_id", "est_count")


def approx_daily_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count and sketched distinct cards per UTC day."""
    rows = T.card_txns(spark, data_dir).where(F.col("txn_ts").isNotNull() & F.col("card_id").isNotNull()).select(
        utc_day("txn_ts").alias("day"), "card_id"
    )
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.approx_count_distinct("card_id", DISTINCT_RSD).cast("bigint").alias("approx_cards"),
    )


def write_daily_clients(txns: DataFrame, folder: str) -> None:
    """Store ``day, clients``: one summary of each UTC day's clients that can be merged with others."""
    rows = txns.where(F.col("txn_ts").isNotNull() & F.col("client_id").isNotNull()).select(utc_day("txn_ts").alias("day"), "client_id")
    rows.groupBy("day").agg(F.hll_sketch_agg("client_id", SUMMARY_LG_BUCKETS).alias("clients")).write.parquet(folder)


def _with_earlier(summaries: DataFrame, days: int) -> DataFrame:
    """Each day's summary merged with the one of ``days`` days before."""
    both = summaries.select(F.explode(F.array("day", F.date_add("day", days))).alias("day"), "clients")
    return both.groupBy("day").agg(F.hll_union_agg("clients").alias("clients"))


def clients_in_range(daily: DataFrame, days: int) -> DataFrame:
    """``day, clients``: summaries of the ``days`` days up to each day.

    A client counts once however often it is merged, so ranges may overlap:
    doubling them takes as many steps as the logarithm of ``days``.
    """
    covered = 1
    while covered < days:
        more = min(covered, days - covered)
        daily, covered = _with_earlier(daily, more), covered + more
    return daily


def approx_rolling_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched number of clients active in the week, month and year up to each day, from stored daily summaries alone."""
    folder = new_work_dir(spark, "daily_clients")
    write_daily_clients(T.card_txns(spark, data_dir), folder)
    daily = spark.read.schema("day date, clients binary").parquet(folder)
    out = daily.select("day")
    for days in (7, 30, 365):
        count = F.greatest(F.hll_sketch_estimate("clients"), F.lit(1)).cast("bigint")
        out = out.join(clients_in_range(daily, days).select("day", count.alias(f"clients_{days}d")), "day")
    return out


# Reference SQL for the one summary here whose result is exact (DuckDB, tables as views).
APPROX_HEAVY_MERCHANTS_SQL = """
SELECT merchant_id, count(*) AS est_count FROM card_txns WHERE merchant_id IS NOT NULL
GROUP BY merchant_id HAVING count(*) >= 0.001 * (SELECT count(*) FROM card_txns)
"""
