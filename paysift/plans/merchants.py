"""Merchants under watch: closeness to fraud, changes of spend, and misspelled cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.rules import cents_rule, key_upper, utc_day
from paysift.operators.proximity import spread_scores
from paysift.operators.shifts import shifts_by_key
from paysift.operators.spelling import likely_spellings
from paysift.plans.analytics import current_txns
from paysift.session import checkpoint_root
from paysift.sources import tables as T


def merchant_fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close each merchant is to confirmed fraud through the cards it shares, to find suspects without disputes of their own."""
    checkpoint_root(spark)
    frauds = T.txn_disputes(spark, data_dir).where("is_fraud").select("txn_id", F.lit(1).alias("fraud")).distinct()
    txns = current_txns(spark, data_dir).where("card_id is not null and merchant_id is not null").select("txn_id", "card_id", "merchant_id")
    links = txns.join(frauds, "txn_id", "left").groupBy(F.col("merchant_id").alias("node"), F.col("card_id").alias("other")).agg(
        F.count(F.lit(1)).alias("n"), F.count("fraud").alias("frauds")
    ).checkpoint()
    own = links.groupBy("node").agg(F.sum("n").alias("n"), (F.sum("frauds") / F.sum("n")).alias("share")).checkpoint()
    scores = spread_scores(links.select("node", "other", "n"), own)
    return own.join(scores, "node").select(F.col("node").alias("merchant_id"), F.col("n").alias("txn_count"), F.col("share").alias("fraud_share"), "score")


def merchant_spend_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a merchant's daily spend moves to another level, to notice takeovers, misuse or loss of business."""
    txns = current_txns(spark, data_dir).select("merchant_id", utc_day("txn_ts").alias("day"), cents_rule("amount").alias("cents"))
    daily = txns.dropna().groupBy("merchant_id", "day").agg(F.sum("cents").cast("bigint").alias("value"))
    return shifts_by_key(daily, "merchant_id").withColumnsRenamed({"before": "cents_before", "after": "cents_after"}).select(
        "merchant_id", "shift_day", "cents_before", "cents_after", "strength"
    )


def misspelled_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities that are probably misspellings of a far more common one in the same state, to correct them at the source."""
    counts = current_txns(spark, data_dir).groupBy(key_upper("merchant_state").alias("state"), key_upper("merchant_city").alias("city")).agg(
        F.count(F.lit(1)).alias("txn_count")
    )
    found = likely_spellings(counts, "state", "city", "txn_count")
    return found.select("state", "city", F.col("likely").alias("likely_city"), "txn_count", "likely_count")
