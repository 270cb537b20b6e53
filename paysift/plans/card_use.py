"""How cards are used: outings, and what happened before a dispute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.rules import cents_rule
from paysift.operators.sequences import HOUR_MICROS, latest_before, session_starts
from paysift.plans import duckdb_rules as D
from paysift.plans.analytics import current_txns
from paysift.sources import tables as T


def card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's outings: uses that follow each other without a pause of more than 30 minutes."""
    used = current_txns(spark, data_dir).where(F.col("card_id").isNotNull() & F.col("txn_ts").isNotNull())
    rows = session_starts(used.select("card_id", "txn_ts", "merchant_id", cents_rule("amount").alias("cents")), "card_id", "txn_ts", "30 minutes")
    return rows.groupBy("card_id", "session_start").agg(
        F.max("txn_ts").alias("session_end"),
        F.count(F.lit(1)).alias("txn_count"),
        F.countDistinct("merchant_id").alias("merchant_count"),
        F.coalesce(F.sum("cents"), F.lit(0)).cast("bigint").alias("net_cents"),
    )


def last_card_use_before_dispute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last use of the card before each dispute was opened, to see whether it stayed in use after the disputed one."""
    txns = current_txns(spark, data_dir).select("txn_id", "card_id", "txn_ts")
    disputes = T.txn_disputes(spark, data_dir).select("dispute_id", "txn_id", "opened_at")
    carded = disputes.join(txns.select("txn_id", "card_id"), "txn_id", "left")
    uses = txns.where(F.col("card_id").isNotNull() & F.col("txn_ts").isNotNull())
    found = latest_before(carded, uses, "card_id", "opened_at", "txn_ts", "txn_id")
    idle = F.unix_micros("opened_at") - F.unix_micros("latest.txn_ts")
    return found.select(
        "dispute_id", "opened_at", "card_id",
        F.col("latest.txn_id").alias("last_txn_id"),
        F.col("latest.txn_ts").alias("last_txn_ts"),
        F.floor(idle / HOUR_MICROS).alias("idle_hours"),
        (F.col("latest.txn_id") == F.col("txn_id")).alias("is_disputed_txn"),
    )


# --------------------------------------------------------- reference SQL
# DuckDB SQL stating the same result over the tables registered as views.

CARD_SESSIONS_SQL = f"""
WITH t AS (SELECT card_id, txn_ts, merchant_id, {D.cents('amount')} AS cents FROM {D.latest_txns()} WHERE card_id IS NOT NULL AND txn_ts IS NOT NULL),
s AS (SELECT *, CASE WHEN txn_ts - lag(txn_ts) OVER (PARTITION BY card_id ORDER BY txn_ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM t),
g AS (SELECT *, sum(opens) OVER (PARTITION BY card_id ORDER BY txn_ts) AS k FROM s)
SELECT card_id, min(txn_ts) AS session_start, max(txn_ts) AS session_end, count(*) AS txn_count,
  count(DISTINCT merchant_id) AS merchant_count, CAST(coalesce(sum(cents), 0) AS BIGINT) AS net_cents
FROM g GROUP BY card_id, k
"""

LAST_CARD_USE_BEFORE_DISPUTE_SQL = f"""
WITH t AS (SELECT txn_id, card_id, txn_ts FROM {D.latest_txns()}),
d AS (SELECT dispute_id, d.txn_id, opened_at, card_id FROM txn_disputes d LEFT JOIN t USING (txn_id)),
u AS (SELECT d.dispute_id, max({{'ts': t.txn_ts, 'id': t.txn_id}}) AS last FROM d JOIN t ON t.card_id = d.card_id AND t.txn_ts < d.opened_at GROUP BY 1)
SELECT dispute_id, opened_at, card_id, last.id AS last_txn_id, last.ts AS last_txn_ts,
  CAST(floor((epoch_us(opened_at) - epoch_us(last.ts)) / 3600000000) AS BIGINT) AS idle_hours, last.id = txn_id AS is_disputed_txn
FROM d LEFT JOIN u USING (dispute_id)
"""
