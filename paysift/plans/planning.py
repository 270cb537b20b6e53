"""Queries for planning offers and budgets: categories that share clients, and spend to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.rules import cents_rule, key_text, utc_instant, utc_month
from paysift.operators.cleaning import MISSING_MARKERS, domestic
from paysift.plans import duckdb_rules as D
from paysift.plans.analytics import current_txns
from paysift.sources import tables as T

#: Months of history that a forecast looks at, and how much less each older month counts.
HISTORY_MONTHS, FADING = 12, 0.8


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often than by chance two merchant categories share clients, for offers across categories.

    Clients with the same set of categories are counted first, and each
    different set gives its pairs once. A client's set is as long as the list of
    merchant categories at most, however many transactions there are.
    """
    txns = current_txns(spark, data_dir).where(F.col("client_id").isNotNull()).select("client_id", key_text("mcc").alias("mcc"))
    sets = (
        txns.where(~F.col("mcc").isin(MISSING_MARKERS))
        .groupBy("client_id").agg(F.array_sort(F.collect_set("mcc")).alias("used"))
        .groupBy("used").agg(F.count(F.lit(1)).alias("n"))
    )
    # A category paired with itself gives the number of its clients.
    pairs = (
        sets.select("n", "used", F.posexplode("used").alias("at", "mcc_a"))
        .select("n", "mcc_a", F.explode(F.expr("slice(used, at + 1, size(used))")).alias("mcc_b"))
        .groupBy("mcc_a", "mcc_b").agg(F.sum("n").alias("clients_both"))
    )
    own = pairs.where("mcc_a = mcc_b")
    clients_a = own.select("mcc_a", F.col("clients_both").alias("clients_a"))
    clients_b = own.select("mcc_b", F.col("clients_both").alias("clients_b"))
    everyone = sets.agg(F.sum("n").cast("double").alias("everyone"))
    # ``everyone`` is a single row.
    joined = pairs.where("mcc_a < mcc_b").join(clients_a, "mcc_a").join(clients_b, "mcc_b").join(F.broadcast(everyone))
    lift = F.col("clients_both") * F.col("everyone") / (F.col("clients_a").cast("double") * F.col("clients_b"))
    return joined.select("mcc_a", "mcc_b", "clients_a", "clients_b", "clients_both", lift.alias("lift"))


def state_spend_forecast(spark: SparkSession, data_dir: str, first_month: str = "2020-10-01", months: int = 3) -> DataFrame:
    """Forecast of each US state's spend for ``months`` months from ``first_month`` on, from earlier transactions only.

    The forecast is a weighted mean of the state's last ``HISTORY_MONTHS`` months,
    months without spend included, in which recent months count most. It is the
    same for all months ahead: single states are too uneven from month to month
    for a trend or a season to help.
    """
    start = F.lit(first_month).cast("date")
    past = current_txns(spark, data_dir).where(F.col("txn_ts") < utc_instant(f"{first_month} 00:00:00"))
    rows = domestic(past, T.us_states(spark, data_dir)).select("state", utc_month("txn_ts").alias("month"), cents_rule("amount").alias("cents"))
    spend = rows.groupBy("state", "month").agg(F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"))
    age = F.months_between(start, "month").cast("int")
    # A young state's history begins with its first month.
    span = F.least(F.max(age), F.lit(HISTORY_MONTHS))
    weight = F.pow(F.lit(FADING), age - 1)
    total = F.coalesce(F.sum(F.when(age <= HISTORY_MONTHS, weight * F.col("cents"))), F.lit(0.0))
    level = total * (1 - FADING) / (1 - F.pow(F.lit(FADING), span))
    ahead = F.explode(F.sequence(start, F.add_months(start, months - 1), F.expr("INTERVAL 1 MONTH")))
    return spend.groupBy("state").agg(F.round(level).cast("bigint").alias("forecast_cents")).select("state", ahead.alias("month"), "forecast_cents")


# --------------------------------------------------------- reference SQL
# DuckDB SQL stating the same result over the tables registered as views.

CATEGORY_AFFINITY_SQL = f"""
WITH u AS (SELECT DISTINCT client_id, {D.key_text('mcc')} AS mcc FROM {D.latest_txns()}
           WHERE client_id IS NOT NULL AND {D.key_text('mcc')} NOT IN ('', 'NULL', 'N/A')),
c AS (SELECT mcc, count(*) AS n FROM u GROUP BY mcc)
SELECT a.mcc AS mcc_a, b.mcc AS mcc_b, any_value(ca.n) AS clients_a, any_value(cb.n) AS clients_b, count(*) AS clients_both,
  count(*) * CAST((SELECT count(DISTINCT client_id) FROM u) AS DOUBLE) / (CAST(any_value(ca.n) AS DOUBLE) * any_value(cb.n)) AS lift
FROM u a JOIN u b ON a.client_id = b.client_id AND a.mcc < b.mcc JOIN c ca ON ca.mcc = a.mcc JOIN c cb ON cb.mcc = b.mcc
GROUP BY a.mcc, b.mcc
"""
