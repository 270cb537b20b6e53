"""How clients, cards, categories and months develop over time.

All queries look at the current version of each transaction, but for the
restatement, which compares it with the versions known when a month ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.functions.rules import cents_rule, has_visible_text, key_text, key_upper, utc_month
from paysift.operators.cleaning import usable_location, with_scope
from paysift.plans import duckdb_rules as D
from paysift.plans.analytics import current_txns
from paysift.sources import tables as T


def city_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each city's category mix from one month to the next, to spot merchants being recoded.

    A month is compared only if the city has transactions in the month before too.
    """
    txns = current_txns(spark, data_dir).where(F.col("txn_ts").isNotNull())
    counts = txns.groupBy(utc_month("txn_ts").alias("month"), key_upper("merchant_city").alias("city"), key_text("mcc").alias("mcc")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # Every count stands for its own month and as the earlier one of the next month, so no join is needed.
    none = F.lit(0).cast("bigint")
    own = F.struct("month", F.col("n").alias("now"), none.alias("before"))
    later = F.struct(F.add_months("month", 1).alias("month"), none.alias("now"), F.col("n").alias("before"))
    mix = (
        counts.select("city", "mcc", F.explode(F.array(own, later)).alias("c"))
        .groupBy("c.month", "city", "mcc")
        .agg(F.sum("c.now").alias("txn_count"), F.sum("c.before").alias("prev_count"))
    )
    whole = Window.partitionBy("month", "city")
    compared = mix.select("*", F.sum("txn_count").over(whole).alias("all_now"), F.sum("prev_count").over(whole).alias("all_before")).where(
        "all_now > 0 AND all_before > 0"
    )
    shares = compared.withColumn("share", F.col("txn_count") / F.col("all_now")).withColumn("prev_share", F.col("prev_count") / F.col("all_before"))
    return shares.select("month", "city", "mcc", "txn_count", "prev_count", "share", "prev_share", (F.col("share") - F.col("prev_share")).alias("share_change"))


def client_first_foreign_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's first international transaction, and all it spent in the 168 hours after."""
    txns = current_txns(spark, data_dir).where(F.col("client_id").isNotNull() & F.col("txn_ts").isNotNull())
    keyed = txns.select("client_id", "txn_ts", "txn_id", key_upper("merchant_state").alias("state"), key_text("mcc").alias("mcc_key"), cents_rule("amount").alias("cents"))
    foreign = with_scope(keyed.where(usable_location()), T.us_states(spark, data_dir)).where("scope = 'international'")
    first = foreign.groupBy("client_id").agg(F.min(F.struct("txn_ts", "txn_id", "state", "cents")).alias("first"))
    in_week = (F.col("txn_ts") > F.col("first.txn_ts")) & (F.col("txn_ts") <= F.col("first.txn_ts") + F.expr("INTERVAL '168' HOUR"))
    # The first transaction itself is among the joined rows, so no client gets lost.
    week = keyed.join(first, "client_id").groupBy("client_id", "first").agg(
        F.count(F.when(in_week, 1)).alias("week_count"), F.coalesce(F.sum(F.when(in_week, F.col("cents"))), F.lit(0)).alias("week_cents")
    )
    return week.select(
        "client_id", F.col("first.txn_id").alias("first_txn_id"), F.col("first.txn_ts").alias("first_txn_ts"), "first.state",
        F.col("first.cents").alias("first_cents"), "week_count", "week_cents",
    )


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new clients that are active in every later month."""
    txns = current_txns(spark, data_dir).where(F.col("client_id").isNotNull() & F.col("txn_ts").isNotNull())
    months = txns.groupBy("client_id").agg(F.collect_set(utc_month("txn_ts")).alias("months")).withColumn("cohort_month", F.array_min("months"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = months.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", since.alias("since")).agg(F.count(F.lit(1)).alias("n"))
    cohorts = active.groupBy("cohort_month").agg(F.map_from_entries(F.collect_list(F.struct("since", "n"))).alias("by_month"), F.max("since").alias("last"))
    # One row for each month of the feed is left, so one partition holds them all.
    latest = F.max(F.add_months("cohort_month", F.col("last"))).over(Window.partitionBy(F.lit(0)))
    span = F.sequence(F.lit(0), F.months_between(latest, "cohort_month").cast("int"))
    rows = cohorts.withColumn("span", span).select("cohort_month", F.explode("span").alias("months_since"), "by_month")
    counted = rows.select("cohort_month", "months_since", F.col("by_month")[0].alias("cohort_clients"), F.coalesce(F.try_element_at("by_month", F.col("months_since")), F.lit(0)).alias("active_clients"))
    return counted.withColumn("retention", F.col("active_clients") / F.col("cohort_clients"))


def duplicate_charges(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Charges that repeat one of the same card, merchant and amount within ``hours``, to find double billing.

    Declined attempts do not count: a retry after a decline bills once.
    """
    charges = current_txns(spark, data_dir).select("txn_id", "card_id", "merchant_id", "txn_ts", cents_rule("amount").alias("cents"), has_visible_text("errors").alias("declined")).where(
        "card_id IS NOT NULL AND merchant_id IS NOT NULL AND txn_ts IS NOT NULL AND cents > 0 AND NOT declined"
    )
    same = Window.partitionBy("card_id", "merchant_id", "cents").orderBy("txn_ts", "txn_id")
    gap = F.unix_micros("txn_ts") - F.unix_micros(F.lag("txn_ts").over(same))
    repeats = charges.select("*", F.lag("txn_id").over(same).alias("prev_txn_id"), gap.alias("gap")).where(F.col("gap") <= hours * 3_600_000_000)
    return repeats.select("txn_id", "card_id", "merchant_id", "cents", "prev_txn_id", F.expr("gap DIV 1000000").alias("gap_seconds"))


def monthly_spend_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's spend has moved since the month ended, by late arrivals and by corrections."""
    # Rows of one id and arrival are copies; they collapse before they are shuffled.
    versions = T.card_txns(spark, data_dir).groupBy("txn_id", "ingest_ts").agg(F.first("txn_ts").alias("txn_ts"), F.first("amount").alias("amount"))
    arrivals = Window.partitionBy("txn_id").orderBy("ingest_ts")
    month = utc_month("txn_ts")
    # Midnight UTC of the next month's first day, whatever the session's time zone is.
    close = F.timestamp_seconds(F.datediff(F.add_months(month, 1), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400)
    rows = versions.select(
        month.alias("month"), close.alias("close"), "ingest_ts", cents_rule("amount").alias("cents"),
        F.lead("ingest_ts").over(arrivals).alias("replaced"), F.min("ingest_ts").over(arrivals).alias("first_seen"),
    ).where("month IS NOT NULL")
    current = F.col("replaced").isNull()
    closing = (F.col("ingest_ts") < F.col("close")) & (current | (F.col("replaced") >= F.col("close")))
    late = current & (F.col("first_seen") >= F.col("close"))
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("cents"))), F.lit(0))
    per_month = rows.where(current | closing).groupBy("month").agg(
        F.count(F.when(closing, 1)).alias("closing_count"), total(closing).alias("closing_cents"),
        F.count(F.when(current, 1)).alias("current_count"), total(current).alias("current_cents"), total(late).alias("late_cents"),
    )
    return per_month.withColumn("correction_cents", F.col("current_cents") - F.col("closing_cents") - F.col("late_cents"))


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants where cards were used before their first confirmed fraud, to find where card data may have leaked."""
    txns = current_txns(spark, data_dir).where(F.col("card_id").isNotNull() & F.col("txn_ts").isNotNull())
    fraud = T.txn_disputes(spark, data_dir).where("is_fraud").select("txn_id")
    compromised = txns.join(fraud, "txn_id", "left_semi").groupBy("card_id").agg(F.min("txn_ts").alias("fraud_ts"))
    # A card's first use of a merchant decides, so busy cards shrink to one row for each merchant before the join.
    uses = txns.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id", "card_id").agg(F.min("txn_ts").alias("first_use"))
    counted = uses.join(compromised, "card_id", "left").groupBy("merchant_id").agg(
        F.count(F.when(F.col("first_use") < F.col("fraud_ts"), 1)).alias("compromised_cards"), F.count(F.lit(1)).alias("card_count")
    )
    return counted.where("compromised_cards > 0").withColumn("compromised_share", F.col("compromised_cards") / F.col("card_count"))


# --------------------------------------------------------- reference SQL
# DuckDB SQL stating the same results over the tables registered as views.

_LATEST = D.latest_txns()
_MONTH = D.utc_month("txn_ts")
_CENTS = D.cents("amount")
_STATE = D.key_upper("merchant_state")

CITY_CATEGORY_DRIFT_SQL = f"""
WITH c AS (SELECT {_MONTH} AS month, {D.key_upper('merchant_city')} AS city, {D.key_text('mcc')} AS mcc, count(*) AS n
           FROM {_LATEST} WHERE txn_ts IS NOT NULL GROUP BY ALL),
t AS (SELECT month, city, sum(n) AS n FROM c GROUP BY ALL),
p AS (SELECT t.month, t.city, b.month AS before, t.n AS n, b.n AS bn
      FROM t JOIN t b ON b.city = t.city AND b.month = CAST(t.month - INTERVAL 1 MONTH AS DATE)),
k AS (SELECT DISTINCT p.*, c.mcc FROM p JOIN c ON c.city = p.city AND c.month IN (p.month, p.before))
SELECT k.month, k.city, k.mcc, coalesce(x.n, 0) AS txn_count, coalesce(y.n, 0) AS prev_count,
  coalesce(x.n, 0) / k.n AS share, coalesce(y.n, 0) / k.bn AS prev_share, coalesce(x.n, 0) / k.n - coalesce(y.n, 0) / k.bn AS share_change
FROM k LEFT JOIN c x ON x.month = k.month AND x.city = k.city AND x.mcc = k.mcc
LEFT JOIN c y ON y.month = k.before AND y.city = k.city AND y.mcc = k.mcc
"""

CLIENT_FIRST_FOREIGN_USE_SQL = f"""
WITH r AS (SELECT client_id, txn_ts, txn_id, {_STATE} AS state, {D.key_text('mcc')} AS m, {_CENTS} AS c
           FROM {_LATEST} WHERE client_id IS NOT NULL AND txn_ts IS NOT NULL),
f AS (SELECT * FROM r WHERE state NOT IN ('', 'NULL', 'N/A') AND m NOT IN ('', 'NULL', 'N/A')
        AND state NOT IN (SELECT state_code FROM us_states)
      QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY txn_ts, txn_id) = 1)
SELECT f.client_id, f.txn_id AS first_txn_id, f.txn_ts AS first_txn_ts, f.state, f.c AS first_cents,
  count(r.txn_id) AS week_count, CAST(coalesce(sum(r.c), 0) AS BIGINT) AS week_cents
FROM f LEFT JOIN r ON r.client_id = f.client_id AND r.txn_ts > f.txn_ts AND r.txn_ts <= f.txn_ts + INTERVAL 168 HOUR
GROUP BY ALL
"""

CLIENT_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT client_id, {_MONTH} AS month FROM {_LATEST} WHERE client_id IS NOT NULL AND txn_ts IS NOT NULL),
f AS (SELECT client_id, min(month) AS cohort_month FROM a GROUP BY client_id),
s AS (SELECT cohort_month, count(*) AS n FROM f GROUP BY cohort_month),
g AS (SELECT cohort_month, n, unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM a)) + 1)) AS k FROM s),
u AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS k, count(*) AS n FROM a JOIN f USING (client_id) GROUP BY ALL)
SELECT g.cohort_month, CAST(g.k AS INTEGER) AS months_since, g.n AS cohort_clients, coalesce(u.n, 0) AS active_clients,
  coalesce(u.n, 0) / g.n AS retention
FROM g LEFT JOIN u ON u.cohort_month = g.cohort_month AND u.k = g.k
"""

DUPLICATE_CHARGES_SQL = f"""
SELECT txn_id, card_id, merchant_id, c AS cents, prev_txn_id, (epoch_us(txn_ts) - epoch_us(prev_ts)) // 1000000 AS gap_seconds
FROM (SELECT *, lag(txn_id) OVER w AS prev_txn_id, lag(txn_ts) OVER w AS prev_ts
      FROM (SELECT *, {_CENTS} AS c FROM {_LATEST})
      WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL AND txn_ts IS NOT NULL AND c > 0
        AND coalesce({D.jtrim('errors')}, '') = ''
      WINDOW w AS (PARTITION BY card_id, merchant_id, c ORDER BY txn_ts, txn_id))
WHERE epoch_us(txn_ts) - epoch_us(prev_ts) <= 86400000000
"""

MONTHLY_SPEND_RESTATEMENT_SQL = f"""
WITH m AS (SELECT DISTINCT {_MONTH} AS month, timezone('UTC', CAST({_MONTH} + INTERVAL 1 MONTH AS TIMESTAMP)) AS close
           FROM card_txns WHERE txn_ts IS NOT NULL),
closing AS (SELECT month, count(*) AS n, sum(c) AS c FROM (
    SELECT m.month, {_MONTH} AS own, {_CENTS} AS c FROM card_txns t JOIN m ON t.ingest_ts < m.close
    QUALIFY row_number() OVER (PARTITION BY m.month, txn_id ORDER BY ingest_ts DESC) = 1) WHERE own = month GROUP BY month),
seen AS (SELECT txn_id, min(ingest_ts) AS first_seen FROM card_txns GROUP BY txn_id),
cur AS (SELECT m.month, count(*) AS n, sum({_CENTS}) AS c, sum({_CENTS}) FILTER (WHERE first_seen >= close) AS late
        FROM {_LATEST} t JOIN seen USING (txn_id) JOIN m ON m.month = {_MONTH} GROUP BY m.month)
SELECT month, coalesce(closing.n, 0) AS closing_count, CAST(coalesce(closing.c, 0) AS BIGINT) AS closing_cents,
  coalesce(cur.n, 0) AS current_count, CAST(coalesce(cur.c, 0) AS BIGINT) AS current_cents, CAST(coalesce(late, 0) AS BIGINT) AS late_cents,
  CAST(coalesce(cur.c, 0) - coalesce(closing.c, 0) - coalesce(late, 0) AS BIGINT) AS correction_cents
FROM closing FULL JOIN cur USING (month)
"""

COMMON_PURCHASE_POINTS_SQL = f"""
WITH t AS (SELECT * FROM {_LATEST} WHERE card_id IS NOT NULL AND txn_ts IS NOT NULL),
f AS (SELECT card_id, min(txn_ts) AS fraud_ts FROM t WHERE txn_id IN (SELECT txn_id FROM txn_disputes WHERE is_fraud) GROUP BY card_id)
SELECT merchant_id, count(DISTINCT card_id) FILTER (WHERE txn_ts < fraud_ts) AS compromised_cards, count(DISTINCT card_id) AS card_count,
  count(DISTINCT card_id) FILTER (WHERE txn_ts < fraud_ts) / count(DISTINCT card_id) AS compromised_share
FROM t LEFT JOIN f USING (card_id) WHERE merchant_id IS NOT NULL GROUP BY merchant_id HAVING compromised_cards > 0
"""
