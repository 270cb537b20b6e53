"""The batch reports over the transaction feed and their building blocks.

Text reports start from raw CSV lines (the ``txn_lines`` layout), split
positionally after dropping every header copy; each is a function of a lines
DataFrame, with a ``(spark, data_dir)`` query function reading the tables.
The named-column reports start from ``card_txns``. The ``save_*`` / ``run_*``
jobs also save the report, send rejected rows to their own output and print a
preview.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.rules import cents_rule, channel_label, key_text, key_upper, spend_rule
from paysift.operators import aggregates as agg
from paysift.operators import ranking
from paysift.operators.cleaning import location_scope_split as _scope_split
from paysift.operators.enrich import with_mcc_description
from paysift.plans import duckdb_rules as D
from paysift.session import new_work_dir
from paysift.sinks.reports import preview, report_lines, sort_report, write_csv, write_text
from paysift.sources import lines as L
from paysift.sources import tables as T


# ---------------------------------------------------------------- raw lines
# Each text report is a function of a lines DataFrame (``line_id,
# source_file, line_no, value``) and the lookups; the (spark, data_dir)
# query functions below read those from a data folder.

def line_fields(lines: DataFrame) -> DataFrame:
    """Data lines split positionally, missing fields read as ''; lines that are split already stay as they are."""
    if "n_fields" in lines.columns:
        return lines
    parsed = L.parse_positional(lines)
    return parsed.select(
        "line_id",
        "n_fields",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in L.POSITIONAL_FIELDS],
    )


def spend_report(lines: DataFrame, key: str) -> DataFrame:
    """Exact spend per raw ``key`` ('merchant_city' or 'client_id'), sorted by total."""
    valued = line_fields(lines).withColumn("amount_value", spend_rule("amount"))
    return sort_report(agg.amount_by(valued, key), "total_amount", key)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose amount field fails the spend rule (the spend reports skip them)."""
    data = L.drop_header(lines)
    amount = F.coalesce(L.positional_field(F.col("value"), L.POSITIONAL_FIELDS["amount"]), F.lit(""))
    return data.where(spend_rule(amount).isNull())


def channel_report(lines: DataFrame) -> DataFrame:
    """Lines per payment channel label, sorted by count."""
    labelled = line_fields(lines).select(channel_label("use_chip").alias("transaction_type"))
    return sort_report(agg.channel_counts(labelled), "txn_count", "transaction_type")


def _city_cents(lines: DataFrame) -> DataFrame:
    return line_fields(lines).select(
        key_upper("merchant_city").alias("city"), cents_rule("amount").alias("amount_cents")
    )


def city_statistics(lines: DataFrame) -> DataFrame:
    """Count, total and truncated average per normalised city, sorted by count."""
    return sort_report(agg.city_statistics(_city_cents(lines)), "txn_count", "city")


def city_statistics_summary(lines: DataFrame) -> DataFrame:
    """The one-row summary over the city statistics."""
    return agg.global_statistics(agg.city_statistics(_city_cents(lines)))


SCOPES = ("city", "state", "country")


def top_categories(lines: DataFrame, scope: str, us_states: DataFrame, mcc_codes: DataFrame, k: int = 3) -> DataFrame:
    """Ranking report for one scope ('city', 'state' or 'country'), sorted by location total."""
    scoped = ranking.scoped_locations(line_fields(lines), us_states, [scope])
    counts = ranking.category_counts(scoped, ["location"])
    described = ranking.describe_top(ranking.top_k(counts, k, ["location"]), mcc_codes)
    return sort_report(ranking.ranking_text(described, ["location"]), "total_count", "location")


def scope_summary(lines: DataFrame, us_states: DataFrame) -> DataFrame:
    """Locations and distinct categories each ranking scope saw, before the cut."""
    counts = ranking.category_counts(ranking.scoped_locations(line_fields(lines), us_states, SCOPES))
    summary = ranking.category_summary(counts)
    all_scopes = lines.sparkSession.createDataFrame([(s,) for s in SCOPES], "scope string")
    # The summary has at most one row per scope, three in all.
    return all_scopes.join(F.broadcast(summary), "scope", "left").select(
        "scope",
        F.coalesce("location_count", F.lit(0)).cast("bigint").alias("location_count"),
        F.coalesce("mcc_count", F.lit(0)).cast("bigint").alias("mcc_count"),
    )


def parse_txn_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional split of the raw lines after dropping every header copy."""
    return L.parse_positional(T.txn_lines(spark, data_dir))


def parse_quoted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-aware parse of the raw lines into the twelve named text fields."""
    return L.parse_quoted(T.txn_lines(spark, data_dir))


def spend_by_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend per merchant city exactly as spelled, from raw lines."""
    return spend_report(T.txn_lines(spark, data_dir), "merchant_city")


def spend_by_client_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend per client id as written, from raw lines."""
    return spend_report(T.txn_lines(spark, data_dir), "client_id")


def spend_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines whose amount fails the spend rule."""
    return rejected_lines(T.txn_lines(spark, data_dir))


def channel_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per payment channel label, every data line counted."""
    return channel_report(T.txn_lines(spark, data_dir))


def city_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and truncated average ticket per normalised city, in exact cents."""
    return city_statistics(T.txn_lines(spark, data_dir))


def city_statistics_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row over the city statistics; the average is rounded to cents."""
    return city_statistics_summary(T.txn_lines(spark, data_dir))


def _top_categories_report(spark: SparkSession, data_dir: str, scope: str, k: int = 3) -> DataFrame:
    return top_categories(
        T.txn_lines(spark, data_dir), scope, T.us_states(spark, data_dir), T.mcc_codes(spark, data_dir), k
    )


def top_categories_by_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most frequent categories per normalised city (no validity filter)."""
    return _top_categories_report(spark, data_dir, "city")


def top_categories_by_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most frequent categories per US state code, usable lines only."""
    return _top_categories_report(spark, data_dir, "state")


def top_categories_by_country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most frequent categories per non-US location value, usable lines only."""
    return _top_categories_report(spark, data_dir, "country")


def category_scope_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations and distinct categories each ranking report saw, before the cut."""
    return scope_summary(T.txn_lines(spark, data_dir), T.us_states(spark, data_dir))


# ----------------------------------------------------------- card_txns feed

def amount_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's money text parsed by the spend rule, with a validity flag."""
    value = spend_rule("amount")
    return T.card_txns(spark, data_dir).select(
        "txn_id", "amount", value.alias("amount_value"), value.isNotNull().alias("valid")
    )


def amount_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's money text in whole cents by the cents rule."""
    return T.card_txns(spark, data_dir).select("txn_id", "amount", cents_rule("amount").alias("amount_cents"))


def channel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw channel value with its label and row count."""
    counts = T.card_txns(spark, data_dir).groupBy("use_chip").agg(F.count(F.lit(1)).alias("txn_count"))
    return counts.select("use_chip", channel_label("use_chip").alias("transaction_type"), "txn_count")


def normalized_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's city, state and category grouping keys."""
    return T.card_txns(spark, data_dir).select(
        "txn_id",
        key_upper("merchant_city").alias("city"),
        key_upper("merchant_state").alias("state"),
        key_text("mcc").alias("mcc"),
    )


def location_scope_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a usable state and category, marked domestic or international."""
    split = _scope_split(T.card_txns(spark, data_dir), T.us_states(spark, data_dir))
    return split.select("txn_id", "state", F.col("mcc_key").alias("mcc"), "scope")


def mcc_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw category code with description, known flag and row count."""
    counts = T.card_txns(spark, data_dir).groupBy("mcc").agg(F.count(F.lit(1)).alias("txn_count"))
    described = with_mcc_description(counts, T.mcc_codes(spark, data_dir), "mcc", known_col="is_known")
    return described.select("mcc", "mcc_description", "is_known", "txn_count")


def _txn_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.scoped_locations(T.card_txns(spark, data_dir), T.us_states(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (scope, location, category) in the city, state and country scopes."""
    return ranking.category_counts(_txn_scopes(spark, data_dir))


def location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows and distinct categories per (scope, location)."""
    return agg.location_totals(category_counts(spark, data_dir))


def top_k_categories(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent categories per (scope, location) with description and total."""
    top = ranking.top_k(category_counts(spark, data_dir), k)
    described = ranking.describe_top(top, T.mcc_codes(spark, data_dir))
    return described.select("scope", "location", "rank", "mcc", "mcc_description", "txn_count", "total_count")


def feed_spend_by_city(txns: DataFrame) -> DataFrame:
    """Spend per raw city of a named-column feed (empty amounts skipped, empty city a null group)."""
    rows = txns.select(
        F.nullif(F.col("merchant_city"), F.lit("")).alias("merchant_city"),
        F.nullif(F.col("amount"), F.lit("")).isNull().alias("_skip"),
        spend_rule("amount").alias("amount_value"),
    ).where(F.col("_skip") | F.col("amount_value").isNotNull())
    totals = rows.groupBy("merchant_city").agg(F.round(F.sum("amount_value"), 2).cast("double").alias("TotalAmount"))
    return sort_report(totals, "TotalAmount", "merchant_city")


def feed_spend_rejects(txns: DataFrame) -> DataFrame:
    """Feed rows whose non-empty amount fails the spend rule."""
    amount = F.nullif(F.col("amount"), F.lit(""))
    return txns.where(amount.isNotNull() & spend_rule("amount").isNull())


def spend_by_city_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per merchant city from the named-column feed; empty amounts are skipped."""
    return feed_spend_by_city(T.card_txns(spark, data_dir))


def spend_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose non-empty amount fails the spend rule."""
    return feed_spend_rejects(T.card_txns(spark, data_dir))


def spend_by_city_and_client_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend in exact cents per raw city and per raw client id, in one pass."""
    txns = T.card_txns(spark, data_dir).select(
        F.coalesce("merchant_city", F.lit("")).alias("city"),
        F.coalesce("client_id", F.lit("")).alias("client"),
        cents_rule("amount").alias("cents"),
    )
    keyed = txns.select(
        F.explode(F.array(
            F.struct(F.lit("city").alias("kind"), F.col("city").alias("key_value")),
            F.struct(F.lit("client").alias("kind"), F.col("client").alias("key_value")),
        )).alias("_k"),
        "cents",
    )
    return keyed.groupBy(F.col("_k.kind").alias("kind"), F.col("_k.key_value").alias("key_value")).agg(
        F.count("cents").alias("txn_count"), F.sum("cents").cast("bigint").alias("total_cents")
    ).where(F.col("txn_count") > 0)


# ------------------------------------------------------------------ jobs
# Each job saves one report: a single sorted text file that refuses to
# overwrite (or a CSV file with a header that replaces an earlier report when
# the caller asks for it), prints a
# preview, and sends rows it cannot count to their own output.

def _save_text(report: DataFrame, layout: str, out_path: str, key: str | None = None, show_rows: int | None = 20, counted: str | None = None) -> tuple[int, int]:
    """Save and preview a report; return its number of rows and the sum of its column ``counted``."""
    # The preview, the file and the numbers share one scan of the input.
    report = report.persist()
    rows, lines = report.agg(F.count(F.lit(1)), F.coalesce(F.sum(counted or F.lit(0)), F.lit(0))).first()
    preview(report, show_rows or rows).show(show_rows or rows, truncate=False)
    write_text(report_lines(report, layout, key), out_path)
    report.unpersist()
    return rows, lines


def save_spend_report(lines: DataFrame, key: str, out_path: str, reject_path: str) -> None:
    """Save a spend report (by 'merchant_city' or 'client_id') and its rejected lines."""
    rejected_lines(lines).write.mode("errorifexists").parquet(reject_path)
    _save_text(spend_report(lines, key), "spend", out_path, key)


def save_channel_report(lines: DataFrame, out_path: str) -> None:
    """Save the channel counts, printing every row."""
    _save_text(channel_report(lines), "channel", out_path, show_rows=None)


def save_city_statistics(lines: DataFrame, out_path: str) -> DataFrame:
    """Save the city statistics; print a preview and return the summary row."""
    _save_text(city_statistics(lines), "statistics", out_path)
    summary = city_statistics_summary(lines)
    summary.show(truncate=False)
    return summary


def save_top_categories(lines: DataFrame, scope: str, us_states: DataFrame, mcc_codes: DataFrame, out_path: str) -> DataFrame:
    """Save one ranking report; print and return the scope's summary row."""
    _save_text(top_categories(lines, scope, us_states, mcc_codes), "categories", out_path)
    summary = scope_summary(lines, us_states).where(F.col("scope") == scope)
    summary.show(truncate=False)
    return summary


def save_all_reports(lines: DataFrame, us_states: DataFrame, mcc_codes: DataFrame, folder: str) -> DataFrame:
    """Save all seven text reports below ``folder`` and return a manifest that reconciles their line counts.

    The lines are split once and stored by column for all reports. Lines whose
    amount the spend reports reject go to ``spend_rejects``. The run fails if one
    of its outputs exists. Manifest: ``report, data_lines, counted_lines,
    report_rows``, one row for each report.
    """
    spark = lines.sparkSession
    rejects = f"{folder}/spend_rejects"
    rejected_lines(lines).write.mode("errorifexists").parquet(rejects)
    staged = new_work_dir(spark, "line-fields")
    line_fields(lines).write.parquet(staged)
    fields = spark.read.parquet(staged)
    data_lines = fields.count()
    with_amount = data_lines - spark.read.schema(T.TXN_LINES_SCHEMA).parquet(rejects).count()
    manifest = []

    def save(name: str, report: DataFrame, layout: str, **options) -> None:
        rows, counted = _save_text(report, layout, f"{folder}/{name}", **options)
        manifest.append((name, data_lines, with_amount if layout == "spend" else counted, rows))

    save("spend_by_city_report", spend_report(fields, "merchant_city"), "spend", key="merchant_city")
    save("spend_by_client_report", spend_report(fields, "client_id"), "spend", key="client_id")
    save("channel_usage_report", channel_report(fields), "channel", show_rows=None, counted="txn_count")
    save("city_statistics_report", city_statistics(fields), "statistics", counted="txn_count")
    for scope in SCOPES:
        save(f"top_categories_by_{scope}_report", top_categories(fields, scope, us_states, mcc_codes), "categories", counted="total_count")
    city_statistics_summary(fields).show(truncate=False)
    scope_summary(fields, us_states).show(truncate=False)
    return spark.createDataFrame(manifest, "report string, data_lines bigint, counted_lines bigint, report_rows bigint")


def run_all_reports(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every text report over one delivery of raw lines, by default in a new folder of the cluster's shared one."""
    lines, states, codes = T.txn_lines(spark, data_dir), T.us_states(spark, data_dir), T.mcc_codes(spark, data_dir)
    return save_all_reports(lines, states, codes, folder or new_work_dir(spark, "reports"))


def run_spend_by_city_report(spark: SparkSession, data_dir: str, out_path: str, reject_path: str) -> None:
    """Save the city spend report as one sorted text file and its rejected lines."""
    save_spend_report(T.txn_lines(spark, data_dir), "merchant_city", out_path, reject_path)


def run_spend_by_client_report(spark: SparkSession, data_dir: str, out_path: str, reject_path: str) -> None:
    """Save the client spend report as one sorted text file and its rejected lines."""
    save_spend_report(T.txn_lines(spark, data_dir), "client_id", out_path, reject_path)


def run_channel_usage_report(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Save the channel counts as one sorted text file, printing every row."""
    save_channel_report(T.txn_lines(spark, data_dir), out_path)


def run_city_statistics_report(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Save the city statistics; print a preview and return the global summary row."""
    return save_city_statistics(T.txn_lines(spark, data_dir), out_path)


def run_top_categories_report(spark: SparkSession, data_dir: str, scope: str, out_path: str) -> DataFrame:
    """Save one ranking report (scope 'city', 'state' or 'country'); return the scope summary."""
    return save_top_categories(
        T.txn_lines(spark, data_dir), scope, T.us_states(spark, data_dir), T.mcc_codes(spark, data_dir), out_path
    )


def save_spend_csv_report(txns: DataFrame, out_path: str, reject_path: str, replace: bool = False) -> None:
    """Save spend per city of a named-column feed as one CSV file with a header.

    ``replace=True`` replaces an earlier report at ``out_path`` (the caller's
    choice); the reject output is always written to a new path.
    """
    feed_spend_rejects(txns).write.mode("errorifexists").parquet(reject_path)
    report = feed_spend_by_city(txns).persist()
    preview(report).show(20, truncate=False)
    write_csv(report, out_path, replace=replace)
    report.unpersist()


def run_spend_by_city_csv_report(
    spark: SparkSession, data_dir: str, out_path: str, reject_path: str, replace: bool = False
) -> None:
    """Save the named-column city spend report as one CSV file with a header.

    Pass ``replace=True`` to overwrite an earlier report at ``out_path``.
    """
    save_spend_csv_report(T.card_txns(spark, data_dir), out_path, reject_path, replace)


# --------------------------------------------------------- reference SQL
# DuckDB SQL stating the same results over the tables registered as views;
# tests compare each query with its constant.


_LINES = D.positional_lines()
_US = "(SELECT state_code FROM us_states)"
_MCC = "mcc_codes"


def _ranking_sql(scope_filter: str, location: str) -> str:
    rows = (
        f"SELECT {location} AS location, {D.key_text('mcc')} AS mcc FROM {_LINES} "
        f"WHERE {scope_filter}"
    )
    counts = f"SELECT location, mcc, count(*) AS txn_count FROM ({rows}) GROUP BY ALL"
    ranked = (
        f"SELECT *, sum(txn_count) OVER (PARTITION BY location) AS total_count, "
        f"row_number() OVER (PARTITION BY location ORDER BY txn_count DESC, mcc) AS rank FROM ({counts})"
    )
    entries = (
        f"SELECT r.*, 'Top-' || rank || ': ' || r.mcc || ' (' || {D.description('r.mcc', 'm.mcc_description')} "
        f"|| ') ' || txn_count AS text FROM ({ranked}) r LEFT JOIN {_MCC} m ON m.mcc = r.mcc WHERE rank <= 3"
    )
    return (
        f"SELECT location, string_agg(text, ' | ' ORDER BY rank) AS top_categories, "
        f"CAST(max(total_count) AS BIGINT) AS total_count FROM ({entries}) GROUP BY location"
    )


_STATE = D.key_upper("merchant_state")
_MCCK = D.key_text("mcc")
_USABLE = f"n_fields >= 11 AND {_STATE} NOT IN ('', 'NULL', 'N/A') AND {_MCCK} NOT IN ('', 'NULL', 'N/A')"

TOP_CATEGORIES_BY_CITY_REPORT_SQL = _ranking_sql("TRUE", D.key_upper("merchant_city"))
TOP_CATEGORIES_BY_STATE_REPORT_SQL = _ranking_sql(f"{_USABLE} AND {_STATE} IN {_US}", _STATE)
TOP_CATEGORIES_BY_COUNTRY_REPORT_SQL = _ranking_sql(f"{_USABLE} AND {_STATE} NOT IN {_US}", _STATE)

PARSE_TXN_LINES_SQL = f"""
SELECT line_id,
  CASE WHEN len(p) > 2 THEN p[3] END AS client_id,
  CASE WHEN len(p) > 4 THEN p[5] END AS amount,
  CASE WHEN len(p) > 5 THEN p[6] END AS use_chip,
  CASE WHEN len(p) > 7 THEN p[8] END AS merchant_city,
  CASE WHEN len(p) > 8 THEN p[9] END AS merchant_state,
  CASE WHEN len(p) > 10 THEN p[11] END AS mcc,
  CAST(len(p) AS INTEGER) AS n_fields
FROM (
  SELECT line_id,
    CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS p
  FROM txn_lines
  WHERE value IS DISTINCT FROM (SELECT min_by(value, source_file) FROM txn_lines WHERE line_no = 1)
)
"""


def _spend_sql(key: str) -> str:
    return (
        f"SELECT {key}, CAST(round(sum(v), 2) AS DOUBLE) AS total_amount FROM "
        f"(SELECT {key}, {D.spend('amount')} AS v FROM {_LINES}) WHERE v IS NOT NULL GROUP BY {key}"
    )


SPEND_BY_CITY_REPORT_SQL = _spend_sql("merchant_city")
SPEND_BY_CLIENT_REPORT_SQL = _spend_sql("client_id")

CHANNEL_USAGE_REPORT_SQL = (
    f"SELECT {D.channel('use_chip')} AS transaction_type, count(*) AS txn_count FROM {_LINES} GROUP BY 1"
)

_CITY_CENTS = (
    f"SELECT {D.key_upper('merchant_city')} AS city, {D.cents('amount')} AS c FROM {_LINES}"
)
_CITY_STATS = (
    f"SELECT city, count(*) AS txn_count, sum(c) AS t, "
    f"CAST(trunc(sum(c) / count(*)) AS BIGINT) AS a FROM ({_CITY_CENTS}) WHERE c IS NOT NULL GROUP BY city"
)
CITY_STATISTICS_REPORT_SQL = (
    f"SELECT city, txn_count, CAST(CAST(t AS DECIMAL(22,2)) * 0.01 AS DECIMAL(20,2)) AS total_amount, "
    f"CAST(CAST(a AS DECIMAL(22,2)) * 0.01 AS DECIMAL(20,2)) AS avg_amount FROM ({_CITY_STATS})"
)
CITY_STATISTICS_GLOBAL_SQL = f"""
SELECT count(*) AS city_count, CAST(coalesce(sum(txn_count), 0) AS BIGINT) AS txn_count,
  CAST(CAST(coalesce(sum(t), 0) AS DECIMAL(22,2)) * 0.01 AS DECIMAL(20,2)) AS total_amount,
  CAST(CAST(round(sum(t) / sum(txn_count)) AS DECIMAL(22,2)) * 0.01 AS DECIMAL(20,2)) AS avg_amount
FROM ({_CITY_STATS})
"""

CATEGORY_SCOPE_SUMMARY_SQL = f"""
WITH l AS (SELECT {D.key_upper('merchant_city')} AS city, {_STATE} AS state, {_MCCK} AS mcc,
                  {_USABLE} AS usable FROM {_LINES}),
s AS (
  SELECT 'city' AS scope, city AS location, mcc FROM l
  UNION ALL SELECT 'state', state, mcc FROM l WHERE usable AND state IN {_US}
  UNION ALL SELECT 'country', state, mcc FROM l WHERE usable AND state NOT IN {_US}
)
SELECT x.scope, count(DISTINCT s.location) AS location_count, count(DISTINCT s.mcc) AS mcc_count
FROM (VALUES ('city'), ('state'), ('country')) x(scope) LEFT JOIN s ON s.scope = x.scope
GROUP BY x.scope
"""

AMOUNT_VALUES_SQL = (
    f"SELECT txn_id, amount, {D.spend('amount')} AS amount_value, {D.spend('amount')} IS NOT NULL AS valid FROM card_txns"
)
AMOUNT_CENTS_SQL = f"SELECT txn_id, amount, {D.cents('amount')} AS amount_cents FROM card_txns"
CHANNEL_LABELS_SQL = (
    f"SELECT use_chip, {D.channel('use_chip')} AS transaction_type, count(*) AS txn_count FROM card_txns GROUP BY use_chip"
)
NORMALIZED_LOCATIONS_SQL = (
    f"SELECT txn_id, {D.key_upper('merchant_city')} AS city, {_STATE} AS state, {_MCCK} AS mcc FROM card_txns"
)
_TXN_USABLE = f"{_STATE} NOT IN ('', 'NULL', 'N/A') AND {_MCCK} NOT IN ('', 'NULL', 'N/A')"
LOCATION_SCOPE_SPLIT_SQL = (
    f"SELECT txn_id, {_STATE} AS state, {_MCCK} AS mcc, "
    f"CASE WHEN {_STATE} IN {_US} THEN 'domestic' ELSE 'international' END AS scope "
    f"FROM card_txns WHERE {_TXN_USABLE}"
)
MCC_ENRICHMENT_SQL = f"""
SELECT c.mcc, {D.description('c.mcc', 'm.mcc_description')} AS mcc_description,
  m.mcc IS NOT NULL AS is_known, c.txn_count
FROM (SELECT mcc, count(*) AS txn_count FROM card_txns GROUP BY mcc) c
LEFT JOIN mcc_codes m ON m.mcc = {D.jtrim('c.mcc')}
"""
_TXN_SCOPES = f"""
  SELECT 'city' AS scope, {D.key_upper('merchant_city')} AS location, {_MCCK} AS mcc FROM card_txns
  UNION ALL SELECT CASE WHEN {_STATE} IN {_US} THEN 'state' ELSE 'country' END, {_STATE}, {_MCCK}
  FROM card_txns WHERE {_TXN_USABLE}
"""
CATEGORY_COUNTS_SQL = f"SELECT scope, location, mcc, count(*) AS txn_count FROM ({_TXN_SCOPES}) GROUP BY ALL"
LOCATION_TOTALS_SQL = (
    f"SELECT scope, location, CAST(sum(txn_count) AS BIGINT) AS total_count, count(*) AS category_count "
    f"FROM ({CATEGORY_COUNTS_SQL}) GROUP BY scope, location"
)
TOP_K_CATEGORIES_SQL = f"""
SELECT r.scope, r.location, r.rank, r.mcc, {D.description('r.mcc', 'm.mcc_description')} AS mcc_description,
  r.txn_count, r.total_count
FROM (
  SELECT *, CAST(sum(txn_count) OVER (PARTITION BY scope, location) AS BIGINT) AS total_count,
    row_number() OVER (PARTITION BY scope, location ORDER BY txn_count DESC, mcc) AS rank
  FROM ({CATEGORY_COUNTS_SQL})
) r LEFT JOIN mcc_codes m ON m.mcc = r.mcc
WHERE r.rank <= 3
"""
SPEND_BY_CITY_CSV_REPORT_SQL = f"""
SELECT nullif(merchant_city, '') AS merchant_city, CAST(round(sum({D.spend('amount')}), 2) AS DOUBLE) AS "TotalAmount"
FROM card_txns
WHERE nullif(amount, '') IS NULL OR {D.spend('amount')} IS NOT NULL
GROUP BY 1
"""
SPEND_BY_CITY_AND_CLIENT_EXACT_SQL = f"""
WITH r AS (SELECT coalesce(merchant_city, '') AS city, coalesce(client_id, '') AS client, {D.cents('amount')} AS c
           FROM card_txns)
SELECT 'city' AS kind, city AS key_value, count(*) AS txn_count, CAST(sum(c) AS BIGINT) AS total_cents
FROM r WHERE c IS NOT NULL GROUP BY city
UNION ALL
SELECT 'client', client, count(*), CAST(sum(c) AS BIGINT) FROM r WHERE c IS NOT NULL GROUP BY client
"""

PARSE_QUOTED_LINES_SQL = (
    f"SELECT line_id, {', '.join(D.FIELDS)}, n_fields FROM {D.validated_lines()} WHERE NOT blank"
)
