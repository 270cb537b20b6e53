"""Analytic queries over the card-payment feed.

Queries that describe spending use every arriving row as given; queries that
describe transactions (time series, merchants, fraud signals) first reduce
the feed to the current version of each transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.functions.rules import (
    cents_rule,
    channel_label,
    has_visible_text,
    jtrim,
    key_text,
    key_upper,
    utc_day,
    utc_hour,
    utc_month,
)
from paysift.operators import ranking, sequences
from paysift.operators.aggregates import cents_statistics
from paysift.operators.cleaning import location_scope_split
from paysift.operators.enrich import with_mcc_description
from paysift.operators.versions import latest_versions
from paysift.plans import duckdb_rules as D
from paysift.sources import tables as T


def current_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest arriving version of every transaction."""
    return latest_versions(T.card_txns(spark, data_dir))


def _count() -> "F.Column":
    return F.count(F.lit(1))


def _sum0(c) -> "F.Column":
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


# ----------------------------------------------------------- all arriving rows

def city_channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and truncated average cents per normalised city and channel."""
    rows = T.card_txns(spark, data_dir).select(
        key_upper("merchant_city").alias("city"),
        channel_label("use_chip").alias("transaction_type"),
        cents_rule("amount").alias("cents"),
    )
    stats = cents_statistics(rows, ["city", "transaction_type"], "cents")
    return stats.select("city", "transaction_type", "txn_count", F.col("total_cents").cast("bigint"), "avg_cents")


def mcc_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, spend and refunds per stripped category code, with its description."""
    rows = T.card_txns(spark, data_dir).select(key_text("mcc").alias("mcc"), cents_rule("amount").alias("cents"))
    per_mcc = rows.groupBy("mcc").agg(
        _count().alias("txn_count"),
        _sum0(F.when(F.col("cents") > 0, F.col("cents"))).alias("spend_cents"),
        _sum0(F.when(F.col("cents") < 0, F.col("cents"))).alias("refund_cents"),
        F.count(F.when(F.col("cents") < 0, 1)).alias("refund_count"),
    )
    described = with_mcc_description(per_mcc, T.mcc_codes(spark, data_dir), "mcc")
    return described.select("mcc", "mcc_description", "txn_count", "spend_cents", "refund_cents", "refund_count")


def client_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: rows, net spend, refunds, active period, cards and cities."""
    rows = T.card_txns(spark, data_dir).where(F.col("client_id").isNotNull()).select(
        "client_id", "txn_ts", "card_id", key_upper("merchant_city").alias("city"), cents_rule("amount").alias("cents")
    )
    return rows.groupBy("client_id").agg(
        _count().alias("txn_count"),
        _sum0("cents").alias("net_cents"),
        _sum0(F.when(F.col("cents") < 0, F.col("cents"))).alias("refund_cents"),
        F.min("txn_ts").alias("first_txn"),
        F.max("txn_ts").alias("last_txn"),
        F.count_distinct("card_id").alias("card_count"),
        F.count_distinct("city").alias("city_count"),
    )


def top_categories_by_client(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent categories of each client with their share of its rows."""
    rows = T.card_txns(spark, data_dir).where(F.col("client_id").isNotNull()).select(
        "client_id", key_text("mcc").alias("mcc")
    )
    top = ranking.top_k(ranking.category_counts(rows, ["client_id"]), k, ["client_id"])
    described = with_mcc_description(top, T.mcc_codes(spark, data_dir), "mcc")
    return described.select(
        "client_id", "rank", "mcc", "mcc_description", "txn_count",
        (F.col("txn_count") / F.col("total_count")).cast("double").alias("share"),
    )


def refunds_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund count, total and share of rows per normalised city."""
    rows = T.card_txns(spark, data_dir).select(key_upper("merchant_city").alias("city"), cents_rule("amount").alias("cents"))
    return rows.groupBy("city").agg(
        _count().alias("txn_count"),
        F.count(F.when(F.col("cents") < 0, 1)).alias("refund_count"),
        _sum0(F.when(F.col("cents") < 0, F.col("cents"))).alias("refund_cents"),
    ).withColumn("refund_share", (F.col("refund_count") / F.col("txn_count")).cast("double"))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised cities spelled two or more ways, with the sorted raw spellings."""
    spellings = (
        T.card_txns(spark, data_dir)
        .where(F.col("merchant_city").isNotNull())
        .groupBy(key_upper("merchant_city").alias("city"), "merchant_city")
        .agg(_count().alias("_n"))
    )
    per_city = spellings.groupBy("city").agg(
        F.array_sort(F.collect_list("merchant_city")).alias("variants"),
        F.sum("_n").cast("bigint").alias("row_count"),
    )
    return per_city.select(
        "city", F.size("variants").cast("bigint").alias("variant_count"), "variants", "row_count"
    ).where(F.col("variant_count") >= 2)


def _domestic(spark: SparkSession, data_dir: str, txns: DataFrame | None = None) -> DataFrame:
    txns = T.card_txns(spark, data_dir) if txns is None else txns
    return location_scope_split(txns, T.us_states(spark, data_dir))


def channel_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chip, swipe, online and other counts side by side per US state."""
    rows = _domestic(spark, data_dir).where(F.col("scope") == "domestic").select(
        "state", channel_label("use_chip").alias("label")
    )
    label = F.col("label")
    return rows.groupBy("state").agg(
        F.count(F.when(label == "Chip Transaction", 1)).alias("chip_count"),
        F.count(F.when(label == "Swipe Transaction", 1)).alias("swipe_count"),
        F.count(F.when(label == "Online Transaction", 1)).alias("online_count"),
        F.count(F.when(~label.isin("Chip Transaction", "Swipe Transaction", "Online Transaction"), 1)).alias("other_count"),
        _count().alias("total_count"),
    )


def monthly_spend_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows and spend per US state and per foreign location."""
    rows = _domestic(spark, data_dir).where(F.col("txn_ts").isNotNull()).select(
        utc_month("txn_ts").alias("month"), "scope", "state", cents_rule("amount").alias("cents")
    )
    return rows.groupBy("month", "scope", "state").agg(_count().alias("txn_count"), _sum0("cents").alias("spend_cents"))


def spend_rollup_state_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per (state, city), per state and overall, as one rollup; the overall row is there without any spend too."""
    rows = _domestic(spark, data_dir).where(F.col("scope") == "domestic").select(
        "state", key_upper("merchant_city").alias("city"), cents_rule("amount").alias("cents")
    )
    # A rollup of no rows has no total, so one row that counts as none goes with them.
    counted = rows.withColumn("n", F.lit(1)).union(spark.sql("SELECT cast(null AS string), cast(null AS string), cast(null AS bigint), 0"))
    rolled = counted.rollup("state", "city").agg(
        F.sum("n").alias("txn_count"), _sum0("cents").alias("spend_cents"), F.grouping_id().alias("_gid")
    ).where("txn_count > 0 OR _gid = 3")
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "state").otherwise("all")
    return rolled.select(level.alias("level"), "state", "city", "txn_count", "spend_cents")


def city_rank_within_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities of each US state ranked by spend, with their share of the state."""
    rows = _domestic(spark, data_dir).where(F.col("scope") == "domestic").select(
        "state", key_upper("merchant_city").alias("city"), cents_rule("amount").alias("cents")
    )
    per_city = rows.groupBy("state", "city").agg(_sum0("cents").alias("spend_cents"), _count().alias("txn_count"))
    w = Window.partitionBy("state")
    ordered = w.orderBy(F.col("spend_cents").desc(), F.col("txn_count").desc(), F.col("city").asc())
    state_total = F.sum("spend_cents").over(w)
    return per_city.select(
        "state", "city",
        F.row_number().over(ordered).cast("bigint").alias("rank"),
        "spend_cents", "txn_count",
        F.when(state_total != 0, F.col("spend_cents") / state_total).cast("double").alias("state_share"),
    )


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of purchase: rows, rows over 24 hours late, over 7 days, worst lag."""
    rows = T.card_txns(spark, data_dir).where(F.col("txn_ts").isNotNull()).select(
        utc_day("txn_ts").alias("txn_day"),
        (F.unix_micros("ingest_ts") - F.unix_micros("txn_ts")).alias("lag_us"),
    )
    hour = 3_600_000_000
    return rows.groupBy("txn_day").agg(
        _count().alias("row_count"),
        F.count(F.when(F.col("lag_us") > 24 * hour, 1)).alias("late_rows"),
        F.count(F.when(F.col("lag_us") > 7 * 24 * hour, 1)).alias("very_late_rows"),
        F.expr(f"max(lag_us) div {hour}").cast("bigint").alias("max_lag_hours"),
    )


def txn_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks and distinct values of every column of the feed.

    Columns are unpivoted into (column, value) pairs and counted in two
    aggregation levels, so distinct counting needs one shuffle for all
    columns together instead of one pass per column. Most values of ids and
    instants are distinct, so a task holds nearly all that it reads. Rows are
    therefore dealt to tasks of even size first, however large the files are.
    """
    txns = T.card_txns(spark, data_dir)
    kinds = {f.name: f.dataType.simpleString() for f in txns.schema.fields}
    text_cols = [txns.columns.index(c) for c, k in kinds.items() if k == "string"]

    def as_text(c: str):
        # Instants compare as UTC microseconds, so no session time zone can merge two of them.
        return (F.unix_micros(c) if kinds[c] == "timestamp" else F.col(c)).cast("string")

    cells = txns.hint("rebalance", "txn_id").select(F.posexplode(F.array(*map(as_text, txns.columns))).alias("column", "value"))
    per_value = cells.groupBy("column", "value").agg(_count().alias("_n"))
    blank = F.col("column").isin(text_cols) & (jtrim(F.col("value")) == "")
    per_column = per_value.groupBy("column").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        _sum0(F.when(F.col("value").isNull(), F.col("_n"))).alias("null_count"),
        _sum0(F.when(blank, F.col("_n"))).alias("blank_count"),
        F.count("value").alias("distinct_count"),
    )
    name = F.array(*map(F.lit, txns.columns))[F.col("column")].alias("column_name")
    return per_column.select(name, "row_count", "null_count", "blank_count", "distinct_count")


# ------------------------------------------------- current transaction versions

def daily_city_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows, spend and unparsable amounts per normalised city."""
    rows = current_txns(spark, data_dir).where(F.col("txn_ts").isNotNull()).select(
        utc_day("txn_ts").alias("day"), key_upper("merchant_city").alias("city"), cents_rule("amount").alias("cents")
    )
    return rows.groupBy("day", "city").agg(
        _count().alias("txn_count"), _sum0("cents").alias("spend_cents"),
        F.count(F.when(F.col("cents").isNull(), 1)).alias("bad_amount_count"),
    )


def hourly_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per UTC hour of day and channel, with the channel's share of the hour."""
    rows = current_txns(spark, data_dir).where(F.col("txn_ts").isNotNull()).select(
        utc_hour("txn_ts").alias("hour"), channel_label("use_chip").alias("transaction_type")
    )
    counts = rows.groupBy("hour", "transaction_type").agg(_count().alias("txn_count"))
    hour_total = F.sum("txn_count").over(Window.partitionBy("hour"))
    return counts.withColumn("share", (F.col("txn_count") / hour_total).cast("double"))


def _reasons(errors) -> "F.Column":
    pieces = F.transform(F.split(errors, ","), lambda p: jtrim(p))
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


def decline_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many transactions list each decline reason, and how many clients."""
    rows = current_txns(spark, data_dir).where(F.col("errors").isNotNull()).select(
        "client_id", F.explode(_reasons(F.col("errors"))).alias("reason")
    )
    return rows.groupBy("reason").agg(_count().alias("txn_count"), F.count_distinct("client_id").alias("client_count"))


def decline_rate_by_mcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of transactions with a decline reason per stripped category code."""
    rows = current_txns(spark, data_dir).select(key_text("mcc").alias("mcc"), has_visible_text("errors").alias("declined"))
    per_mcc = rows.groupBy("mcc").agg(_count().alias("txn_count"), F.count(F.when(F.col("declined"), 1)).alias("declined_count"))
    described = with_mcc_description(per_mcc, T.mcc_codes(spark, data_dir), "mcc")
    return described.select(
        "mcc", "mcc_description", "txn_count", "declined_count",
        (F.col("declined_count") / F.col("txn_count")).cast("double").alias("decline_rate"),
    )


def _most_common(df: DataFrame, key: str, value: str, out_col: str) -> DataFrame:
    """Per key, the value with most rows; ties go to the smallest value."""
    counts = df.groupBy(key, value).agg(_count().alias("_n"))
    return counts.groupBy(key).agg(F.min_by(value, F.struct(-F.col("_n"), F.col(value))).alias(out_col))


def merchant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: rows, spend, clients, cities and most common category."""
    rows = current_txns(spark, data_dir).where(F.col("merchant_id").isNotNull()).select(
        "merchant_id", "client_id", key_upper("merchant_city").alias("city"),
        key_text("mcc").alias("mcc"), cents_rule("amount").alias("cents"),
    )
    # mode(..., deterministic=True) breaks ties toward the smallest code, in the same pass.
    return rows.groupBy("merchant_id").agg(
        _count().alias("txn_count"), _sum0("cents").alias("spend_cents"),
        F.count_distinct("client_id").alias("client_count"), F.count_distinct("city").alias("city_count"),
        F.mode("mcc", deterministic=True).alias("main_mcc"),
    )


def largest_transactions(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` largest transactions by cents (a top-N, no full sort)."""
    rows = current_txns(spark, data_dir).select(
        "txn_id", "client_id", "merchant_city", "mcc", cents_rule("amount").alias("cents")
    )
    # Nulls sort last, so dropping them after the top-N keeps the same rows.
    top = rows.orderBy(F.col("cents").desc_nulls_last(), F.col("txn_id").asc()).limit(n).where(F.col("cents").isNotNull())
    w = Window.orderBy(F.col("cents").desc(), F.col("txn_id").asc())
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "txn_id", "client_id", "merchant_city", "mcc", "cents")


def client_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running net spend of each client on every transaction, in time order."""
    rows = current_txns(spark, data_dir).where(F.col("client_id").isNotNull() & F.col("txn_ts").isNotNull()).select(
        "txn_id", "client_id", "txn_ts", F.coalesce(cents_rule("amount"), F.lit(0)).alias("cents")
    )
    out = sequences.running_totals(rows, "client_id", "txn_ts", "txn_id", "cents")
    return out.select("txn_id", "client_id", "txn_ts", "seq", F.col("running").alias("running_cents"))


def card_txn_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the same card's previous transaction."""
    rows = current_txns(spark, data_dir).where(F.col("card_id").isNotNull() & F.col("txn_ts").isNotNull()).select(
        "txn_id", "card_id", "txn_ts"
    )
    out = sequences.with_previous(rows, "card_id", "txn_ts", "txn_id", [])
    gap = F.floor((F.unix_micros("txn_ts") - F.unix_micros("prev_txn_ts")) / F.lit(1_000_000)).cast("bigint")
    return out.select("txn_id", "card_id", "txn_ts", "prev_txn_id", gap.alias("gap_seconds"))


def card_velocity_alerts(spark: SparkSession, data_dir: str, min_burst: int = 5, minutes: int = 10) -> DataFrame:
    """Cards used ``min_burst`` or more times within ``minutes``."""
    rows = current_txns(spark, data_dir).where(F.col("card_id").isNotNull() & F.col("txn_ts").isNotNull()).select(
        "card_id", "txn_ts"
    )
    counted = sequences.trailing_counts(rows, "card_id", "txn_ts", minutes * 60_000_000, "burst")
    alerts = counted.where(F.col("burst") >= min_burst)
    return alerts.groupBy("card_id").agg(
        F.max("burst").cast("bigint").alias("max_burst"),
        F.min("txn_ts").alias("first_alert_ts"),
        _count().alias("alert_rows"),
    )


def client_impossible_travel(spark: SparkSession, data_dir: str, max_seconds: int = 3600) -> DataFrame:
    """Consecutive payments of a client in two physical cities under an hour apart."""
    rows = current_txns(spark, data_dir).where(F.col("client_id").isNotNull() & F.col("txn_ts").isNotNull()).select(
        "txn_id", "client_id", "txn_ts", key_upper("merchant_city").alias("city")
    ).where(~F.col("city").isin("", "ONLINE"))
    paired = sequences.with_previous(rows, "client_id", "txn_ts", "txn_id", ["city"])
    gap = F.floor((F.unix_micros("txn_ts") - F.unix_micros("prev_txn_ts")) / F.lit(1_000_000)).cast("bigint")
    return paired.where(F.col("prev_txn_id").isNotNull()).select(
        "client_id",
        F.col("prev_txn_id").alias("txn_id_1"), F.col("prev_city").alias("city_1"),
        F.col("txn_id").alias("txn_id_2"), F.col("city").alias("city_2"),
        gap.alias("gap_seconds"),
    ).where((F.col("city_1") != F.col("city_2")) & (F.col("gap_seconds") <= max_seconds))


def client_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and UTC month: purchases, refunds, net spend and declines."""
    rows = current_txns(spark, data_dir).where(F.col("client_id").isNotNull() & F.col("txn_ts").isNotNull()).select(
        "client_id", utc_month("txn_ts").alias("month"), cents_rule("amount").alias("cents"),
        has_visible_text("errors").alias("declined"),
    )
    c = F.col("cents")
    return rows.groupBy("client_id", "month").agg(
        F.count(F.when(c > 0, 1)).alias("purchase_count"), _sum0(F.when(c > 0, c)).alias("purchase_cents"),
        F.count(F.when(c < 0, 1)).alias("refund_count"), _sum0(F.when(c < 0, c)).alias("refund_cents"),
        _sum0(c).alias("net_cents"), F.count(F.when(F.col("declined"), 1)).alias("declined_count"),
    )


def foreign_share_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, domestic and international rows and the international share."""
    rows = _domestic(spark, data_dir, current_txns(spark, data_dir)).where(F.col("client_id").isNotNull()).select(
        "client_id", "scope", cents_rule("amount").alias("cents")
    )
    intl = F.col("scope") == "international"
    per_client = rows.groupBy("client_id").agg(
        F.count(F.when(~intl, 1)).alias("domestic_count"),
        F.count(F.when(intl, 1)).alias("international_count"),
        _sum0(F.when(intl, F.col("cents"))).alias("international_cents"),
    )
    share = F.col("international_count") / (F.col("domestic_count") + F.col("international_count"))
    return per_client.withColumn("international_share", share.cast("double"))


def amount_outliers_by_client(spark: SparkSession, data_dir: str, min_rows: int = 10, factor: int = 10) -> DataFrame:
    """Transactions over ``factor`` times the client's lower median positive amount.

    The median comes from a per-client histogram of distinct amounts, so even
    a client with a huge share of rows is reduced before any ordered step.
    """
    rows = current_txns(spark, data_dir).where(F.col("client_id").isNotNull()).select(
        "txn_id", "client_id", cents_rule("amount").alias("cents")
    ).where(F.col("cents") > 0)
    hist = rows.groupBy("client_id", "cents").agg(_count().alias("_n"))
    w = Window.partitionBy("client_id")
    cum = Window.partitionBy("client_id").orderBy("cents").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_total", F.sum("_n").over(w)).withColumn("_cum", F.sum("_n").over(cum))
    medians = hist.where((F.col("_total") >= min_rows) & (F.col("_cum") >= F.ceil(F.col("_total") / 2))).groupBy(
        "client_id"
    ).agg(F.min("cents").alias("median_cents"))
    return rows.join(medians, "client_id").where(F.col("cents") > factor * F.col("median_cents")).select(
        "txn_id", "client_id", "cents", "median_cents",
        (F.col("cents") / F.col("median_cents")).cast("double").alias("ratio"),
    )


def merchant_mcc_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or malformed category codes filled with the merchant's usual code."""
    rows = current_txns(spark, data_dir).select("txn_id", "merchant_id", "mcc", jtrim("mcc").alias("t"))
    usable = F.coalesce(F.col("t").rlike(r"^[0-9]{4}\z"), F.lit(False))
    usual = _most_common(rows.where(usable & F.col("merchant_id").isNotNull()), "merchant_id", "t", "filled_mcc")
    return rows.where(~usable).join(usual, "merchant_id", "left").select("txn_id", "merchant_id", "mcc", "filled_mcc")


def zip_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, spend, clients and merchants per five-digit US postal code."""
    rows = current_txns(spark, data_dir).where(F.col("zip").rlike(r"^[0-9]{5}")).select(
        F.substring("zip", 1, 5).alias("zip5"), "client_id", "merchant_id", cents_rule("amount").alias("cents")
    )
    return rows.groupBy("zip5").agg(
        _count().alias("txn_count"), _sum0("cents").alias("spend_cents"),
        F.count_distinct("client_id").alias("client_count"), F.count_distinct("merchant_id").alias("merchant_count"),
    )


def online_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of online (card-not-present) rows and spend."""
    rows = current_txns(spark, data_dir).where(F.col("txn_ts").isNotNull()).select(
        utc_month("txn_ts").alias("month"), (key_upper("merchant_city") == "ONLINE").alias("online"),
        cents_rule("amount").alias("cents"),
    )
    per_month = rows.groupBy("month").agg(
        _count().alias("txn_count"), F.count(F.when(F.col("online"), 1)).alias("online_count"),
        _sum0("cents").alias("spend_cents"), _sum0(F.when(F.col("online"), F.col("cents"))).alias("online_cents"),
    )
    return per_month.select(
        "month", "txn_count", "online_count",
        (F.col("online_count") / F.col("txn_count")).cast("double").alias("online_share"),
        "spend_cents", "online_cents",
    )


def new_clients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients whose first transaction falls in each month, and their first-month spend."""
    rows = current_txns(spark, data_dir).where(F.col("client_id").isNotNull() & F.col("txn_ts").isNotNull()).select(
        "client_id", utc_month("txn_ts").alias("month"), cents_rule("amount").alias("cents")
    )
    per_month = rows.groupBy("client_id", "month").agg(F.sum("cents").alias("_cents"))
    first = per_month.groupBy("client_id").agg(F.min_by(F.struct("month", "_cents"), "month").alias("_f"))
    return first.groupBy(F.col("_f.month").alias("month")).agg(
        _count().alias("new_clients"), _sum0("_f._cents").alias("first_month_cents")
    )


def card_shared_by_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards recorded under two or more client ids, a data-quality and takeover signal.

    Per card: the sorted distinct client ids, their number, rows and first and
    last use. Pairs are pre-aggregated per (card, client) before grouping by
    card, so a busy card contributes one row per client to the shuffle.
    """
    pairs = (
        current_txns(spark, data_dir)
        .where(F.col("card_id").isNotNull() & F.col("client_id").isNotNull())
        .groupBy("card_id", "client_id")
        .agg(_count().alias("_n"), F.min("txn_ts").alias("_first"), F.max("txn_ts").alias("_last"))
    )
    per_card = pairs.groupBy("card_id").agg(
        F.array_sort(F.collect_list("client_id")).alias("client_ids"),
        F.sum("_n").cast("bigint").alias("txn_count"),
        F.min("_first").alias("first_use"),
        F.max("_last").alias("last_use"),
    )
    return per_card.select(
        "card_id", F.size("client_ids").cast("bigint").alias("client_count"), "client_ids", "txn_count", "first_use", "last_use"
    ).where(F.col("client_count") >= 2)


def merchant_city_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants seen under two or more normalised physical cities (ONLINE and blank excluded).

    Per merchant: the sorted cities, their number, and the share of its rows in
    its most common city (ties to the smallest city name).
    """
    rows = current_txns(spark, data_dir).where(F.col("merchant_id").isNotNull()).select(
        "merchant_id", key_upper("merchant_city").alias("city")
    ).where(~F.col("city").isin("", "ONLINE"))
    per_city = rows.groupBy("merchant_id", "city").agg(_count().alias("_n"))
    per_merchant = per_city.groupBy("merchant_id").agg(
        F.array_sort(F.collect_list("city")).alias("cities"),
        F.sum("_n").cast("bigint").alias("txn_count"),
        F.min_by("city", F.struct(-F.col("_n"), F.col("city"))).alias("main_city"),
        F.max("_n").alias("_top"),
    )
    return per_merchant.select(
        "merchant_id", F.size("cities").cast("bigint").alias("city_count"), "cities", "txn_count", "main_city",
        (F.col("_top") / F.col("txn_count")).cast("double").alias("main_city_share"),
    ).where(F.col("city_count") >= 2)


# ------------------------------------------------------------------ disputes

def dispute_flags(disputes: DataFrame) -> DataFrame:
    """One row per disputed transaction: ``txn_id, disputed, fraud``."""
    return disputes.groupBy("txn_id").agg(
        F.lit(True).alias("disputed"), F.max(F.col("is_fraud").cast("int")).cast("boolean").alias("fraud")
    )


def _with_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = dispute_flags(T.txn_disputes(spark, data_dir))
    return current_txns(spark, data_dir).join(flags, "txn_id", "left").withColumns({
        "disputed": F.coalesce("disputed", F.lit(False)),
        "fraud": F.coalesce("fraud", F.lit(False)),
    })


def dispute_rate_by_mcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of transactions disputed and confirmed as fraud per category code."""
    rows = _with_disputes(spark, data_dir).select(key_text("mcc").alias("mcc"), "disputed", "fraud")
    per_mcc = rows.groupBy("mcc").agg(
        _count().alias("txn_count"), F.count(F.when(F.col("disputed"), 1)).alias("disputed_count"),
        F.count(F.when(F.col("fraud"), 1)).alias("fraud_count"),
    )
    described = with_mcc_description(per_mcc, T.mcc_codes(spark, data_dir), "mcc")
    return described.select(
        "mcc", "mcc_description", "txn_count", "disputed_count", "fraud_count",
        (F.col("disputed_count") / F.col("txn_count")).cast("double").alias("dispute_rate"),
    )


def fraud_by_channel_and_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed fraud counts and cents by channel and by online/domestic/international origin."""
    txns = _with_disputes(spark, data_dir)
    keyed = txns.withColumn("state", key_upper("merchant_state")).withColumn("mcc_key", key_text("mcc"))
    from paysift.operators.cleaning import usable_location, with_scope

    scoped = with_scope(keyed, T.us_states(spark, data_dir))
    origin = (
        F.when(key_upper("merchant_city") == "ONLINE", "online")
        .when(usable_location(), F.col("scope"))
        .otherwise("unknown")
    )
    rows = scoped.select(
        channel_label("use_chip").alias("transaction_type"), origin.alias("origin"), "fraud",
        cents_rule("amount").alias("cents"),
    )
    return rows.groupBy("transaction_type", "origin").agg(
        _count().alias("txn_count"), F.count(F.when(F.col("fraud"), 1)).alias("fraud_count"),
        _sum0(F.when(F.col("fraud"), F.col("cents"))).alias("fraud_cents"),
    )


def dispute_lag_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from purchase to dispute per normalised reason."""
    txns = current_txns(spark, data_dir).where(F.col("txn_ts").isNotNull()).select("txn_id", "txn_ts")
    disputes = T.txn_disputes(spark, data_dir)
    joined = disputes.join(txns, "txn_id")
    day = 86_400_000_000
    lag = F.expr(f"(unix_micros(opened_at) - unix_micros(txn_ts)) div {day}")
    rows = joined.select(
        F.coalesce(F.lower(jtrim("reason")), F.lit("unspecified")).alias("reason"),
        "is_fraud", lag.cast("bigint").alias("lag_days"),
    )
    return rows.groupBy("reason").agg(
        _count().alias("dispute_count"), F.count(F.when(F.col("is_fraud"), 1)).alias("fraud_count"),
        F.min("lag_days").alias("min_lag_days"), F.max("lag_days").alias("max_lag_days"),
        F.avg("lag_days").cast("double").alias("avg_lag_days"),
    )


# --------------------------------------------------------- reference SQL
# DuckDB SQL stating the same results over the tables registered as views.

_LATEST = D.latest_txns()
_CITY = D.key_upper("merchant_city")
_STATE = D.key_upper("merchant_state")
_MCCK = D.key_text("mcc")
_CENTS = D.cents("amount")
_CHANNEL = D.channel("use_chip")
_US = "(SELECT state_code FROM us_states)"
_USABLE = f"{_STATE} NOT IN ('', 'NULL', 'N/A') AND {_MCCK} NOT IN ('', 'NULL', 'N/A')"
_DECLINED = f"coalesce({D.jtrim('errors')} <> '', false)"
_US_MICROS = "epoch_us"


def _described(inner: str, cols: str) -> str:
    return (
        f"SELECT s.mcc, {D.description('s.mcc', 'm.mcc_description')} AS mcc_description, {cols} "
        f"FROM ({inner}) s LEFT JOIN mcc_codes m ON m.mcc = s.mcc"
    )


CITY_CHANNEL_STATISTICS_SQL = f"""
SELECT city, transaction_type, count(*) AS txn_count, CAST(sum(c) AS BIGINT) AS total_cents,
  CAST(trunc(sum(c) / count(*)) AS BIGINT) AS avg_cents
FROM (SELECT {_CITY} AS city, {_CHANNEL} AS transaction_type, {_CENTS} AS c FROM card_txns)
WHERE c IS NOT NULL GROUP BY city, transaction_type
"""

MCC_SPEND_SUMMARY_SQL = _described(
    f"""SELECT mcc, count(*) AS txn_count,
      CAST(coalesce(sum(c) FILTER (WHERE c > 0), 0) AS BIGINT) AS spend_cents,
      CAST(coalesce(sum(c) FILTER (WHERE c < 0), 0) AS BIGINT) AS refund_cents,
      count(*) FILTER (WHERE c < 0) AS refund_count
    FROM (SELECT {_MCCK} AS mcc, {_CENTS} AS c FROM card_txns) GROUP BY mcc""",
    "txn_count, spend_cents, refund_cents, refund_count",
)

CLIENT_SPEND_SUMMARY_SQL = f"""
SELECT client_id, count(*) AS txn_count, CAST(coalesce(sum(c), 0) AS BIGINT) AS net_cents,
  CAST(coalesce(sum(c) FILTER (WHERE c < 0), 0) AS BIGINT) AS refund_cents,
  min(txn_ts) AS first_txn, max(txn_ts) AS last_txn,
  count(DISTINCT card_id) AS card_count, count(DISTINCT city) AS city_count
FROM (SELECT client_id, txn_ts, card_id, {_CITY} AS city, {_CENTS} AS c FROM card_txns WHERE client_id IS NOT NULL)
GROUP BY client_id
"""

TOP_CATEGORIES_BY_CLIENT_SQL = f"""
SELECT r.client_id, r.rank, r.mcc, {D.description('r.mcc', 'm.mcc_description')} AS mcc_description, r.txn_count,
  CAST(r.txn_count AS DOUBLE) / r.total AS share
FROM (
  SELECT client_id, mcc, txn_count, sum(txn_count) OVER (PARTITION BY client_id) AS total,
    row_number() OVER (PARTITION BY client_id ORDER BY txn_count DESC, mcc) AS rank
  FROM (SELECT client_id, {_MCCK} AS mcc, count(*) AS txn_count FROM card_txns WHERE client_id IS NOT NULL GROUP BY ALL)
) r LEFT JOIN mcc_codes m ON m.mcc = r.mcc
WHERE r.rank <= 3
"""

REFUNDS_BY_CITY_SQL = f"""
SELECT city, count(*) AS txn_count, count(*) FILTER (WHERE c < 0) AS refund_count,
  CAST(coalesce(sum(c) FILTER (WHERE c < 0), 0) AS BIGINT) AS refund_cents,
  CAST(count(*) FILTER (WHERE c < 0) AS DOUBLE) / count(*) AS refund_share
FROM (SELECT {_CITY} AS city, {_CENTS} AS c FROM card_txns) GROUP BY city
"""

CITY_NAME_VARIANTS_SQL = f"""
SELECT city, CAST(count(DISTINCT merchant_city) AS BIGINT) AS variant_count,
  list_sort(list(DISTINCT merchant_city)) AS variants, count(*) AS row_count
FROM (SELECT {_CITY} AS city, merchant_city FROM card_txns WHERE merchant_city IS NOT NULL)
GROUP BY city HAVING count(DISTINCT merchant_city) >= 2
"""

_DOMESTIC = f"SELECT *, {_STATE} AS state FROM card_txns WHERE {_USABLE} AND {_STATE} IN {_US}"

CHANNEL_MIX_BY_STATE_SQL = f"""
SELECT state,
  count(*) FILTER (WHERE ch = 'Chip Transaction') AS chip_count,
  count(*) FILTER (WHERE ch = 'Swipe Transaction') AS swipe_count,
  count(*) FILTER (WHERE ch = 'Online Transaction') AS online_count,
  count(*) FILTER (WHERE ch NOT IN ('Chip Transaction', 'Swipe Transaction', 'Online Transaction')) AS other_count,
  count(*) AS total_count
FROM (SELECT state, {_CHANNEL} AS ch FROM ({_DOMESTIC})) GROUP BY state
"""

MONTHLY_SPEND_BY_SCOPE_SQL = f"""
SELECT month, scope, state, count(*) AS txn_count, CAST(coalesce(sum(c), 0) AS BIGINT) AS spend_cents
FROM (
  SELECT {D.utc_month('txn_ts')} AS month,
    CASE WHEN {_STATE} IN {_US} THEN 'domestic' ELSE 'international' END AS scope,
    {_STATE} AS state, {_CENTS} AS c
  FROM card_txns WHERE {_USABLE} AND txn_ts IS NOT NULL
) GROUP BY ALL
"""

SPEND_ROLLUP_STATE_CITY_SQL = f"""
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
  state, city, count(*) AS txn_count, CAST(coalesce(sum(c), 0) AS BIGINT) AS spend_cents
FROM (SELECT state, {_CITY} AS city, {_CENTS} AS c FROM ({_DOMESTIC}))
GROUP BY ROLLUP (state, city)
"""

CITY_RANK_WITHIN_STATE_SQL = f"""
SELECT state, city,
  row_number() OVER (PARTITION BY state ORDER BY spend_cents DESC, txn_count DESC, city) AS rank,
  spend_cents, txn_count,
  CASE WHEN sum(spend_cents) OVER (PARTITION BY state) <> 0
       THEN spend_cents / sum(spend_cents) OVER (PARTITION BY state) END AS state_share
FROM (
  SELECT state, city, CAST(coalesce(sum(c), 0) AS BIGINT) AS spend_cents, count(*) AS txn_count
  FROM (SELECT state, {_CITY} AS city, {_CENTS} AS c FROM ({_DOMESTIC})) GROUP BY ALL
)
"""

LATE_ARRIVALS_BY_DAY_SQL = f"""
SELECT txn_day, count(*) AS row_count,
  count(*) FILTER (WHERE lag_us > 24 * 3600000000) AS late_rows,
  count(*) FILTER (WHERE lag_us > 7 * 24 * 3600000000) AS very_late_rows,
  CAST(trunc(max(lag_us) / 3600000000.0) AS BIGINT) AS max_lag_hours
FROM (SELECT {D.utc_day('txn_ts')} AS txn_day, {_US_MICROS}(ingest_ts) - {_US_MICROS}(txn_ts) AS lag_us
      FROM card_txns WHERE txn_ts IS NOT NULL)
GROUP BY txn_day
"""


def _profile_sql() -> str:
    text = {"client_id", "amount", "use_chip", "merchant_city", "merchant_state", "zip", "mcc", "errors"}
    parts = []
    for c in T.CARD_TXN_COLUMNS:
        blank = f"count(*) FILTER (WHERE {D.jtrim(c)} = '')" if c in text else "0"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
            f"CAST({blank} AS BIGINT) AS blank_count, count(DISTINCT {c}) AS distinct_count FROM card_txns"
        )
    return "\nUNION ALL\n".join(parts)


TXN_QUALITY_PROFILE_SQL = _profile_sql()

DAILY_CITY_SPEND_SQL = f"""
SELECT day, city, count(*) AS txn_count, CAST(coalesce(sum(c), 0) AS BIGINT) AS spend_cents,
  count(*) FILTER (WHERE c IS NULL) AS bad_amount_count
FROM (SELECT {D.utc_day('txn_ts')} AS day, {_CITY} AS city, {_CENTS} AS c FROM {_LATEST} WHERE txn_ts IS NOT NULL)
GROUP BY day, city
"""

HOURLY_CHANNEL_COUNTS_SQL = f"""
SELECT hour, transaction_type, txn_count, CAST(txn_count AS DOUBLE) / sum(txn_count) OVER (PARTITION BY hour) AS share
FROM (
  SELECT CAST(hour(timezone('UTC', txn_ts)) AS INTEGER) AS hour, {_CHANNEL} AS transaction_type, count(*) AS txn_count
  FROM {_LATEST} WHERE txn_ts IS NOT NULL GROUP BY ALL
)
"""

DECLINE_REASON_COUNTS_SQL = f"""
SELECT reason, count(*) AS txn_count, count(DISTINCT client_id) AS client_count
FROM (
  SELECT client_id, unnest(list_distinct(list_filter(
    list_transform(string_split(errors, ','), lambda p: {D.jtrim('p')}), lambda p: p <> ''))) AS reason
  FROM {_LATEST} WHERE errors IS NOT NULL
) GROUP BY reason
"""

DECLINE_RATE_BY_MCC_SQL = _described(
    f"""SELECT mcc, count(*) AS txn_count, count(*) FILTER (WHERE declined) AS declined_count
    FROM (SELECT {_MCCK} AS mcc, {_DECLINED} AS declined FROM {_LATEST}) GROUP BY mcc""",
    "txn_count, declined_count, CAST(declined_count AS DOUBLE) / txn_count AS decline_rate",
)

MERCHANT_SUMMARY_SQL = f"""
WITH r AS (SELECT merchant_id, client_id, {_CITY} AS city, {_MCCK} AS mcc, {_CENTS} AS c
           FROM {_LATEST} WHERE merchant_id IS NOT NULL),
top AS (SELECT merchant_id, first(mcc ORDER BY n DESC, mcc) AS main_mcc
        FROM (SELECT merchant_id, mcc, count(*) AS n FROM r GROUP BY ALL) GROUP BY merchant_id)
SELECT merchant_id, count(*) AS txn_count, CAST(coalesce(sum(c), 0) AS BIGINT) AS spend_cents,
  count(DISTINCT client_id) AS client_count, count(DISTINCT city) AS city_count, any_value(main_mcc) AS main_mcc
FROM r JOIN top USING (merchant_id) GROUP BY merchant_id
"""

LARGEST_TRANSACTIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY c DESC, txn_id) AS rank, txn_id, client_id, merchant_city, mcc, c AS cents
FROM (SELECT txn_id, client_id, merchant_city, mcc, {_CENTS} AS c FROM {_LATEST}) WHERE c IS NOT NULL
ORDER BY c DESC, txn_id LIMIT 100
"""

CLIENT_RUNNING_SPEND_SQL = f"""
SELECT txn_id, client_id, txn_ts,
  row_number() OVER w AS seq, CAST(sum(c) OVER w AS BIGINT) AS running_cents
FROM (SELECT txn_id, client_id, txn_ts, coalesce({_CENTS}, 0) AS c FROM {_LATEST}
      WHERE client_id IS NOT NULL AND txn_ts IS NOT NULL)
WINDOW w AS (PARTITION BY client_id ORDER BY txn_ts, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CARD_TXN_GAPS_SQL = f"""
SELECT txn_id, card_id, txn_ts, lag(txn_id) OVER w AS prev_txn_id,
  CAST(floor(({_US_MICROS}(txn_ts) - {_US_MICROS}(lag(txn_ts) OVER w)) / 1000000) AS BIGINT) AS gap_seconds
FROM {_LATEST} WHERE card_id IS NOT NULL AND txn_ts IS NOT NULL
WINDOW w AS (PARTITION BY card_id ORDER BY txn_ts, txn_id)
"""

CARD_VELOCITY_ALERTS_SQL = f"""
SELECT card_id, max(burst) AS max_burst, min(txn_ts) AS first_alert_ts, count(*) AS alert_rows
FROM (
  SELECT card_id, txn_ts, count(*) OVER (PARTITION BY card_id ORDER BY txn_ts
    RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS burst
  FROM {_LATEST} WHERE card_id IS NOT NULL AND txn_ts IS NOT NULL
) WHERE burst >= 5 GROUP BY card_id
"""

CLIENT_IMPOSSIBLE_TRAVEL_SQL = f"""
SELECT client_id, txn_id_1, city_1, txn_id_2, city_2, gap_seconds FROM (
  SELECT client_id, lag(txn_id) OVER w AS txn_id_1, lag(city) OVER w AS city_1, txn_id AS txn_id_2, city AS city_2,
    CAST(floor(({_US_MICROS}(txn_ts) - {_US_MICROS}(lag(txn_ts) OVER w)) / 1000000) AS BIGINT) AS gap_seconds
  FROM (SELECT txn_id, client_id, txn_ts, {_CITY} AS city FROM {_LATEST}
        WHERE client_id IS NOT NULL AND txn_ts IS NOT NULL)
  WHERE city NOT IN ('', 'ONLINE')
  WINDOW w AS (PARTITION BY client_id ORDER BY txn_ts, txn_id)
) WHERE txn_id_1 IS NOT NULL AND city_1 <> city_2 AND gap_seconds <= 3600
"""

_FLAGS = "(SELECT txn_id, true AS disputed, bool_or(is_fraud) AS fraud FROM txn_disputes GROUP BY txn_id)"
_WITH_DISPUTES = (
    f"(SELECT t.*, coalesce(f.disputed, false) AS disputed, coalesce(f.fraud, false) AS fraud "
    f"FROM {_LATEST} t LEFT JOIN {_FLAGS} f USING (txn_id))"
)

DISPUTE_RATE_BY_MCC_SQL = _described(
    f"""SELECT mcc, count(*) AS txn_count, count(*) FILTER (WHERE disputed) AS disputed_count,
      count(*) FILTER (WHERE fraud) AS fraud_count
    FROM (SELECT {_MCCK} AS mcc, disputed, fraud FROM {_WITH_DISPUTES}) GROUP BY mcc""",
    "txn_count, disputed_count, fraud_count, CAST(disputed_count AS DOUBLE) / txn_count AS dispute_rate",
)

FRAUD_BY_CHANNEL_AND_SCOPE_SQL = f"""
SELECT transaction_type, origin, count(*) AS txn_count, count(*) FILTER (WHERE fraud) AS fraud_count,
  CAST(coalesce(sum(c) FILTER (WHERE fraud), 0) AS BIGINT) AS fraud_cents
FROM (
  SELECT {_CHANNEL} AS transaction_type,
    CASE WHEN {_CITY} = 'ONLINE' THEN 'online'
         WHEN {_USABLE} THEN CASE WHEN {_STATE} IN {_US} THEN 'domestic' ELSE 'international' END
         ELSE 'unknown' END AS origin,
    fraud, {_CENTS} AS c
  FROM {_WITH_DISPUTES}
) GROUP BY ALL
"""

DISPUTE_LAG_BY_REASON_SQL = f"""
SELECT reason, count(*) AS dispute_count, count(*) FILTER (WHERE is_fraud) AS fraud_count,
  min(lag_days) AS min_lag_days, max(lag_days) AS max_lag_days, avg(lag_days) AS avg_lag_days
FROM (
  SELECT coalesce(lower({D.jtrim('d.reason')}), 'unspecified') AS reason, d.is_fraud,
    CAST(trunc(({_US_MICROS}(d.opened_at) - {_US_MICROS}(t.txn_ts)) / 86400000000.0) AS BIGINT) AS lag_days
  FROM txn_disputes d JOIN {_LATEST} t USING (txn_id) WHERE t.txn_ts IS NOT NULL
) GROUP BY reason
"""

CLIENT_MONTHLY_STATEMENT_SQL = f"""
SELECT client_id, month,
  count(*) FILTER (WHERE c > 0) AS purchase_count, CAST(coalesce(sum(c) FILTER (WHERE c > 0), 0) AS BIGINT) AS purchase_cents,
  count(*) FILTER (WHERE c < 0) AS refund_count, CAST(coalesce(sum(c) FILTER (WHERE c < 0), 0) AS BIGINT) AS refund_cents,
  CAST(coalesce(sum(c), 0) AS BIGINT) AS net_cents, count(*) FILTER (WHERE declined) AS declined_count
FROM (SELECT client_id, {D.utc_month('txn_ts')} AS month, {_CENTS} AS c, {_DECLINED} AS declined
      FROM {_LATEST} WHERE client_id IS NOT NULL AND txn_ts IS NOT NULL)
GROUP BY client_id, month
"""

FOREIGN_SHARE_BY_CLIENT_SQL = f"""
SELECT client_id, count(*) FILTER (WHERE NOT intl) AS domestic_count, count(*) FILTER (WHERE intl) AS international_count,
  CAST(coalesce(sum(c) FILTER (WHERE intl), 0) AS BIGINT) AS international_cents,
  CAST(count(*) FILTER (WHERE intl) AS DOUBLE) / count(*) AS international_share
FROM (SELECT client_id, {_STATE} NOT IN {_US} AS intl, {_CENTS} AS c FROM {_LATEST}
      WHERE {_USABLE} AND client_id IS NOT NULL)
GROUP BY client_id
"""

AMOUNT_OUTLIERS_BY_CLIENT_SQL = f"""
WITH r AS (SELECT txn_id, client_id, {_CENTS} AS c FROM {_LATEST} WHERE client_id IS NOT NULL),
p AS (SELECT * FROM r WHERE c > 0),
ranked AS (SELECT client_id, c, row_number() OVER (PARTITION BY client_id ORDER BY c) AS pos,
                  count(*) OVER (PARTITION BY client_id) AS n FROM p),
med AS (SELECT client_id, c AS median_cents FROM ranked WHERE n >= 10 AND pos = CAST(ceil(n / 2.0) AS BIGINT))
SELECT p.txn_id, p.client_id, p.c AS cents, med.median_cents, CAST(p.c AS DOUBLE) / med.median_cents AS ratio
FROM p JOIN med USING (client_id) WHERE p.c > 10 * med.median_cents
"""

MERCHANT_MCC_BACKFILL_SQL = f"""
WITH r AS (SELECT txn_id, merchant_id, mcc, {D.jtrim('mcc')} AS t FROM {_LATEST}),
u AS (SELECT merchant_id, first(t ORDER BY n DESC, t) AS filled_mcc
      FROM (SELECT merchant_id, t, count(*) AS n FROM r
            WHERE merchant_id IS NOT NULL AND regexp_full_match(t, '[0-9]{{4}}') GROUP BY ALL)
      GROUP BY merchant_id)
SELECT r.txn_id, r.merchant_id, r.mcc, u.filled_mcc FROM r LEFT JOIN u USING (merchant_id)
WHERE NOT coalesce(regexp_full_match(r.t, '[0-9]{{4}}'), false)
"""

ZIP_SPEND_SUMMARY_SQL = f"""
SELECT zip5, count(*) AS txn_count, CAST(coalesce(sum(c), 0) AS BIGINT) AS spend_cents,
  count(DISTINCT client_id) AS client_count, count(DISTINCT merchant_id) AS merchant_count
FROM (SELECT left(zip, 5) AS zip5, client_id, merchant_id, {_CENTS} AS c FROM {_LATEST}
      WHERE regexp_matches(zip, '^[0-9]{{5}}'))
GROUP BY zip5
"""

ONLINE_SHARE_BY_MONTH_SQL = f"""
SELECT month, count(*) AS txn_count, count(*) FILTER (WHERE online) AS online_count,
  CAST(count(*) FILTER (WHERE online) AS DOUBLE) / count(*) AS online_share,
  CAST(coalesce(sum(c), 0) AS BIGINT) AS spend_cents,
  CAST(coalesce(sum(c) FILTER (WHERE online), 0) AS BIGINT) AS online_cents
FROM (SELECT {D.utc_month('txn_ts')} AS month, {_CITY} = 'ONLINE' AS online, {_CENTS} AS c
      FROM {_LATEST} WHERE txn_ts IS NOT NULL)
GROUP BY month
"""

NEW_CLIENTS_BY_MONTH_SQL = f"""
WITH r AS (SELECT client_id, {D.utc_month('txn_ts')} AS month, {_CENTS} AS c FROM {_LATEST}
           WHERE client_id IS NOT NULL AND txn_ts IS NOT NULL),
f AS (SELECT client_id, min(month) AS month FROM r GROUP BY client_id)
SELECT f.month, count(DISTINCT f.client_id) AS new_clients, CAST(coalesce(sum(r.c), 0) AS BIGINT) AS first_month_cents
FROM f JOIN r ON r.client_id = f.client_id AND r.month = f.month
GROUP BY f.month
"""

CARD_SHARED_BY_CLIENTS_SQL = f"""
SELECT card_id, count(DISTINCT client_id) AS client_count, list_sort(list(DISTINCT client_id)) AS client_ids,
  count(*) AS txn_count, min(txn_ts) AS first_use, max(txn_ts) AS last_use
FROM {_LATEST} WHERE card_id IS NOT NULL AND client_id IS NOT NULL
GROUP BY card_id HAVING count(DISTINCT client_id) >= 2
"""

MERCHANT_CITY_SPREAD_SQL = f"""
WITH c AS (SELECT merchant_id, city, count(*) AS n FROM
             (SELECT merchant_id, {_CITY} AS city FROM {_LATEST} WHERE merchant_id IS NOT NULL)
           WHERE city NOT IN ('', 'ONLINE') GROUP BY ALL)
SELECT merchant_id, count(*) AS city_count, list_sort(list(city)) AS cities, sum(n) AS txn_count,
  first(city ORDER BY n DESC, city) AS main_city, max(n) / sum(n) AS main_city_share
FROM c GROUP BY merchant_id HAVING count(*) >= 2
"""
