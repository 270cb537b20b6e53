"""Streaming jobs over the transaction feed.

The feed arrives as Parquet files in ingest order (``card_txns`` schema).
Every job keeps its progress in a checkpoint folder and can be stopped and
restarted at any point: aggregations keep their state in Spark's state
store, and results reach storage through replay-safe sinks (a committed
attempt per batch that a replay supersedes, or Spark's exactly-once file
sink).

Each ``start_*`` function returns the running ``StreamingQuery``; each
``read_*`` function reads the job's current result table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysift.functions.rules import cents_rule, channel_label, key_upper, utc_hour_start
from paysift.operators.ingest import loaded, quarantined, validate_lines
from paysift.operators.versions import latest_versions
from paysift.operators.sequences import DAY_MICROS
from paysift.sources.tables import CARD_TXN_COLUMNS, CARD_TXNS_SCHEMA, TXN_DISPUTES_SCHEMA, TXN_LINES_SCHEMA
from paysift.sinks import batches as sinks

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
CITY_SPEND_SCHEMA = "city string, txn_count bigint, spend_cents bigint"
CHANNEL_SCHEMA = "transaction_type string, txn_count bigint"
HOURLY_SCHEMA = "window_start timestamp, city string, txn_count bigint, spend_cents bigint"
MATCH_SCHEMA = "dispute_id bigint, opened_at timestamp, reason string, txn_id bigint, ingest_ts timestamp, txn_ts timestamp, card_id bigint, merchant_id bigint, amount string"
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, city string, txn_count bigint, spend_cents bigint"


def read_feed(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The transaction feed as a stream of Parquet files, oldest first."""
    reader = spark.readStream.schema(CARD_TXNS_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries that start inside keep their state in RocksDB, so that it may outgrow the executors' memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def _start_upsert(agg: DataFrame, table_dir: str, checkpoint_dir: str, name: str, available_now: bool) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .queryName(name)
        .foreachBatch(sinks.upsert_by_batch(table_dir))
    )
    return _trigger(writer, available_now).start()


def _spend() -> "F.Column":
    return F.coalesce(F.sum(cents_rule("amount")), F.lit(0)).cast("bigint")


# ------------------------------------------------------------- aggregations

def start_spend_by_city(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Running count and spend per normalised city, updated each micro-batch."""
    feed = read_feed(spark, source_dir, max_files_per_trigger)
    agg = feed.groupBy(key_upper("merchant_city").alias("city")).agg(
        F.count(F.lit(1)).alias("txn_count"), _spend().alias("spend_cents")
    )
    return _start_upsert(agg, table_dir, checkpoint_dir, "spend_by_city", available_now)


def read_spend_by_city(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.read_latest(spark, table_dir, ["city"], CITY_SPEND_SCHEMA)


def start_channel_counts(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Running transaction count per channel label."""
    feed = read_feed(spark, source_dir, max_files_per_trigger)
    agg = feed.groupBy(channel_label("use_chip").alias("transaction_type")).agg(F.count(F.lit(1)).alias("txn_count"))
    return _start_upsert(agg, table_dir, checkpoint_dir, "channel_counts", available_now)


def read_channel_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.read_latest(spark, table_dir, ["transaction_type"], CHANNEL_SCHEMA)


def start_hourly_city_counts(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Hourly event-time windows per city that stay open: late rows update them."""
    feed = read_feed(spark, source_dir, max_files_per_trigger).where(F.col("txn_ts").isNotNull())
    agg = feed.groupBy(utc_hour_start("txn_ts").alias("window_start"), key_upper("merchant_city").alias("city")).agg(
        F.count(F.lit(1)).alias("txn_count"), _spend().alias("spend_cents")
    )
    return _start_upsert(agg, table_dir, checkpoint_dir, "hourly_city_counts", available_now)


def read_hourly_city_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.read_latest(spark, table_dir, ["window_start", "city"], HOURLY_SCHEMA)


def start_watermarked_window_counts(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, delay: str = "2 days",
) -> StreamingQuery:
    """Hourly city windows emitted once the event-time watermark (``delay``) passes.

    Rows older than the watermark when they arrive are dropped by Spark, and
    a finalised window is appended exactly once through the file sink.
    """
    feed = read_feed(spark, source_dir, max_files_per_trigger).where(F.col("txn_ts").isNotNull())
    agg = (
        feed.withWatermark("txn_ts", delay)
        .groupBy(F.window("txn_ts", "1 hour").alias("w"), key_upper("merchant_city").alias("city"))
        .agg(F.count(F.lit(1)).alias("txn_count"), _spend().alias("spend_cents"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "city", "txn_count", "spend_cents")
    )
    writer = (
        agg.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
        .queryName("watermarked_window_counts")
    )
    return _trigger(writer, available_now).start()


def read_watermarked_window_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(WINDOW_SCHEMA).parquet(table_dir)


# -------------------------------------------------------- per-id state jobs

def first_arrivals(feed: DataFrame) -> DataFrame:
    """The first arriving row of every ``txn_id`` in a stream; for update mode, as it keeps each id's first row as state.

    Of several rows in one micro-batch the one with the least ``ingest_ts``
    passes. An id passes only with the micro-batch that holds all its rows so
    far. State is never dropped.
    """
    # Within a micro-batch, and when it runs again, the current time stays the same.
    first = F.min_by(F.struct(*feed.columns), F.struct("ingest_ts")).alias("first")
    seen = feed.withColumn("_at", F.current_timestamp()).groupBy("txn_id").agg(first, F.min("_at").alias("since"), F.max("_at").alias("last"))
    return seen.where("since = last").select("first.*")


def _start_append(rows: DataFrame, table_dir: str, checkpoint_dir: str, name: str, available_now: bool) -> StreamingQuery:
    """Append to a folder of Parquet files, each batch exactly once."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint_dir).option("path", table_dir).queryName(name)
    return _trigger(writer, available_now).start()


def start_dedup_txns(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Pass each transaction id downstream once, at its first arrival (append-only)."""
    feed = read_feed(spark, source_dir, max_files_per_trigger)
    with state_on_disk(spark):
        return _start_upsert(first_arrivals(feed), table_dir, checkpoint_dir, "dedup_txns", available_now)


def read_dedup_txns(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.read_all(spark, table_dir, CARD_TXNS_SCHEMA)


def matched_disputes(txns: DataFrame, disputes: DataFrame, days: int = 120, delay: str = "1 hour") -> DataFrame:
    """Disputes with the versions of their transaction that arrived at most ``days`` before or after, as both stream in.

    Copies of a version count once. Rows wait as state until the slower stream
    has passed them by ``days``; each stream may be out of order by ``delay``.
    """
    versions = (
        txns.select("txn_id", "ingest_ts", "txn_ts", "card_id", "merchant_id", "amount")
        .withWatermark("ingest_ts", delay)
        .dropDuplicates(["txn_id", "ingest_ts"])
    )
    opened = disputes.select("dispute_id", F.col("txn_id").alias("disputed_id"), "opened_at", "reason").withWatermark("opened_at", delay)
    # Calendar days can be an hour longer or shorter, so the join, which decides how long rows wait, takes a day more.
    wait = F.expr(f"INTERVAL {days + 1} DAYS")
    near = (F.col("ingest_ts") >= F.col("opened_at") - wait) & (F.col("ingest_ts") <= F.col("opened_at") + wait)
    apart = F.abs(F.unix_micros("ingest_ts") - F.unix_micros("opened_at"))
    matched = versions.join(opened, (F.col("txn_id") == F.col("disputed_id")) & near).where(apart <= days * DAY_MICROS)
    return matched.select(*(c.split()[0] for c in MATCH_SCHEMA.split(", ")))


def start_match_disputes(
    spark: SparkSession, txns_dir: str, disputes_dir: str, table_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Bring disputes and the transactions they concern together, whichever arrives first (append-only)."""
    reader = spark.readStream.schema(TXN_DISPUTES_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = matched_disputes(read_feed(spark, txns_dir, max_files_per_trigger), reader.parquet(disputes_dir))
    with state_on_disk(spark):
        return _start_append(rows, table_dir, checkpoint_dir, "match_disputes", available_now)


def read_matched_disputes(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(MATCH_SCHEMA).parquet(table_dir)


def compact_upsert_current_txns(spark: SparkSession, table_dir: str, upto_batch: int) -> str:
    """Fold the current-transactions table up to ``upto_batch`` into one snapshot."""
    return sinks.compact(spark, table_dir, CARD_TXNS_SCHEMA, upto_batch, keys=["txn_id"], order="ingest_ts")


def merge_micro_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Merge one micro-batch into the current-transactions table.

    The batch's latest row per id is stored as that batch's attempt; readers
    keep the row with the greatest ``ingest_ts`` per id, so inserts, newer
    versions and replays all resolve to the same current table.
    """
    sinks.write_batch(latest_versions(batch), table_dir, batch_id)


def start_upsert_current_txns(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep a current-transactions table keyed by ``txn_id`` up to date from the feed."""
    feed = read_feed(spark, source_dir, max_files_per_trigger)
    writer = (
        feed.writeStream.option("checkpointLocation", checkpoint_dir)
        .queryName("upsert_current_txns")
        .foreachBatch(lambda batch, batch_id: merge_micro_batch(batch, batch_id, table_dir))
    )
    return _trigger(writer, available_now).start()


def read_upsert_current_txns(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.read_latest(spark, table_dir, ["txn_id"], CARD_TXNS_SCHEMA, order="ingest_ts").select(*CARD_TXN_COLUMNS)


# ------------------------------------------------------------ line ingest

def read_line_files(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw line files (``txn_lines`` schema) as a stream, oldest first."""
    reader = spark.readStream.schema(TXN_LINES_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_line_ingest(
    spark: SparkSession, source_dir: str, table_dir: str, quarantine_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> list[StreamingQuery]:
    """Load arriving line files into the typed table and the quarantine.

    Two queries share the source: one appends typed rows partitioned by
    ``txn_month``, the other appends quarantined lines. Both use Spark's file
    sink, whose commit log makes every file's lines land exactly once across
    stops, crashes and restarts.
    """
    queries = []
    for name, out_dir, build, parts in (
        ("line_ingest_table", table_dir, loaded, ["txn_month"]),
        ("line_ingest_quarantine", quarantine_dir, quarantined, []),
    ):
        out = build(validate_lines(read_line_files(spark, source_dir, max_files_per_trigger)))
        writer = (
            out.writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .option("path", out_dir)
            .queryName(name)
        )
        if parts:
            writer = writer.partitionBy(*parts)
        queries.append(_trigger(writer, available_now).start())
    return queries
