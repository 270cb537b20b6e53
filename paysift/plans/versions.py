"""Queries and jobs over transaction versions: repeats, latest state, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.rules import utc_day, utc_instant
from paysift.operators import versions as V
from paysift.plans import duckdb_rules as D
from paysift.sinks import batches
from paysift.session import new_work_dir
from paysift.sources import tables as T
from paysift.sources.tables import CARD_TXN_COLUMNS, CARD_TXNS_SCHEMA

# Arrivals at or after this instant are merged as daily correction batches.
MERGE_CUTOFF = "2020-07-01 00:00:00"


def dedup_exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct full feed row, with the number of identical copies."""
    return V.dedup_exact(T.card_txns(spark, data_dir), CARD_TXN_COLUMNS)


def latest_txn_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest arriving version of every transaction id."""
    return V.latest_versions(T.card_txns(spark, data_dir)).select(*CARD_TXN_COLUMNS)


def conflicting_txn_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that arrived in two or more distinct versions, with the columns that changed."""
    return V.conflicting_versions(T.card_txns(spark, data_dir))


def run_merge_txn_corrections(
    spark: SparkSession, txns: DataFrame, table_dir: str, cutoff: str = MERGE_CUTOFF
) -> DataFrame:
    """Build the current-transactions table at ``table_dir`` and merge later arrivals.

    The initial load (latest version of each id among arrivals before
    ``cutoff``) is committed as the table's starting state. Later arrivals are
    merged in daily batches keyed by UTC ingest day: each batch keeps its
    latest row per id in a new committed attempt that supersedes any earlier
    one, so re-running a batch changes nothing. Readers take the latest
    arrival per id over the starting state and all batches;
    ``batches.compact`` folds batches when they pile up.
    """
    cut = utc_instant(cutoff)
    initial = txns.where(F.col("ingest_ts") < cut)
    arrivals = txns.where(F.col("ingest_ts") >= cut).withColumn(
        "batch", F.datediff(utc_day("ingest_ts"), F.lit("1970-01-01").cast("date"))
    )
    batches.write_initial(V.latest_versions(initial), table_dir)
    batches.write_batches(arrivals, table_dir, "batch", ["txn_id"], "ingest_ts")
    return batches.read_latest(spark, table_dir, ["txn_id"], CARD_TXNS_SCHEMA, order="ingest_ts").select(*CARD_TXN_COLUMNS)


def merge_txn_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-transactions table after merging the daily correction batches."""
    table_dir = new_work_dir(spark, "current_txns")
    return run_merge_txn_corrections(spark, T.card_txns(spark, data_dir), table_dir)


# --------------------------------------------------------- reference SQL
# DuckDB SQL stating the same results over the tables registered as views.

_COLS = ", ".join(CARD_TXN_COLUMNS)

DEDUP_EXACT_REPEATS_SQL = f"SELECT {_COLS}, count(*) AS copies FROM card_txns GROUP BY ALL"
LATEST_TXN_VERSIONS_SQL = f"SELECT {_COLS} FROM {D.latest_txns()}"
MERGE_TXN_CORRECTIONS_SQL = LATEST_TXN_VERSIONS_SQL


def _changed_sql() -> str:
    flags = ", ".join(
        f"CASE WHEN count(DISTINCT {c}) + CAST(count(*) FILTER (WHERE {c} IS NULL) > 0 AS INTEGER) > 1 "
        f"THEN '{c}' END"
        for c in sorted(V.VERSIONED_COLUMNS)
    )
    return f"list_filter([{flags}], lambda x: x IS NOT NULL)"


CONFLICTING_TXN_VERSIONS_SQL = f"""
SELECT txn_id, count(*) AS versions, min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest,
  {_changed_sql()} AS changed
FROM (SELECT DISTINCT * FROM card_txns) GROUP BY txn_id HAVING count(*) >= 2
"""
