"""Typed readers for the feed's Parquet tables.

Every table is read with an explicit schema, so no job pays for schema
inference and column pruning / filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CARD_TXNS_SCHEMA = (
    "txn_id bigint, txn_ts timestamp, client_id string, card_id bigint, amount string, "
    "use_chip string, merchant_id bigint, merchant_city string, merchant_state string, "
    "zip string, mcc string, errors string, ingest_ts timestamp"
)
TXN_LINES_SCHEMA = "line_id bigint, source_file string, line_no bigint, value string"
TXN_DISPUTES_SCHEMA = (
    "dispute_id bigint, txn_id bigint, client_id string, opened_at timestamp, "
    "reason string, is_fraud boolean"
)
MCC_CODES_SCHEMA = "mcc string, mcc_description string"
US_STATES_SCHEMA = "state_code string, state_name string"

SCHEMAS = {
    "card_txns": CARD_TXNS_SCHEMA,
    "txn_lines": TXN_LINES_SCHEMA,
    "txn_disputes": TXN_DISPUTES_SCHEMA,
    "mcc_codes": MCC_CODES_SCHEMA,
    "us_states": US_STATES_SCHEMA,
}

CARD_TXN_COLUMNS = [part.strip().split(" ")[0] for part in CARD_TXNS_SCHEMA.split(",")]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")


def txn_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_lines")


def txn_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_disputes")


def mcc_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mcc_codes")


def us_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "us_states")
