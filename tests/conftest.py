"""Shared fixtures: one local Spark session, the test tables, and a DuckDB view catalog."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from paysift.sources.tables import CARD_TXN_COLUMNS, CARD_TXNS_SCHEMA
from tests.compare import at

TABLES = ["card_txns", "txn_lines", "txn_disputes", "mcc_codes", "us_states"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("paysift-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duck_for(sf_dir)
    yield con
    con.close()


@pytest.fixture()
def tmp_out():
    """A fresh scratch folder for one test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture()
def feed(spark, tmp_out):
    """Writes a made-up feed; what a row leaves out has a plain value."""

    def write(*rows: dict) -> str:
        plain = {"client_id": "c1", "card_id": 1, "amount": "$1.00", "use_chip": "Chip Transaction", "merchant_id": 7, "merchant_city": "Rome", "merchant_state": "Italy", "mcc": "5411"}
        full = [plain | {"txn_id": i, "ingest_ts": r.get("txn_ts") or at("2020-01-01")} | r for i, r in enumerate(rows)]
        spark.createDataFrame([tuple(r.get(c) for c in CARD_TXN_COLUMNS) for r in full], CARD_TXNS_SCHEMA).write.parquet(f"{tmp_out}/card_txns.parquet")
        spark.createDataFrame([("CA", "California")], "state_code string, state_name string").write.parquet(f"{tmp_out}/us_states.parquet")
        spark.createDataFrame([(1, 3, at("2020-03-01"), "fraud", True)], "dispute_id long, txn_id long, opened_at timestamp, reason string, is_fraud boolean").write.parquet(f"{tmp_out}/txn_disputes.parquet")
        return tmp_out

    return write
