"""CSV readers: an exact round trip of the feed through CSV text, and the inferred-type reader."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysift.plans import reports as R
from paysift.sources import csv as C
from paysift.sources import tables as T
from tests.compare import spark_rows

def feed_as_text():
    return [
    F.col("txn_id").cast("string").alias("id"), F.date_format("txn_ts", "yyyy-MM-dd HH:mm:ss").alias("date"),
    "client_id", F.col("card_id").cast("string").alias("card_id"), "amount", "use_chip",
    F.col("merchant_id").cast("string").alias("merchant_id"), "merchant_city", "merchant_state", "zip", "mcc", "errors",
    ]


def _write_csv(df, path):
    (df.write.option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").csv(path))


def test_inferred_reader_spend_matches_named_feed_report(spark, sf_dir, tmp_out):
    feed = T.card_txns(spark, sf_dir).select(*feed_as_text())
    _write_csv(feed, f"{tmp_out}/feed")
    inferred = C.read_inferred(spark, f"{tmp_out}/feed")
    assert dict(inferred.dtypes)["id"] in ("bigint", "int")
    got = spark_rows(C.spend_by_city_from_csv(inferred))
    want = spark_rows(R.spend_by_city_csv_report(spark, sf_dir))
    assert got == want
    assert C.csv_spend_rejects(inferred).count() == R.spend_csv_rejects(spark, sf_dir).count()
