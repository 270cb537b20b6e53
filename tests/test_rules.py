"""Edge cases of the column rules: money, channel labels, keys and descriptions."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paysift.functions import rules

# Made-up money texts, channel flags and category codes, junk included on purpose.
CENTS = [
    ("$14.57", 1457), ("$-5.25", -525), ("-$5.25", -525), (" $ 1.005 ", 101), ("$-1.005", -101),
    ("$1.0049", 100), ('"$1,234.50"', 123450), ("1e2", 10000), ("", None), ("$", None), ("n/a", None),
    ("(5.00)", None), ("NaN", None), ("1e30", None), (None, None), ("$12.345", 1235), ("\t$3\r", 300),
]
SPEND = [
    ("$14.57", Decimal("14.57")), ("$-5.25", Decimal("-5.25")), ("-$5.25", Decimal("-5.25")),
    (" $ 12.34 ", Decimal("12.34")), ("$1,234.50", None), ("1e2", Decimal("100")), ("$12.3456785", Decimal("12.345679")),
    ("Infinity", None), ("NaN", None), ("1e12", None), ("999999999999.99", Decimal("999999999999.99")), ("", None),
    (None, None), ("$ -", None), ("(5.00)", None),
]
CHANNEL = [
    (" yes ", "Chip Transaction"), ("\tY", "Chip Transaction"), ('"0"', "Swipe Transaction"), ("chip", "Chip Transaction"),
    ("CHIP   transaction", "Chip Transaction"), ('"chip transaction "', "Chip Transaction"), ('" Y "', " Y Transaction"),
    ("transactional", "Transactional"), ("qr/nfc", "Qr/nfc Transaction"), ("null", "Unknown Transaction"),
    ('""', "Unknown Transaction"), ("  ", "Unknown Transaction"), (None, "Unknown Transaction"),
    ("tap-to-pay", "Tap-to-pay Transaction"), ("CONTACTLESS", "Contactless Transaction"), ("online", "Online Transaction"),
]
DESCRIPTION = [
    ("5411", "Supermarkets"), (" 5411 ", "Supermarkets"), ("9999", "MCC-9999"), (" 9999", "MCC- 9999"),
    ("", "Unknown"), (None, "Unknown"), ("N/A", "MCC-N/A"),
]


def _apply(spark, cases, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], f"i int, v {dtype}")
    got = {r["i"]: r["out"] for r in df.select("i", expr(F.col("v")).alias("out")).collect()}
    return [got[i] for i in range(len(cases))]


def test_cents_rule(spark):
    assert _apply(spark, CENTS, rules.cents_rule) == [want for _, want in CENTS]


def test_spend_rule(spark):
    got = _apply(spark, SPEND, rules.spend_rule)
    assert [None if g is None else Decimal(g).normalize() for g in got] == [
        None if w is None else w.normalize() for _, w in SPEND
    ]


def test_channel_rule(spark):
    assert _apply(spark, CHANNEL, rules.channel_label) == [want for _, want in CHANNEL]


def test_key_rules(spark):
    cases = [(" austin\t", "AUSTIN"), ("Zürich", "ZÜRICH"), (None, ""), (" Rome", " ROME")]
    assert _apply(spark, cases, rules.key_upper) == [w for _, w in cases]
    assert _apply(spark, [(" null ", "null"), (None, "")], rules.key_text) == ["null", ""]


@pytest.mark.parametrize("tz", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_calendar_parts_are_utc_whatever_the_session_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([("2019-12-31 23:30:00",)], "s string").select(F.to_timestamp("s").alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        row = df.select(
            rules.utc_day("ts").alias("d"), rules.utc_month("ts").alias("m"), rules.utc_hour("ts").alias("h"),
            F.unix_micros(rules.utc_hour_start("ts")).alias("hs"),
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (str(row["d"]), str(row["m"]), row["h"]) == ("2019-12-31", "2019-12-01", 23)
    assert row["hs"] == 1577833200 * 1_000_000


def test_utc_instant_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        micros = spark.range(1).select(F.unix_micros(rules.utc_instant("2020-07-01 00:00:00")).alias("u")).first()["u"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert micros == 1593561600 * 1_000_000
