"""Report jobs write the files they promise: one sorted part file, headers, overwrite rules."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from paysift.plans import reports as R


def _part_files(path: str) -> list[str]:
    return sorted(p for p in glob.glob(os.path.join(path, "part-*")) if not p.endswith(".crc"))


def test_csv_report_has_header_and_overwrites(spark, sf_dir, tmp_out):
    target = f"{tmp_out}/csv"
    R.run_spend_by_city_csv_report(spark, sf_dir, target, f"{tmp_out}/rejects1")
    with pytest.raises(AnalysisException):
        R.run_spend_by_city_csv_report(spark, sf_dir, target, f"{tmp_out}/rejects_refused")
    R.run_spend_by_city_csv_report(spark, sf_dir, target, f"{tmp_out}/rejects2", replace=True)
    parts = _part_files(target)
    assert len(parts) == 1
    with open(parts[0]) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "merchant_city,TotalAmount"
    expected = R.spend_by_city_csv_report(spark, sf_dir).count()
    assert len(lines) - 1 == expected
    rejects = spark.read.parquet(f"{tmp_out}/rejects2")
    assert rejects.count() == R.spend_csv_rejects(spark, sf_dir).count()


def test_amount_fail_mode_raises(spark):
    from pyspark.sql import functions as F

    from paysift.operators.cleaning import with_amount_value

    df = spark.createDataFrame([("$1.00",), ("abc",)], "amount string")
    with pytest.raises(Exception, match="unparsable amount"):
        with_amount_value(df, on_error="fail").agg(F.sum("amount_value")).collect()
    assert with_amount_value(df, on_error="drop").count() == 1


def test_single_file_keeps_global_order_at_scale(spark, sf_dir, tmp_out):
    from decimal import Decimal

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        R.run_spend_by_client_report(spark, sf_dir, f"{tmp_out}/clients", f"{tmp_out}/rejects")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = _part_files(f"{tmp_out}/clients")
    assert len(parts) == 1
    with open(parts[0]) as fh:
        rows = [line.rsplit(",", 1) for line in fh.read().splitlines()]
    keys = [(-Decimal(total), client) for client, total in rows]
    assert keys == sorted(keys)
    assert len(rows) == R.spend_by_client_report(spark, sf_dir).count()
