"""Command line: run one saved report from raw CSV files.

    python -m paysift.cli <report> <input> <output> [--rejects PATH]
        [--mcc-codes PATH] [--us-states PATH]

(or ``spark-submit --py-files paysift.zip paysift/cli.py ...`` on a cluster)

Reports over raw CSV lines: spend_by_city, spend_by_client, channel_usage,
city_statistics, top_categories_by_city, top_categories_by_state,
top_categories_by_country. ``spend_by_city_csv`` reads the CSV files by
column name instead. ``<input>`` is a CSV file or a folder of them; the
lookups default to the built-in lists and may be given as Parquet tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from paysift.functions.lookups import default_mcc_codes, default_us_states
from paysift.plans import reports as R
from paysift.sources import csv as C
from paysift.sources.lines import read_text_lines
from paysift.sources.tables import MCC_CODES_SCHEMA, US_STATES_SCHEMA

LINE_REPORTS = [
    "spend_by_city", "spend_by_client", "channel_usage", "city_statistics",
    "top_categories_by_city", "top_categories_by_state", "top_categories_by_country",
]


def run(spark: SparkSession, report: str, source: str, output: str, rejects: str | None = None,
        mcc_codes: str | None = None, us_states: str | None = None, replace: bool = False) -> None:
    """Run ``report`` over the CSV files at ``source`` and save it to ``output``."""
    rejects = rejects or f"{output.rstrip('/')}_rejects"
    if report == "spend_by_city_csv":
        R.save_spend_csv_report(C.read_quoted(spark, source), output, rejects, replace)
        return
    lines = read_text_lines(spark, source)
    if report in ("spend_by_city", "spend_by_client"):
        key = "merchant_city" if report == "spend_by_city" else "client_id"
        R.save_spend_report(lines, key, output, rejects)
    elif report == "channel_usage":
        R.save_channel_report(lines, output)
    elif report == "city_statistics":
        R.save_city_statistics(lines, output)
    elif report.startswith("top_categories_by_"):
        mcc = spark.read.schema(MCC_CODES_SCHEMA).parquet(mcc_codes) if mcc_codes else default_mcc_codes(spark)
        states = spark.read.schema(US_STATES_SCHEMA).parquet(us_states) if us_states else default_us_states(spark)
        R.save_top_categories(lines, report.removeprefix("top_categories_by_"), states, mcc, output)
    else:
        raise ValueError(f"unknown report {report!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paysift", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=[*LINE_REPORTS, "spend_by_city_csv"])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--rejects")
    parser.add_argument("--mcc-codes")
    parser.add_argument("--us-states")
    parser.add_argument("--replace", action="store_true", help="replace an earlier CSV report at <output>")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"paysift-{args.report}").getOrCreate()
    run(spark, args.report, args.input, args.output, args.rejects, args.mcc_codes, args.us_states, args.replace)


if __name__ == "__main__":
    main()
