"""Report rendering and report files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_report(df: DataFrame, measure: str, key: str | Sequence[str]) -> DataFrame:
    """Global sort: ``measure`` descending (nulls last), then key ascending."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])


def preview(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a sorted report (planned as a top-N, no full sort)."""
    return report.limit(n)


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


LAYOUTS = {
    "spend": lambda key: [key, "total_amount"],
    "channel": lambda key: ["transaction_type", "txn_count"],
    "statistics": lambda key: ["city", "txn_count", "total_amount", "avg_amount"],
    "categories": lambda key: ["location", "top_categories"],
}


def report_lines(report: DataFrame, layout: str, key: str | None = None) -> DataFrame:
    """Render a report as text lines in one of the layouts:

    spend ``<key>,<total>``; channel ``<label>,<count>``; statistics
    ``<CITY>,<count>,<total>,<avg>``; categories ``<LOCATION>,<ranking text>``
    (the location total orders the lines but is not written). Doubles print in
    JVM form (10.5, 1.23456789E7); decimals keep two places and a point.
    """
    cols = LAYOUTS[layout](key)
    return report.select(F.concat_ws(",", *[_text(c) for c in cols]).alias("value"))


def write_text(lines: DataFrame, path: str, single_file: bool = True) -> None:
    """Write sorted lines as text without header; fail if ``path`` exists.

    ``single_file`` coalesces the already-sorted rows into one part file
    (coalesce keeps the range order); pass False for very large reports to
    keep the write parallel, one ordered part file per range.
    """
    out = lines.coalesce(1) if single_file else lines
    out.write.mode("errorifexists").text(path)


def write_csv(df: DataFrame, path: str, single_file: bool = True, replace: bool = False) -> None:
    """Write a CSV report with a header into ``path``.

    An existing report at ``path`` is replaced only when the caller passes
    ``replace=True``; otherwise the write fails rather than remove anything.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite" if replace else "errorifexists").option("header", True).csv(path)
