"""CSV files of transactions read by column name.

``read_quoted`` is the recommended reader: every field stays text, double
quotes are honoured (a doubled quote is one quote), and no values are
trimmed, so the cleaning rules see the data as written. ``read_inferred``
reads with a header and inferred types, as ad-hoc exploration does; it costs
an extra pass over the input and should not be used on large feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.rules import spend_rule
from paysift.sources.lines import FIELD_NAMES

TEXT_SCHEMA = ", ".join(f"{name} string" for name in FIELD_NAMES)


def read_quoted(spark: SparkSession, path: str, schema: str = TEXT_SCHEMA) -> DataFrame:
    """Read CSV files with a header into text columns, honouring quotes."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files by header name with inferred column types."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def spend_by_city_from_csv(df: DataFrame) -> DataFrame:
    """Spend per raw city of a CSV-read feed: empty amounts skipped, empty city a null group.

    ``amount`` is read as text; non-empty text that fails the spend rule is
    left out here and can be listed with ``csv_spend_rejects``.
    """
    amount = F.col("amount").cast("string")
    rows = df.select(F.nullif(F.col("merchant_city"), F.lit("")).alias("merchant_city"), spend_rule(amount).alias("v"),
                     F.nullif(amount, F.lit("")).isNull().alias("_empty"))
    grouped = rows.groupBy("merchant_city").agg(
        F.round(F.sum("v"), 2).cast("double").alias("TotalAmount"),
        F.count(F.when(F.col("_empty") | F.col("v").isNotNull(), 1)).alias("_kept"),
    )
    return grouped.where(F.col("_kept") > 0).drop("_kept")


def csv_spend_rejects(df: DataFrame) -> DataFrame:
    """Rows whose non-empty amount text fails the spend rule."""
    amount = F.col("amount").cast("string")
    return df.where(F.nullif(amount, F.lit("")).isNotNull() & spend_rule(amount).isNull())
