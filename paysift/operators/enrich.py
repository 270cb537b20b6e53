"""Category dictionary lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.rules import description_rule, jtrim


def with_mcc_description(
    df: DataFrame,
    mcc_codes: DataFrame,
    mcc_col: str = "mcc",
    out_col: str = "mcc_description",
    known_col: str | None = None,
) -> DataFrame:
    """Add the category description (and optionally a known-code flag).

    The code is looked up stripped; blank or null codes read 'Unknown' and
    codes missing from the dictionary read 'MCC-' plus the code as given. Apply
    it after aggregating so only one row per distinct code is looked up.
    """
    dim = mcc_codes.select(F.col("mcc").alias("_dim_mcc"), F.col("mcc_description").alias("_dim_desc"))
    joined = df.join(dim, jtrim(F.col(mcc_col)) == F.col("_dim_mcc"), "left")
    joined = joined.withColumn(out_col, description_rule(F.col(mcc_col), F.col("_dim_desc")))
    if known_col:
        joined = joined.withColumn(known_col, F.col("_dim_mcc").isNotNull())
    return joined.drop("_dim_mcc", "_dim_desc")


def with_known_mcc(df: DataFrame, mcc_codes: DataFrame, mcc_col: str = "mcc", out_col: str = "is_known") -> DataFrame:
    """Add a never-null flag: the stripped code is in the dictionary."""
    dim = mcc_codes.select(F.col("mcc").alias("_dim_mcc")).distinct()
    return (
        df.join(dim, jtrim(F.col(mcc_col)) == F.col("_dim_mcc"), "left")
        .withColumn(out_col, F.col("_dim_mcc").isNotNull())
        .drop("_dim_mcc")
    )
