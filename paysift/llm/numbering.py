"""Gapless numbers within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group of ``keys`` from 0, in the new column ``name``.

    Each group is dealt into as many slices as the session has shuffle
    partitions, by a hash of ``order``; rows are numbered within their slice in
    that order and moved on by the counts of the slices before. Equal rows get
    different numbers. ``df`` is read twice, so it should be a stored table,
    and its rows must not change between two reads.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(*keys, "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    local = F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order)) - 1
    return (
        dealt.withColumn("_local", local)
        .join(starts, [*keys, "_slice"])
        .withColumn(name, F.col("_start") + F.col("_local"))
        .drop("_slice", "_local", "_start")
    )
