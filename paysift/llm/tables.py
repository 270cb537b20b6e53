"""Corpus tables: those of a data folder, and those that a job stores on its way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.session import new_work_dir

#: Rows of one key that a task takes in any case.
LEAST_SPREAD = 1000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a Parquet table in the cluster's shared folder: compact, read by column, and safe from lost executors."""
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def join_spread(rows: DataFrame, table: DataFrame, key: str, by: str, counted: DataFrame, how: str = "inner") -> DataFrame:
    """``rows.join(table, key, how)`` for keys that may hold a large share of all rows.

    Rows of such a key are dealt over several tasks by a hash of the column
    ``by``, and its entries in ``table`` are repeated for each. ``counted`` is a
    stored table with the same keys as ``rows``, as often. A key is dealt out
    from half a task's even share of all rows on, so there are never more such
    keys than twice the number of tasks.
    """
    spark = rows.sparkSession
    share = counted.count() / (2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    frequent = counted.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > share) & (F.col("n") > LEAST_SPREAD))
    slices = [(r[key], int(r["n"] / max(share, LEAST_SPREAD)) + 1) for r in frequent.collect()]
    if not slices:
        return rows.join(table, key, how)
    dealt = F.broadcast(spark.createDataFrame(slices, f"{key} {counted.schema[key].dataType.simpleString()}, _slices int"))
    n = F.coalesce("_slices", F.lit(1))
    left = rows.join(dealt, key, "left").withColumn("_slice", F.pmod(F.xxhash64(by), n).cast("int")).drop("_slices")
    right = table.join(dealt, key, "left").withColumn("_slice", F.explode(F.sequence(F.lit(0), n - 1))).drop("_slices")
    return left.join(right, [key, "_slice"], how).drop("_slice")
