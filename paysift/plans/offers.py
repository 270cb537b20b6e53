"""Which merchant categories clients take up together and in which order, to choose and time offers."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.rules import key_text, utc_month
from paysift.operators.cleaning import MISSING_MARKERS
from paysift.plans.analytics import current_txns
from paysift.session import checkpoint_root

#: Clients that follow a path, one in so many, and months with a set of categories.
PATH_ONE_IN, SET_ONE_IN = 20, 200
#: Spark's search takes its least share as a fraction; a little less keeps counts that hit it exactly.
ROUNDING = 1 - 1e-9


def _category_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = current_txns(spark, data_dir).where("client_id is not null and txn_ts is not null")
    return txns.select("client_id", "txn_ts", "txn_id", key_text("mcc").alias("mcc")).where(~F.col("mcc").isin(MISSING_MARKERS))


def category_adoption_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in which at least one client in 20 takes up merchant categories, to time offers for the next one.

    A client counts for every path that its first uses of categories contain in
    this order. Its sequence is as long as the list of categories at most.
    """
    checkpoint_root(spark)
    first = _category_uses(spark, data_dir).groupBy("client_id", "mcc").agg(F.min(F.struct("txn_ts", "txn_id")).alias("first"))
    taken_up = first.groupBy("client_id").agg(F.array_sort(F.collect_list(F.struct("first", "mcc"))).alias("s"))
    sequences = taken_up.select(F.transform("s.mcc", lambda c: F.array(c)).alias("sequence")).checkpoint()
    n = sequences.count()
    longest = 2**31 - 1
    found = PrefixSpan(minSupport=ROUNDING / PATH_ONE_IN, maxPatternLength=longest).findFrequentSequentialPatterns(sequences)
    paths = found.where((F.size("sequence") > 1) & (PATH_ONE_IN * F.col("freq") >= n))
    return paths.select(F.flatten("sequence").alias("path"), F.col("freq").alias("client_count"), (F.col("freq") / F.lit(float(n))).alias("client_share"))


def categories_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more categories that clients use within one month, in at least one month of 200, for bundled offers."""
    checkpoint_root(spark)
    baskets = _category_uses(spark, data_dir).groupBy("client_id", utc_month("txn_ts").alias("month")).agg(F.collect_set("mcc").alias("items"))
    baskets = baskets.select("items").checkpoint()
    n = baskets.count()
    found = FPGrowth(minSupport=ROUNDING / SET_ONE_IN).fit(baskets).freqItemsets
    sets = found.where((F.size("items") > 2) & (SET_ONE_IN * F.col("freq") >= n))
    return sets.select(F.array_sort("items").alias("categories"), F.col("freq").alias("basket_count"), (F.col("freq") / F.lit(float(n))).alias("basket_share"))
