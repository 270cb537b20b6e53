"""Versions of transactions: exact repeats, latest versions, conflicts, merges.

A transaction id may arrive several times: exact copies, and corrections with
a later ``ingest_ts``. Rows sharing ``(txn_id, ingest_ts)`` are identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.sources.tables import CARD_TXN_COLUMNS

# Columns compared when describing what changed between versions.
VERSIONED_COLUMNS = [c for c in CARD_TXN_COLUMNS if c not in ("txn_id", "ingest_ts")]


def _first_per_key(txns: DataFrame, key: str, ordering) -> DataFrame:
    # A row_number() = 1 filter plans a partial WindowGroupLimit before the
    # shuffle: each map task keeps one row per key, so even a huge group of
    # copies crosses the network as one row per task.
    w = Window.partitionBy(key).orderBy(ordering)
    return txns.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_versions(txns: DataFrame, key: str = "txn_id", order: str = "ingest_ts") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    The result is independent of input order and idempotent.
    """
    return _first_per_key(txns, key, F.col(order).desc())


def earliest_versions(txns: DataFrame, key: str = "txn_id", order: str = "ingest_ts") -> DataFrame:
    """One row per ``key``: the row with the least ``order`` value."""
    return _first_per_key(txns, key, F.col(order).asc())


def dedup_exact(txns: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct full row (null equals null) with ``copies``."""
    cols = list(columns or txns.columns)
    return txns.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def _varies(c: str):
    # More than one value, null counting as a value.
    col = F.col(c)
    two_values = F.min(col) != F.max(col)
    null_and_value = (F.count(col) > 0) & (F.count(col) < F.count(F.lit(1)))
    return F.coalesce(two_values, F.lit(False)) | null_and_value


def conflicting_versions(txns: DataFrame, compared: Sequence[str] = VERSIONED_COLUMNS) -> DataFrame:
    """Ids with two or more distinct full rows, and the columns whose values differ.

    Rows equal in id and ``ingest_ts`` are copies, so the arrival times of an id
    are its versions. Few ids have several, so those are found first, by an
    aggregate over times alone that needs no sorting; only their rows are compared.
    """
    several = txns.groupBy("txn_id").agg(_varies("ingest_ts").alias("several")).where("several").select("txn_id")
    # A null id groups like any other, so the join has to match it too.
    rows = txns.alias("t").join(several.alias("s"), F.expr("t.txn_id <=> s.txn_id"), "left_semi")
    per_id = rows.groupBy("txn_id").agg(
        (F.size(F.collect_set("ingest_ts")) + F.max(F.col("ingest_ts").isNull().cast("int"))).cast("bigint").alias("versions"),
        F.min("ingest_ts").alias("first_ingest"),
        F.max("ingest_ts").alias("last_ingest"),
        *[_varies(c).alias(f"_v_{c}") for c in compared],
    )
    names = sorted(compared)
    changed = F.filter(
        F.array(*[F.when(F.col(f"_v_{c}"), F.lit(c)) for c in names]), lambda x: x.isNotNull()
    )
    return per_id.where(F.col("versions") >= 2).select(
        "txn_id", "versions", "first_ingest", "last_ingest", changed.alias("changed")
    )


def upsert(target: DataFrame, batch: DataFrame, key: str = "txn_id", order: str = "ingest_ts") -> DataFrame:
    """Merge ``batch`` into ``target``: new keys insert, a greater ``order`` replaces.

    Within the batch the latest row per key applies; replaying a batch leaves
    the result unchanged, because the rule only ever keeps the latest row.
    """
    return latest_versions(target.unionByName(batch), key, order)
