"""Batch tables: replay-safe appends, merge on read, compaction.

Used by streaming ``foreachBatch`` sinks and by batch merges. Each batch
(a micro-batch, or a day of corrections) is written as a new attempt folder
under ``<table>/data`` and becomes visible when a commit record naming it is
appended to ``<table>/_commits``. When a query restarts and replays a batch,
the replay writes a new attempt and a newer commit; readers take the latest
committed attempt of every batch, so nothing is lost or counted twice and no
file is ever removed. Rows carry their batch id in ``_batch``; readers take
the latest row per key across batches (merge on read).

``compact`` folds every batch up to a given id into a committed snapshot under
``<table>/_compacted``; readers then read that snapshot plus only the later
batches, so read cost stops growing with the number of batches. Compaction
never deletes folded attempts; removing them is left to the table's operators.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.sinks.tables import commit_snapshot, current_snapshot

BATCH_COL = "_batch"
_COMMIT_SCHEMA = "batch bigint, path string, committed_at timestamp"


def _attempt_dir(table_dir: str, label: str) -> str:
    return f"{table_dir.rstrip('/')}/data/{label}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _commit(spark: SparkSession, table_dir: str, entries: list[tuple[int, str]]) -> None:
    """Append commit records (batch id, attempt folder) once the data is written."""
    if not entries:
        return
    records = spark.createDataFrame(entries, "batch bigint, path string").withColumn("committed_at", F.current_timestamp())
    records.coalesce(1).write.mode("append").json(f"{table_dir.rstrip('/')}/_commits")


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one batch's rows as a new attempt and commit it (a replay supersedes it)."""
    path = _attempt_dir(table_dir, f"batch-{batch_id}")
    df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(path)
    _commit(df.sparkSession, table_dir, [(batch_id, path)])


def write_batches(rows: DataFrame, table_dir: str, batch_col: str, keys: Sequence[str], order: str) -> None:
    """Write many batches in one job, each reduced to its latest row per key.

    ``batch_col`` holds the integer batch id. Exact copies collapse map-side
    first; range partitioning on (batch, key) keeps a batch's rows contiguous
    while a large batch still spreads over many tasks. Each batch lands in its
    own folder of one new attempt and gets its own commit record, so writing
    a batch again supersedes the earlier attempt.
    """
    w = Window.partitionBy(batch_col, *keys).orderBy(F.col(order).desc())
    ranged = rows.distinct().repartitionByRange(batch_col, *keys)
    latest = ranged.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    staged = latest.withColumn(BATCH_COL, F.col(batch_col).cast("bigint")).drop(batch_col)
    path = _attempt_dir(table_dir, "batches")
    # The folder key duplicates the batch id so the files keep _batch themselves.
    staged.withColumn("_part", F.col(BATCH_COL)).write.mode("errorifexists").partitionBy("_part").parquet(path)
    # The ids come from the batch column of the input alone, not from the ordered rows.
    ids = [r[0] for r in rows.select(F.col(batch_col).cast("bigint")).distinct().collect()]
    _commit(rows.sparkSession, table_dir, [(b, f"{path}/_part={b}") for b in sorted(ids)])


def write_initial(rows: DataFrame, table_dir: str, upto_batch: int = -1) -> str:
    """Commit ``rows`` as the table's state up to ``upto_batch`` (an initial load)."""
    return commit_snapshot(rows.withColumn(BATCH_COL, F.lit(upto_batch).cast("bigint")), _compacted_dir(table_dir))


def upsert_by_batch(table_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function storing each batch's updated rows."""

    def _write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table_dir, batch_id)

    return _write


def _compacted_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/_compacted"


def committed_batches(spark: SparkSession, table_dir: str, after: int | None = None) -> list[str]:
    """Folders of the latest committed attempt of every batch (after ``after``, if given).

    Returns a short list of paths to the driver: one per batch.
    """
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).json(f"{table_dir.rstrip('/')}/_commits")
    except AnalysisException:  # nothing committed yet
        return []
    if after is not None:
        commits = commits.where(F.col("batch") > after)
    latest = commits.groupBy("batch").agg(F.max_by("path", F.struct("committed_at", "path")).alias("path"))
    return [r["path"] for r in latest.orderBy("batch").collect()]


def stored_rows(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Rows of the table with their batch id: the last compaction plus later batches."""
    full = f"{schema}, {BATCH_COL} bigint"
    snapshot = current_snapshot(spark, _compacted_dir(table_dir))
    parts = []
    upto = None
    if snapshot is not None:
        compacted = spark.read.schema(full).parquet(snapshot)
        upto = compacted.agg(F.max(BATCH_COL)).first()[0]
        parts.append(compacted)
    paths = committed_batches(spark, table_dir, after=upto)
    if paths:
        parts.append(spark.read.schema(full).parquet(*paths))
    if not parts:
        return spark.createDataFrame([], full)
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def _latest(stored: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc(), F.col(BATCH_COL).desc())
    return stored.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def read_latest(
    spark: SparkSession, table_dir: str, keys: Sequence[str], schema: str, order: str = BATCH_COL
) -> DataFrame:
    """Current rows of a batch table: per key, the row with the greatest ``order``."""
    return _latest(stored_rows(spark, table_dir, schema), keys, order).drop(BATCH_COL)


def read_all(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Every row of an append-only batch table."""
    return stored_rows(spark, table_dir, schema).drop(BATCH_COL)


def compact(
    spark: SparkSession, table_dir: str, schema: str, upto_batch: int,
    keys: Sequence[str] | None = None, order: str = BATCH_COL, sort_by: str | None = None,
) -> str:
    """Fold batches up to ``upto_batch`` into a committed snapshot; return its folder.

    With ``keys`` only the latest row per key is kept (upsert tables);
    without, every row is kept (append-only tables). The snapshot is written
    sorted by ``sort_by`` (default: the first key) so that range filters on it
    skip row groups.
    """
    stored = stored_rows(spark, table_dir, schema).where(F.col(BATCH_COL) <= upto_batch)
    folded = _latest(stored, keys, order) if keys else stored
    # Every folded row is stamped with the last folded batch: readers take the
    # snapshot's batch id as the point after which plain batches still count.
    rows = folded.withColumn(BATCH_COL, F.lit(upto_batch).cast("bigint"))
    sort_by = sort_by or (keys[0] if keys else None)
    if sort_by:
        rows = rows.sortWithinPartitions(sort_by)
    return commit_snapshot(rows, _compacted_dir(table_dir))
