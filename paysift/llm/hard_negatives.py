"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are exact inner products of whole numbers, computed with single-precision
matrix products. Each component is reduced modulo several small primes, so that
every partial sum stays a whole number that single precision can hold. The
remainders of a score determine it (Chinese remainder theorem); as many primes
are taken as the largest possible score needs.

All rows are packed into blocks, and groups of anchors meet every block twice:
first to find each anchor's positives, then to select, for every positive, the
best rows of other labels within a window below its score. A block returns only
its few best rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import checkpoint_root

#: Components that are multiplied in one go, and the largest modulus with which their sum is exact in single precision.
COLUMNS = 256
LARGEST_MODULUS = 2 * int((2**24 // COLUMNS) ** 0.5)
#: Anchors that are packed together, and those that are scored at a time.
GROUP_ROWS, SCORED_ROWS = 2048, 256
_NONE = np.iinfo(np.int64).min


def moduli(product: int) -> list[int]:
    """The largest primes up to ``LARGEST_MODULUS`` whose product is at least ``product``."""
    found, reached, p = [], 1, LARGEST_MODULUS
    while reached < product:
        if p < 3:
            raise OverflowError("components are too large for the moduli")
        if all(p % d for d in range(2, int(p**0.5) + 1)):
            found.append(p)
            reached *= p
        p -= 1
    return found


def _remainders(a: np.ndarray, b: np.ndarray, p: int) -> np.ndarray:
    """Inner products of the rows of two matrices modulo ``p``."""
    half = p // 2
    x, y = (((m + half) % p - half).astype(np.float32) for m in (a, b))
    return sum((x[:, c : c + COLUMNS] @ y[:, c : c + COLUMNS].T).astype(np.int64) % p for c in range(0, a.shape[1], COLUMNS)) % p


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two whole-number matrices; each has to fit in 64 bits."""
    if not (a.size and b.size):
        return np.zeros((len(a), len(b)), np.int64)
    largest = [max(int(m.max()), -int(m.min())) for m in (a, b)]
    most = a.shape[1] * largest[0] * largest[1]
    # ``most`` is added to every score, which makes all of them positive.
    total, weight, digits = np.full((len(a), len(b)), _wrapped(-most)), 1, []
    for p in moduli(2 * most + 1):
        digit = (_remainders(a, b, p) + most % p) % p
        for q, earlier in digits:
            digit = (digit - earlier) * pow(q, -1, p) % p
        digits.append((p, digit))
        total += digit * _wrapped(weight)
        weight *= p
    return total


def _wrapped(x: int) -> np.int64:
    """A whole number modulo 2^64, as a signed one; sums that fit in 64 bits come out right."""
    return np.int64((x + 2**63) % 2**64 - 2**63)


def leading(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k best allowed scores of each row, best first; ties go to the earlier column."""
    if scores.shape[1] > k:
        shown = np.where(allowed, scores, _NONE)
        allowed = allowed & (shown >= np.partition(shown, -k, axis=1)[:, [-k]])
    row, column = np.nonzero(allowed)
    order = np.lexsort((-scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _table(lists: pa.Array, width: int) -> np.ndarray:
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _packed(rows: pa.Table, width: int) -> dict[str, bytes]:
    """Ids, labels and components of rows in order of id, as bytes."""
    rows = rows.sort_by("vec_id")
    codes = _table(rows["codes"].combine_chunks(), width)
    return {"ids": rows["vec_id"].to_numpy().astype(np.int64).tobytes(), "labels": rows["label"].to_numpy().astype(np.int64).tobytes(), "codes": codes.tobytes()}


def _numbers(value: pa.Scalar, *shape: int) -> np.ndarray:
    return np.frombuffer(value.as_py(), np.int64).reshape(*shape or (-1,))


def _in_cells(cells: DataFrame, width: int, select: Callable[..., Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``select`` to the scores of each packed group of anchors with each packed block."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                cell = {c: batch[c][i] for c in batch.schema.names}
                ids, labels, codes = _numbers(cell["ids"]), _numbers(cell["labels"]), _numbers(cell["codes"], -1, width)
                anchors, own, asked = _numbers(cell["a_ids"]), _numbers(cell["a_labels"]), _numbers(cell["a_codes"], -1, width)
                for at in range(0, len(anchors), SCORED_ROWS):
                    part = slice(at, at + SCORED_ROWS)
                    alike = own[part, None] == labels
                    for found in select(exact_products(asked[part], codes), alike, anchors[part], ids, cell, part):
                        yield pa.RecordBatch.from_pydict(found)

    return cells.mapInArrow(scored, schema)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``codes`` (whole numbers); rows
    with null in any of them take no part, and other columns are ignored. Rows
    that repeat an id count as one, the least of them. Shorter vectors are
    filled up with 0. An anchor's positives are its best ``positives`` rows of
    the same label. For each, the result has the best ``negatives`` rows of
    other labels that score from ``least`` to ``most`` percent of it; ties go
    to the smaller id. Anchors without positives, and positives without rows in
    their window, give no row.
    """
    checkpoint_root(vectors.sparkSession)
    given = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("codes").isNotNull())
    usable = given.select("vec_id", F.struct("label", "codes").alias("r")).groupBy("vec_id").agg(F.min("r").alias("r")).select("vec_id", "r.*").checkpoint()
    size = usable.agg(F.max(F.size("codes")).alias("width"), F.count(F.when(is_anchor, 1)).alias("anchors")).first()
    width, groups = size["width"] or 1, max(1, -(-size["anchors"] // GROUP_ROWS))
    binaries = "ids binary, labels binary, codes binary"

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pylist([_packed(pa.Table.from_batches([batch]), width)])

    packed = usable.select("vec_id", "label", "codes").mapInArrow(blocks, binaries).checkpoint()
    anchors = usable.where(is_anchor)
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    named = lambda df: df.select(*(F.col(c).alias(f"a_{c}") for c in df.columns))
    asked = anchors.groupBy(group).applyInArrow(lambda t: pa.Table.from_pylist([_packed(t, width)]), binaries)

    def best_alike(scores, alike, anchor_ids, ids, cell, part):
        row, column = leading(scores, alike & (anchor_ids[:, None] != ids), positives)
        yield {"anchor_id": anchor_ids[row], "positive_id": ids[column], "score": scores[row, column]}

    # The stated anchors meet all rows, a packed group and a packed block at a time.
    near = _in_cells(packed.crossJoin(named(asked)), width, best_alike, "anchor_id long, positive_id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    chosen = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    windows = chosen.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))

    def with_windows(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        found = np.zeros((len(rows), positives, 4), np.int64)
        found[:, :, 2:] = 1, 0  # no score lies in a window from 1 to 0
        for i, each in enumerate(rows["positives"].to_pylist()):
            for j, p in enumerate(each):
                found[i, j] = p["positive_id"], p["score"], -(-p["score"] * least // 100), p["score"] * most // 100
        return pa.Table.from_pylist([_packed(rows, width) | {"windows": found.tobytes()}])

    again = anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "codes", "positives")
    asked = again.groupBy(group).applyInArrow(with_windows, f"{binaries}, windows binary")

    def best_unlike(scores, alike, anchor_ids, ids, cell, part):
        for window in _numbers(cell["a_windows"], -1, positives, 4)[part].transpose(1, 0, 2):
            positive, reached, low, high = window.T
            row, column = leading(scores, ~alike & (scores >= low[:, None]) & (scores <= high[:, None]), negatives)
            yield {"anchor_id": anchor_ids[row], "positive_id": positive[row], "negative_id": ids[column], "positive_score": reached[row], "negative_score": scores[row, column]}

    found = _in_cells(packed.crossJoin(named(asked)), width, best_unlike, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
