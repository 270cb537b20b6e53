"""Exact top-k inner products, a block of vectors at a time.

Vectors are turned into whole numbers and sorted into ranges of near ones. Each
range is one packed row and consists of blocks, for which the largest and least
value of every component are known; these bound the score of any vector in the
block. A group of queries goes through the blocks of a range in the order of
their bounds and stops where no bound reaches the k-th score found so far.
Before that, each query is scored within its own range, so it meets the other
ranges with a good k-th score already, and most of them return little or nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.numbering import number_within
from paysift.session import checkpoint_root

#: Vectors in a range, in a block, and queries that are scored together.
RANGE_ROWS, BLOCK_ROWS, QUERY_ROWS = 8192, 128, 2048
#: Vectors around which the others are gathered.
CENTRES = 64
PACKED = "ids binary, codes binary, width int"


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null for a null vector or one with a component that is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, with 0 where a list is shorter."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two whole-number matrices."""
    top = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if top < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best scores of each row, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


#: Stands for no score; its negative is a whole number too.
_NONE = -(2**62)


def search_range(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of up to k vectors for each query, with ``_NONE`` where there are fewer.

    Vectors that score under a query's floor may be left out; those with the query's own id are.
    """
    blocks = range(0, len(vectors), BLOCK_ROWS)
    high = np.array([vectors[b : b + BLOCK_ROWS].max(0) for b in blocks])
    low = np.array([vectors[b : b + BLOCK_ROWS].min(0) for b in blocks])
    bounds = products(np.maximum(queries, 0), high) + products(np.minimum(queries, 0), low)
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), _NONE)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(blocks)):
        kth = np.maximum(scores[active, -1], floors[active])
        active = active[bounds[active, order[active, step]] >= kth]
        if not len(active):
            break
        turn = order[active, step]
        for block in np.unique(turn):
            who = active[turn == block]
            part = slice(block * BLOCK_ROWS, (block + 1) * BLOCK_ROWS)
            new = products(queries[who], vectors[part])
            new[query_ids[who][:, None] == ids[part]] = _NONE
            near = np.broadcast_to(ids[part], new.shape)
            scores[who], found[who] = _best(np.hstack([scores[who], new]), np.hstack([found[who], near]), k)
    return scores, found


def _rows(queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, floors: np.ndarray) -> pa.RecordBatch:
    good = (scores > _NONE) & (scores >= floors[:, None])
    return pa.RecordBatch.from_pydict({"query_id": np.repeat(queries, good.sum(1)), "vec_id": ids[good], "score": scores[good]})


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["ids"], np.int64), np.frombuffer(row["codes"], np.int64).reshape(-1, row["width"])


def _packed(width: int):
    """Function that packs the rows of one group, in order of place, into one row."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        codes = _matrix(table["codes"].combine_chunks(), width)
        floors = table["floor"].to_numpy().astype(np.int64)
        row = {"ids": [table["vec_id"].to_numpy().astype(np.int64).tobytes()], "codes": [codes.tobytes()], "width": [width], "floors": [floors.tobytes()]}
        return pa.table(row, pa.schema([("ids", pa.binary()), ("codes", pa.binary()), ("width", pa.int32()), ("floors", pa.binary())]))

    return pack


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k best partners of each query.

    ``vectors`` has ``vec_id`` and ``codes`` (whole numbers; rows with null in
    either take no part). A query's partners are all rows with another id; ties
    go to the smaller id. Rows that repeat an id count once each as partners
    and as queries.
    """
    checkpoint_root(vectors.sparkSession)
    usable = vectors.where(F.col("codes").isNotNull() & F.col("vec_id").isNotNull()).select("vec_id", "codes", is_query.alias("is_query"))
    width = usable.agg(F.max(F.size("codes")).alias("width")).first()["width"] or 1
    chosen = usable.select("codes").orderBy(F.xxhash64("vec_id")).limit(CENTRES).collect()
    centres = np.array([r["codes"] + [0] * (width - len(r["codes"])) for r in chosen], np.int64).reshape(-1, width)

    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for codes in batches:
            distance = (centres**2).sum(1) - 2 * products(_matrix(codes, width), centres)
            yield pa.array(distance.argmin(1).astype(np.int32))

    nearest.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    if not len(centres):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    near = usable.withColumn("centre", F.arrow_udf(nearest, "int")("codes")).checkpoint()
    placed = number_within(near, ["centre"], ["vec_id"], "place").withColumn("range", F.floor(F.col("place") / RANGE_ROWS)).withColumn("floor", F.lit(_NONE)).checkpoint()

    def at_home(table: pa.Table) -> pa.Table:
        codes, ids = _matrix(table["codes"].combine_chunks(), width), table["vec_id"].to_numpy().astype(np.int64)
        own = np.flatnonzero(table["is_query"].to_numpy())
        scores, _ = search_range(codes[own], ids[own], np.full(len(own), _NONE), codes, ids, k)
        return pa.table({"vec_id": ids[own], "codes": table["codes"].take(pa.array(own)), "floor": scores[:, -1]})

    queries = placed.groupBy("centre", "range").applyInArrow(at_home, "vec_id long, codes array<long>, floor long").checkpoint()
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    packed = f"{PACKED}, floors binary"
    asked = queries.withColumn("place", F.lit(0)).groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group")).applyInArrow(_packed(width), packed)
    ranges = placed.groupBy("centre", "range").applyInArrow(_packed(width), packed)
    # The stated queries meet all ranges, a packed group and a packed range at a time.
    cells = ranges.select("ids", "codes", "width").crossJoin(asked.select(*(F.col(c).alias(f"q_{c}") for c in ("ids", "codes", "floors"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, codes = _unpack(row)
                query_ids, query_codes = _unpack({"ids": row["q_ids"], "codes": row["q_codes"], "width": row["width"]})
                floors = np.frombuffer(row["q_floors"], np.int64)
                yield _rows(query_ids, *search_range(query_codes, query_ids, floors, codes, ids, k), floors)

    found = cells.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
