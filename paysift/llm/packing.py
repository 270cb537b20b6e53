"""Best-fit packing of token pieces into sequences, planned on a histogram of lengths.

Only the number of pieces of each length reaches the planner, at most
``capacity`` rows, however many pieces there are. It goes through the lengths
from the longest to the shortest and puts equal pieces into the sequences with
the least sufficient room, whole runs of equal sequences at a time. The plan
says which ranks within a length go to which sequences; the pieces are then
numbered within their length and joined to it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.numbering import number_within
from paysift.llm.word_bpe import WordBpe

#: The id that closes each document.
END_ID = 0
PLAN_SCHEMA = "length int, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"
PIECES_SCHEMA = "array<struct<piece: int, start: long, length: int, ids_crc32: long>>"


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for ``counts`` pieces of each length, as rows of ``PLAN_SCHEMA``.

    Ranks from ``first_rank`` up to ``end_rank`` fill consecutive sequences from
    ``first_sequence`` on, ``per_sequence`` in each, side by side from ``first_offset``.
    """
    rooms: list[int] = []  # ascending
    runs: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, how many)
    slots, sequences = [], 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in runs:
                insort(rooms, room)
            runs.setdefault(room, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            each = room // length
            if at < len(rooms):
                first, n = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                first, n = sequences, -(-(total - rank) // each)
                sequences += n
            filled = min(n, (total - rank) // each)
            if not filled:
                each, filled = total - rank, 1
            slots.append((length, rank, rank + filled * each, first, each, capacity - room))
            rank += filled * each
            leave(room - each * length, first, filled)
            leave(room, first + filled, n - filled)
    return slots


def pack(pieces: DataFrame, order: list[str], capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``order`` names the columns that tell pieces of equal length apart; equal
    rows are placed separately. ``pieces`` should be a stored table, as it is
    read several times.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = pieces.sparkSession.createDataFrame(plan(counts, capacity), PLAN_SCHEMA)
    ranked = number_within(pieces, ["length"], order, "_rank").alias("p")
    fits = (F.col("p.length") == F.col("s.length")) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank"))
    place = F.col("_rank") - F.col("first_rank")
    # The plan has a few rows for each length, so its size is bounded by the capacity.
    return ranked.join(F.broadcast(slots).alias("s"), fits).select(
        *(F.col(f"p.{c}") for c in pieces.columns),
        (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + place % F.col("per_sequence") * F.col("p.length")).alias("offset"),
    )


def token_pieces(text: Column, tokenizer_file: bytes, capacity: int) -> Column:
    """Pieces of at most ``capacity`` ids of each text, closed by ``END_ID``, with a checksum of their ids.

    ``tokenizer_file`` is the content of a word-level tokenizer's file. A null or
    empty text gives one piece, of the closing id alone.
    """
    kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids_crc32", pa.int64())])

    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = WordBpe(tokenizer_file)
        for texts in batches:
            rows, bounds = [], [0]
            for ids in bpe.encode_batch(texts):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for k, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((k, start, len(part), zlib.crc32(part.tobytes())))
                bounds.append(len(rows))
            fields = [pa.array([r[i] for r in rows], kind[i].type) for i in range(4)]
            yield pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(kind)))

    pieces.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(pieces, PIECES_SCHEMA)(text)
