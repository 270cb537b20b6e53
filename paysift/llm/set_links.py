"""Groups that links between similar sets connect, without comparing all pairs of a group.

Documents with equal shingle sets form one class. Two classes link when their
Jaccard similarity reaches a threshold. A candidate search gives entries: a
class under a token, such that two classes that link share a token. The rest is
here, for any such search.

A token shared by up to a few classes gives its pairs directly. For a token
shared by more, each class is compared only with one central class of the
group. Those that link to it are connected already. If two classes link and one
of them does not link to the centre, both must differ from the centre in common
elements. So the differences become the next list of entries, and the search
goes on among them. The differences that fewest classes have come first, so a
large group falls apart into small ones within a few levels. Classes that links
have connected by then need no comparison with each other. The search ends
because centres come in a fixed order.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.shingles import mix, shingle_sets
from paysift.llm.tables import join_spread, stored
from paysift.operators.graph import connected_components, star_round
from paysift.session import checkpoint_root

log = logging.getLogger(__name__)

#: Classes that share a difference from a centre and are still paired with each other, at first; their sketches rule out most of these
#: pairs at once. The number grows fourfold on every level, so that the levels grow with the logarithm of a group at most, even if its
#: members all differ in the same places.
SMALL_DIFFERENCE_GROUP = 1024
#: Buckets of the counts of elements, a power of two, and how many of them go together in one row.
COUNT_BUCKETS, BUCKETS_IN_ROW = 1 << 21, 1 << 15
#: Pairs whose sets are in memory at a time.
COMPARED_ROWS = 500
#: Ranges of hashes that the suffix filter counts.
SUFFIX_RANGES = 16
#: Longs in the sketch of a set of differences.
SKETCH_LONGS = 8
#: Bits, a power of two, that tell which keys are wanted.
KEY_BITS = 1 << 24
ENTRIES = "token long, class binary, rank long, size int, total int, place int, part long"


@dataclass(frozen=True)
class Likeness:
    """Shingles of ``width`` words, and the least similarity as a fraction."""

    width: int
    numerator: int
    denominator: int

    @property
    def spread(self) -> float:
        """Elements that a linked set may differ in, for each element of the smaller one."""
        return (self.denominator - self.numerator) / self.numerator

    def links(self, shared: int, a: int, b: int) -> bool:
        return self.denominator * shared >= self.numerator * (a + b - shared)

    def least_shared(self, size: int) -> int:
        """Elements that a set of ``size`` shares with any set it links to."""
        return -(-size * self.numerator // self.denominator)


def digest(s: np.ndarray) -> bytes:
    return hashlib.blake2b(s.tobytes(), digest_size=16).digest()


def bucket(s: np.ndarray) -> np.ndarray:
    return (s % np.uint64(COUNT_BUCKETS)).astype(np.int64)


def set_classes(docs: DataFrame, text: str, like: Likeness) -> DataFrame:
    """``row`` (the other columns of ``docs``), ``n_shingles`` and ``class``, a digest of the set."""
    others = [c for c in docs.columns if c != text]

    def classes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = [(len(s), digest(s)) for s in shingle_sets(texts, like.width)]
            yield pa.StructArray.from_arrays([pa.array([n for n, _ in sets], pa.int64()), pa.array([d for _, d in sets], pa.binary())], ["n", "class"])

    classes.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    found = docs.select(F.struct(*others).alias("row"), F.arrow_udf(classes, "n long, class binary")(text).alias("s"))
    return found.select("row", F.col("s.n").alias("n_shingles"), F.col("s.class").alias("class"))


def element_counts(texts: DataFrame, like: Likeness) -> np.ndarray:
    """How many of all texts hold a shingle of each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_BUCKETS, np.int64)
        for batch in batches:
            waiting, size = [np.zeros(0, np.int64)], 0
            for s in shingle_sets(batch.column(0), like.width):
                waiting.append(bucket(s))
                size += len(s)
                if size > COUNT_BUCKETS:
                    counts += np.bincount(np.concatenate(waiting), minlength=COUNT_BUCKETS)
                    waiting, size = waiting[:1], 0
            counts += np.bincount(np.concatenate(waiting), minlength=COUNT_BUCKETS)
        rows = counts.astype(np.int32).reshape(-1, BUCKETS_IN_ROW)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(rows)), pa.int32()), "counts": pa.array([r.tobytes() for r in rows], pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(x.as_py(), np.int32).astype(np.int64) for x in table["counts"])
        return pa.table({"part": table["part"][:1], "counts": pa.array([np.minimum(counts, 2**31 - 1).astype(np.int32).tobytes()], pa.binary())})

    parts = texts.mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(total, "part int, counts binary").collect()
    out = np.zeros((COUNT_BUCKETS // BUCKETS_IN_ROW, BUCKETS_IN_ROW), np.int32)
    for r in parts:
        out[r["part"]] = np.frombuffer(r["counts"], np.int32)
    return out.ravel()


def centre_rank(commonness: float, own: bytes) -> int:
    """Order in which classes become centres: those with the most common elements first, as they differ least from the others."""
    return ((1 << 22) - 1 - min(int(commonness), (1 << 22) - 1)) << 41 | int.from_bytes(own[:6]) >> 7


def entry_batch(token: list, rank: list, size: list, **more: list) -> pa.RecordBatch:
    """First entries, one for each token of a class; ``part`` is null as long as no class is connected to another."""
    n = [len(t) for t in token]
    which = np.repeat(np.arange(len(n)), n)
    return pa.RecordBatch.from_pydict(
        {
            "token": np.concatenate(token),
            "class": pa.array(more["class"], pa.binary()).take(pa.array(which)),
            "rank": np.array(rank, np.int64)[which],
            "size": np.array(size, np.int32)[which],
            "total": np.array(size, np.int32)[which],
            "place": np.concatenate([np.arange(k, dtype=np.int32) for k in n]),
            "part": pa.nulls(len(which), pa.int64()),
        }
    )


def candidates(entries: DataFrame, like: Likeness, small_group: int) -> DataFrame:
    """Distinct pairs ``a, b`` to compare; if b is the centre of large groups, ``group`` is the size of the largest, else 0.

    Entries that are differences from a centre also have ``sketch``, which tells how much two classes differ at least.
    """
    # Tokens whose classes links have connected already give no pair.
    apart = "first < last and (part is null or part < other)"
    shared = entries.groupBy("token").agg(F.min("rank").alias("first"), F.max("rank").alias("last"), F.min("part").alias("part"), F.max("part").alias("other")).where(apart).select("token")
    # Two sets that first meet at these places differ in what stands before, and in what one has more.
    most = F.floor(F.col("size") * like.spread + 1e-9)
    shared = stored(entries.join(shared, "token"), "shared").withColumn("most", most).withColumn("reach", F.col("total") - 2 * F.col("place") + most)
    # An entry stays if another one of its token is in its reach and reaches it; sizes are compared in narrow bands.
    bands = shared.groupBy("token", F.floor(F.log2("total") * 16).alias("band")).agg(F.min("total").alias("total"), F.max("reach").alias("reach"))
    bands = bands.groupBy("token").agg(F.collect_list(F.struct("total", "reach")).alias("bands"))
    met = F.exists("bands", lambda b: (b["total"] <= F.col("reach")) & (b["reach"] >= F.col("total")))
    live = stored(shared.join(bands, "token").where(met).drop("bands", "reach"), "live")
    groups = live.groupBy("token").agg(F.min("rank").alias("centre"), F.max("rank").alias("last"), F.count(F.lit(1)).alias("n"), F.min("part").alias("part"), F.max("part").alias("other"))
    live = live.join(groups.where("centre < last and (part is null or part < other)").drop("part", "other", "last"), "token")
    small, large = live.where(F.col("n") <= small_group), live.where(F.col("n") > small_group)
    a, b = small.alias("a"), small.alias("b")
    differ = lambda x, y: F.col(f"{y}.total") <= F.col(f"{x}.total") - 2 * F.col(f"{x}.place") + F.least("a.most", "b.most") + 1
    alike = F.abs(F.col("a.total") - F.col("b.total")) <= F.least("a.most", "b.most")
    if "sketch" in entries.columns:
        # Two sets differ from each other where only one of them differs from the centre.
        apart = sum(F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH_LONGS))
        alike &= apart * (like.denominator + like.numerator) <= (F.col("a.size") + F.col("b.size")) * (like.denominator - like.numerator)
    direct = a.join(b, alike & (F.col("a.token") == F.col("b.token")) & (F.col("a.rank") > F.col("b.rank")) & (F.col("a.part").isNull() | (F.col("a.part") != F.col("b.part"))) & differ("a", "b") & differ("b", "a"))
    centres = large.where(F.col("rank") == F.col("centre")).groupBy("token", F.col("class").alias("b")).agg(F.max("n").alias("n"))
    centres = centres.select("token", "b", F.max("n").over(Window.partitionBy("b")).alias("group"))
    centred = large.where(F.col("rank") > F.col("centre")).select("token", F.col("class").alias("a"), "rank").join(centres, "token")
    pairs = direct.select("a.class", "a.rank", F.col("b.class").alias("b"), F.lit(0).cast("long").alias("group")).toDF("a", "rank", "b", "group")
    return pairs.union(centred.select("a", "rank", "b", "group")).groupBy("a", "b").agg(F.max("rank").alias("rank"), F.max("group").alias("group"))


def _cannot_link(a: np.ndarray, b: np.ndarray, like: Likeness) -> bool:
    """Suffix filter: what two sets must differ in, from their counts in ranges of hashes."""
    edges = np.arange(1, SUFFIX_RANGES, dtype=np.uint64) * np.uint64(2**64 // SUFFIX_RANGES)
    counts = [np.diff(np.searchsorted(s, edges), prepend=0, append=len(s)) for s in (a, b)]
    differ = int(np.abs(counts[0] - counts[1]).sum())
    return not like.links((len(a) + len(b) - differ) // 2, len(a), len(b))


def _differences(a: np.ndarray, centre: np.ndarray, linked: bool, like: Likeness, counts: np.ndarray, group: int) -> tuple[np.ndarray, int]:
    """The differences of a set from its centre, rarest first, and how many of them a partner must meet one of.

    Rare are elements that few sets of the group have and the centre lacks, or
    that few lack and the centre has. The order depends on the centre alone.
    """
    new, missing = np.setdiff1d(a, centre, assume_unique=True), np.setdiff1d(centre, a, assume_unique=True)
    total = len(new) + len(missing)
    if linked:
        # The partner does not link to the centre, so nearly half of the differences are common.
        narrow = (like.denominator - like.numerator) / (like.denominator + like.numerator)
        keep = total - max(1, int(total * (1 - narrow) / 2)) + 1
    else:
        keep = min(total, int(len(a) * like.spread + 1e-9) + 1)
    members = max(group, int(np.median(counts[bucket(centre)])))
    common = np.concatenate([counts[bucket(new)], np.maximum(members - counts[bucket(missing)], 0)])
    tokens = np.concatenate([new, missing])
    return tokens[np.lexsort((tokens, common))], keep


def sketch(s: np.ndarray) -> np.ndarray:
    """For each of a few buckets, whether it holds an odd number of elements; two sets differ in at least as many elements as bits."""
    odd = np.bincount((s >> np.uint64(32)).astype(np.int64) % (64 * SKETCH_LONGS), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _repeated_sets(classes: pa.Array, texts: pa.Array, like: Likeness) -> Iterator[np.ndarray]:
    """The set of each row; a class that stands in many rows is shingled once."""
    which = classes.dictionary_encode().indices.to_numpy()
    _, first = np.unique(which, return_index=True)
    sets = list(shingle_sets(texts.take(pa.array(first)), like.width))
    return (sets[i] for i in which)


def compare(pairs: DataFrame, texts: DataFrame, like: Likeness, counts: Broadcast) -> DataFrame:
    """Each pair once, with ``linked`` and, if b is a centre, the entries for the next search."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, COMPARED_ROWS) for b in batches for at in range(0, b.num_rows, COMPARED_ROWS)):
            linked, found = [], []
            sets = zip(_repeated_sets(batch["a"], batch["text_a"], like), _repeated_sets(batch["b"], batch["text_b"], like), batch["group"].to_pylist(), batch["b"], strict=True)
            for a, b, group, own in sets:
                if not group and _cannot_link(a, b, like):
                    linked.append(False)
                else:
                    linked.append(like.links(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)))
                if group:
                    tokens, keep = _differences(a, b, linked[-1], like, counts.value, group)
                    salt = np.uint64(int.from_bytes(own.as_py()[:8]))
                    found.append({"size": len(a), "total": len(tokens), "sketch": sketch(tokens), "tokens": mix(tokens[:keep] ^ salt).view(np.int64)})
                else:
                    found.append(None)
            kind = pa.struct([("size", pa.int32()), ("total", pa.int32()), ("sketch", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64()))])
            yield pa.RecordBatch.from_pydict({"a": batch["a"], "b": batch["b"], "rank": batch["rank"], "linked": pa.array(linked), "next": pa.array(found, kind)})

    first = texts.select(F.col("class").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("class").alias("b"), F.col("text").alias("text_b"))
    both = join_spread(pairs.join(first, "a"), second, "b", "a", pairs)
    return both.select("a", "b", "rank", "group", "text_a", "text_b").mapInArrow(judged, "a binary, b binary, rank long, linked boolean, next struct<size: int, total: int, sketch: array<long>, tokens: array<long>>")


def rows_with_keys(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in the stored table ``wanted``.

    Bits for the hashes of wanted keys, of limited size, are sent to every task first, so that few other rows are shuffled.
    """
    word, bit = (F.expr(f"{part}(pmod(xxhash64(key), {KEY_BITS}L), {n})") for part, n in (("shiftright", 6), ("mod", 64)))
    bits = wanted.select(word.alias("_word"), bit.cast("int").alias("bit")).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("_bits"))
    likely = rows.withColumn("_word", word).join(F.broadcast(bits), "_word").where(F.getbit("_bits", bit.cast("int")) == 1)
    return likely.drop("_word", "_bits").join(wanted, "key", "left_semi")


def _texts_of(pairs: DataFrame, docs: DataFrame, keys: DataFrame, like: Likeness) -> DataFrame:
    """``class, text`` for the classes that may be compared, stored in the shared folder."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(keys, "class").select("key").distinct(), "wanted")
    found = rows_with_keys(docs, wanted).select("text", F.col("text").alias("kept"))
    return stored(set_classes(found, "text", like).select("class", F.col("row.kept").alias("text")), "texts")


def linked_groups(docs: DataFrame, like: Likeness, search: Callable[[DataFrame], tuple[DataFrame, np.ndarray]], small_group: int, key: str, text: str) -> DataFrame:
    """``row`` (the columns of ``docs`` but the text), ``n_shingles`` and ``component``.

    ``search`` gives the first entries for a table of texts and the counts of
    their elements. ``component`` is the least key that links lead
    to, the document's own included. Documents without words link to nothing.
    Rows that repeat a key count as one document. Rows without a key link to
    nothing either, but share the component of a document with an equal set.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    classed = set_classes(docs, text, like).checkpoint()
    keys = classed.where((F.col("n_shingles") > 0) & F.col("row")[key].isNotNull()).groupBy("class").agg(F.min(F.col("row")[key]).alias("key"))
    found, counts = search(docs.where(F.col(key).isNotNull()).select(text))
    entries = stored(found, "entries")
    edges = wanted = done = shared_counts = None
    level = 0
    while True:
        pairs = candidates(entries, like, SMALL_DIFFERENCE_GROUP << 2 * (level - 1) if level else small_group)
        if done is not None:
            # Pairs are compared once, but centres give new entries for each of their groups.
            pairs = pairs.join(done.withColumn("done", F.lit(True)), ["a", "b"], "left").where("group > 0 or done is null").drop("done")
        pairs = stored(pairs, "pairs")
        if pairs.isEmpty():
            break
        level += 1
        if wanted is None:
            wanted = _texts_of(pairs, docs.select(F.col(key).alias("key"), F.col(text).alias("text")), keys, like)
            shared_counts = spark.sparkContext.broadcast(counts)  # of fixed size
        compared = stored(compare(pairs, wanted, like, shared_counts), "compared")
        done = compared.select("a", "b") if done is None else done.union(compared.select("a", "b"))
        links = compared.where("linked").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        # One round tells most connected classes; whole components are only needed at the end.
        edges = stored(star_round(links if edges is None else links.union(edges)), "edges")
        reached = edges.groupBy("u").agg(F.min("v").alias("reached"))
        differing = compared.where("next is not null").select(F.col("a").alias("class"), "b", "rank", "next")
        differing = differing.join(reached, F.col("class") == F.col("u"), "left").withColumn("part", F.xxhash64(F.coalesce("reached", "class")))
        # Entries of one centre only meet each other, so they are of no use once links connect all of its classes.
        apart = differing.groupBy("b").agg(F.min("part").alias("part"), F.max("part").alias("other")).where("part < other").select("b")
        differing = differing.join(apart, "b", "left_semi")
        entries = differing.select(F.posexplode("next.tokens").alias("place", "token"), "class", "rank", "next.size", "next.total", "next.sketch", "part")
    log.info("links found on %d levels", level)
    if edges is None:
        groups = keys.select("class", F.col("key").alias("component"))
    else:
        parts = connected_components(edges).toDF("class", "component").checkpoint()
        least = parts.join(keys, "class").groupBy("component").agg(F.min("key").alias("least"))
        reached = join_spread(parts, least, "component", "class", parts).select("class", "least")
        groups = keys.join(reached, "class", "left").select("class", F.coalesce("least", "key").alias("component"))
    placed = join_spread(classed, groups, "class", "row", classed, "left")
    return placed.select("row", "n_shingles", F.coalesce("component", F.col("row")[key]).alias("component"))
