"""URL rules looked up in a Bloom filter cascade, exact for every key of the corpus.

A rule is a host and the beginning of a path, such as ``example.net/en/``; it
covers the host's subdomains too, and the longest rule that fits a URL decides.
Each URL is cut at the same depths as the rules, which gives a few keys to look
up. The first filter of a cascade holds the listed keys. The second holds the
other keys of the corpus that pass the first by chance, the third the listed
keys that pass the second, and so on until no key is taken wrongly. So the
filters answer for all those keys without error and without a join.

A filter lets the fewer keys pass the more there are to keep out. So the size of
a cascade grows with the list, and only with the logarithm of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.shingles import mix
from paysift.llm.tables import stored

#: Keys that a level holds, for each one that it lets pass wrongly.
HELD_PER_MISTAKE = 64
#: Most bits that a key can set in a level.
MOST_HASHES = 64
#: Bytes of a level that are merged in one row.
PART_BYTES = 1 << 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path up to a query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(key, F.lit("second"))


@dataclass
class BloomLevel:
    """Packed bits; a key sets ``hashes`` of them, at places that depend on the level's number."""

    number: int
    hashes: int
    bits: np.ndarray

    def places(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each bit that keys set: its byte, and the bit as a number."""
        for i in range(self.hashes):
            # Products and sums wrap around in 64 bits. Mixed, so that keys that meet in one level part in the next.
            mixed = mix((first + second * (2 * (self.number * MOST_HASHES + i) + 1)).view(np.uint64))
            at = (mixed % np.uint64(8 * len(self.bits))).astype(np.int64)
            yield at >> 3, np.left_shift(1, at & 7).astype(np.uint8)

    def passes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        out = np.ones(len(first), bool)
        for byte, bit in self.places(first, second):
            out &= self.bits[byte] & bit > 0
        return out


@dataclass
class BloomCascade:
    """A key is listed if the first level it fails is an even one, counted from 1."""

    levels: list[BloomLevel]

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether the keys with these two hashes are listed."""
        listed = np.full(len(first), len(self.levels) % 2 == 1)
        open_ = np.ones(len(first), bool)
        for k, level in enumerate(self.levels):
            failed = open_ & ~level.passes(first, second)
            listed[failed] = k % 2 == 1
            open_ &= ~failed
        return listed


def _level(keys: DataFrame, held: int, others: int, number: int) -> BloomLevel:
    """A level that holds ``keys`` (first, second) and keeps most others out; set and merged on the executors."""
    hashes = min(MOST_HASHES, max(1, math.ceil(math.log2(HELD_PER_MISTAKE * max(1, others) / held))))
    size = max(8, math.ceil(held * hashes / math.log(2) / 8))

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = BloomLevel(number, hashes, np.zeros(size, np.uint8))
        for batch in batches:
            for byte, bit in own.places(batch["first"].to_numpy(), batch["second"].to_numpy()):
                np.bitwise_or.at(own.bits, byte, bit)
        for part, at in enumerate(range(0, size, PART_BYTES)):
            if (some := own.bits[at : at + PART_BYTES]).any():
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": pa.array([some.tobytes()], pa.binary())})

    def merged(table: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce([np.frombuffer(x.as_py(), np.uint8) for x in table["bits"]])
        return pa.table({"part": table["part"][:1], "bits": pa.array([bits.tobytes()], pa.binary())})

    row = "part int, bits binary"
    bits = np.zeros(size, np.uint8)
    for r in keys.mapInArrow(positions, row).groupBy("part").applyInArrow(merged, row).toLocalIterator():
        at = r["part"] * PART_BYTES
        bits[at : at + PART_BYTES] = np.frombuffer(r["bits"], np.uint8)
    return BloomLevel(number, hashes, bits)


def _passing(keys: DataFrame, level: BloomLevel) -> DataFrame:
    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(level.passes(batch["first"].to_numpy(), batch["second"].to_numpy())))

    return keys.mapInArrow(passing, "first long, second long")


def build_cascade(listed: DataFrame, universe: DataFrame) -> BloomCascade:
    """A cascade that tells the keys of ``listed`` from all others of ``universe``; both have a column ``key``."""
    held = listed.select("key").distinct()
    first, second = _hashes(F.col("key"))
    hashed = [first.alias("first"), second.alias("second")]
    inside = held.select(*hashed)
    outside = stored(universe.select("key").distinct().join(held, "key", "left_anti").select(*hashed), "other-keys")
    levels: list[BloomLevel] = []
    count, others = inside.count(), outside.count()
    while count:
        levels.append(_level(inside, count, others, len(levels)))
        # What passes becomes what the next level holds.
        inside, outside = _passing(outside, levels[-1]), inside
        count, others = inside.count(), count
    return BloomCascade(levels)


def rule_keys(host: Column, path: Column, depths: list[tuple[int, int]]) -> Column:
    """The keys of a URL at (host labels, path parts) of ``depths``, the longest first."""
    keys = []
    for labels, parts in depths:
        # With one more label or slash than there is, the cut would be the whole text.
        fits = (F.size(F.split(host, r"\.")) >= labels) & (host != "") & (F.size(F.split(path, "/")) > parts)
        keys.append(F.when(fits, F.concat(F.substring_index(host, ".", -labels), F.substring_index(path, "/", parts), F.lit("/"))))
    return F.reverse(F.array_sort(F.transform(F.array_compact(F.array(*keys)), lambda k: F.struct(F.length(k).alias("n"), k.alias("key")))))["key"]


def judge_urls(pages: DataFrame, url: str, rules: dict[str, str], otherwise: str = "allow") -> DataFrame:
    """``row`` (all input columns in one struct), ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` maps ``host/path/`` to ``allow`` or ``block``; its paths end with a
    slash. URLs that no rule fits get ``otherwise``, and so do null URLs and
    those without ``://``, whose host and path are empty.
    """
    if bad := [r for r in rules if not r.endswith("/") or r.startswith("/")]:
        raise ValueError(f"a rule needs a host and a path that ends with a slash: {bad}")
    depths = sorted({(r.split("/")[0].count(".") + 1, r.count("/")) for r in rules})
    parsed = pages.select(F.struct("*").alias("row"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    keyed = parsed.withColumn("keys", rule_keys(F.col("host"), F.col("path"), depths) if depths else F.array().cast("array<string>"))
    universe = stored(keyed.select(F.explode("keys").alias("key")).distinct(), "url-keys")
    spark = pages.sparkSession
    verdicts = sorted(set(rules.values()))
    cascades = [build_cascade(spark.createDataFrame([(r,) for r, v in rules.items() if v == verdict], "key string"), universe) for verdict in verdicts]

    def decide(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for firsts, seconds in batches:
            sizes = np.diff(firsts.offsets.to_numpy())
            first, second = (x.flatten().to_numpy() for x in (firsts, seconds))
            rows = np.repeat(np.arange(len(sizes)), sizes)
            places = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            best, verdict = np.full(len(sizes), len(depths)), np.full(len(sizes), -1)
            for k, cascade in enumerate(cascades):
                hit = np.flatnonzero(cascade.contains(first, second))[::-1]  # the longest key of a row is written last
                own = np.full(len(sizes), len(depths))
                own[rows[hit]] = places[hit]
                better = own < best
                best[better], verdict[better] = own[better], k
            yield pa.StructArray.from_arrays([pa.array(best, pa.int32()), pa.array(verdict, pa.int32())], ["at", "verdict"])

    decide.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    found = F.arrow_udf(decide, "at int, verdict int")(F.transform("keys", lambda k: _hashes(k)[0]), F.transform("keys", lambda k: _hashes(k)[1]))
    names = F.array(*(F.lit(v) for v in [*verdicts, otherwise]))
    return keyed.withColumn("found", found).select(
        "row",
        "host",
        "path",
        F.when(F.col("found.verdict") >= 0, F.get("keys", F.col("found.at"))).alias("rule"),
        F.when(F.col("found.verdict") >= 0, F.get(names, F.col("found.verdict"))).otherwise(F.lit(otherwise)).alias("verdict"),
    )
