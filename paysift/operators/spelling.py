"""Names that are one typing error away from a far more common one.

Two names are close if one becomes the other by adding, dropping or replacing
one character, or by swapping two neighbours. Each name lists keys such that
close names share one: what is left without its i-th character, and itself with
the i-th and the next character in order. So the best partner of every name is
found by one ordered pass over equal keys, and no pairs are built. A name of n
characters has about 4 n keys, kept as 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key(kind: str, place: Column, text: Column, gives: bool, takes: bool) -> Column:
    return F.struct(F.xxhash64(F.lit(kind), place, text).alias("key"), F.lit(gives).alias("gives"), F.lit(takes).alias("takes"))


def _keys(name: Column) -> Column:
    """Keys of a name; under a key, names that take look for a partner among those that give."""
    none = F.lit(0)
    places = F.sequence(F.lit(1), F.length(name))

    def without(i: Column) -> Column:
        return F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1))

    def in_order(i: Column) -> Column:
        one, next_one = F.substr(name, i, F.lit(1)), F.substr(name, i + 1, F.lit(1))
        return F.concat(F.substr(name, F.lit(1), i - 1), F.least(one, next_one), F.greatest(one, next_one), F.substr(name, i + 2))

    return F.concat(
        F.transform(places, lambda i: _key("replaced", i, without(i), True, True)),
        F.transform(places, lambda i: _key("swapped", i, in_order(i), True, True)),
        # A name and those with one more character look for each other, but the longer ones not among themselves.
        F.transform(places, lambda i: _key("longer", none, without(i), True, False)),
        F.transform(places, lambda i: _key("shorter", none, without(i), False, True)),
        F.array(_key("longer", none, name, False, True), _key("shorter", none, name, True, False)),
    )


def likely_spellings(counts: DataFrame, within: str, name: str, count: str, times: int = 10) -> DataFrame:
    """``within, name, count, likely, likely_count`` for names with a close one that is at least ``times`` as common.

    ``counts`` has one row for each name within its group. ``likely`` is the most
    common of such names, the first in binary order if several are. Empty names
    are left out.
    """
    rows = counts.where(F.length(name) > 0).select(within, name, count, F.explode(_keys(F.col(name))).alias("k"))
    best = F.min(F.when(F.col("k.gives"), F.struct((-F.col(count)).alias("less"), F.col(name).alias("likely")))).over(Window.partitionBy(within, "k.key"))
    found = rows.select(within, name, count, "k.takes", best.alias("best")).where(F.col("takes") & (-F.col("best.less") >= times * F.col(count)))
    likely = found.groupBy(within, name, count).agg(F.min("best").alias("best"))
    return likely.select(within, name, count, F.col("best.likely").alias("likely"), (-F.col("best.less")).alias("likely_count"))
