"""Days on which the level of a daily series changes lastingly, by cumulative sums."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A change this strong arises by chance in one of twenty series without any.
LEAST_STRENGTH = 1.36
#: Shorter series can't hold a change of that strength: it is at most half the root of their length.
LEAST_DAYS = math.ceil((2 * LEAST_STRENGTH) ** 2)


def level_shifts(series: np.ndarray) -> list[tuple[int, float, float, float]]:
    """``(place, mean before, mean after, strength)`` of each change in a series of whole numbers.

    The series is cut where the sum of its distances from the mean goes furthest,
    and both parts are searched in the same way. Sums are exact.
    """
    if len(series) * sum(map(abs, series[series != 0].tolist())) >= 1 << 61:
        series = series.astype(object)  # Python's numbers have no upper limit
    found, open_parts = [], [(0, len(series))]
    while open_parts:
        a, b = open_parts.pop()
        part, n = series[a:b], b - a
        if n < LEAST_DAYS:
            continue
        sums = np.cumsum(part)
        total = int(sums[-1])
        spread = n * sum(v * v for v in part[part != 0].tolist()) - total * total
        away = np.abs(n * sums - np.arange(1, n + 1, dtype=part.dtype) * total)
        at = int(np.argmax(away))
        strength = int(away[at]) / math.sqrt(spread * n) if spread else 0.0
        if strength > LEAST_STRENGTH:
            before = int(sums[at])
            found.append((a + at + 1, before / (at + 1), (total - before) / (n - at - 1), strength))
            open_parts += [(a, a + at + 1), (a + at + 1, b)]
    return sorted(found)


def shifts_by_key(daily: DataFrame, key: str) -> DataFrame:
    """``key, shift_day, before, after, strength`` from ``daily`` (key, day, value), with one row for each key and day.

    Days without a row between a key's first and last count as 0. A key's series
    is as long as the calendar at most, so it fits into one row.
    """
    day = F.datediff("day", F.lit("1970-01-01").cast("date"))
    series = daily.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(day.alias("day"), "value"))).alias("s"))
    # One day that differs from all others is no change of level.
    long_enough = series.where((F.size("s") > 1) & (F.element_at("s", -1)["day"] - F.col("s")[0]["day"] >= LEAST_DAYS - 1))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for k, days, values in zip(batch[key], batch["days"], batch["values"], strict=True):
                full = np.zeros(days[-1] - days[0] + 1, np.int64)
                full[days - days[0]] = values
                out += [(k, int(days[0]) + at, *rest) for at, *rest in level_shifts(full)]
            yield pd.DataFrame(out, columns=[key, "at", "before", "after", "strength"])

    kind = daily.schema[key].dataType.simpleString()
    found = long_enough.select(key, F.col("s.day").alias("days"), F.col("s.value").alias("values")).mapInPandas(search, f"{key} {kind}, at int, before double, after double, strength double")
    return found.select(key, F.date_add(F.lit("1970-01-01").cast("date"), F.col("at")).alias("shift_day"), "before", "after", "strength")
