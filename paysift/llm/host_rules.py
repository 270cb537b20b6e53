"""Text quality rules with verdicts on whole hosts, in built-in functions only.

Each text gets counts of its words, symbols and repetitions. It fails if it has
under ten words, or if over a fifth of them stand in five-word windows that the
text holds more than once. Failures are then counted by host. A host's failure
rate is drawn towards that of all hosts by a beta prior, whose strength comes
from how much the rates of hosts differ; the texts of hosts whose drawn-in rate
is above ``HOST_LIMIT`` are rejected as well. Where most texts of all hosts fail,
that alone says nothing about a host: its odds of failure must also be
``HOST_ODDS`` times the overall odds.

Words are runs of characters other than ASCII white space. A null text has
none and fails. Rows without a host count as one host of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.tables import stored

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
#: Share of failing texts, after shrinkage, above which a whole host is rejected.
HOST_LIMIT = 0.6
#: Odds of failure of a rejected host, at least, as a multiple of those of all texts.
HOST_ODDS = 1.5
_SPACE = " \t\n\x0b\x0c\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows (given as hashes) that come more than once."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def covered(row: Column) -> Column:
        twin = lambda h, i, step: F.coalesce(F.get(row, i + step)["hash"] == h["hash"], F.lit(False))
        at = F.sort_array(F.transform(F.filter(row, lambda h, i: twin(h, i, -1) | twin(h, i, 1)), lambda h: h["at"]))
        gaps = F.transform(F.array(at), lambda p: F.transform(p, lambda x, i: F.least(F.lit(WINDOW), x - F.coalesce(F.get(p, i - 1), x - WINDOW))))[0]
        return F.aggregate(gaps, F.lit(0), lambda total, x: total + x)

    # A one-element array stands for a variable: what is inside is computed once.
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(F.transform(F.array(placed), covered)[0])


def count_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all input columns in one struct), the columns of ``COUNTS`` and ``base_failed``."""
    value = F.coalesce(F.col(text), F.lit(""))
    words = docs.select(
        F.struct("*").alias("row"),
        F.array_remove(F.split(value, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split(value, "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "").alias("lines"),
        F.regexp_count(value, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    hashed = words.select(
        "row",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    starts = F.sequence(F.lit(0), F.size("hashes") - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW))))
    whole = hashed.withColumn("windows", F.when(F.size("hashes") >= WINDOW, windows).otherwise(F.array().cast("array<bigint>")))
    counted = whole.withColumn("n_repeat_words", _repeated_words(F.col("windows")).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counted.select("row", *COUNTS, failed.alias("base_failed"))


def host_rates(counted: DataFrame, host: Column) -> DataFrame:
    """Per host: texts, failures, the failure rate after shrinkage, and the limit above which it is rejected.

    The prior is fitted by moments: ``strength`` is how many texts the overall
    rate is worth, small if hosts differ much and large if they are alike.
    """
    hosts = counted.groupBy(host.alias("host")).agg(F.count(F.lit(1)).alias("texts"), F.sum(F.col("base_failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("texts")
    mean = F.sum("failures") / F.sum("texts")
    overall = hosts.agg(mean.alias("mean"), F.count(F.lit(1)).alias("hosts"), F.sum("texts").alias("all_texts"), F.sum(F.pow("texts", F.lit(2))).alias("squares"), F.sum(F.col("texts") * rate * rate).alias("rate_squares"))
    m = F.col("mean")
    noise = m * (1 - m)
    between = (F.col("rate_squares") - F.col("all_texts") * m * m - (F.col("hosts") - 1) * noise) / F.nullif(F.col("all_texts") - F.col("squares") / F.col("all_texts"), F.lit(0.0))
    strength = F.when((between > 0) & (noise > between), noise / between - 1).when(between > 0, F.lit(0.0)).otherwise(F.lit(1e6))
    prior = overall.select(m, F.coalesce(strength, F.lit(1e6)).alias("strength")).first()
    if prior is None or prior["mean"] is None:
        return hosts.withColumns({"rate": F.lit(0.0), "limit": F.lit(HOST_LIMIT)})
    a, k = prior["mean"] * prior["strength"], prior["strength"]
    apart = HOST_ODDS * prior["mean"] / (1 + (HOST_ODDS - 1) * prior["mean"])
    return hosts.withColumns({"rate": (F.col("failures") + F.lit(a)) / (F.col("texts") + F.lit(k)), "limit": F.lit(max(HOST_LIMIT, apart))})


def judge(docs: DataFrame, host: str, text: str = "text", carried: list[str] | None = None) -> DataFrame:
    """``row`` (the input columns named by ``carried``, all by default), counts, ``base_failed`` and ``kept``.

    The counts are stored before hosts are judged, so that texts are read once.
    """
    counted = count_text(docs, text)
    columns = docs.columns if carried is None else carried
    narrow = counted.select(
        F.struct(*(F.col("row")[c].alias(c) for c in columns)).alias("row"),
        F.col("row")[host].cast("string").alias("host"),
        *COUNTS,
        "base_failed",
    )
    table = stored(narrow, "counts")
    rejected = host_rates(table, F.col("host")).where(F.col("rate") > F.col("limit")).select(F.col("host").alias("bad_host"), F.lit(True).alias("rejected"))
    judged = table.join(rejected, F.col("host").eqNullSafe(F.col("bad_host")), "left")
    kept = ~F.col("base_failed") & F.col("rejected").isNull()
    return judged.select("row", *COUNTS, "base_failed", kept.alias("kept"))
