"""Column expressions for the cleaning rules of the payment feed.

Every rule is a plain ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation and never leaves the JVM.

Rules:
    jtrim         strip leading/trailing characters up to U+0020 (tabs, CR, NUL ...)
    spend_rule    money text -> decimal(18,6), the parse used by the spend reports
    cents_rule    money text -> whole cents (bigint), rounded half-up per row
    channel_label use_chip text -> payment channel label
    key_upper     the city/state grouping key (stripped, upper-cased, null -> '')
    key_text      the category key (stripped, case kept, null -> '')
    description_rule   category code -> description with 'Unknown' / 'MCC-' fallbacks
    utc_*         calendar parts of a timestamp in UTC, whatever the session time zone
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020: what Java's String.trim() strips.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# An optionally signed decimal number with optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jtrim(c: Column | str) -> Column:
    """Strip characters up to U+0020 from both ends (Spark's ``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def is_blank(c: Column | str) -> Column:
    """True for a non-null text made only of characters up to U+0020."""
    c = _col(c)
    return c.isNotNull() & (jtrim(c) == "")


def has_visible_text(c: Column | str) -> Column:
    """True when the text is non-null and holds a character above U+0020."""
    c = _col(c)
    return F.coalesce(jtrim(c) != "", F.lit(False))


def spend_rule(amount: Column | str) -> Column:
    """Money text to ``decimal(18,6)``: drop every '$', strip, parse exactly.

    Anything that is not a plain signed decimal (commas, parentheses, NaN,
    Infinity, junk) or whose size reaches 10^12 gives null.
    """
    t = jtrim(F.replace(_col(amount), F.lit("$"), F.lit("")))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(18,6)"))


def cents_rule(amount: Column | str) -> Column:
    """Money text to whole cents: strip, delete '"', '$', ' ' and ',', round half-up.

    Out-of-range values (beyond 64-bit cents) and junk give null.
    """
    t = F.translate(jtrim(_col(amount)), '"$ ,', "")
    dollars = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(20,2)"))
    return (dollars * F.lit(100)).try_cast("bigint")


def title_words(c: Column) -> Column:
    """Lower-case, collapse whitespace runs, drop trailing space, capitalise words."""
    collapsed = F.regexp_replace(F.lower(c), r"\s+", " ")
    return F.initcap(F.rtrim(collapsed))


CHIP_FLAGS = ["Y", "YES", "TRUE", "1"]
SWIPE_FLAGS = ["N", "NO", "FALSE", "0"]
UNKNOWN_FLAGS = ["NULL", "N/A", ""]


def channel_label(use_chip: Column | str) -> Column:
    """Payment channel label of a raw ``use_chip`` value (first matching rule wins)."""
    raw = _col(use_chip)
    u = F.upper(F.replace(jtrim(raw), F.lit('"'), F.lit("")))
    return (
        F.when(raw.isNull() | (jtrim(raw) == ""), F.lit("Unknown Transaction"))
        .when(u.contains("TRANSACTION"), title_words(u))
        .when(u.isin(CHIP_FLAGS), F.lit("Chip Transaction"))
        .when(u.isin(SWIPE_FLAGS), F.lit("Swipe Transaction"))
        .when(u == "ONLINE", F.lit("Online Transaction"))
        .when(u == "CONTACTLESS", F.lit("Contactless Transaction"))
        .when(u.isin(UNKNOWN_FLAGS), F.lit("Unknown Transaction"))
        .otherwise(title_words(F.concat(u, F.lit(" Transaction"))))
    )


def key_upper(c: Column | str) -> Column:
    """City/state grouping key: stripped, upper-cased (full Unicode), null -> ''."""
    return F.upper(jtrim(F.coalesce(_col(c), F.lit(""))))


def key_text(c: Column | str) -> Column:
    """Category grouping key: stripped with case kept, null -> ''."""
    return jtrim(F.coalesce(_col(c), F.lit("")))


def description_rule(raw: Column | str, known_description: Column | str) -> Column:
    """Description of a category code.

    ``raw`` is the code as given and ``known_description`` the dictionary match
    of its stripped form (null when unknown). Null or blank codes are 'Unknown';
    unknown codes read 'MCC-' followed by the code as given.
    """
    raw = _col(raw)
    known = _col(known_description)
    return (
        F.when(raw.isNull() | (jtrim(raw) == ""), F.lit("Unknown"))
        .when(known.isNotNull(), known)
        .otherwise(F.concat(F.lit("MCC-"), raw))
    )


def _utc_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def utc_instant(text: str) -> Column:
    """A literal 'yyyy-MM-dd HH:mm:ss' read as a UTC instant, whatever the session time zone."""
    return F.to_timestamp(F.lit(text + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_utc_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the timestamp's UTC month."""
    return F.trunc(utc_day(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23)."""
    return F.pmod(F.floor(_utc_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour."""
    micros = _utc_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))
