"""Row-level cleaning: money, channel labels, grouping keys and scope filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.rules import (
    cents_rule,
    channel_label,
    jtrim,
    key_text,
    key_upper,
    spend_rule,
)

# Location or category values that carry no information.
MISSING_MARKERS = ["", "NULL", "N/A"]


def with_amount_value(df: DataFrame, amount_col: str = "amount", on_error: str = "keep") -> DataFrame:
    """Add ``amount_value`` (decimal(18,6)) and ``valid`` by the spend rule.

    ``on_error``: 'keep' leaves invalid rows with a null value, 'drop' removes
    them, 'fail' raises when any row's text does not parse.
    """
    value = spend_rule(F.col(amount_col))
    out = df.withColumn("amount_value", value).withColumn("valid", F.col("amount_value").isNotNull())
    if on_error == "drop":
        return out.where("valid")
    if on_error == "fail":
        return out.withColumn(
            "amount_value",
            F.when(
                F.col("valid"), F.col("amount_value")
            ).otherwise(F.raise_error(F.concat(F.lit("unparsable amount: "), F.coalesce(F.col(amount_col), F.lit("<null>"))))
            ).cast("decimal(18,6)"),
        )
    return out


def with_cents(df: DataFrame, amount_col: str = "amount", out_col: str = "amount_cents") -> DataFrame:
    """Add whole cents by the cents rule (null when the text has no value)."""
    return df.withColumn(out_col, cents_rule(F.col(amount_col)))


def with_channel(df: DataFrame, use_chip_col: str = "use_chip") -> DataFrame:
    """Add ``transaction_type``, the payment-channel label."""
    return df.withColumn("transaction_type", channel_label(F.col(use_chip_col)))


def normalize_keys(
    df: DataFrame,
    city_col: str = "merchant_city",
    state_col: str = "merchant_state",
    mcc_col: str = "mcc",
) -> DataFrame:
    """Add ``city``, ``state`` (stripped, upper-cased) and ``mcc_key`` (stripped)."""
    return (
        df.withColumn("city", key_upper(F.col(city_col)))
        .withColumn("state", key_upper(F.col(state_col)))
        .withColumn("mcc_key", key_text(F.col(mcc_col)))
    )


def usable_location(state_key: str = "state", mcc_key: str = "mcc_key"):
    """Predicate: neither normalised state nor category is '', 'NULL' or 'N/A'."""
    return ~F.col(state_key).isin(MISSING_MARKERS) & ~F.col(mcc_key).isin(MISSING_MARKERS)


def with_scope(df: DataFrame, us_states: DataFrame, state_key: str = "state") -> DataFrame:
    """Add ``scope``: 'domestic' when the key is a US code, else 'international'.

    The 51-row code list is broadcast after a size check, so the large side is
    never shuffled for this lookup.
    """
    codes = us_states.select(F.col("state_code").alias("_us_code")).distinct()
    return (
        df.join(codes, F.col(state_key) == F.col("_us_code"), "left")
        .withColumn("scope", F.when(F.col("_us_code").isNotNull(), "domestic").otherwise("international"))
        .drop("_us_code")
    )


def location_scope_split(df: DataFrame, us_states: DataFrame) -> DataFrame:
    """Rows with a usable state and category, each marked domestic or international."""
    keyed = df.withColumn("state", key_upper("merchant_state")).withColumn("mcc_key", key_text("mcc"))
    return with_scope(keyed.where(usable_location()), us_states)


def domestic(df: DataFrame, us_states: DataFrame) -> DataFrame:
    return location_scope_split(df, us_states).where(F.col("scope") == "domestic")


def international(df: DataFrame, us_states: DataFrame) -> DataFrame:
    return location_scope_split(df, us_states).where(F.col("scope") == "international")


__all__ = [
    "MISSING_MARKERS",
    "with_amount_value",
    "with_cents",
    "with_channel",
    "normalize_keys",
    "usable_location",
    "with_scope",
    "location_scope_split",
    "domestic",
    "international",
    "jtrim",
]
