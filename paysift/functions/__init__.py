"""Column-level rules shared by every job."""

from paysift.functions.rules import (
    cents_rule,
    channel_label,
    description_rule,
    has_visible_text,
    is_blank,
    jtrim,
    key_text,
    key_upper,
    spend_rule,
    title_words,
    utc_day,
    utc_hour,
    utc_hour_start,
    utc_instant,
    utc_month,
)

__all__ = [
    "cents_rule",
    "channel_label",
    "description_rule",
    "has_visible_text",
    "is_blank",
    "jtrim",
    "key_text",
    "key_upper",
    "spend_rule",
    "title_words",
    "utc_day",
    "utc_hour",
    "utc_hour_start",
    "utc_instant",
    "utc_month",
]
