"""Column expressions that turn raw text fields into typed values."""

from candela.functions.parse import (
    PRICE_TYPE,
    VOLUME_TYPE,
    calendar_parts,
    day_first_date,
    exact_mean,
    locale_decimal,
    lenient_timestamp,
    strip_affixes,
    text_decimal,
    text_int_at,
)

__all__ = [
    "PRICE_TYPE",
    "VOLUME_TYPE",
    "calendar_parts",
    "day_first_date",
    "exact_mean",
    "locale_decimal",
    "lenient_timestamp",
    "strip_affixes",
    "text_decimal",
    "text_int_at",
]
