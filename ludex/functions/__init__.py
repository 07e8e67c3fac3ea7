"""Column expressions used by every cleaning step, mart and query.

Each function maps Spark ``Column`` objects to a ``Column`` built only from
built-in Spark SQL expressions, so the work stays inside whole-stage code
generation and never crosses into Python.
"""

from ludex.functions.text import normalize_text, fill_unknown, blank_to_empty
from ludex.functions.numbers import (
    coerce_double,
    coerce_count,
    clean_price,
    flag_free,
    review_ratio,
    round_half_even,
    exact_mean,
    is_number_text,
)
from ludex.functions.dates import (
    RELEASE_DATE_FORMATS,
    parse_release_date,
    release_date_format,
    release_season,
    month_label,
    utc_date,
)
from ludex.functions.bands import price_band, PRICE_BANDS
from ludex.functions.genres import genre_tokens, normalize_flag, owner_bounds

__all__ = [
    "normalize_text",
    "fill_unknown",
    "blank_to_empty",
    "coerce_double",
    "coerce_count",
    "clean_price",
    "flag_free",
    "review_ratio",
    "round_half_even",
    "exact_mean",
    "is_number_text",
    "RELEASE_DATE_FORMATS",
    "parse_release_date",
    "release_date_format",
    "release_season",
    "month_label",
    "utc_date",
    "price_band",
    "PRICE_BANDS",
    "genre_tokens",
    "normalize_flag",
    "owner_bounds",
]
