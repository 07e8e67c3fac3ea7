"""Numeric parsing, price cleaning, review metrics and output rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludex.functions.text import blank_to_empty

# A plain decimal number with optional sign, fraction and exponent, padded by
# white space.  Anything else (``n/a``, ``1,234``, ``NaN``, ``0x1p3``, ``1d``)
# is not a number.
NUMBER_TEXT = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def is_number_text(c: Column) -> Column:
    """True when the text is a plain decimal number (see ``NUMBER_TEXT``)."""
    return blank_to_empty(c).rlike(NUMBER_TEXT)


def coerce_double(c: Column) -> Column:
    """Parse text as a finite double; anything that is not a number becomes null."""
    number = F.regexp_extract(blank_to_empty(c), NUMBER_TEXT, 1)
    value = F.when(number != "", number).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def coerce_count(c: Column) -> Column:
    """Parse a review count: a number truncated toward zero, otherwise 0.

    Thousands separators are not accepted (``1,234`` gives 0) and negative
    counts are kept as they are.
    """
    return F.coalesce(coerce_double(c).try_cast("long"), F.lit(0).cast("long"))


def clean_price(c: Column) -> Column:
    """Turn listed price text into a number.

    In order: trim white space, delete ``$``, read ``Free to Play`` and then
    ``Free`` as ``0``, delete thousands commas, parse.  The replacements are
    literal and case-sensitive, so ``free`` or ``Free To Play`` stay
    unparseable and give null.
    """
    s = F.regexp_replace(blank_to_empty(c), r"(?U)^\s+|\s+$", "")
    s = F.replace(s, F.lit("$"), F.lit(""))
    s = F.replace(s, F.lit("Free to Play"), F.lit("0"))
    s = F.replace(s, F.lit("Free"), F.lit("0"))
    s = F.replace(s, F.lit(","), F.lit(""))
    return coerce_double(s)


def flag_free(price: Column) -> Column:
    """A game is free when its price is 0 or missing."""
    return F.coalesce(price, F.lit(0.0)) == 0


def review_ratio(positive: Column, total: Column) -> Column:
    """Positive share of all reviews; null when there are no reviews."""
    return F.try_divide(positive.cast("double"), F.when(total != 0, total).cast("double"))


def round_half_even(c: Column, places: int) -> Column:
    """Round to ``places`` decimals: scale by 10^places, round half to even, unscale."""
    # An integer factor keeps a decimal input exact until the rounding step.
    factor = 10**places
    return F.rint(c * F.lit(factor)) / F.lit(float(factor))


def exact_mean(c: Column, scale: int = 9, places: int | None = None) -> Column:
    """Mean computed with an exact decimal sum, as a double.

    Prices are decimal text, so a decimal sum avoids the last-digit drift of a
    floating point sum that would otherwise flip a rounding tie.  With
    ``places`` the mean is rounded half to even while it is still a decimal.
    A group holding a value too large for the decimal (beyond 10^(38-scale))
    falls back to a floating point mean, so no value is ever left out.
    """
    dec = f"decimal(38,{scale})"
    result = f"decimal(38,{min(scale + 4, 38)})"
    as_dec = c.try_cast(dec)
    fits = F.count(c) == F.count(as_dec)
    output = lambda mean: mean.cast("double") if places is None else round_half_even(mean, places)
    return F.when(fits, output(F.avg(as_dec).cast(result))).otherwise(output(F.avg(c.cast("double"))))
