"""Price tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price tier labels, cheapest first.
PRICE_BANDS = ("Free", "Cheap (<$10)", "Mid ($10-$29.99)", "Premium ($30+)")


def price_band(price: Column) -> Column:
    """Tier of an unrounded price: <= 0 Free, < 10 Cheap, < 30 Mid, else Premium.

    A missing price is ``Unknown``.
    """
    return (
        F.when(price.isNull(), F.lit("Unknown"))
        .when(price <= 0, F.lit(PRICE_BANDS[0]))
        .when(price < 10, F.lit(PRICE_BANDS[1]))
        .when(price < 30, F.lit(PRICE_BANDS[2]))
        .otherwise(F.lit(PRICE_BANDS[3]))
    )
