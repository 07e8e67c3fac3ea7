"""Multi-valued and flag attributes: genre lists, yes/no flags, owner ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def genre_tokens(genres: Column, drop_unknown: bool) -> Column:
    """Split a comma-separated genre list into trimmed labels.

    Empty labels are dropped.  With ``drop_unknown`` the label ``unknown`` in
    any letter case is dropped as well.  Repeated labels are kept, so a game
    that lists a genre twice counts twice.
    """
    tokens = F.transform(
        F.split(F.coalesce(genres, F.lit("")), ","),
        lambda t: F.regexp_replace(t, r"(?U)^\s+|\s+$", ""),
    )
    if drop_unknown:
        return F.filter(tokens, lambda t: (t != "") & (F.lower(t) != "unknown"))
    return F.filter(tokens, lambda t: t != "")


def normalize_flag(c: Column, trim: bool = True) -> Column:
    """Read a yes/no text flag: ``true``, ``1`` or ``yes`` in any case are true, anything else false."""
    text = F.lower(c.cast("string"))
    if trim:
        text = F.trim(text)
    return F.coalesce(text.isin("true", "1", "yes"), F.lit(False))


# Owner range text such as "20000 - 50000".
OWNER_RANGE = r"^\s*(\d+)\s*-\s*(\d+)\s*$"


def owner_bounds(owners: Column) -> Column:
    """Struct(low, high) of an ``A - B`` owner range; both null for anything else."""
    text = F.coalesce(owners, F.lit(""))
    ok = text.rlike(OWNER_RANGE)
    low = F.when(ok, F.regexp_extract(text, OWNER_RANGE, 1).try_cast("long"))
    high = F.when(ok, F.regexp_extract(text, OWNER_RANGE, 2).try_cast("long"))
    return F.struct(low.alias("low"), high.alias("high"))
