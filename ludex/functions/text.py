"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's (?U)\s covers the no-break space and the other
# Unicode spaces) plus the four ASCII information separators, which Python's
# str.isspace also treats as white space.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"


def blank_to_empty(c: Column) -> Column:
    """Null becomes the empty string: a missing field and an empty one mean the same."""
    return F.coalesce(c, F.lit(""))


def normalize_text(c: Column) -> Column:
    """Collapse every run of white space to one space and trim both ends.

    Null input is treated as empty text, so the result is never null.
    """
    collapsed = F.regexp_replace(blank_to_empty(c), WHITESPACE_RUN, " ")
    return F.trim(collapsed)


def fill_unknown(c: Column, label: str = "Unknown") -> Column:
    """Replace an empty (already normalised) category value with ``label``."""
    return F.when(c == "", F.lit(label)).otherwise(c)
