"""Release-date parsing and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Release-date layouts accepted by the catalogue, tried in this order; the
# first one that parses the whole text to a valid calendar date wins.  A
# missing day or month becomes 1.
RELEASE_DATE_FORMATS = (
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "d MMM, yyyy",
    "d MMM yyyy",
    "MMM yyyy",
    "MMMM yyyy",
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "M/d/yyyy",
    "d/M/yyyy",
    "yyyy",
)

# Seasons by calendar month.
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}
SEASON_ORDER = ("Winter", "Spring", "Summer", "Fall")

# Month abbreviations, January first.
MONTH_LABELS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# A cheap shape test per layout.  Each is a necessary condition for the
# layout to parse, so the (exception-driven, slow) parser only runs on text
# that has the right shape.
_LETTERS = r"\p{L}"
_LAYOUT_SHAPES = {
    "MMM d, yyyy": rf"^{_LETTERS}{{3}} \d{{1,2}}, \d{{4}}$",
    "MMMM d, yyyy": rf"^{_LETTERS}{{3,}} \d{{1,2}}, \d{{4}}$",
    "d MMM, yyyy": rf"^\d{{1,2}} {_LETTERS}{{3}}, \d{{4}}$",
    "d MMM yyyy": rf"^\d{{1,2}} {_LETTERS}{{3}} \d{{4}}$",
    "MMM yyyy": rf"^{_LETTERS}{{3}} \d{{4}}$",
    "MMMM yyyy": rf"^{_LETTERS}{{3,}} \d{{4}}$",
    "yyyy-MM-dd": r"^\d{4}-\d{1,2}-\d{1,2}$",
    "yyyy-MM-dd HH:mm:ss": r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$",
    "M/d/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "d/M/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "yyyy": r"^\d{4}$",
}


def _attempt(text: Column, fmt: str) -> Column:
    shape = _LAYOUT_SHAPES.get(fmt)
    parsed = F.try_to_date(text, fmt)
    return parsed if shape is None else F.when(text.rlike(shape), parsed)


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_release_date(text: Column | str, formats=RELEASE_DATE_FORMATS) -> Column:
    """Parse normalised release-date text with the first matching layout; else null.

    ``text`` is a column or a column name; given a name, the whole parse is
    built as one SQL expression (one call into the JVM).
    """
    if isinstance(text, str):
        ref = f"`{text}`"
        parts = []
        for fmt in formats:
            attempt = f"try_to_date({ref}, {_sql_string(fmt)})"
            shape = _LAYOUT_SHAPES.get(fmt)
            parts.append(attempt if shape is None else f"CASE WHEN {ref} RLIKE {_sql_string(shape)} THEN {attempt} END")
        return F.expr("coalesce(" + ", ".join(parts) + ")")
    return F.coalesce(*[_attempt(text, fmt) for fmt in formats])


def release_date_format(text: Column, formats=RELEASE_DATE_FORMATS) -> Column:
    """Name of the first layout that parses the text: ``blank``, a layout, or ``unparsed``."""
    outcome = F.lit("unparsed")
    for fmt in reversed(formats):
        outcome = F.when(_attempt(text, fmt).isNotNull(), F.lit(fmt)).otherwise(outcome)
    return F.when(text == "", F.lit("blank")).otherwise(outcome)


def release_season(month: Column) -> Column:
    """Season of a calendar month; null stays null."""
    expr = None
    for season, months in SEASON_MONTHS.items():
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(season)) if expr is None else expr.when(cond, F.lit(season))
    return expr


def season_rank(season: Column) -> Column:
    """Position of a season label in Winter, Spring, Summer, Fall; others sort last."""
    pos = F.array_position(F.array(*[F.lit(s) for s in SEASON_ORDER]), season)
    return F.when(pos > 0, pos).otherwise(F.lit(999))


def month_label(month: Column) -> Column:
    """``Jan`` ... ``Dec`` for 1-12, any other number as text."""
    labels = F.array(*[F.lit(m) for m in MONTH_LABELS])
    return F.coalesce(
        F.when(month.between(1, 12), F.try_element_at(labels, month.cast("int"))),
        month.cast("string"),
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
