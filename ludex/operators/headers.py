"""Header mapping: which delivered column supplies each canonical catalogue column.

Feeds name their columns in many spellings.  A feed's header is split on
commas, each name is trimmed of white space and matched case-sensitively
against the accepted spellings below.  The result is one row per feed with
the 1-based header position of every canonical column (null when no name
matches).  All of it is column expressions over the feed table, so it runs
distributed no matter how many feeds there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted header spellings per canonical catalogue column (exact case, after trimming).
CANONICAL_ALIASES = {
    "Name": ("Name",),
    "ReleaseDate": ("Release date", "release_date", "ReleaseDate"),
    "Price": ("Price", "price"),
    "EstimatedOwners": ("Estimated owners", "Estimated Owners", "owners", "Owners", "EstimatedOwners"),
    "Genres": ("Genres", "genres"),
    "Publisher": ("Publisher", "publisher"),
    "PositiveReviews": ("Positive", "positive", "Positive reviews", "PositiveReviews"),
    "NegativeReviews": ("Negative", "negative", "Negative reviews", "NegativeReviews"),
}
CANONICAL_COLUMNS = tuple(CANONICAL_ALIASES)

# Header names that must all be present before a feed may be repaired as shifted.
SHIFT_PROBE_NAMES = ("AppID", "Name", "Release date")


def header_names(header: Column) -> Column:
    """The header's column names, each trimmed of white space."""
    return F.transform(
        F.split(F.coalesce(header, F.lit("")), ","),
        lambda n: F.regexp_replace(n, r"(?U)^\s+|\s+$", ""),
    )


def _alias_positions(names: Column, aliases) -> Column:
    """All 1-based positions whose name is one of ``aliases``."""
    allowed = F.array(*[F.lit(a) for a in aliases])
    idx = F.sequence(F.lit(1), F.greatest(F.size(names), F.lit(1)))
    return F.filter(idx, lambda i: F.array_contains(allowed, F.try_element_at(names, i)))


def pos_col(canonical: str) -> str:
    return f"pos_{canonical}"


def feed_layouts(feeds: DataFrame, header_col: str = "header") -> DataFrame:
    """Add per-feed header positions.

    Adds ``names`` (trimmed header names), ``pos_<Canonical>`` for the eight
    canonical columns, ``mapped_<Canonical>`` (all matching positions, to
    detect two names feeding one column), ``probe_ok`` (the header carries
    every shift-probe name) and the probe positions ``pos_AppID``,
    ``pos_NameHeader`` and ``pos_ReleaseHeader``.
    """
    names = header_names(F.col(header_col))
    out = feeds.withColumn("names", names)
    cols = {}
    for canon, aliases in CANONICAL_ALIASES.items():
        matches = _alias_positions(F.col("names"), aliases)
        cols[f"mapped_{canon}"] = matches
        cols[pos_col(canon)] = F.try_element_at(matches, F.lit(1))
    out = out.withColumns(cols)
    probe = {
        "pos_AppID": "AppID",
        "pos_NameHeader": "Name",
        "pos_ReleaseHeader": "Release date",
    }
    out = out.withColumns(
        {k: F.when(F.array_position("names", v) > 0, F.array_position("names", v).cast("int")) for k, v in probe.items()}
    )
    return out.withColumn(
        "probe_ok",
        F.col("pos_AppID").isNotNull() & F.col("pos_NameHeader").isNotNull() & F.col("pos_ReleaseHeader").isNotNull(),
    )


def ambiguous_feeds(layouts: DataFrame) -> DataFrame:
    """Feeds where two header names map to one canonical column."""
    return layouts.where(_ambiguous(layouts))


def _ambiguous(layouts: DataFrame):
    cond = F.lit(False)
    for canon in CANONICAL_COLUMNS:
        cond = cond | (F.size(f"mapped_{canon}") > 1)
    return cond


def check_layouts(layouts: DataFrame) -> int:
    """Count the feeds and fail, naming feeds, if a header maps two names to one column.

    One small job over the feed table answers both questions.
    """
    bad = _ambiguous(layouts)
    row = layouts.agg(
        F.count(F.lit(1)).alias("feeds"),
        F.count_if(bad).alias("bad"),
        F.min(F.when(bad, F.col("feed_id"))).alias("first_bad"),
        F.max(F.when(bad, F.col("feed_id"))).alias("last_bad"),
    ).collect()[0]
    if row["bad"]:
        raise ValueError(
            f"two header names map to one catalogue column in {row['bad']} feed(s), "
            f"feed_id {row['first_bad']} to {row['last_bad']}"
        )
    return int(row["feeds"])


def require_unambiguous(layouts: DataFrame) -> None:
    """Fail, naming feeds, if any header maps two names to one column."""
    check_layouts(layouts)


def header_mapping_report(layouts: DataFrame) -> DataFrame:
    """One row per feed and canonical column: the header name that supplies it."""
    entries = F.array(
        *[
            F.struct(
                F.lit(canon).alias("canonical"),
                F.col(pos_col(canon)).cast("int").alias("position"),
            )
            for canon in CANONICAL_COLUMNS
        ]
    )
    exploded = layouts.select("feed_id", "source", "names", F.inline(entries))
    return exploded.select(
        "feed_id",
        "canonical",
        "source",
        F.when(F.col("position").isNotNull(), F.try_element_at("names", F.col("position"))).alias("source_name"),
        "position",
    )
