"""Game identity: titles that are one game under several spellings or app ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.components import connected_components


def match_key(name: F.Column) -> F.Column:
    """Title lower-cased by Unicode rules with everything but letters and digits removed."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", "")


def near_duplicate_titles(clean: DataFrame) -> DataFrame:
    """Groups of distinct titles that differ only in case, spacing or punctuation."""
    keyed = clean.select("Name", match_key(F.col("Name")).alias("match_key")).where(F.col("match_key") != "")
    groups = keyed.groupBy("match_key").agg(
        F.array_sort(F.collect_set("Name")).alias("names"), F.count_distinct("Name").alias("name_count")
    )
    return groups.where(F.col("name_count") >= 2).select("match_key", "names", F.col("name_count").cast("long"))


def resolve_game_identity(listings: DataFrame) -> DataFrame:
    """Connected components of titles linked through shared app ids.

    An app id links all its titles to the smallest of them, so only titles are
    left to connect.
    """
    app = F.regexp_replace(F.coalesce(F.col("app_id"), F.lit("")), r"(?U)^\s+|\s+$", "")
    edges = listings.select("Name", app.alias("app")).where(F.col("app").rlike(r"^[0-9]+$")).distinct()
    edges = edges.join(edges.groupBy("app").agg(F.min("Name").alias("first")), "app")
    components, _ = connected_components(edges.select("Name", "first"))
    titles = listings.select("Name").distinct().join(components.select(F.col("id").alias("Name"), "component"), "Name", "left")
    titles = titles.select("Name", F.coalesce("component", "Name").alias("game_key"))
    sizes = titles.groupBy("game_key").agg(F.count("*").alias("names"))
    apps = edges.join(titles, "Name").groupBy("game_key").agg(F.count_distinct("app").alias("app_ids"))
    return titles.join(sizes, "game_key").join(apps, "game_key", "left").select(
        "Name", "game_key", "names", F.coalesce("app_ids", F.lit(0)).cast("long").alias("app_ids")
    )
