"""Game identity against union-find; estimates against exact answers."""

from __future__ import annotations

import math
import os

from ludex import jobs
from ludex.plans.marts import valid_price


def test_identity_matches_union_find(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    listings = jobs.listings_plan(spark, tables_dir).select("Name", "app_id").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    names = set()
    for r in listings:
        names.add(r["Name"])
        find(("n", r["Name"]))
        app = (r["app_id"] or "").strip()
        if app.isdigit() and app.isascii():
            a, b = find(("n", r["Name"])), find(("a", app))
            if a != b:
                parent[a] = b
    groups = {}
    for n in names:
        groups.setdefault(find(("n", n)), []).append(n)
    got = {r["Name"]: (r["game_key"], r["names"]) for r in jobs.resolve_game_identity(spark, tables_dir).collect()}
    assert set(got) == names
    for members in groups.values():
        key = min(members)
        for n in members:
            assert got[n] == (key, len(members))


def test_approx_median_and_deciles_within_rank_tolerance(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    clean = jobs.clean_catalog_plan(spark, tables_dir)
    prices = sorted(r[0] for r in valid_price(clean).where("Price > 0").select("Price").collect())
    n = len(prices)
    tol = math.ceil(0.005 * n)
    for r in jobs.approx_price_deciles(spark, tables_dir).collect():
        target = math.ceil(r["decile"] * n / 10)
        ranks = [i + 1 for i, p in enumerate(prices) if p == r["approx_price"]]
        assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_approx_distinct_titles_error(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    rows = jobs.all_cleaned_rows(spark, tables_dir).select("Publisher", "Name").collect()
    exact = {}
    for r in rows:
        exact.setdefault(r["Publisher"], set()).add(r["Name"])
    got = {r["Publisher"]: r["approx_titles"] for r in jobs.approx_distinct_titles_by_publisher(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    bad = sum(
        1 for p, names in exact.items()
        if abs(got[p] - len(names)) > (2 if len(names) < 40 else 0.05 * len(names))
    )
    assert bad <= 0.01 * len(exact)


def test_sample_is_reproducible_and_sized(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    a = sorted(r["Name"] for r in jobs.sample_catalog(spark, tables_dir).collect())
    b = sorted(r["Name"] for r in jobs.sample_catalog(spark, tables_dir).collect())
    n = jobs.clean_catalog_plan(spark, tables_dir).count()
    assert a == b
    assert abs(len(a) - n * 0.01) <= 5 * math.sqrt(n * 0.01 * 0.99)


def test_approx_median_by_genre_within_rank_tolerance(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    from ludex.functions import genre_tokens
    from pyspark.sql import functions as F

    clean = jobs.clean_catalog_plan(spark, tables_dir)
    rows = valid_price(clean).select(F.explode(genre_tokens(F.col("Genres"), True)).alias("g"), "Price").collect()
    by_genre = {}
    for r in rows:
        by_genre.setdefault(r["g"], []).append(r["Price"])
    got = {r["Genre"]: (r["games_count"], r["approx_median_price"]) for r in jobs.approx_median_price_by_genre(spark, tables_dir).collect()}
    assert set(got) == set(by_genre)
    for g, prices in by_genre.items():
        prices.sort()
        n = len(prices)
        count, approx = got[g]
        assert count == n
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, p in enumerate(prices) if p == approx]
        assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)
