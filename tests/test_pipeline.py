"""End-to-end behaviour of cleaning, marts and queries on small feeds built here.

Every feed, title and price below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ludex.operators.aggregates import clamp
from ludex.operators.quantiles import exact_median, exact_quantiles
from ludex.plans import adhoc, cleaning, marts
from ludex.sources.tables import FEED_FILES_SCHEMA, LISTING_ROWS_SCHEMA

HEADER = "AppID,Name,Release date,Estimated owners,Price,About the game,Genres,Publisher,Positive,Negative"
T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def feeds(spark, rows):
    return spark.createDataFrame(rows, FEED_FILES_SCHEMA)


def records(spark, rows):
    full = []
    for r in rows:
        feed_id, row_no, fields = r[0], r[1], list(r[2])
        fields += [""] * (10 - len(fields))
        full.append((feed_id, row_no, *fields, T0))
    return spark.createDataFrame(full, LISTING_ROWS_SCHEMA)


def test_keep_first_by_delivery_order_and_blank_names(spark):
    ff = feeds(spark, [
        (1, "s", "s/a.csv", "fields", HEADER, T0 + dt.timedelta(days=2), None),
        (2, "s", "s/b.csv", "fields", HEADER, T0 + dt.timedelta(days=1), None),
    ])
    lr = records(spark, [
        (1, 1, ["10", "A", "", "", "junk"]),
        (2, 2, ["11", " A ", "", "", "5"]),
        (2, 1, ["12", "a", "", "", "7"]),
        (2, 3, ["13", "  ", "", "", "1"]),
    ])
    clean = cleaning.clean_catalog(lr, ff).collect()
    by_name = {r["Name"]: r for r in clean}
    assert set(by_name) == {"A", "a"}
    assert by_name["A"]["Price"] == 5.0 and (by_name["A"]["feed_id"], by_name["A"]["row_no"]) == (2, 2)
    assert by_name["a"]["Price"] == 7.0


def test_shift_repair_needs_more_than_sixty_percent(spark):
    header = HEADER
    ff = feeds(spark, [(1, "s", "f", "fields", header, T0, None), (2, "s", "g", "fields", header, T0, None)])
    # Feed 1: 4 of 5 names look like dates -> repaired.  Feed 2: 3 of 5 -> left alone.
    shifted = [["Game %d" % i, "Oct %d, 2008" % (i + 1), "0 - 20000", "77", "9.99"] for i in range(4)]
    shifted.append(["Game 9", "not a date", "0 - 20000", "77", "9.99"])
    plain = [["Game %d" % i, "Oct %d, 2008" % (i + 1), "0 - 20000", "77", "9.99"] for i in range(3)]
    plain += [["Game 7", "Seven", "0 - 20000", "77", "9.99"], ["Game 8", "Eight", "0 - 20000", "77", "9.99"]]
    lr = records(spark, [(1, i + 1, f) for i, f in enumerate(shifted)] + [(2, i + 1, f) for i, f in enumerate(plain)])
    decisions, _ = cleaning.feed_decisions(ff.select("feed_id", "source", "delivered_at", "header"), lr)
    got = {r["feed_id"]: r["shifted"] for r in decisions.select("feed_id", "shifted").collect()}
    assert got == {1: True, 2: False}
    clean = cleaning.clean_catalog(lr, ff).where(F.col("feed_id") == 1).orderBy("row_no").collect()
    assert clean[0]["Name"] == "Game 0" and clean[0]["ReleaseYear"] == 2008 and clean[0]["EstimatedOwners"] == "0 - 20000"


def test_two_header_names_for_one_column_fail_naming_the_feed(spark):
    bad = HEADER.replace("Negative", "Positive reviews")
    ff = feeds(spark, [(7, "s", "f", "fields", bad, T0, None)])
    lr = records(spark, [(7, 1, ["1", "X"])])
    with pytest.raises(ValueError, match="7"):
        cleaning.clean_catalog(lr, ff)


def test_unmatched_header_spelling_leaves_column_blank(spark):
    ff = feeds(spark, [(1, "s", "f", "fields", HEADER.replace("Publisher", "Publishers").replace("Genres", "Genre"), T0, None)])
    lr = records(spark, [(1, 1, ["1", "X", "", "", "1", "", "Action", "Pub", "1", "1"])])
    row = cleaning.clean_catalog(lr, ff).collect()[0]
    assert row["Publisher"] == "Unknown" and row["Genres"] == "Unknown"


def test_exact_median_and_quantiles(spark):
    df = spark.createDataFrame([("a", v) for v in (1.0, 2.0, 3.0, 10.0)] + [("b", 5.0)], "k string, v double")
    med = {r["k"]: r["m"] for r in exact_median(df, ["k"], "v", "m").collect()}
    assert med == {"a": 2.5, "b": 5.0}
    split = {r["k"]: r["m"] for r in exact_median(df, ["k"], "v", "m", split_groups=True).collect()}
    assert split == med
    q = exact_quantiles(df, ["k"], "v", {"p25": 0.25, "p75": 0.75}).where("k = 'a'").collect()[0]
    assert (q["p25"], q["p75"]) == (1.75, 4.75)


def test_median_matches_brute_force_on_skewed_groups(spark):
    import random

    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 500))) for _ in range(3000)] + [(f"k{i}", float(rnd.randint(0, 9))) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    from ludex.operators import ranges

    # A small sample size forces the split strategy on this small input.
    old_min = ranges.SAMPLE_MIN
    ranges.SAMPLE_MIN = 50
    try:
        got = {r["k"]: r["m"] for r in exact_median(df, ["k"], "v", "m", split_groups=True).collect()}
    finally:
        ranges.SAMPLE_MIN = old_min
    by_key = {}
    for k, v in rows:
        by_key.setdefault(k, []).append(v)
    for k, vs in by_key.items():
        vs.sort()
        n = len(vs)
        want = vs[n // 2] if n % 2 else (vs[n // 2 - 1] + vs[n // 2]) / 2
        assert got[k] == want


def test_free_share_of_empty_table(spark):
    empty = spark.createDataFrame([], "IsFree boolean")
    assert tuple(marts.free_share(empty).collect()[0]) == (0, 0, 0, 0.0, 0.0)


def test_free_only_genre_has_null_paid_metrics(spark):
    rows = [("G%d" % i, 0.0, True, "Freebie") for i in range(60)]
    clean = spark.createDataFrame(rows, "Name string, Price double, IsFree boolean, Genres string")
    got = marts.genre_segments_mart(clean).collect()[0]
    assert (got["free_pct"], got["paid_pct"]) == (100.0, 0.0)
    assert got["avg_price_paid"] is None and got["paid_games"] is None and got["pct_premium_paid"] is None


def test_top_n_is_clamped():
    assert clamp(1, 5, 100) == 5 and clamp(1000, 5, 100) == 100 and clamp(25, 5, 100) == 25


def test_search_games_pattern_is_case_insensitive_regex(spark):
    base = dt.datetime(2020, 1, 1)
    rows = [("Émile Quest", 5.0, base, 1, i) for i in range(1)] + [("Star Forge", 50.0, base, 1, 2), ("star forge 2", None, base, 1, 3)]
    clean = spark.createDataFrame(rows, "Name string, Price double, delivered_at timestamp, feed_id long, row_no long")
    for c in cleaning.CLEAN_COLUMNS:
        if c not in clean.columns:
            clean = clean.withColumn(c, F.lit(None).cast("string"))
    names = [r["Name"] for r in adhoc.search_games(clean, name_contains="STAR\\s+forge").collect()]
    assert names == ["Star Forge", "star forge 2"]
    capped = [r["Name"] for r in adhoc.search_games(clean, max_price=10).collect()]
    assert capped == ["Émile Quest"]
    assert [r["Name"] for r in adhoc.search_games(clean, name_contains="émile").collect()] == ["Émile Quest"]


def test_sequences_split_a_hot_key_and_match_brute_force(spark):
    import random

    from ludex.operators.sequences import with_previous

    rnd = random.Random(5)
    rows = []
    for i in range(4000):
        key = "hot" if i % 3 else f"k{rnd.randint(0, 300)}"
        price = None if rnd.random() < 0.2 else float(rnd.randint(0, 3))
        rows.append((key, i, price, rnd.randint(0, 1)))
    df = spark.createDataFrame(rows, "k string, t long, p double, f int").repartition(5)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    from ludex.operators import ranges

    old_min = ranges.SAMPLE_MIN
    ranges.SAMPLE_MIN = 50
    try:
        out = with_previous(df, "k", [F.col("t")], lag_cols=["p"], last_non_null=["p"], running_sum="f").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        ranges.SAMPLE_MIN = old_min
    got = {(r["k"], r["t"]): (r["_has_prev"], r["_prev_p"], r["_last_p"], r["_run_f"]) for r in out}
    by_key = {}
    for k, t, p, f in rows:
        by_key.setdefault(k, []).append((t, p, f))
    for k, seq in by_key.items():
        seq.sort()
        last, run = None, 0
        for j, (t, p, f) in enumerate(seq):
            run += f
            want = (j > 0, seq[j - 1][1] if j else None, last, run)
            assert got[(k, t)] == want
            if p is not None:
                last = p


def test_records_not_set_aside_as_repeats_are_the_clean_catalogue(spark):
    from ludex.plans import audits, cleaning

    order = dict(delivered_at="2024-01-01", source="p", ReleaseDate="", ReleaseYear=None, EstimatedOwners="", Genres="", Publisher="")
    counts = dict(PositiveReviews=0, NegativeReviews=0, raw_PositiveReviews="", raw_NegativeReviews="")
    # The first position was loaded twice, with different prices.
    loads = [("Duo", 1, "2024-01-01", 5.0), ("Duo", 1, "2024-01-02", 4.0), ("Duo", 2, "2024-01-01", 5.0), ("Solo", 3, "2024-01-01", 1.0)]
    rows = [
        dict(order, **counts, Name=n, raw_Name=n, feed_id=7, row_no=r, loaded_at=at, Price=p, raw_Price=str(p)) for n, r, at, p in loads
    ]
    types = {"feed_id": "long", "row_no": "long", "Price": "double", "ReleaseYear": "int", "PositiveReviews": "long", "NegativeReviews": "long"}
    records = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} {types.get(c, 'string')}" for c in rows[0]))
    clean = cleaning.keep_first(records, ["Name"], cleaning.record_order())
    aside = audits.quarantine_rejected_listings(records, clean)
    assert sorted((r.row_no, r.reasons) for r in aside.collect()) == [(1, ["not_first"]), (2, ["not_first"])]
