"""The market's history and publishers' overlap where one title or game is very large, and stored results."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from ludex import jobs
from ludex.operators import ranges
from ludex.operators.components import connected_components
from ludex.plans import market, publishing
from ludex.sources.publish import latest_version, publish, read_published


@pytest.fixture
def tables(spark, data_root, tmp_path):
    spark.conf.set("ludex.output.dir", str(tmp_path / "out"))
    yield os.path.join(data_root, "sf0.001")
    spark.conf.unset("ludex.output.dir")


def test_price_cuts_of_a_title_in_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(ranges, "SAMPLE_MIN", 50)
    monkeypatch.setattr(ranges, "SAMPLE_PER_BUCKET", 5)
    chance, start = random.Random(8), dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for name, n in (("hot", 900), ("other", 40), ("once", 1)):
        for k in range(n):
            price, reviews = chance.choice([None, 0.0, 5.0, 5.0, 9.5, -1.0]), chance.randrange(1000)
            at = start + dt.timedelta(hours=chance.randrange(3 * n))
            rows.append((name, 1, k, at, at, price, "", "", "", "", reviews, 0, reviews, chance.choice(["7", "7", "7", "n/a"]), "0"))
    columns = "Name string, feed_id long, row_no long, delivered_at timestamp, loaded_at timestamp, Price double, ReleaseDate string, EstimatedOwners string, "
    columns += "Genres string, Publisher string, PositiveReviews long, NegativeReviews long, TotalReviews long, raw_PositiveReviews string, raw_NegativeReviews string"
    standing = {}
    for r in sorted((r for r in rows if r[5] is not None and r[5] >= 0 and r[13] == "7"), key=lambda r: (r[0], r[3], r[2])):
        standing[r[0], r[3]] = r
    expected, kept = {}, list(standing.values())
    for k in range(1, len(kept)):
        before, cut, after = kept[k - 1], kept[k], kept[k + 1] if k + 1 < len(kept) else ("",)
        if before[0] == cut[0] and cut[5] < before[5]:
            rate = lambda a, b: (b[12] - a[12]) / ((b[3] - a[3]).total_seconds() / 86400)
            expected[cut[0], cut[3].timestamp()] = (before[5], cut[5], rate(before, cut), rate(cut, after) if after[0] == cut[0] else None)
    found = market.price_cut_review_response(spark.createDataFrame(rows, columns)).collect()
    assert len(found) == len(expected) > 100
    for r in found:
        assert tuple(r[2:]) == pytest.approx(expected[r.Name, r.cut_at.timestamp()])


def test_a_game_with_very_many_publishers(spark):
    games = {"big": {f"p{k:03d}" for k in range(150)}, "small": {"p003", "p140", "q"}, "one": {"q"}, "none": {"p001", "p002"}}
    listings = [(f"{g} {k % 3}", p) for g, ps in games.items() for k, p in enumerate(sorted(ps))] + [("big 0", "Unknown"), ("big 0", "p000")]
    names = sorted({(n, n.split()[0], 0 if n.startswith("none") else 2) for n, _ in listings})
    found = market.publisher_catalog_overlap(
        spark.createDataFrame(listings, "Name string, Publisher string"), spark.createDataFrame(names, "Name string, game_key string, app_ids long"), tile_publishers=16
    ).collect()
    counted = {g: ps for g, ps in games.items() if g != "none"}
    sizes = Counter(p for ps in counted.values() for p in ps)
    shared = {}
    for g in sorted(counted):
        for a in counted[g]:
            for b in counted[g]:
                if a < b:
                    shared.setdefault((a, b), []).append(g)
    assert len(found) == len(shared)
    for r in found:
        assert (r.shared_games, r.game_keys, r.games_a, r.games_b) == (len(shared[r[0], r[1]]), shared[r[0], r[1]], sizes[r[0]], sizes[r[1]])


def test_a_long_chain_of_titles_takes_few_rounds(spark):
    ids = [f"{k:05d}" for k in range(10_000)]
    random.Random(3).shuffle(ids)
    links = [*zip(ids, ids[1:]), ("x", "y"), ("x", "x"), (None, "x")]
    components, rounds = connected_components(spark.createDataFrame(links, "a string, b string"))
    found = Counter(r.component for r in components.collect())
    assert found == {"00000": 10_000, "x": 2} and rounds <= 20


def test_queries_read_the_stored_table_until_a_raw_table_changes(spark, tables, monkeypatch):
    first = jobs.search_games(spark, tables).collect()
    stored = latest_version(spark, publishing.clean_table_path(spark, tables))

    def cleaned_again(*_):
        raise AssertionError("the raw feeds were cleaned again")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "clean_catalog_plan", cleaned_again)
        assert jobs.search_games(spark, tables).collect() == first
        patched.setattr(jobs, "input_signature", lambda *_: "changed")
        with pytest.raises(AssertionError):
            jobs.search_games(spark, tables)
    assert latest_version(spark, publishing.clean_table_path(spark, tables)) == stored


def test_dashboard_is_published_whole_or_not_at_all(spark, tables):
    with pytest.raises(FileNotFoundError, match="games_clean"):
        jobs.publish_dashboard_data(spark, tables)
    jobs.clean_catalog(spark, tables)
    rows = jobs.publish_dashboard_data(spark, tables, max_price=5, search_limit=7, top_n=5).collect()
    counts = Counter(r.query for r in rows)
    assert len(counts) == 8 and counts["search_games"] == 7 and counts["reviews_by_genre"] == 5 and counts["free_vs_paid"] == 1
    assert all({r.position for r in rows if r.query == q} == set(range(1, n + 1)) for q, n in counts.items())
    path = f"{publishing.clean_table_path(spark, tables).rsplit('/', 1)[0]}/{publishing.DASHBOARD}"
    before = latest_version(spark, path)
    publish(publishing.read_clean_table(spark, tables).drop("Genres"), publishing.clean_table_path(spark, tables))
    with pytest.raises(ValueError, match="Genres"):
        jobs.publish_dashboard_data(spark, tables)
    assert latest_version(spark, path) == before


def test_owner_range_counts_of_each_feed_add_up(spark, tables):
    found = Counter(r.feed_id for r in jobs.owner_range_consistency(spark, tables).collect())
    path = f"{publishing.clean_table_path(spark, tables).rsplit('/', 1)[0]}/owner_range_checks"
    counts = {r.feed_id: r for r in read_published(spark, path).collect()}
    assert {f: r.returned for f, r in counts.items() if r.returned} == found
    assert all(r.compared >= r.returned for r in counts.values()) and sum(r.compared for r in counts.values()) > 0
