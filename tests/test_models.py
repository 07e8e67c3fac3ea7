"""Model-based queries: cluster assignment and held-out accuracy."""

from __future__ import annotations

import math
import os
import random
import statistics

from pyspark.sql import functions as F

from compare import diff, duckdb_rows
from ludex import jobs
from ludex.plans.market_sql import FORECAST_ACTUALS_SQL


def test_kmeans_assigns_every_rated_priced_game(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    out = jobs.kmeans_market_segments(spark, tables_dir)
    clean = jobs.clean_catalog_plan(spark, tables_dir)
    expected = clean.where(F.col("Price").isNotNull() & F.col("ReviewRatio").isNotNull()).count()
    assert out.count() == expected
    stats = out.agg(F.countDistinct("segment"), F.min("distance")).collect()[0]
    assert stats[0] >= 2 and stats[1] >= 0


def _accuracy(df, truth, pred):
    rows = df.where("holdout").select(truth, pred).collect()
    return sum(1 for r in rows if r[0] == r[1]) / len(rows), rows


def test_free_classifier_beats_majority_on_held_out_titles(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    out = jobs.free_to_play_classifier(spark, tables_dir)
    acc, rows = _accuracy(out, "IsFree", "predicted_free")
    majority = max(sum(1 for r in rows if r[0]), sum(1 for r in rows if not r[0])) / len(rows)
    assert acc >= majority


def test_owner_range_predictor_beats_majority_on_held_out_titles(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    out = jobs.owners_range_predictor(spark, tables_dir).where("EstimatedOwners != 'Unknown'")
    acc, rows = _accuracy(out, "EstimatedOwners", "predicted_owners")
    counts = {}
    for r in rows:
        counts[r[0]] = counts.get(r[0], 0) + 1
    assert acc >= max(counts.values()) / len(rows)
    filled = jobs.owners_range_predictor(spark, tables_dir).where("filled_owners = 'Unknown'").count()
    assert filled == 0


def _price_errors(rows):
    """Sums over held-out paid games: error of the recommended price and of the median price of the first genre."""
    known, first = {}, lambda r: r.Genres.split(",")[0].strip()
    for r in rows:
        if not r.holdout:
            known.setdefault(first(r), []).append(r.Price)
    every = statistics.median(p for prices in known.values() for p in prices)
    median = {g: statistics.median(prices) for g, prices in known.items()}
    held_out = [r for r in rows if r.holdout]
    error = lambda r, price: abs(math.log1p(r.Price) - math.log1p(price))
    return sum(error(r, r.recommended_price) for r in held_out), sum(error(r, median.get(first(r), every)) for r in held_out)


def test_recommended_prices_are_no_worse_than_the_genre_median(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    clean = jobs.clean_catalog_plan(spark, tables_dir).where("Price > 0").select("Name", "Genres")
    recommended, plain = _price_errors(jobs.price_recommendation(spark, tables_dir).where("Price > 0").join(clean, "Name").collect())
    assert recommended <= plain * 1.001


def test_forecast_beats_the_last_count(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    found = jobs.forecast_reviews(spark, tables_dir).collect()
    columns, rows = duckdb_rows(tables_dir, FORECAST_ACTUALS_SQL)
    only_spark, only_sql, n_spark, n_sql = diff([tuple(r)[:4] for r in found], rows)
    assert len(rows) > 300 and (n_spark, n_sql) == (0, 0), (only_spark, only_sql)
    error = lambda r, forecast: abs(math.log1p(forecast) - math.log1p(r.actual_reviews))
    assert all(r.predicted_reviews >= 0 for r in found)
    assert sum(error(r, r.predicted_reviews) for r in found) < sum(error(r, r.last_reviews) for r in found)
