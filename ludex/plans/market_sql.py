"""DuckDB statements of the market's history and of the dashboard, for comparison with the jobs."""

from __future__ import annotations

from ludex.plans import duckdb_sql
from ludex.plans.duckdb_sql import exact_round, round_even, with_distinct

_COUNTED = f"{duckdb_sql._num('raw_pos')} IS NOT NULL AND {duckdb_sql._num('raw_neg')} IS NOT NULL"

# One copy of the catalogue for every month, each title by its last listing.
CATALOG_STATE_BY_MONTH_SQL = with_distinct(
    f""", months AS (
  SELECT CAST(m AS DATE) AS month FROM (SELECT unnest(generate_series(
    date_trunc('month', min(delivered_at::TIMESTAMP)), date_trunc('month', max(delivered_at::TIMESTAMP)), INTERVAL 1 MONTH)) AS m FROM listings)),
state AS (SELECT * FROM (
  SELECT month, Price, IsFree, row_number() OVER (PARTITION BY month, Name ORDER BY {duckdb_sql._ORDER_DESC}) AS rn
  FROM months JOIN listings ON delivered_at::TIMESTAMP < month + INTERVAL 1 MONTH) WHERE rn = 1),
paid AS (SELECT month, Price FROM state WHERE Price > 0),
{duckdb_sql._median_cte('m', 'paid', 'month', 'Price')},
means AS (SELECT month, {exact_round('Price', 2)} AS avg_price FROM paid GROUP BY month)
SELECT s.month, CAST(count(*) AS BIGINT) AS titles, CAST(count(*) FILTER (WHERE IsFree) AS BIGINT) AS free_titles,
  CAST(count(*) FILTER (WHERE Price > 0) AS BIGINT) AS paid_titles, any_value(avg_price) AS avg_price,
  {round_even('any_value(m.med)', 2)} AS median_price
FROM state s LEFT JOIN means USING (month) LEFT JOIN m USING (month) GROUP BY s.month"""
)

PRICE_INDEX_BY_MONTH_SQL = with_distinct(
    f""", months AS (
  SELECT CAST(m AS DATE) AS month FROM (SELECT unnest(generate_series(
    date_trunc('month', min(delivered_at::TIMESTAMP)), date_trunc('month', max(delivered_at::TIMESTAMP)), INTERVAL 1 MONTH)) AS m FROM listings)),
state AS (SELECT * FROM (
  SELECT month, Name, Price, row_number() OVER (PARTITION BY month, Name ORDER BY {duckdb_sql._ORDER_DESC}) AS rn
  FROM months JOIN listings ON delivered_at::TIMESTAMP < month + INTERVAL 1 MONTH) WHERE rn = 1),
steps AS (
  SELECT now.month, count(*) AS n, avg(ln(now.Price / before.Price)) AS step
  FROM state now JOIN state before ON before.Name = now.Name AND before.month + INTERVAL 1 MONTH = now.month
  WHERE now.Price > 0 AND before.Price > 0 GROUP BY now.month)
SELECT month, CAST(coalesce(n, 0) AS BIGINT) AS matched_titles, 100 * exp(sum(coalesce(step, 0)) OVER (ORDER BY month)) AS price_index
FROM months LEFT JOIN steps USING (month)"""
)

REPLACE_REDELIVERED_FEEDS_SQL = with_distinct(
    f""", delivered AS (
  SELECT feed_id, lead(feed_id) OVER (PARTITION BY file_name ORDER BY delivered_at, feed_id) IS NOT NULL AS replaced
  FROM feed_files WHERE format = 'fields' AND feed_id IN (SELECT feed_id FROM listing_rows)),
before AS (SELECT * FROM clean JOIN delivered USING (feed_id) WHERE replaced),
after AS (SELECT * FROM (
  SELECT l.*, row_number() OVER (PARTITION BY Name ORDER BY {duckdb_sql._ORDER}) AS rn
  FROM listings l JOIN delivered d USING (feed_id) WHERE NOT replaced) WHERE rn = 1)
SELECT b.Name, CASE WHEN a.Name IS NULL THEN 'removed' ELSE 'replaced' END AS action, b.feed_id AS old_feed_id, b.row_no AS old_row_no,
  b.Price AS old_price, a.feed_id AS new_feed_id, a.row_no AS new_row_no, a.Price AS new_price
FROM before b LEFT JOIN after a USING (Name)"""
)

PRICE_CUT_REVIEW_RESPONSE_SQL = with_distinct(
    f""", standing AS (SELECT * FROM (
  SELECT Name, delivered_at, Price, TotalReviews, row_number() OVER (PARTITION BY Name, delivered_at ORDER BY {duckdb_sql._ORDER_DESC}) AS rn
  FROM listings WHERE Price >= 0 AND {_COUNTED}) WHERE rn = 1),
rated AS (
  SELECT *, lag(Price) OVER w AS old_price,
    CAST(TotalReviews - lag(TotalReviews) OVER w AS DOUBLE) / ((epoch_us(delivered_at) - lag(epoch_us(delivered_at)) OVER w) / 86400000000.0) AS rate
  FROM standing WINDOW w AS (PARTITION BY Name ORDER BY delivered_at))
SELECT Name, delivered_at AS cut_at, old_price, Price AS new_price, rate AS reviews_per_day_before, after AS reviews_per_day_after
FROM (SELECT *, lead(rate) OVER (PARTITION BY Name ORDER BY delivered_at) AS after FROM rated) WHERE Price < old_price"""
)

# What review forecasts are measured by: each title's last count before and after the cutoff.
FORECAST_ACTUALS_SQL = with_distinct(
    f""", counted AS (
  SELECT *, delivered_at > (SELECT max(delivered_at) FROM listings) - INTERVAL 180 DAY AS later FROM listings WHERE {_COUNTED} AND TotalReviews >= 0),
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY Name, later ORDER BY {duckdb_sql._ORDER_DESC}) AS rn FROM counted) WHERE rn = 1)
SELECT a.Name, a.delivered_at AS forecast_at, a.TotalReviews AS actual_reviews, b.TotalReviews AS last_reviews
FROM latest a JOIN latest b USING (Name) WHERE a.later AND NOT b.later"""
)

OWNER_RANGE_CONSISTENCY_SQL = with_distinct(
    f""", counted AS (
  SELECT *, TRY_CAST(regexp_extract(EstimatedOwners, '^\\s*(\\d+)\\s*-\\s*(\\d+)\\s*$', 1) AS BIGINT) AS lo,
    TRY_CAST(regexp_extract(EstimatedOwners, '^\\s*(\\d+)\\s*-\\s*(\\d+)\\s*$', 2) AS BIGINT) AS hi
  FROM listings WHERE {_COUNTED}),
seq AS (
  SELECT *, lag(feed_id) OVER w AS prev_feed_id, lag(EstimatedOwners) OVER w AS old_owners, lag(TotalReviews) OVER w AS old_reviews,
    lag(lo) OVER w AS prev_lo, lag(hi) OVER w AS prev_hi
  FROM counted WHERE lo IS NOT NULL AND hi IS NOT NULL WINDOW w AS (PARTITION BY Name ORDER BY {duckdb_sql._ORDER}))
SELECT Name, feed_id, row_no, source, prev_feed_id, old_owners, EstimatedOwners AS new_owners, old_reviews, TotalReviews AS new_reviews
FROM seq WHERE lo <= prev_lo AND hi <= prev_hi AND (lo < prev_lo OR hi < prev_hi) AND TotalReviews > old_reviews"""
)

PUBLISHER_CATALOG_OVERLAP_SQL = duckdb_sql.RESOLVE_GAME_IDENTITY_SQL.replace(
    "SELECT n AS Name, game_key, CAST(names AS BIGINT) AS names",
    """, ids AS (SELECT n AS Name, game_key, CAST(names AS BIGINT) AS names""",
).replace("\n, ids AS", ",\nids AS") + """),
games AS (SELECT DISTINCT game_key, Publisher FROM listings JOIN ids USING (Name) WHERE app_ids > 0 AND Publisher <> 'Unknown'),
sizes_by_publisher AS (SELECT Publisher, count(*) AS n FROM games GROUP BY Publisher)
SELECT a.Publisher AS publisher_a, b.Publisher AS publisher_b, CAST(count(*) AS BIGINT) AS shared_games,
  list_sort(list(a.game_key)) AS game_keys, CAST(any_value(x.n) AS BIGINT) AS games_a, CAST(any_value(y.n) AS BIGINT) AS games_b
FROM games a JOIN games b ON a.game_key = b.game_key AND a.Publisher < b.Publisher
JOIN sizes_by_publisher x ON x.Publisher = a.Publisher JOIN sizes_by_publisher y ON y.Publisher = b.Publisher
GROUP BY a.Publisher, b.Publisher"""

_DASHBOARD = {
    "search_games": (duckdb_sql.SEARCH_GAMES_SQL, "Name"),
    "pricing_by_month": (duckdb_sql.PRICING_BY_MONTH_SQL, "ReleaseMonth"),
    "pricing_by_season": (duckdb_sql.PRICING_BY_SEASON_SQL, "ReleaseSeason"),
    "price_vs_review_ratio": (duckdb_sql.PRICE_VS_REVIEW_RATIO_SQL, "Name"),
    "reviews_by_genre": (duckdb_sql.REVIEWS_BY_GENRE_SQL, "Genre"),
    "reviews_by_publisher": (duckdb_sql.REVIEWS_BY_PUBLISHER_SQL, "Publisher"),
    "free_vs_paid": (duckdb_sql.FREE_VS_PAID_SQL, "total_games"),
    "avg_price_by_genre": (duckdb_sql.AVG_PRICE_BY_GENRE_SQL, "Genre"),
}
# Statements that do not come in order themselves.
_ORDERED = {
    **{name: f"ORDER BY games_count DESC, {key}" for name, key in (("reviews_by_genre", "Genre"), ("reviews_by_publisher", "Publisher"), ("avg_price_by_genre", "Genre"))},
    "pricing_by_month": "ORDER BY ReleaseMonth",
    "pricing_by_season": "ORDER BY list_position(['Winter', 'Spring', 'Summer', 'Fall'], ReleaseSeason)",
}
PUBLISH_DASHBOARD_DATA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS query, CAST(row_number() OVER ({_ORDERED.get(name, '')}) AS INTEGER) AS position, CAST({label} AS VARCHAR) AS label FROM ({sql})"
    for name, (sql, label) in _DASHBOARD.items()
)

# Query name -> statement.
STATEMENTS = {
    "price_index_by_month": PRICE_INDEX_BY_MONTH_SQL,
    "replace_redelivered_feeds": REPLACE_REDELIVERED_FEEDS_SQL,
    "catalog_state_by_month": CATALOG_STATE_BY_MONTH_SQL,
    "price_cut_review_response": PRICE_CUT_REVIEW_RESPONSE_SQL,
    "owner_range_consistency": OWNER_RANGE_CONSISTENCY_SQL,
    "publisher_catalog_overlap": PUBLISHER_CATALOG_OVERLAP_SQL,
    "publish_dashboard_data": PUBLISH_DASHBOARD_DATA_SQL,
}
