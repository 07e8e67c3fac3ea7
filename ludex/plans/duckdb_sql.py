"""Independent SQL statements of the catalogue's results, for DuckDB.

Each constant is one SELECT over the raw tables registered as views under
their own names (``feed_files``, ``listing_rows``).  They restate what the
Spark jobs compute, in a different engine and style, so the test suite can
compare the two.  Exact means are computed on scaled integers and rounded
half to even by integer arithmetic, as the jobs' decimal arithmetic does.
"""

from __future__ import annotations

# Unicode white space (plus the ASCII information separators) for RE2.
_WS = r"[\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUM = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$"


def _norm(x: str) -> str:
    return f"trim(regexp_replace(coalesce({x}, ''), '{_WS}+', ' ', 'g'))"


def _strip(x: str) -> str:
    return f"regexp_replace(coalesce({x}, ''), '^{_WS}+|{_WS}+$', '', 'g')"


def _num(x: str) -> str:
    v = f"TRY_CAST(regexp_extract({x}, '{_NUM}', 1) AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({x}, '{_NUM}') AND isfinite({v}) THEN {v} END)"


# Layouts in Spark's order with strptime equivalents; each guarded by the same shape test.
_DATE_LAYOUTS = [
    ("%b %d, %Y", r"^\p{L}{3} \d{1,2}, \d{4}$"),
    ("%B %d, %Y", r"^\p{L}{3,} \d{1,2}, \d{4}$"),
    ("%d %b, %Y", r"^\d{1,2} \p{L}{3}, \d{4}$"),
    ("%d %b %Y", r"^\d{1,2} \p{L}{3} \d{4}$"),
    ("%b %Y", r"^\p{L}{3} \d{4}$"),
    ("%B %Y", r"^\p{L}{3,} \d{4}$"),
    ("%Y-%m-%d", r"^\d{4}-\d{2}-\d{2}$"),
    ("%Y-%m-%d %H:%M:%S", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
    ("%m/%d/%Y", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("%d/%m/%Y", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("%Y", r"^\d{4}$"),
]


def _date(x: str) -> str:
    parts = [f"CASE WHEN regexp_matches({x}, '{shape}') THEN try_strptime({x}, '{fmt}') END" for fmt, shape in _DATE_LAYOUTS]
    return "CAST(coalesce(" + ", ".join(parts) + ") AS DATE)"


def _pick(pos: str) -> str:
    fields = ["app_id", "name", "release_date", "estimated_owners", "price", None, "genres", "publisher", "positive", "negative"]
    whens = " ".join(f"WHEN {pos} = {i} THEN r.{f}" for i, f in enumerate(fields, start=1) if f)
    return f"coalesce(CASE {whens} END, '')"


def _first_pos(aliases) -> str:
    return "least(" + ", ".join(f"list_position(names, '{a}')" for a in aliases) + ")"


def exact_round(col: str, places: int) -> str:
    """Exact mean of ``col`` rounded half to even at ``places`` decimals (integer arithmetic)."""
    s = f"sum(CAST(round({col} * 1000000000) AS HUGEINT))"
    d = f"(count({col}) * CAST({10 ** (9 - places)} AS HUGEINT))"
    q = f"(abs({s}) // {d})"
    r = f"(abs({s}) % {d})"
    bump = f"(CASE WHEN 2 * {r} > {d} THEN 1 WHEN 2 * {r} = {d} THEN {q} % 2 ELSE 0 END)"
    return f"(sign({s}) * CAST({q} + {bump} AS DOUBLE) / {10 ** places})"


def round_even(expr: str, places: int) -> str:
    return f"(round_even(({expr}) * {10 ** places}, 0) / {10 ** places})"


_BODY_TEMPLATE = f"""
feeds AS (
  SELECT feed_id, source, delivered_at,
         list_transform(string_split(coalesce(header, ''), ','), lambda n: {_strip('n')}) AS names
  FROM feed_files WHERE format = 'fields'
),
layout AS (
  SELECT feed_id, source, delivered_at,
    {_first_pos(['Name'])} AS p_name,
    {_first_pos(['Release date', 'release_date', 'ReleaseDate'])} AS p_release,
    {_first_pos(['Price', 'price'])} AS p_price,
    {_first_pos(['Estimated owners', 'Estimated Owners', 'owners', 'Owners', 'EstimatedOwners'])} AS p_owners,
    {_first_pos(['Genres', 'genres'])} AS p_genres,
    {_first_pos(['Publisher', 'publisher'])} AS p_publisher,
    {_first_pos(['Positive', 'positive', 'Positive reviews', 'PositiveReviews'])} AS p_pos,
    {_first_pos(['Negative', 'negative', 'Negative reviews', 'NegativeReviews'])} AS p_neg,
    list_position(names, 'AppID') AS h_appid, list_position(names, 'Name') AS h_name,
    list_position(names, 'Release date') AS h_release
  FROM feeds
),
stats AS (
  SELECT feed_id,
    avg(CASE WHEN {_date(_norm('name'))} IS NOT NULL THEN 1.0 ELSE 0.0 END) AS name_share,
    avg(CASE WHEN regexp_matches(coalesce(app_id, ''), '[A-Za-z]') THEN 1.0 ELSE 0.0 END) AS appid_share
  FROM listing_rows GROUP BY feed_id
),
decided AS (
  SELECT l.*, (h_appid IS NOT NULL AND h_name IS NOT NULL AND h_release IS NOT NULL
               AND coalesce(s.name_share, 0) > 0.6 AND coalesce(s.appid_share, 0) > 0.6) AS shifted
  FROM layout l LEFT JOIN stats s USING (feed_id)
),
eff AS (
  SELECT feed_id, source, delivered_at, shifted,
    (CASE WHEN p_name IS NULL THEN 1 ELSE 0 END + CASE WHEN p_release IS NULL THEN 1 ELSE 0 END
     + CASE WHEN p_price IS NULL THEN 1 ELSE 0 END + CASE WHEN p_owners IS NULL THEN 1 ELSE 0 END
     + CASE WHEN p_genres IS NULL THEN 1 ELSE 0 END + CASE WHEN p_publisher IS NULL THEN 1 ELSE 0 END
     + CASE WHEN p_pos IS NULL THEN 1 ELSE 0 END + CASE WHEN p_neg IS NULL THEN 1 ELSE 0 END) AS unmapped,
    CASE WHEN shifted THEN h_appid ELSE p_name END AS e_name,
    CASE WHEN shifted THEN h_name ELSE p_release END AS e_release,
    CASE WHEN shifted THEN h_release ELSE p_owners END AS e_owners,
    p_price AS e_price, p_genres AS e_genres, p_publisher AS e_publisher, p_pos AS e_pos, p_neg AS e_neg
  FROM decided
),
raw AS (
  SELECT r.feed_id, r.row_no, r.loaded_at, r.app_id, e.source, e.delivered_at, e.shifted, r.price AS src_price,
    {_pick('e.e_name')} AS raw_name, {_pick('e.e_release')} AS raw_release, {_pick('e.e_price')} AS raw_price,
    {_pick('e.e_owners')} AS raw_owners, {_pick('e.e_genres')} AS raw_genres,
    {_pick('e.e_publisher')} AS raw_publisher, {_pick('e.e_pos')} AS raw_pos, {_pick('e.e_neg')} AS raw_neg
  FROM __RECORDS__ r JOIN eff e USING (feed_id)
),
typed AS (
  SELECT feed_id, row_no, loaded_at, app_id, source, delivered_at, shifted,
    raw_name, raw_price, raw_release, raw_pos, raw_neg,
    {_norm('raw_name')} AS Name,
    {_norm('raw_release')} AS ReleaseDate,
    {_num("replace(replace(replace(replace(" + _strip('raw_price') + ", '$', ''), 'Free to Play', '0'), 'Free', '0'), ',', '')")} AS Price,
    CASE WHEN {_norm('raw_owners')} = '' THEN 'Unknown' ELSE {_norm('raw_owners')} END AS EstimatedOwners,
    CASE WHEN {_norm('raw_genres')} = '' THEN 'Unknown' ELSE {_norm('raw_genres')} END AS Genres,
    CASE WHEN {_norm('raw_publisher')} = '' THEN 'Unknown' ELSE {_norm('raw_publisher')} END AS Publisher,
    coalesce(TRY_CAST(trunc({_num('raw_pos')}) AS BIGINT), 0) AS PositiveReviews,
    coalesce(TRY_CAST(trunc({_num('raw_neg')}) AS BIGINT), 0) AS NegativeReviews,
    {_date(_norm('raw_release'))} AS rel
  FROM raw
),
cleaned AS (
  SELECT *, coalesce(Price, 0) = 0 AS IsFree,
    CAST(year(rel) AS INTEGER) AS ReleaseYear, CAST(month(rel) AS INTEGER) AS ReleaseMonth,
    CASE WHEN month(rel) IN (12, 1, 2) THEN 'Winter' WHEN month(rel) IN (3, 4, 5) THEN 'Spring'
         WHEN month(rel) IN (6, 7, 8) THEN 'Summer' WHEN month(rel) IN (9, 10, 11) THEN 'Fall' END AS ReleaseSeason,
    PositiveReviews + NegativeReviews AS TotalReviews,
    CAST(PositiveReviews AS DOUBLE) / nullif(CAST(PositiveReviews + NegativeReviews AS DOUBLE), 0) AS ReviewRatio
  FROM typed
),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Name ORDER BY delivered_at, feed_id, row_no, loaded_at,
      Price NULLS FIRST, ReleaseDate, EstimatedOwners, Genres, Publisher, PositiveReviews, NegativeReviews) AS rn
    FROM cleaned WHERE Name <> ''
  ) WHERE rn = 1
)"""

_CLEAN_BODY = _BODY_TEMPLATE.replace("__RECORDS__", "listing_rows")
# Exact repeats (equal in every column) counted once.
_DISTINCT_BODY = _BODY_TEMPLATE.replace("__RECORDS__", "(SELECT DISTINCT * FROM listing_rows)")

CLEAN_COLUMNS_SQL = (
    "Name, ReleaseDate, Price, EstimatedOwners, Genres, Publisher, PositiveReviews, NegativeReviews, "
    "IsFree, ReleaseYear, ReleaseMonth, ReleaseSeason, TotalReviews, ReviewRatio"
)


def with_clean(select: str) -> str:
    """A statement whose ``clean`` CTE is the clean catalogue."""
    return f"WITH {_CLEAN_BODY}\n{select}"


def with_distinct(select: str) -> str:
    """A statement whose ``cleaned`` CTE holds every distinct record, cleaned,
    and ``listings`` the titled ones; ``clean`` is still the clean catalogue
    (keep-first over distinct records picks the same rows)."""
    return f"WITH {_DISTINCT_BODY},\nlistings AS (SELECT * FROM cleaned WHERE Name <> '')\n{select}"


def _median_cte(name: str, source: str, key: str, value: str) -> str:
    return f"""{name} AS (
  SELECT {key}, (min({value}) FILTER (WHERE rn = (n + 1) // 2) + min({value}) FILTER (WHERE rn = (n + 2) // 2)) / 2 AS med
  FROM (SELECT {key}, {value}, row_number() OVER (PARTITION BY {key} ORDER BY {value}) AS rn,
               count(*) OVER (PARTITION BY {key}) AS n FROM {source} WHERE {value} IS NOT NULL)
  GROUP BY {key})"""


def _price_stats(source_filter: str, key: str, count_name: str, extra_select: str = "", order: str = "") -> str:
    return with_clean(
        f""", src AS (SELECT {key}, Price FROM clean WHERE {source_filter}),
{_median_cte('m', 'src', key, 'Price')}
SELECT s.{key}, CAST(count(*) AS BIGINT) AS {count_name}, {exact_round('s.Price', 2)} AS avg_price,
  {round_even('any_value(m.med)', 2)} AS median_price, {round_even('min(s.Price)', 2)} AS min_price,
  {round_even('max(s.Price)', 2)} AS max_price{extra_select}
FROM src s JOIN m USING ({key}) GROUP BY s.{key} {order}"""
    )


CLEAN_CATALOG_SQL = with_clean(f"SELECT {CLEAN_COLUMNS_SQL}, feed_id, row_no FROM clean")

MART_PRICING_BY_SEASON_SQL = _price_stats(
    "Price IS NOT NULL AND Price > 0 AND ReleaseMonth IS NOT NULL", "ReleaseSeason", "releases_count"
)

MART_PRICING_BY_MONTH_SQL = _price_stats(
    "Price IS NOT NULL AND Price > 0 AND ReleaseMonth IS NOT NULL",
    "ReleaseMonth",
    "releases_count",
    extra_select=", ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][s.ReleaseMonth] AS MonthName",
)

PRICING_BY_MONTH_SQL = _price_stats("Price IS NOT NULL AND ReleaseMonth IS NOT NULL", "ReleaseMonth", "games_count")

PRICING_BY_SEASON_SQL = _price_stats(
    "Price IS NOT NULL AND ReleaseSeason IN ('Winter', 'Spring', 'Summer', 'Fall')", "ReleaseSeason", "games_count"
)

_RELIABLE = "Price IS NOT NULL AND ReviewRatio IS NOT NULL AND ReviewRatio BETWEEN 0 AND 1 AND TotalReviews >= 10"

MART_REVIEW_FEATURES_SQL = with_clean(
    f"SELECT Name, {round_even('Price', 2)} AS Price, {round_even('ReviewRatio', 4)} AS ReviewRatio, TotalReviews, Genres "
    f"FROM clean WHERE {_RELIABLE}"
)


def _genre_rows(where: str, drop_unknown: bool, cols: str) -> str:
    cond = "g <> ''" + (" AND lower(g) <> 'unknown'" if drop_unknown else "")
    return (
        f"SELECT g AS Genre, {cols} FROM (SELECT unnest(list_transform(string_split(Genres, ','), lambda t: {_strip('t')})) AS g, "
        f"{cols} FROM clean WHERE {where}) WHERE {cond}"
    )


MART_GENRE_REVIEWS_SQL = with_clean(
    f""", ex AS ({_genre_rows(_RELIABLE, True, 'Price, ReviewRatio, TotalReviews')}),
{_median_cte('mr', 'ex', 'Genre', 'ReviewRatio')},
{_median_cte('mp', 'ex', 'Genre', 'Price')}
SELECT e.Genre, CAST(count(*) AS BIGINT) AS games_count,
  {round_even('avg(e.ReviewRatio)', 3)} AS avg_review_ratio, {round_even('any_value(mr.med)', 3)} AS median_review_ratio,
  {exact_round('e.Price', 2)} AS avg_price, {round_even('any_value(mp.med)', 2)} AS median_price,
  {exact_round('e.TotalReviews', 1)} AS avg_total_reviews
FROM ex e JOIN mr USING (Genre) JOIN mp USING (Genre) GROUP BY e.Genre"""
)

MART_MARKET_SEGMENTS_SQL = with_clean(
    f"""SELECT Name, {round_even('Price', 2)} AS Price, IsFree, Genres,
  CASE WHEN Price <= 0 THEN 'Free' WHEN Price < 10 THEN 'Cheap (<$10)' WHEN Price < 30 THEN 'Mid ($10-$29.99)'
       ELSE 'Premium ($30+)' END AS PriceBand
FROM clean WHERE Price IS NOT NULL AND Price >= 0"""
)


def _free_share(where: str) -> str:
    return with_clean(
        f"""SELECT CAST(count(*) AS BIGINT) AS total_games, CAST(count(*) FILTER (WHERE IsFree) AS BIGINT) AS free_games,
  CAST(count(*) - count(*) FILTER (WHERE IsFree) AS BIGINT) AS paid_games,
  coalesce({round_even('CAST(count(*) FILTER (WHERE IsFree) AS DOUBLE) / nullif(count(*), 0) * 100', 2)}, 0.0) AS free_pct,
  coalesce({round_even('CAST(count(*) - count(*) FILTER (WHERE IsFree) AS DOUBLE) / nullif(count(*), 0) * 100', 2)}, 0.0) AS paid_pct
FROM clean WHERE {where}"""
    )


MART_FREE_VS_PAID_SQL = _free_share("Price IS NOT NULL AND Price >= 0")
FREE_VS_PAID_SQL = _free_share("TRUE")

MART_GENRE_SEGMENTS_SQL = with_clean(
    f""", ex AS ({_genre_rows('Price IS NOT NULL AND Price >= 0', True, 'Price, IsFree')}),
paid AS (SELECT Genre, Price FROM ex WHERE Price > 0),
{_median_cte('mp', 'paid', 'Genre', 'Price')},
agg AS (
  SELECT Genre, count(*) AS games_count, count(*) FILTER (WHERE IsFree) AS free_games,
    count(*) FILTER (WHERE Price > 0) AS paid_n, count(*) FILTER (WHERE Price >= 30) AS premium_n
  FROM ex GROUP BY Genre),
pm AS (SELECT Genre, {exact_round('Price', 2)} AS avg_paid FROM paid GROUP BY Genre)
SELECT a.Genre, CAST(games_count AS BIGINT) AS games_count, CAST(free_games AS BIGINT) AS free_games,
  {round_even('CAST(free_games AS DOUBLE) / games_count * 100', 2)} AS free_pct,
  {round_even('100.0 - ' + round_even('CAST(free_games AS DOUBLE) / games_count * 100', 2), 2)} AS paid_pct,
  pm.avg_paid AS avg_price_paid, {round_even('mp.med', 2)} AS median_price_paid,
  CAST(CASE WHEN paid_n > 0 THEN paid_n END AS BIGINT) AS paid_games,
  CASE WHEN paid_n > 0 THEN {round_even('CAST(premium_n AS DOUBLE) / paid_n * 100', 2)} END AS pct_premium_paid
FROM agg a LEFT JOIN pm USING (Genre) LEFT JOIN mp USING (Genre)
WHERE games_count >= 50"""
)

SEARCH_GAMES_SQL = with_clean(
    f"SELECT {CLEAN_COLUMNS_SQL} FROM clean ORDER BY delivered_at, feed_id, row_no LIMIT 50"
)

PRICE_VS_REVIEW_RATIO_SQL = with_clean(
    "SELECT Name, Price, ReviewRatio, Genres, Publisher FROM clean WHERE Price IS NOT NULL AND ReviewRatio IS NOT NULL "
    "ORDER BY delivered_at, feed_id, row_no LIMIT 2000"
)


def _ratio_top(rows: str, key: str) -> str:
    return with_clean(
        f""", ex AS ({rows}),
top AS (SELECT {key}, count(*) AS games_count, avg(ReviewRatio) AS a FROM ex GROUP BY {key}
        ORDER BY games_count DESC, {key} LIMIT 25),
{_median_cte('m', f'(SELECT * FROM ex WHERE {key} IN (SELECT {key} FROM top))', key, 'ReviewRatio')}
SELECT t.{key}, CAST(t.games_count AS BIGINT) AS games_count, {round_even('t.a', 3)} AS avg_review_ratio,
  {round_even('m.med', 3)} AS median_review_ratio
FROM top t JOIN m USING ({key})"""
    )


REVIEWS_BY_GENRE_SQL = _ratio_top(_genre_rows("ReviewRatio IS NOT NULL", False, "ReviewRatio"), "Genre")
REVIEWS_BY_PUBLISHER_SQL = _ratio_top(
    f"SELECT {_strip('Publisher')} AS Publisher, ReviewRatio FROM clean WHERE ReviewRatio IS NOT NULL "
    f"AND {_strip('Publisher')} <> ''",
    "Publisher",
)

AVG_PRICE_BY_GENRE_SQL = with_clean(
    f""", ex AS ({_genre_rows('Price IS NOT NULL', False, 'Price')}),
top AS (SELECT Genre, count(*) AS games_count, {exact_round('Price', 2)} AS avg_price FROM ex GROUP BY Genre
        ORDER BY games_count DESC, Genre LIMIT 25),
{_median_cte('m', '(SELECT * FROM ex WHERE Genre IN (SELECT Genre FROM top))', 'Genre', 'Price')}
SELECT t.Genre, CAST(t.games_count AS BIGINT) AS games_count, t.avg_price, {round_even('m.med', 2)} AS median_price
FROM top t JOIN m USING (Genre)"""
)

_BAND = (
    "CASE WHEN Price <= 0 THEN 'Free' WHEN Price < 10 THEN 'Cheap (<$10)' WHEN Price < 30 THEN 'Mid ($10-$29.99)' "
    "ELSE 'Premium ($30+)' END"
)
_PAID = "Price IS NOT NULL AND Price > 0"
_VALID = "Price IS NOT NULL AND Price >= 0"
_KEPT_LABEL = "g <> '' AND lower(g) <> 'unknown'"


def _labels(col: str = "Genres") -> str:
    return f"list_filter(list_transform(string_split({col}, ','), lambda t: {_strip('t')}), lambda g: {_KEPT_LABEL})"


PRICE_TREND_BY_YEAR_SQL = _price_stats(f"{_PAID} AND ReleaseYear IS NOT NULL", "ReleaseYear", "releases_count")

PRICING_BY_YEAR_MONTH_SQL = with_clean(
    f""", src AS (SELECT ReleaseYear, ReleaseMonth, Price FROM clean
             WHERE {_PAID} AND ReleaseYear IS NOT NULL AND ReleaseMonth IS NOT NULL),
m AS (SELECT ReleaseYear, ReleaseMonth, (min(Price) FILTER (WHERE rn = (n + 1) // 2) + min(Price) FILTER (WHERE rn = (n + 2) // 2)) / 2 AS med
      FROM (SELECT *, row_number() OVER (PARTITION BY ReleaseYear, ReleaseMonth ORDER BY Price) AS rn,
                  count(*) OVER (PARTITION BY ReleaseYear, ReleaseMonth) AS n FROM src)
      GROUP BY ReleaseYear, ReleaseMonth)
SELECT s.ReleaseYear, s.ReleaseMonth, CAST(count(*) AS BIGINT) AS releases_count, {exact_round('s.Price', 2)} AS avg_price,
  {round_even('any_value(m.med)', 2)} AS median_price
FROM src s JOIN m USING (ReleaseYear, ReleaseMonth) GROUP BY s.ReleaseYear, s.ReleaseMonth"""
)

OWNERS_BY_PRICE_BAND_SQL = with_clean(
    f"""SELECT PriceBand, EstimatedOwners, games_count, games_count * 100.0 / sum(games_count) OVER (PARTITION BY PriceBand) AS band_pct
FROM (SELECT {_BAND} AS PriceBand, EstimatedOwners, CAST(count(*) AS BIGINT) AS games_count FROM clean WHERE {_VALID}
      GROUP BY ALL)"""
)

REVIEW_DENSITY_BY_PRICE_BAND_SQL = with_clean(
    f""", src AS (SELECT {_BAND} AS PriceBand, TotalReviews, ReviewRatio FROM clean WHERE {_VALID}),
{_median_cte('m', 'src', 'PriceBand', 'TotalReviews')}
SELECT s.PriceBand, CAST(count(*) AS BIGINT) AS games_count, avg(s.TotalReviews) AS avg_total_reviews,
  CAST(any_value(m.med) AS DOUBLE) AS median_total_reviews, CAST(count(s.ReviewRatio) AS BIGINT) AS rated_games,
  avg(s.ReviewRatio) AS avg_review_ratio
FROM src s JOIN m USING (PriceBand) GROUP BY s.PriceBand"""
)

GENRE_PRICE_BAND_MATRIX_SQL = with_clean(
    f"""SELECT Genre, {_BAND} AS PriceBand, CAST(count(*) AS BIGINT) AS games_count
FROM ({_genre_rows(_VALID, True, 'Price')}) GROUP BY ALL"""
)

GENRE_PAIR_COOCCURRENCE_SQL = with_clean(
    f""", games AS (SELECT list_distinct({_labels()}) AS labels FROM clean),
labelled AS (SELECT labels FROM games WHERE len(labels) > 0),
singles AS (SELECT unnest(labels) AS g FROM labelled),
per_label AS (SELECT g, count(*) AS n FROM singles GROUP BY g),
pairs AS (SELECT a.g AS genre_a, b.g AS genre_b, count(*) AS games
          FROM (SELECT row_number() OVER () AS id, labels FROM labelled) l,
               unnest(l.labels) AS a(g), unnest(l.labels) AS b(g)
          WHERE a.g < b.g GROUP BY ALL)
SELECT genre_a, genre_b, CAST(games AS BIGINT) AS games,
  CAST(games AS DOUBLE) * (SELECT count(*) FROM labelled) / (CAST(pa.n AS DOUBLE) * pb.n) AS lift
FROM pairs JOIN per_label pa ON pa.g = genre_a JOIN per_label pb ON pb.g = genre_b"""
)

SEASON_GENRE_PRICING_SQL = with_clean(
    f""", src AS ({_genre_rows(f'{_PAID} AND ReleaseMonth IS NOT NULL', True, 'ReleaseSeason, Price')}),
m AS (SELECT ReleaseSeason, Genre, (min(Price) FILTER (WHERE rn = (n + 1) // 2) + min(Price) FILTER (WHERE rn = (n + 2) // 2)) / 2 AS med
      FROM (SELECT *, row_number() OVER (PARTITION BY ReleaseSeason, Genre ORDER BY Price) AS rn,
                  count(*) OVER (PARTITION BY ReleaseSeason, Genre) AS n FROM src)
      GROUP BY ReleaseSeason, Genre)
SELECT s.ReleaseSeason, s.Genre, CAST(count(*) AS BIGINT) AS releases_count, {exact_round('s.Price', 2)} AS avg_price,
  {round_even('any_value(m.med)', 2)} AS median_price
FROM src s JOIN m USING (ReleaseSeason, Genre) GROUP BY s.ReleaseSeason, s.Genre"""
)

TOP_RATED_PER_GENRE_SQL = with_clean(
    f"""SELECT Genre, CAST(rank AS INTEGER) AS rank, Name, ReviewRatio, TotalReviews FROM (
  SELECT *, row_number() OVER (PARTITION BY Genre ORDER BY ReviewRatio DESC, TotalReviews DESC, Name) AS rank
  FROM (SELECT DISTINCT Genre, Name, ReviewRatio, TotalReviews FROM ({_genre_rows(_RELIABLE, True, 'Name, ReviewRatio, TotalReviews')})))
WHERE rank <= 10"""
)


def _quantile_cte(source: str, key: str, value: str, q: float, name: str) -> str:
    return f"""{name} AS (
  SELECT {key}, CASE WHEN pos = floor(pos) THEN min({value}) FILTER (WHERE rn = floor(pos))
    ELSE min({value}) FILTER (WHERE rn = floor(pos)) + (min({value}) FILTER (WHERE rn = ceil(pos)) - min({value}) FILTER (WHERE rn = floor(pos))) * (pos - floor(pos)) END AS v
  FROM (SELECT {key}, {value}, row_number() OVER (PARTITION BY {key} ORDER BY {value}) AS rn,
               1 + {q} * (count(*) OVER (PARTITION BY {key}) - 1) AS pos FROM {source})
  GROUP BY {key}, pos)"""


GENRE_PRICE_QUARTILES_SQL = with_clean(
    f""", ex AS ({_genre_rows(_VALID, True, 'Price')}),
{_quantile_cte('ex', 'Genre', 'Price', 0.25, 'q1')},
{_median_cte('q2', 'ex', 'Genre', 'Price')},
{_quantile_cte('ex', 'Genre', 'Price', 0.75, 'q3')}
SELECT Genre, CAST(count(*) AS BIGINT) AS games_count, any_value(q1.v) AS p25, any_value(q2.med) AS p50, any_value(q3.v) AS p75
FROM ex JOIN q1 USING (Genre) JOIN q2 USING (Genre) JOIN q3 USING (Genre) GROUP BY Genre"""
)

PRICE_HISTOGRAM_SQL = with_clean(
    f"""SELECT bucket_low, games_count, games_count * 100.0 / sum(games_count) OVER () AS share_pct FROM (
  SELECT CAST(CASE WHEN Price >= 100 THEN 100 ELSE floor(Price / 5) * 5 END AS INTEGER) AS bucket_low,
         CAST(count(*) AS BIGINT) AS games_count
  FROM clean WHERE {_PAID} GROUP BY ALL)"""
)

ESTIMATED_REACH_BY_GENRE_SQL = with_clean(
    f"""SELECT Genre, CAST(count(*) AS BIGINT) AS games_count, CAST(count(lo) AS BIGINT) AS ranged_games,
  CAST(coalesce(sum(lo), 0) AS BIGINT) AS owners_low, CAST(coalesce(sum(hi), 0) AS BIGINT) AS owners_high
FROM (SELECT Genre,
        CASE WHEN regexp_matches(EstimatedOwners, '^\\s*\\d+\\s*-\\s*\\d+\\s*$') THEN CAST(regexp_extract(EstimatedOwners, '^\\s*(\\d+)', 1) AS BIGINT) END AS lo,
        CASE WHEN regexp_matches(EstimatedOwners, '^\\s*\\d+\\s*-\\s*\\d+\\s*$') THEN CAST(regexp_extract(EstimatedOwners, '(\\d+)\\s*$', 1) AS BIGINT) END AS hi
      FROM ({_genre_rows('TRUE', True, 'EstimatedOwners')}))
GROUP BY Genre"""
)

PUBLISHER_PRICE_SEGMENTS_SQL = with_clean(
    f""", ex AS (SELECT Publisher, Price, IsFree FROM clean WHERE {_VALID}),
paid AS (SELECT Publisher, Price FROM ex WHERE Price > 0),
{_median_cte('mp', 'paid', 'Publisher', 'Price')},
agg AS (
  SELECT Publisher, count(*) AS games_count, count(*) FILTER (WHERE IsFree) AS free_games,
    count(*) FILTER (WHERE Price > 0) AS paid_n, count(*) FILTER (WHERE Price >= 30) AS premium_n
  FROM ex GROUP BY Publisher),
pm AS (SELECT Publisher, {exact_round('Price', 2)} AS avg_paid FROM paid GROUP BY Publisher)
SELECT a.Publisher, CAST(games_count AS BIGINT) AS games_count, CAST(free_games AS BIGINT) AS free_games,
  {round_even('CAST(free_games AS DOUBLE) / games_count * 100', 2)} AS free_pct,
  {round_even('100.0 - ' + round_even('CAST(free_games AS DOUBLE) / games_count * 100', 2), 2)} AS paid_pct,
  pm.avg_paid AS avg_price_paid, {round_even('mp.med', 2)} AS median_price_paid,
  CAST(CASE WHEN paid_n > 0 THEN paid_n END AS BIGINT) AS paid_games,
  CASE WHEN paid_n > 0 THEN {round_even('CAST(premium_n AS DOUBLE) / paid_n * 100', 2)} END AS pct_premium_paid
FROM agg a LEFT JOIN pm USING (Publisher) LEFT JOIN mp USING (Publisher)
WHERE games_count >= 50"""
)

PUBLISHER_RELEASE_ACTIVITY_SQL = with_clean(
    """SELECT Publisher, ReleaseYear, releases, releases * 100.0 / sum(releases) OVER (PARTITION BY ReleaseYear) AS year_share_pct
FROM (SELECT Publisher, ReleaseYear, CAST(count(*) AS BIGINT) AS releases FROM clean WHERE ReleaseYear IS NOT NULL GROUP BY ALL)"""
)

GENRE_YEAR_COUNTS_SQL = with_clean(
    f""", games AS (SELECT ReleaseYear, {_labels()} AS labels FROM clean WHERE ReleaseYear IS NOT NULL),
labelled AS (SELECT * FROM games WHERE len(labels) > 0),
per_year AS (SELECT ReleaseYear, count(*) AS n FROM labelled GROUP BY ReleaseYear),
counts AS (SELECT g AS Genre, ReleaseYear, count(*) AS releases FROM (SELECT ReleaseYear, unnest(labels) AS g FROM labelled) GROUP BY ALL)
SELECT Genre, ReleaseYear, CAST(releases AS BIGINT) AS releases, releases * 100.0 / n AS year_share_pct
FROM counts JOIN per_year USING (ReleaseYear)"""
)

GENRE_SEASON_CUBE_SQL = with_clean(
    f""", paid AS (SELECT Genres, ReleaseSeason, Price FROM clean WHERE {_PAID} AND ReleaseSeason IS NOT NULL),
ex AS (SELECT g AS Genre, ReleaseSeason, Price FROM (SELECT unnest({_labels()}) AS g, ReleaseSeason, Price FROM paid))
SELECT Genre, ReleaseSeason, CAST(count(*) AS BIGINT) AS releases, {exact_round('Price', 2)} AS avg_price
FROM ex GROUP BY GROUPING SETS ((Genre, ReleaseSeason), (Genre))
UNION ALL
SELECT NULL AS Genre, ReleaseSeason, CAST(count(*) AS BIGINT) AS releases, {exact_round('Price', 2)} AS avg_price
FROM paid GROUP BY GROUPING SETS ((ReleaseSeason), ())"""
)

REVIEWS_BY_OWNER_RANGE_SQL = with_clean(
    f""", src AS (SELECT EstimatedOwners, TotalReviews, ReviewRatio FROM clean),
{_median_cte('m', 'src', 'EstimatedOwners', 'TotalReviews')}
SELECT s.EstimatedOwners, CAST(count(*) AS BIGINT) AS games_count, CAST(any_value(m.med) AS DOUBLE) AS median_total_reviews,
  CAST(count(s.ReviewRatio) AS BIGINT) AS rated_games, avg(s.ReviewRatio) AS avg_review_ratio
FROM src s JOIN m USING (EstimatedOwners) GROUP BY s.EstimatedOwners"""
)

TOP_PUBLISHERS_BY_REVIEWS_SQL = with_clean(
    """SELECT Publisher, CAST(count(*) AS BIGINT) AS games_count, CAST(sum(TotalReviews) AS BIGINT) AS total_reviews,
  CAST(sum(PositiveReviews) AS BIGINT) AS positive_reviews,
  CAST(sum(PositiveReviews) AS DOUBLE) / nullif(CAST(sum(TotalReviews) AS DOUBLE), 0) AS pooled_ratio
FROM clean GROUP BY Publisher ORDER BY total_reviews DESC, Publisher LIMIT 25"""
)

PRICE_REVIEW_CORRELATION_BY_GENRE_SQL = with_clean(
    f"""SELECT Genre, CAST(count(*) AS BIGINT) AS games_count,
  CASE WHEN var_samp(Price) > 0 AND var_samp(ReviewRatio) > 0 THEN covar_samp(Price, ReviewRatio) / sqrt(var_samp(Price) * var_samp(ReviewRatio)) END AS pearson_r,
  CASE WHEN var_samp(Price) > 0 THEN covar_samp(Price, ReviewRatio) / var_samp(Price) END AS slope
FROM ({_genre_rows(_RELIABLE, True, 'Price, ReviewRatio')}) GROUP BY Genre HAVING count(*) >= 30"""
)


def _profile(col: str, text: bool) -> str:
    unknown = f"count(*) FILTER (WHERE {col} = 'Unknown')" if text else "0"
    return (
        f"SELECT '{col}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count({col}) AS BIGINT) AS nulls, "
        f"CAST({unknown} AS BIGINT) AS unknowns, CAST(count(DISTINCT {col}) AS BIGINT) AS distinct_values FROM clean"
    )


_TEXT_COLUMNS = {"Name", "ReleaseDate", "EstimatedOwners", "Genres", "Publisher", "ReleaseSeason"}
CATALOG_QUALITY_SUMMARY_SQL = with_clean(
    "\nUNION ALL\n".join(_profile(c, c in _TEXT_COLUMNS) for c in CLEAN_COLUMNS_SQL.split(", "))
)

NEAR_DUPLICATE_TITLES_SQL = with_clean(
    """SELECT match_key, list_sort(list(DISTINCT Name)) AS names, CAST(count(DISTINCT Name) AS BIGINT) AS name_count
FROM (SELECT Name, regexp_replace(lower(Name), '[^\\p{L}\\p{N}]', '', 'g') AS match_key FROM clean)
WHERE match_key <> '' GROUP BY match_key HAVING count(DISTINCT Name) >= 2"""
)

_ORDER = (
    "delivered_at, feed_id, row_no, loaded_at, Price NULLS FIRST, ReleaseDate, EstimatedOwners, Genres, Publisher, "
    "PositiveReviews, NegativeReviews"
)
_ORDER_DESC = (
    "delivered_at DESC, feed_id DESC, row_no DESC, loaded_at DESC, Price DESC NULLS LAST, ReleaseDate DESC, "
    "EstimatedOwners DESC, Genres DESC, Publisher DESC, PositiveReviews DESC, NegativeReviews DESC"
)

CURRENT_CATALOG_LATEST_SQL = with_distinct(
    f"""SELECT {CLEAN_COLUMNS_SQL}, feed_id, row_no FROM (
  SELECT *, row_number() OVER (PARTITION BY Name ORDER BY {_ORDER_DESC}) AS rn
  FROM listings) WHERE rn = 1"""
)


CATALOG_HISTORY_SCD2_SQL = with_distinct(
    f""", marked AS (
  SELECT *, CASE WHEN lag(Name) OVER w IS NULL
      OR Price IS DISTINCT FROM lag(Price) OVER w OR ReleaseDate IS DISTINCT FROM lag(ReleaseDate) OVER w
      OR EstimatedOwners IS DISTINCT FROM lag(EstimatedOwners) OVER w OR Genres IS DISTINCT FROM lag(Genres) OVER w
      OR Publisher IS DISTINCT FROM lag(Publisher) OVER w THEN 1 ELSE 0 END AS is_new
  FROM listings WINDOW w AS (PARTITION BY Name ORDER BY {_ORDER})),
versions AS (
  SELECT *, CAST(sum(is_new) OVER (PARTITION BY Name ORDER BY {_ORDER} ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version FROM marked)
SELECT Name, version, Price, ReleaseDate, EstimatedOwners, Genres, Publisher, delivered_at AS valid_from,
  lead(delivered_at) OVER (PARTITION BY Name ORDER BY version) AS valid_to,
  lead(delivered_at) OVER (PARTITION BY Name ORDER BY version) IS NULL AS is_current
FROM versions WHERE is_new = 1"""
)

PRICE_CHANGE_HISTORY_SQL = with_distinct(
    f"""SELECT Name, feed_id, row_no, delivered_at AS changed_at, prev AS old_price, Price AS new_price FROM (
  SELECT *, lag(Price) OVER w AS prev, lag(feed_id) OVER w AS prev_feed
  FROM listings WINDOW w AS (PARTITION BY Name ORDER BY {_ORDER}))
WHERE prev_feed IS NOT NULL AND Price IS DISTINCT FROM prev"""
)

FREE_TO_PLAY_CONVERSIONS_SQL = with_distinct(
    f"""SELECT Name, feed_id, row_no, delivered_at AS converted_at, last_priced AS last_paid_price FROM (
  SELECT *, last_value(Price IGNORE NULLS) OVER (PARTITION BY Name ORDER BY {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_priced
  FROM listings)
WHERE Price = 0 AND last_priced > 0"""
)

FEED_SNAPSHOT_DIFF_SQL = with_distinct(
    f""", chain AS (
  SELECT feed_id, source, lag(feed_id) OVER (PARTITION BY source ORDER BY delivered_at, feed_id) AS prev_feed_id
  FROM feed_files WHERE format = 'fields'),
snap AS (SELECT feed_id, Name, Price FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_id, Name ORDER BY {_ORDER}) AS rn FROM listings) WHERE rn = 1),
cmp AS (
  SELECT c.feed_id, count(s.Name) AS names,
    count(s.Name) FILTER (WHERE p.Name IS NULL) AS added,
    count(s.Name) FILTER (WHERE p.Name IS NOT NULL AND s.Price IS DISTINCT FROM p.Price) AS repriced
  FROM chain c LEFT JOIN snap s ON s.feed_id = c.feed_id
  LEFT JOIN snap p ON p.feed_id = c.prev_feed_id AND p.Name = s.Name
  GROUP BY c.feed_id),
gone AS (
  SELECT c.feed_id, count(p.Name) AS removed
  FROM chain c JOIN snap p ON p.feed_id = c.prev_feed_id
  WHERE NOT EXISTS (SELECT 1 FROM snap s WHERE s.feed_id = c.feed_id AND s.Name = p.Name)
  GROUP BY c.feed_id)
SELECT c.feed_id, c.source, c.prev_feed_id, CAST(coalesce(cmp.names, 0) AS BIGINT) AS names,
  CAST(coalesce(cmp.added, 0) AS BIGINT) AS added, CAST(coalesce(gone.removed, 0) AS BIGINT) AS removed,
  CAST(coalesce(cmp.repriced, 0) AS BIGINT) AS repriced
FROM chain c LEFT JOIN cmp USING (feed_id) LEFT JOIN gone USING (feed_id)"""
)

SOURCE_PRICE_COMPARISON_SQL = with_distinct(
    f"""SELECT Name, CAST(count(*) AS BIGINT) AS sources, min(Price) AS min_price, max(Price) AS max_price,
  max(Price) - min(Price) AS spread
FROM (SELECT * FROM (
  SELECT Name, source, Price, row_number() OVER (PARTITION BY Name, source ORDER BY {_ORDER_DESC}) AS rn
  FROM listings) WHERE rn = 1 AND Price IS NOT NULL)
GROUP BY Name HAVING count(*) >= 2"""
)

SOURCE_COVERAGE_SQL = with_distinct(
    """, pairs AS (SELECT DISTINCT source, Name FROM listings),
per_title AS (SELECT Name, count(*) AS n FROM pairs GROUP BY Name)
SELECT p.source, CAST((SELECT count(DISTINCT feed_id) FROM listings l WHERE l.source = p.source) AS BIGINT) AS feeds,
  CAST(count(*) AS BIGINT) AS titles, CAST(count(*) FILTER (WHERE t.n = 1) AS BIGINT) AS exclusive_titles,
  count(*) * 100.0 / (SELECT count(*) FROM per_title) AS coverage_pct
FROM pairs p JOIN per_title t USING (Name) GROUP BY p.source"""
)

DUPLICATE_NAME_REPORT_SQL = with_distinct(
    f""", kept AS (SELECT Name, feed_id AS kept_feed_id, row_no AS kept_row_no FROM (
  SELECT *, row_number() OVER (PARTITION BY Name ORDER BY {_ORDER}) AS rn FROM listings) WHERE rn = 1)
SELECT Name, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT feed_id) AS BIGINT) AS feeds,
  CAST(count(DISTINCT Price) AS BIGINT) AS distinct_prices, any_value(kept_feed_id) AS kept_feed_id,
  any_value(kept_row_no) AS kept_row_no
FROM listings JOIN kept USING (Name) GROUP BY Name HAVING count(*) > 1"""
)

PROFILE_FEED_COLUMNS_SQL = with_clean(
    """SELECT s.feed_id, CAST(s.rows AS BIGINT) AS rows, s.name_share AS name_date_share, s.appid_share AS appid_letter_share,
  d.shifted
FROM (SELECT feed_id, count(*) AS rows, any_value(name_share) AS name_share, any_value(appid_share) AS appid_share
      FROM listing_rows JOIN stats USING (feed_id) GROUP BY feed_id) s
JOIN decided d USING (feed_id)"""
)

MAP_FEED_HEADERS_SQL = f"""
WITH hdr AS (
  SELECT f.feed_id, f.source,
    CASE WHEN f.format = 'text' THEN (SELECT any_value(line) FROM feed_lines l WHERE l.feed_id = f.feed_id AND l.line_no = 0)
         ELSE f.header END AS header
  FROM feed_files f),
named AS (SELECT feed_id, source, list_transform(string_split(coalesce(header, ''), ','), lambda n: {_strip('n')}) AS names FROM hdr),
canon AS (
  SELECT * FROM (VALUES
    ('Name', ['Name']), ('ReleaseDate', ['Release date', 'release_date', 'ReleaseDate']), ('Price', ['Price', 'price']),
    ('EstimatedOwners', ['Estimated owners', 'Estimated Owners', 'owners', 'Owners', 'EstimatedOwners']),
    ('Genres', ['Genres', 'genres']), ('Publisher', ['Publisher', 'publisher']),
    ('PositiveReviews', ['Positive', 'positive', 'Positive reviews', 'PositiveReviews']),
    ('NegativeReviews', ['Negative', 'negative', 'Negative reviews', 'NegativeReviews'])) AS c(canonical, aliases))
SELECT feed_id, canonical, source, names[pos] AS source_name, pos AS position FROM (
  SELECT n.feed_id, c.canonical, n.source, n.names,
    CAST(list_min(list_filter(range(1, len(n.names) + 1), lambda i: list_contains(c.aliases, n.names[i]))) AS INTEGER) AS pos
  FROM named n, canon c)"""

_FLAGS = f"""
  Name = '' AS blank_name,
  ({_strip('raw_price')} <> '' AND Price IS NULL) AS bad_price,
  (ReleaseDate <> '' AND ReleaseYear IS NULL) AS bad_date,
  ({_strip('raw_pos')} <> '' AND NOT regexp_matches(raw_pos, '{_NUM}')) AS bad_positive,
  ({_strip('raw_neg')} <> '' AND NOT regexp_matches(raw_neg, '{_NUM}')) AS bad_negative"""

FEED_QUALITY_REPORT_SQL = with_distinct(
    f""", flagged AS (SELECT *, {_FLAGS} FROM cleaned)
SELECT e.feed_id, e.source, e.delivered_at, CAST(count(*) AS BIGINT) AS rows, e.shifted, CAST(e.unmapped AS INTEGER) AS unmapped_columns,
  CAST(count(*) FILTER (WHERE blank_name) AS BIGINT) AS blank_names,
  CAST(count(*) FILTER (WHERE bad_price) AS BIGINT) AS bad_prices,
  CAST(count(*) FILTER (WHERE Price = 0) AS BIGINT) AS free_prices,
  CAST(count(*) FILTER (WHERE bad_date) AS BIGINT) AS bad_dates,
  CAST(count(*) FILTER (WHERE bad_positive OR bad_negative) AS BIGINT) AS bad_counts
FROM flagged f JOIN eff e USING (feed_id) GROUP BY e.feed_id, e.source, e.delivered_at, e.shifted, e.unmapped"""
)

QUARANTINE_REJECTED_LISTINGS_SQL = with_distinct(
    f""", flagged AS (
  SELECT *, {_FLAGS}, row_number() OVER (PARTITION BY Name, feed_id, row_no ORDER BY {_ORDER}) AS load_no FROM cleaned),
kept AS (SELECT Name, feed_id AS kfeed, row_no AS krow FROM clean)
SELECT feed_id, row_no, source, raw_name, reasons FROM (
  SELECT f.feed_id, f.row_no, f.source, f.raw_name,
    list_filter([CASE WHEN bad_date THEN 'bad_date' END, CASE WHEN bad_negative THEN 'bad_negative' END,
                 CASE WHEN bad_positive THEN 'bad_positive' END, CASE WHEN bad_price THEN 'bad_price' END,
                 CASE WHEN blank_name THEN 'blank_name' END,
                 CASE WHEN NOT blank_name AND NOT (f.feed_id = k.kfeed AND f.row_no = k.krow AND load_no = 1) THEN 'not_first' END],
                lambda x: x IS NOT NULL) AS reasons
  FROM flagged f LEFT JOIN kept k USING (Name))
WHERE len(reasons) > 0"""
)

LATE_ROW_REPORT_SQL = """
SELECT source, month, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE delay_h > 24) AS BIGINT) AS late_rows,
  count(*) FILTER (WHERE delay_h > 24) * 100.0 / count(*) AS late_pct, max(delay_h) AS max_delay_hours
FROM (SELECT f.source, CAST(date_trunc('month', f.delivered_at AT TIME ZONE 'UTC') AS DATE) AS month,
             (epoch_us(r.loaded_at) - epoch_us(f.delivered_at)) / 3600000000.0 AS delay_h
      FROM listing_rows r JOIN feed_files f USING (feed_id))
GROUP BY source, month"""


def _date_outcome(x: str) -> str:
    spark_names = [
        "MMM d, yyyy", "MMMM d, yyyy", "d MMM, yyyy", "d MMM yyyy", "MMM yyyy", "MMMM yyyy",
        "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy", "d/M/yyyy", "yyyy",
    ]
    whens = " ".join(
        f"WHEN regexp_matches({x}, '{shape}') AND try_strptime({x}, '{fmt}') IS NOT NULL THEN '{name}'"
        for (fmt, shape), name in zip(_DATE_LAYOUTS, spark_names)
    )
    return f"CASE WHEN {x} = '' THEN 'blank' {whens} ELSE 'unparsed' END"


RELEASE_DATE_PARSE_AUDIT_SQL = with_distinct(
    f"""SELECT outcome, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ReleaseDate) AS BIGINT) AS distinct_texts
FROM (SELECT ReleaseDate, {_date_outcome('ReleaseDate')} AS outcome FROM cleaned) GROUP BY outcome"""
)

PRICE_PARSE_AUDIT_SQL = with_distinct(
    f"""SELECT outcome, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT t) AS BIGINT) AS distinct_texts FROM (
  SELECT t, CASE WHEN t = '' THEN 'blank' WHEN Price IS NULL THEN 'unparsed'
    WHEN Price = 0 AND contains(t, 'Free') THEN 'free_word' WHEN Price = 0 THEN 'zero'
    WHEN Price < 0 THEN 'negative' ELSE 'paid' END AS outcome
  FROM (SELECT {_strip('raw_price')} AS t, Price FROM cleaned))
GROUP BY outcome"""
)

REVIEW_RATIO_PRICE_FIT_SQL = with_clean(
    f""", ex AS (SELECT Name, Genre, ln(1 + greatest(Price, 0)) AS x, ReviewRatio AS y
            FROM ({_genre_rows(_RELIABLE, True, 'Name, Price, ReviewRatio')})),
fits AS (SELECT Genre, covar_pop(x, y) / var_pop(x) AS slope, avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) AS intercept
         FROM ex GROUP BY Genre HAVING count(*) >= 30 AND var_pop(x) > 0)
SELECT Name, Genre, intercept + slope * x AS predicted, y - (intercept + slope * x) AS residual
FROM (SELECT DISTINCT Name, Genre, x, y FROM ex) JOIN fits USING (Genre)"""
)

STREAMING_ARRIVALS_BY_SOURCE_SQL = """
SELECT source, day, CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS on_time_rows,
  CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows
FROM (SELECT f.source, CAST(f.delivered_at AT TIME ZONE 'UTC' AS DATE) AS day,
             epoch_us(r.loaded_at) > (CAST(epoch_us(date_trunc('day', f.delivered_at AT TIME ZONE 'UTC')) AS BIGINT) + 86400000000 + 48 * 3600000000) AS late
      FROM listing_rows r JOIN feed_files f USING (feed_id))
GROUP BY source, day"""

PUBLISHER_PRICE_CHANGES_SQL = with_distinct(
    f""", seq AS (SELECT *, lag(Price) OVER w AS prev, lag(feed_id) OVER w AS prev_feed
  FROM listings WINDOW w AS (PARTITION BY Name ORDER BY {_ORDER})),
ch AS (SELECT Publisher, CAST(year(delivered_at AT TIME ZONE 'UTC') AS INTEGER) AS year, Name, abs(Price - prev) AS step
       FROM seq WHERE prev_feed IS NOT NULL AND Price IS DISTINCT FROM prev),
m AS (SELECT Publisher, year, (min(step) FILTER (WHERE rn = (n + 1) // 2) + min(step) FILTER (WHERE rn = (n + 2) // 2)) / 2 AS med
      FROM (SELECT Publisher, year, step, row_number() OVER (PARTITION BY Publisher, year ORDER BY step) AS rn,
                   count(*) OVER (PARTITION BY Publisher, year) AS n FROM ch WHERE step IS NOT NULL)
      GROUP BY Publisher, year)
SELECT Publisher, year, CAST(count(DISTINCT Name) AS BIGINT) AS titles_repriced, CAST(count(*) AS BIGINT) AS changes,
  any_value(m.med) AS median_abs_change
FROM ch LEFT JOIN m USING (Publisher, year) GROUP BY Publisher, year"""
)

CATALOG_FRESHNESS_BY_SOURCE_SQL = with_distinct(
    """, latest AS (SELECT source, Name, max(delivered_at) AS last FROM listings GROUP BY source, Name),
aged AS (SELECT source, (epoch_us((SELECT max(delivered_at) FROM listings)) - epoch_us(last)) / 86400000000.0 AS age FROM latest),
m AS (SELECT source, (min(age) FILTER (WHERE rn = (n + 1) // 2) + min(age) FILTER (WHERE rn = (n + 2) // 2)) / 2 AS med
      FROM (SELECT source, age, row_number() OVER (PARTITION BY source ORDER BY age) AS rn,
                   count(*) OVER (PARTITION BY source) AS n FROM aged)
      GROUP BY source)
SELECT source, CAST(count(*) AS BIGINT) AS titles, any_value(m.med) AS median_age_days,
  CAST(count(*) FILTER (WHERE age > 365) AS BIGINT) AS stale_titles
FROM aged JOIN m USING (source) GROUP BY source"""
)

GENRE_REVIEW_TREND_SQL = with_clean(
    f""", ex AS ({_genre_rows(_RELIABLE + ' AND ReleaseYear IS NOT NULL', True, 'ReleaseYear, ReviewRatio')}),
m AS (SELECT Genre, ReleaseYear, (min(ReviewRatio) FILTER (WHERE rn = (n + 1) // 2) + min(ReviewRatio) FILTER (WHERE rn = (n + 2) // 2)) / 2 AS med
      FROM (SELECT *, row_number() OVER (PARTITION BY Genre, ReleaseYear ORDER BY ReviewRatio) AS rn,
                  count(*) OVER (PARTITION BY Genre, ReleaseYear) AS n FROM ex)
      GROUP BY Genre, ReleaseYear)
SELECT e.Genre, e.ReleaseYear, CAST(count(*) AS BIGINT) AS games, {round_even('any_value(m.med)', 3)} AS median_review_ratio
FROM ex e JOIN m USING (Genre, ReleaseYear) GROUP BY e.Genre, e.ReleaseYear"""
)

APPROX_TOP_GENRES_SQL = with_clean(
    f""", tokens AS (SELECT unnest({_labels()}) AS Genre FROM cleaned WHERE Name <> ''),
counts AS (SELECT Genre, count(*) AS n FROM tokens GROUP BY Genre)
SELECT Genre, CAST(n AS BIGINT) AS approx_count FROM counts WHERE n >= (SELECT sum(n) FROM counts) * 0.01"""
)

RESOLVE_GAME_IDENTITY_SQL = with_distinct(
    f""", edges AS (SELECT DISTINCT Name, {_strip('app_id')} AS app FROM listings
               WHERE regexp_full_match({_strip('app_id')}, '[0-9]+')),
links AS (SELECT DISTINCT a.Name AS n1, b.Name AS n2 FROM edges a JOIN edges b USING (app)),
reach AS (
  WITH RECURSIVE r(n, m) AS (
    SELECT DISTINCT Name, Name FROM listings
    UNION
    SELECT r.n, links.n2 FROM r JOIN links ON links.n1 = r.m)
  SELECT n, min(m) AS game_key FROM r GROUP BY n),
sizes AS (SELECT game_key, count(*) AS names FROM reach GROUP BY game_key),
apps AS (SELECT game_key, count(DISTINCT app) AS app_ids FROM reach JOIN edges ON edges.Name = reach.n GROUP BY game_key)
SELECT n AS Name, game_key, CAST(names AS BIGINT) AS names, CAST(coalesce(app_ids, 0) AS BIGINT) AS app_ids
FROM reach JOIN sizes USING (game_key) LEFT JOIN apps USING (game_key)"""
)

# The exported CSV read back: text never null (an empty field is empty text).
EXPORT_CLEAN_CSV_SQL = with_clean(
    "SELECT Name, ReleaseDate, Price, EstimatedOwners, Genres, Publisher, PositiveReviews, NegativeReviews, "
    "IsFree, ReleaseYear, ReleaseMonth, coalesce(ReleaseSeason, '') AS ReleaseSeason, TotalReviews, ReviewRatio FROM clean"
)

# Query name -> statement.
STATEMENTS = {
    "clean_catalog": CLEAN_CATALOG_SQL,
    "mart_pricing_by_season": MART_PRICING_BY_SEASON_SQL,
    "mart_pricing_by_month": MART_PRICING_BY_MONTH_SQL,
    "mart_review_features": MART_REVIEW_FEATURES_SQL,
    "mart_genre_reviews": MART_GENRE_REVIEWS_SQL,
    "mart_market_segments": MART_MARKET_SEGMENTS_SQL,
    "mart_free_vs_paid": MART_FREE_VS_PAID_SQL,
    "mart_genre_segments": MART_GENRE_SEGMENTS_SQL,
    "search_games": SEARCH_GAMES_SQL,
    "pricing_by_month": PRICING_BY_MONTH_SQL,
    "pricing_by_season": PRICING_BY_SEASON_SQL,
    "price_vs_review_ratio": PRICE_VS_REVIEW_RATIO_SQL,
    "reviews_by_genre": REVIEWS_BY_GENRE_SQL,
    "reviews_by_publisher": REVIEWS_BY_PUBLISHER_SQL,
    "free_vs_paid": FREE_VS_PAID_SQL,
    "avg_price_by_genre": AVG_PRICE_BY_GENRE_SQL,
    "export_clean_csv": EXPORT_CLEAN_CSV_SQL,
    "price_trend_by_year": PRICE_TREND_BY_YEAR_SQL,
    "pricing_by_year_month": PRICING_BY_YEAR_MONTH_SQL,
    "owners_by_price_band": OWNERS_BY_PRICE_BAND_SQL,
    "review_density_by_price_band": REVIEW_DENSITY_BY_PRICE_BAND_SQL,
    "genre_price_band_matrix": GENRE_PRICE_BAND_MATRIX_SQL,
    "genre_pair_cooccurrence": GENRE_PAIR_COOCCURRENCE_SQL,
    "season_genre_pricing": SEASON_GENRE_PRICING_SQL,
    "top_rated_per_genre": TOP_RATED_PER_GENRE_SQL,
    "genre_price_quartiles": GENRE_PRICE_QUARTILES_SQL,
    "price_histogram": PRICE_HISTOGRAM_SQL,
    "estimated_reach_by_genre": ESTIMATED_REACH_BY_GENRE_SQL,
    "publisher_price_segments": PUBLISHER_PRICE_SEGMENTS_SQL,
    "publisher_release_activity": PUBLISHER_RELEASE_ACTIVITY_SQL,
    "genre_year_counts": GENRE_YEAR_COUNTS_SQL,
    "genre_season_cube": GENRE_SEASON_CUBE_SQL,
    "reviews_by_owner_range": REVIEWS_BY_OWNER_RANGE_SQL,
    "top_publishers_by_reviews": TOP_PUBLISHERS_BY_REVIEWS_SQL,
    "price_review_correlation_by_genre": PRICE_REVIEW_CORRELATION_BY_GENRE_SQL,
    "catalog_quality_summary": CATALOG_QUALITY_SUMMARY_SQL,
    "near_duplicate_titles": NEAR_DUPLICATE_TITLES_SQL,
    "current_catalog_latest": CURRENT_CATALOG_LATEST_SQL,
    "catalog_history_scd2": CATALOG_HISTORY_SCD2_SQL,
    "price_change_history": PRICE_CHANGE_HISTORY_SQL,
    "free_to_play_conversions": FREE_TO_PLAY_CONVERSIONS_SQL,
    "feed_snapshot_diff": FEED_SNAPSHOT_DIFF_SQL,
    "source_price_comparison": SOURCE_PRICE_COMPARISON_SQL,
    "source_coverage": SOURCE_COVERAGE_SQL,
    "duplicate_name_report": DUPLICATE_NAME_REPORT_SQL,
    "profile_feed_columns": PROFILE_FEED_COLUMNS_SQL,
    "map_feed_headers": MAP_FEED_HEADERS_SQL,
    "feed_quality_report": FEED_QUALITY_REPORT_SQL,
    "quarantine_rejected_listings": QUARANTINE_REJECTED_LISTINGS_SQL,
    "late_row_report": LATE_ROW_REPORT_SQL,
    "release_date_parse_audit": RELEASE_DATE_PARSE_AUDIT_SQL,
    "price_parse_audit": PRICE_PARSE_AUDIT_SQL,
    "review_ratio_price_fit": REVIEW_RATIO_PRICE_FIT_SQL,
    "publisher_price_changes": PUBLISHER_PRICE_CHANGES_SQL,
    "catalog_freshness_by_source": CATALOG_FRESHNESS_BY_SOURCE_SQL,
    "genre_review_trend": GENRE_REVIEW_TREND_SQL,
    "approx_top_genres": APPROX_TOP_GENRES_SQL,
    "resolve_game_identity": RESOLVE_GAME_IDENTITY_SQL,
    "incremental_clean_catalog": CLEAN_CATALOG_SQL,
    "streaming_free_vs_paid": FREE_VS_PAID_SQL,
    "streaming_arrivals_by_source": STREAMING_ARRIVALS_BY_SOURCE_SQL,
}
