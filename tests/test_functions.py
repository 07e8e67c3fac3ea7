"""Hand-derived answers for the column rules, on small rows built here (made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ludex.functions import (
    clean_price,
    coerce_count,
    fill_unknown,
    flag_free,
    genre_tokens,
    month_label,
    normalize_flag,
    normalize_text,
    parse_release_date,
    price_band,
    release_season,
    review_ratio,
    round_half_even,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_normalize_text_collapses_unicode_white_space(spark):
    out = one_column(spark, ["  Star \t Forge ", "a  b", None, "x y　", "\x1cz"], normalize_text)
    assert out == ["Star Forge", "a b", "", "x y", "z"]


def test_fill_unknown_only_replaces_blank(spark):
    out = one_column(spark, ["", "  ", "NA", "Action"], lambda c: fill_unknown(normalize_text(c)))
    assert out == ["Unknown", "Unknown", "NA", "Action"]


def test_coerce_count_truncates_and_rejects_separators(spark):
    out = one_column(spark, ["12", "3.9", "-3.9", "1e3", "1,234", "n/a", "", None, "3e3", " 7 "], coerce_count)
    assert out == [12, 3, -3, 1000, 0, 0, 0, 0, 3000, 7]


def test_clean_price_rules(spark):
    texts = ["$19.99", "1,299.99", "19,99", "-5", "Free", "Free to Play", "Free To Play", "free", "", " $9.99 ", "USD 9.99", "N/A", "0", "0.00"]
    prices = one_column(spark, texts, clean_price)
    assert prices == [19.99, 1299.99, 1999.0, -5.0, 0.0, 0.0, None, None, None, 9.99, None, None, 0.0, 0.0]
    free = one_column(spark, texts, lambda c: flag_free(clean_price(c)))
    assert free == [False, False, False, False, True, True, True, True, True, False, True, True, True, True]


def test_release_dates_and_seasons(spark):
    texts = ["Oct 21, 2008", "May 2020", "2021-12-04", "Feb 30, 2020", "Coming soon", "21 Oct, 2008",
             "October 21, 2008", "10/21/2008", "21/10/2008", "Q3 2011", "2008", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_release_date(F.col("t")).alias("d"))
    df = df.select(F.year("d").alias("y"), F.month("d").alias("m"), release_season(F.month("d")).alias("s"))
    got = [tuple(r) for r in df.collect()]
    assert got[0] == (2008, 10, "Fall")
    assert got[1] == (2020, 5, "Spring")
    assert got[2] == (2021, 12, "Winter")
    assert got[3] == (None, None, None)
    assert got[4] == (None, None, None)
    assert got[5] == (2008, 10, "Fall")
    assert got[6] == (2008, 10, "Fall")
    assert got[7] == (2008, 10, "Fall")
    assert got[8] == (2008, 10, "Fall")
    assert got[9] == (None, None, None)
    assert got[10] == (2008, 1, "Winter")
    assert got[11] == (None, None, None)


def test_review_ratio(spark):
    df = spark.createDataFrame([(3, 1), (0, 5), (0, 0)], "p long, n long")
    got = df.select((F.col("p") + F.col("n")).alias("t"), review_ratio(F.col("p"), F.col("p") + F.col("n")).alias("r")).collect()
    assert [tuple(r) for r in got] == [(4, 0.75), (5, 0.0), (0, None)]


def test_flag_reading(spark):
    values = ["TRUE", "1", "yes", "1.0", "y", "", " true ", None]
    assert one_column(spark, values, normalize_flag) == [True, True, True, False, False, False, True, False]
    assert one_column(spark, values, lambda c: normalize_flag(c, trim=False))[6] is False


def test_price_band_edges(spark):
    out = one_column(spark, [0.0, 0.01, 9.99, 10.0, 29.99, 30.0, -1.0, None], price_band, "double")
    assert out == ["Free", "Cheap (<$10)", "Cheap (<$10)", "Mid ($10-$29.99)", "Mid ($10-$29.99)", "Premium ($30+)", "Free", "Unknown"]


@pytest.mark.parametrize("value,expected", [(0.125, 0.12), (1.015, 1.01), (2.665, 2.66), (0.135, 0.14), (2.5, 2.5)])
def test_round_half_even_scales_like_the_float_rule(spark, value, expected):
    assert one_column(spark, [value], lambda c: round_half_even(c, 2), "double") == [expected]


def test_round_half_even_on_exact_decimal_ties(spark):
    df = spark.createDataFrame([("2.675",), ("2.665",)], "v string")
    got = [r[0] for r in df.select(round_half_even(F.col("v").cast("decimal(38,9)"), 2)).collect()]
    assert got == [2.68, 2.66]


def test_genre_tokens_keep_repeats(spark):
    df = spark.createDataFrame([("Action, ,UNKNOWN,Action",)], "g string")
    marts = df.select(genre_tokens(F.col("g"), drop_unknown=True)).collect()[0][0]
    queries = df.select(genre_tokens(F.col("g"), drop_unknown=False)).collect()[0][0]
    assert marts == ["Action", "Action"]
    assert queries == ["Action", "UNKNOWN", "Action"]


def test_month_label(spark):
    assert one_column(spark, [1, 12, 13], month_label, "int") == ["Jan", "Dec", "13"]


def test_exact_mean_keeps_values_beyond_the_decimal_range(spark):
    from ludex.functions import exact_mean

    df = spark.createDataFrame([("a", 2.675), ("a", 2.675), ("b", 1e35), ("b", 1.0)], "k string, v double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(exact_mean(F.col("v")).alias("m")).collect()}
    assert got["a"] == 2.675
    assert got["b"] == 5e34
    rounded = df.groupBy("k").agg(exact_mean(F.col("v"), places=2)).collect()
    assert dict(map(tuple, rounded)) == {"a": 2.68, "b": 5e34}
