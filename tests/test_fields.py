"""Field rules of the crawler on worked examples."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelsense.functions import fields as FF


def _one(spark, col_fn, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(col_fn(F.col("x"))).collect()]


def test_money(spark):
    assert _one(spark, FF.parse_dollars, ["$425,000,000", "$0", "N/A", "$-", "", None, " $1,2 "]) == \
        [425000000, 0, None, None, None, None, 12]


def test_title_and_year(spark):
    assert _one(spark, FF.clean_title, ["Alpha (2001) - Reel", "short", "1234567", None]) == \
        ["Alpha (2001)", "", "", ""]
    assert _one(spark, FF.parse_year, ["(2001)", "()", "(x)", "2", None]) == [2001, 0, 0, 0, 0]


def test_ratings(spark):
    assert _one(spark, FF.parse_movie_rating, ["7.9", "N/A", None]) == [7.9, 0.0, 0.0]
    assert _one(spark, FF.parse_review_rating, ["8/10", "4.5/10", "no/10", None]) == [8.0, 4.5, None, None]


def test_names_and_ids(spark):
    assert _one(spark, FF.clean_name, ["\n  Dir, One  ", "A"]) == ["Dir, One", "A"]
    assert _one(spark, FF.clean_actor, [" Lenith Vero, Jr.,", "B"]) == ["Lenith Vero Jr.", "B"]
    assert _one(spark, FF.title_id, ["/title/tt1/?x", None]) == ["tt1", None]
    assert _one(spark, FF.encode_label, ["neg", "pos", "other"]) == [0, 1, 1]
