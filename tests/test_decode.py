"""Validation rules of the movie decoder on hand-made messages (made up for the test)."""

from __future__ import annotations

from reelsense.operators.messages import decode_movies

BASE = '"budget": 1, "gross": 2, "title": "T", "genres": ["a"], "score": 7.5, "year": 2001, "director": null, "actors": ["x"]'
REVIEW = '{"title": "t", "score": 8, "content": "c", "sentiment": 1}'

CASES = {
    "ok": ('{%s, "reviews": [%s, {"title": "u", "score": 1.5, "content": "d", "sentiment": 0, "x": 1}]}'
           % (BASE, REVIEW), None),
    "empty_reviews": ('{%s, "reviews": []}' % BASE, None),
    "null_element": ('{%s, "reviews": [null]}' % BASE, "field:reviews"),
    "missing_sentiment": ('{%s, "reviews": [%s, {"title": "u", "score": 1, "content": "d"}]}' % (BASE, REVIEW),
                          "field:reviews"),
    "score_as_string": ('{%s, "reviews": [{"title": "t", "score": "8", "content": "c", "sentiment": 1}]}' % BASE,
                        "field:reviews"),
    "mixed_title_types": ('{%s, "reviews": [%s, {"title": 5, "score": 8, "content": "c", "sentiment": 1}]}'
                          % (BASE, REVIEW), "field:reviews"),
    "sentiment_2": ('{%s, "reviews": [{"title": "t", "score": 8, "content": "c", "sentiment": 2}]}' % BASE,
                    "field:reviews"),
    "sentiment_float": ('{%s, "reviews": [{"title": "t", "score": 8, "content": "c", "sentiment": 1.0}]}' % BASE,
                        "field:reviews"),
    "nested_extra": ('{%s, "reviews": [{"title": "t", "score": 8, "content": "c", "sentiment": 1, '
                     '"meta": {"title": "x"}}]}' % BASE, None),
    "nested_bad_title": ('{%s, "reviews": [{"title": 3, "score": 8, "content": "c", "sentiment": 1, '
                         '"meta": {"title": "x"}}]}' % BASE, "field:reviews"),
    "null_title": ('{%s, "reviews": [{"title": null, "score": 8, "content": "c", "sentiment": 1}]}' % BASE,
                   "field:reviews"),
    "string_element": ('{%s, "reviews": ["x"]}' % BASE, "field:reviews"),
    "genre_null": ('{"budget": 1, "gross": 2, "title": "T", "genres": ["a", null], "score": 7.5, "year": 2001, '
                   '"actors": [], "reviews": []}', "field:genres"),
    "genre_number": ('{"budget": 1, "gross": 2, "title": "T", "genres": ["a", 1], "score": 7.5, "year": 2001, '
                     '"actors": [], "reviews": []}', "field:genres"),
    "budget_string": ('{"budget": "1", "gross": 2}', "field:budget"),
    "year_text": ('{"budget": 1, "gross": 2, "title": "T", "genres": [], "score": 1, "year": "x"}', "field:year"),
    "no_title": ('{"budget": 1, "gross": 2, "genres": []}', "field:title"),
    "director_number": ('{"budget": 1, "gross": 2, "title": "T", "genres": [], "score": 1, "year": 1, '
                        '"director": 5}', "field:director"),
    "array": ('[%s]' % REVIEW, "json"),
    "truncated": ('{"budget": 1', "json"),
    "blank": ("  ", "json"),
    "null_literal": ("null", "json"),
    "null_value": (None, "null"),
}


def test_reasons(spark):
    df = spark.createDataFrame([(k, v) for k, (v, _) in CASES.items()], "name string, value string")
    got = {r.name: r.reason for r in decode_movies(df, keep=("name",)).collect()}
    assert got == {k: reason for k, (_, reason) in CASES.items()}


def test_typed_fields_of_valid_message(spark):
    df = spark.createDataFrame([("ok", CASES["ok"][0])], "name string, value string")
    r = decode_movies(df, keep=("name",)).first()
    assert (r.budget, r.gross, r.title, r.genres, r.score, r.year, r.director, r.actors) == \
        (1, 2, "T", ["a"], 7.5, 2001, None, ["x"])
    assert [(x.title, x.score, x.content, x.sentiment) for x in r.reviews] == [("t", 8.0, "c", 1), ("u", 1.5, "d", 0)]
