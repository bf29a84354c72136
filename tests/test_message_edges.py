"""Messages and pages at the edge of what is valid; all are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelsense.functions import html as H
from reelsense.operators.dumps import split_members
from reelsense.operators.messages import decode_movies, normalize_payloads, payload_kinds
from reelsense.operators.pages import budget_rows

MOVIE = ('{"budget": 1, "gross": 2, "title": "T", "genres": [], "score": %s, "year": 2001, "director": "d", '
         '"actors": [], "reviews": []}')


def test_one_whole_json_value_is_accepted(spark):
    values = [MOVIE % 1, MOVIE % 1 + " garbage", (MOVIE % 1) * 2, (MOVIE % 1)[:-1] + ', "title": "U"}', MOVIE % "1e20",
              MOVIE % 1 + ',"end of message"', "null"]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value string")
    decoded = {r["offset"]: r for r in decode_movies(df, keep=("offset",)).collect()}
    assert [decoded[i]["reason"] for i in range(7)] == [None, "json", "json", None, None, "json", "json"]
    assert decoded[3]["title"] == "U" and decoded[4]["score"] == 1e20
    assert {r["offset"] for r in normalize_payloads(df).collect()} == {0, 3, 4}
    kinds = {r["offset"]: r["kind"] for r in payload_kinds(df).collect()}
    assert [kinds[i] for i in range(7)] == [
        "object", "malformed", "malformed", "object", "object", "malformed", "other"]


def test_listing_pages_without_cells_or_number(spark):
    row = "".join(f"<td>{c}</td>" for c in ("1", "d", "Ocean&apos;s", "$5", "$6", "$7"))
    pages = spark.createDataFrame([("http://x/all/1", 200, "<table></table>"), ("http://x/all", 200, row)],
                                  "url string, status int, html string")
    assert [(r["row_pos"], r["name"]) for r in budget_rows(pages).collect()] == [(0, "Ocean's")]


def test_single_quoted_link_and_bare_less_than(spark):
    page = "<td class='result_text'><a href='/title/1'>x</a></td>"
    df = spark.createDataFrame([(page,)], "html string")
    assert df.select(H.first_result_href(F.col("html"))).first()[0] == "/title/1"
    found = H.review_candidates("<div><h2>I <3 it, Me < You</h2>\n<img alt='8/10'></div>\n<p>B</p>\n")
    assert len(found) == 1


def test_text_that_holds_an_end_mark_is_refused(spark):
    df = spark.createDataFrame([(0, 0, MOVIE % 1 + ',"end of message"]')], "partition int, offset long, value string")
    assert decode_movies(df).first()["reason"] == "json"


def test_large_arrays_are_split_before_parsing(spark):
    values = ['[%s, 5, {"title": "b]"}, [], null, "{}"]' % (MOVIE % 1), MOVIE % 1, "[]", "[1] x", '{"a": [1]}', " [{}] ", None]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value string")
    whole, split = ({(r["offset"], r["item"], r["movie"]) for r in normalize_payloads(df, parsed_whole=size)
                     .select("offset", "item", F.to_json("movie_v").alias("movie")).collect()} for size in (10**8, 0))
    assert len(whole) == 5 and whole == split - {(0, 5, "{}")}  # a string that holds an object cannot be told apart


def test_dump_members_keep_half_surrogates_and_refuse_nan():
    error, members = split_members('{"a\\ud800": {"title": "x\\ud83d"}, "b": {"title": "é"}}')
    assert error is None and members == [(0, "a?", '{"title": "x\\ud83d"}'), (1, "b", '{"title": "\\u00e9"}')]
    assert split_members('{"a": {"score": NaN}}') == ("json", [])
