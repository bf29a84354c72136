"""Crawl-page jobs: reference SQL on the tables and hand-built pages for the DOM rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelsense.functions import html as H
from reelsense.operators import pages as P
from reelsense.plans import crawl as C
from tests.oracle import assert_same

CASES = [
    (C.latest_page_fetch, C.LATEST_PAGE_FETCH_SQL),
    (C.budget_rows, C.BUDGET_ROWS_RESULT_SQL),
    (C.budget_head, C.BUDGET_HEAD_SQL),
    (C.search_first_hit, C.SEARCH_FIRST_HIT_SQL),
    (C.crawl_urls, C.CRAWL_URLS_SQL),
    (C.page_fetch_retries, C.PAGE_FETCH_RETRIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


# The pages below are made up for the tests.
TITLE_PAGE = """<html><head><title>Alpha &amp; Co (2001) - Reel</title></head><body>
<span id="titleYear">(<a>2001</a>)</span> <span itemprop="ratingValue">7.9</span>
<span itemprop="genre">Action</span> <span itemprop="genre"> Drama</span>
<span itemprop="director">
 <a><span itemprop="name">Dir, One</span></a> </span>
<span itemprop="actors"> <a><span>A</span></a>, </span> <span itemprop="actors"> <a><span>B, Jr.</span></a> </span>
</body></html>"""

REVIEWS_PAGE = """<html><body><div id="main"><h2>User Reviews</h2>
<span class="note">sorted</span>
<div><h2>Great &lt;fun&gt;</h2>
<img alt="8/10" src="x.png"></div>
<p>Loved it<br/>truly &amp; deeply</p>
<div><h2>No stars</h2>
<b>no rating</b></div>
<p>Skipped</p>
<div><h2>Half</h2>
<img alt="4.5/10"></div>
<p>Meh</p>
</div></body></html>"""


def _pages(spark, rows):
    t = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(u, s, t, h) for u, s, h in rows], "url string, status int, fetched_at timestamp, html string")


def test_title_page_fields(spark):
    pages = _pages(spark, [
        ("http://films.example/title/tt1/?ref_=fn_tt_tt_1", 200, TITLE_PAGE),
        ("http://films.example/title/tt2/?ref_=fn_tt_tt_1", 200, "<html><body>nothing</body></html>"),
        ("http://films.example/title/tt3/?ref_=fn_tt_tt_1", 404, TITLE_PAGE),
    ])
    rows = {r.url[-20:]: r for r in P.title_pages(P.latest_fetches(pages)).collect()}
    assert len(rows) == 2
    a = [r for u, r in rows.items() if "tt1" in u][0]
    assert a.title == "Alpha & Co (2001)"
    assert a.genres == ["Action", " Drama"]
    assert (a.score, a.year, a.director) == (7.9, 2001, "Dir, One")
    assert a.actors == ["A", "B Jr."]
    empty = [r for u, r in rows.items() if "tt2" in u][0]
    assert (empty.title, empty.genres, empty.score, empty.year, empty.director, empty.actors) == ("", [], 0.0, 0, "", [])


def test_review_page_rules(spark):
    pages = _pages(spark, [("http://films.example/title/tt1/reviews?ref_=tt_urv", 200, REVIEWS_PAGE)])
    rows = P.review_pages(P.latest_fetches(pages)).orderBy("review_pos").collect()
    assert [(r.review_pos, r.title, r.score, r.content) for r in rows] == [
        (0, "Great <fun>", 8.0, "Loved ittruly & deeply"),
        (1, "Half", 4.5, "Meh"),
    ]


def test_first_result_href(spark):
    html = ('<td class="primary_photo"><a href="/title/tt9/">x</a></td>'
            '<td class="a result_text b"> <a class="q" href="/title/tt1/?x&amp;y">Alpha</a></td>'
            '<td class="result_text"><a href="/title/tt2/">B</a></td>')
    df = spark.createDataFrame([(html,), ('<td class="result_text">no link</td><td class="result_text"><a href="/t">',),
                                ("No results found",)], "html string")
    got = [r[0] for r in df.select(H.first_result_href(F.col("html"))).collect()]
    assert got == ["/title/tt1/?x&y", None, None]


def test_outcomes_cover_every_valid_listing(spark, sf001):
    outcomes = {r.outcome: r.listings for r in C.crawl_outcomes(spark, sf001).collect()}
    valid = C.budget_rows(spark, sf001).where("valid").count()
    assert sum(outcomes.values()) == valid
    fetched = C.fetch_movies(spark, sf001)
    assert fetched.count() == valid
    assert fetched.where("found").count() == outcomes.get("ok", 0)


def test_movie_encode_round_trip(spark, sf001):
    import json
    enc = {r.row_pos: json.loads(r.value) for r in C.movie_encode(spark, sf001).collect()}
    for r in C.fetch_movies(spark, sf001).collect():
        v = enc[r.row_pos]
        if not r.found:
            assert v == {"budget": r.budget, "gross": r.gross}
        else:
            assert set(v) == {"budget", "gross", "title", "genres", "score", "year", "director", "actors", "reviews"}
            assert v["title"] == r.title and v["genres"] == r.genres and len(v["reviews"]) == len(r.reviews)
