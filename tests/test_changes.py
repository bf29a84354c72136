"""The feed of changed movies against a replay of the crawl, moment by moment; the pages are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from reelsense.operators import pages as P
from reelsense.plans import changes as G
from reelsense.plans import crawl as C

PAGE = "url string, status int, fetched_at timestamp, html string"
FIELDS = ["name", "budget", "gross", *C.MOVIE_COLUMNS]
START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
LISTING = "http://budgets.example/movies/budgets/all/"


def listing(*rows) -> str:
    cells = "".join(f"<tr><td>1</td><td>d</td><td><a>{n}</a></td><td>${b}</td><td>$1</td><td>${g}</td></tr>" for n, b, g in rows)
    return f"<table>{cells}</table>"


def history(spark):
    """Fetches in order: a film is listed twice, fails, comes back, gets another rating and another search hit."""
    site, name = P.FILM_SITE, "Alpha One"
    search = site + "/find?ref_=nv_sr_fn&q=Alpha+One&s=tt"
    hit = '<table class="findList"><tr><td class="result_text"><a href="/title/tt{}/?ref_=fn">A</a></td></tr></table>'
    title = '<title>Alpha (2001) - Reel</title><span itemprop="ratingValue">{}</span>'
    one, two = (f"{site}/title/tt{n}/?ref_=fn" for n in (1, 2))
    reviews = [f"{site}/title/tt{n}/reviews?ref_=tt_urv" for n in (1, 2)]
    return [
        (LISTING + "1", 200, listing((name, 5, 6), ("Nowhere", 1, 1))), (search, 200, hit.format(1)),
        (one, 200, title.format(7)), (reviews[0], 200, "<html></html>"), (one, 500, "down"), (one, 200, title.format(7)),
        (LISTING + "101", 200, listing((name, 5, 6))), (LISTING + "1", 503, "down"),
        (LISTING + "1", 200, listing((name, 5, 6), ("Nowhere", 1, 1))), (one, 200, title.format(8)),
        (two, 200, title.format(3)), (search, 200, hit.format(2)), (reviews[1], 200, ""), (search, 200, hit.format(1)),
    ]


def write(spark, folder, rows):
    for table, chosen in (("budget_pages", [r for r in rows if r[0].startswith(LISTING)]),
                          ("film_pages", [r for r in rows if not r[0].startswith(LISTING)])):
        # Every fetch is stored twice.
        spark.createDataFrame(chosen * 2, PAGE).write.parquet(f"{folder}/{table}.parquet")


def test_changes_equal_a_replay(spark, tmp_path):
    rows = [(url, status, START + dt.timedelta(hours=i), html) for i, (url, status, html) in enumerate(history(spark))]
    expected, before = Counter(), Counter()
    for n in range(4, len(rows) + 1):
        write(spark, f"{tmp_path}/{n}", rows[:n])
        names = C.budget_rows(spark, f"{tmp_path}/{n}").select("row_pos", "name")
        found = C._fetched_movies(spark, f"{tmp_path}/{n}").where("found").join(names, "row_pos").select(*FIELDS)
        now = Counter(map(repr, found.collect()))
        if now:
            expected.update({(rows[n - 1][2], movie): more for movie, more in (now - before).items()})
            before = now
    whole = f"{tmp_path}/{len(rows)}"
    changes = G.crawl_changes(spark, whole).select(F.unix_seconds("published_at"), F.struct(*FIELDS))
    got = Counter((dt.datetime.fromtimestamp(at, dt.timezone.utc), repr(movie)) for at, movie in changes.collect())
    assert got == expected and len(expected) >= 5

    feed = f"{tmp_path}/feed"
    first = G.crawl_changes(spark, f"{tmp_path}/9", feed).count()
    later = G.crawl_changes(spark, whole, feed).count()
    assert first + later == sum(expected.values()) and later
    assert G.crawl_changes(spark, whole, feed).count() == 0
    assert spark.read.text(feed + "/topics/raw").count() == first + later


def test_no_pages_no_changes(spark, tmp_path):
    write(spark, str(tmp_path), [])
    assert G.crawl_changes(spark, str(tmp_path)).count() == 0
