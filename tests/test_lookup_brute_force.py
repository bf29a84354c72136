"""Page lookups recomputed in pandas from the extracted pages and compared with the jobs."""

from __future__ import annotations

import pandas as pd

from reelsense.plans import crawl as C


def _latest_status(film_pages: pd.DataFrame) -> dict:
    latest = film_pages.sort_values("fetched_at").groupby("url").tail(1)
    return dict(zip(latest.url, latest.status))


def test_assemble_and_recrawl(spark, data_root):
    d = f"{data_root}/sf0.01"
    film = pd.read_parquet(f"{d}/film_pages.parquet")
    status = _latest_status(film)
    urls = C.crawl_urls(spark, d).toPandas()
    titles = {r.url: r for r in C.movie_page_extract(spark, d).collect()}
    reviews = {}
    for r in C.review_extract(spark, d).orderBy("url", "review_pos").collect():
        reviews.setdefault(r.url, []).append((r.title, r.score, r.content))
    assembled = {r.name: r for r in C.assemble_movie(spark, d).collect()}
    assert set(assembled) == set(urls.name)
    for u in urls.itertuples():
        found = (u.title_url is not None and status.get(u.title_url) == 200
                 and status.get(u.reviews_url) == 200)
        a = assembled[u.name]
        assert a.found == found, u.name
        if found:
            assert a.title == titles[u.title_url].title
            assert [(x.title, x.score, x.content) for x in a.reviews] == reviews.get(u.reviews_url, [])
        else:
            assert a.title is None and a.reviews is None

    rows = C.budget_rows(spark, d).where("valid").toPandas().merge(urls, on="name", how="left")
    expected = {}
    for r in rows.itertuples():
        for url in (r.search_url, r.title_url, r.reviews_url):
            if url is None or (isinstance(url, float) and pd.isna(url)):
                if url is r.title_url:
                    break
                continue
            st = status.get(url)
            if st == 200:
                if url == r.search_url and (r.title_url is None or pd.isna(r.title_url)):
                    break
                continue
            if st is None or st == 429 or 500 <= st < 600:
                reason = "never" if st is None else "retry"
                key = (url, reason, None if st is None else int(st))
                expected[key] = expected.get(key, 0) + 1
            break
    got = {(r.url, r.reason, r.last_status): r.listings for r in C.recrawl_queue(spark, d).collect()}
    assert got == expected
