"""Crawled pages to movie records: latest fetches, listing rows, search hits, title and review pages.

The crawl is a table of fetches; the lookups of a listed film (search page,
title page, reviews page) are equi-joins on URL.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsense.functions import html as H
from reelsense.functions.fields import (clean_actor, clean_name, clean_title, parse_dollars, parse_movie_rating,
                                       parse_review_rating, parse_year, title_id)
from reelsense.functions.html import review_candidates, title_page_fields
from reelsense.functions.tasks import ship_with_tasks
from reelsense.operators.indexing import global_index

FILM_SITE = "http://films.example"


def latest_fetches(pages: DataFrame) -> DataFrame:
    """One row per url: the latest fetch's status, fetched_at and html, with the number of distinct fetches.

    Copies of a fetch share url and fetched_at.  ``max`` over a struct led by
    fetched_at picks the latest fetch and each task keeps one candidate per
    url before the shuffle; distinct fetches are counted from (url,
    fetched_at) pairs, so a url fetched very often never gathers its fetch
    times in one place.
    """
    latest = (pages.groupBy("url").agg(F.max(F.struct("fetched_at", "status", "html")).alias("__l")))
    fetches = (pages.select("url", "fetched_at").distinct()
               .groupBy("url").agg(F.count(F.lit(1)).alias("fetches")))
    return (latest.join(fetches, "url")
            .select("url", F.col("__l.status").alias("status"), F.col("__l.fetched_at").alias("fetched_at"),
                    F.col("__l.html").alias("html"), "fetches", (F.col("__l.status") == 200).alias("ok")))


def latest_status(pages: DataFrame) -> DataFrame:
    """``url, status`` of each url's latest fetch, without page bodies."""
    return (pages.groupBy("url").agg(F.max(F.struct("fetched_at", "status")).alias("__l"))
            .select("url", F.col("__l.status").alias("status")))


def listed_films(pages: DataFrame, key: str = "url") -> DataFrame:
    """``page, place, name, budget, gross`` of every row of the good listing pages; money that does not parse is null.

    Cells of a page form rows of six, numbered by ``place``.  ``page`` is the column ``key``.
    """
    cells = pages.where(F.col("status") == 200).select(F.col(key).alias("page"), H.td_cells(F.col("html")).alias("__cells"))
    rows = cells.select("page", "__cells",
                        F.explode(F.sequence(F.lit(0), F.floor(F.size("__cells") / 6).cast("int"))).alias("place"))
    rows = rows.where(F.col("place") * 6 + 6 <= F.size("__cells"))

    def cell(k: int) -> Column:
        return F.get(F.col("__cells"), F.col("place") * 6 + (k - 1))

    return rows.select("page", "place", clean_name(H.text_of(cell(3))).alias("name"),
                       parse_dollars(H.text_of(cell(4))).alias("budget"), parse_dollars(H.text_of(cell(6))).alias("gross"))


def budget_rows(latest_budget_pages: DataFrame) -> DataFrame:
    """``row_pos, page_url, name, budget, gross, valid`` from the latest good listing pages.

    Pages order by the number ending the url (0 without one), then by url; row_pos numbers rows over all
    pages, shifted per page by the rows of the pages before it.
    """
    page_no = F.coalesce(F.regexp_extract("page", r"(\d+)$", 1).try_cast("long"), F.lit(0))
    parsed = listed_films(latest_budget_pages).withColumn("__page_no", page_no)
    valid = F.col("budget").isNotNull() & F.col("gross").isNotNull()
    numbered = global_index(parsed, "__page_no", [F.col("page"), F.col("place")], "row_pos")
    return numbered.select(
        F.col("row_pos").cast("int").alias("row_pos"), F.col("page").alias("page_url"), "name",
        F.when(valid, F.col("budget")).alias("budget"), F.when(valid, F.col("gross")).alias("gross"),
        valid.alias("valid"))


def search_hits(latest_film_pages: DataFrame, site: str = FILM_SITE, key: str = "url") -> DataFrame:
    """``url, hit, title_id`` for every search page whose latest fetch is good.

    Here and below, ``url`` holds the column ``key``: pages with several fetches are told apart by another one.
    """
    pages = latest_film_pages.where(F.col("url").startswith(site + "/find?") & (F.col("status") == 200))
    hit = H.first_result_href(F.col("html"))
    return pages.select(F.col(key).alias("url"), hit.alias("hit")).withColumn("title_id", title_id(F.col("hit")))


def search_url(name: Column, site: str = FILM_SITE) -> Column:
    """Search URL of a listed name, the name form-encoded as UTF-8 (space as '+')."""
    return F.concat(F.lit(site + "/find?ref_=nv_sr_fn&q="), F.url_encode(name), F.lit("&s=tt"))


_TITLE_FIELDS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("title_text", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("rating_text", T.StringType()),
    T.StructField("year_text", T.StringType()),
    T.StructField("director_text", T.StringType()),
    T.StructField("actors", T.ArrayType(T.StringType())),
])

_REVIEW_FIELDS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("candidates", T.ArrayType(T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("alt", T.StringType()),
        T.StructField("content", T.StringType()),
    ]))),
])


def _title_batches(batches):
    schema = pa.schema([(f.name, pa.list_(pa.string()) if isinstance(f.dataType, T.ArrayType) else pa.string())
                        for f in _TITLE_FIELDS.fields])
    for batch in batches:
        urls = batch.column("url").to_pylist()
        htmls = batch.column("html").to_pylist()
        fields = [title_page_fields(h) for h in htmls]
        cols = {"url": urls}
        for name in ("title_text", "genres", "rating_text", "year_text", "director_text", "actors"):
            cols[name] = [f[name] for f in fields]
        yield pa.RecordBatch.from_pydict(cols, schema=schema)


def _review_batches(batches):
    item = pa.struct([("title", pa.string()), ("alt", pa.string()), ("content", pa.string())])
    schema = pa.schema([("url", pa.string()), ("candidates", pa.list_(item))])
    for batch in batches:
        urls = batch.column("url").to_pylist()
        htmls = batch.column("html").to_pylist()
        yield pa.RecordBatch.from_pydict({"url": urls, "candidates": [review_candidates(h) for h in htmls]},
                                         schema=schema)


def title_pages(latest_film_pages: DataFrame, site: str = FILM_SITE, key: str = "url") -> DataFrame:
    """``url, title, genres, score, year, director, actors`` of good title pages, with the crawler's defaults.

    title: <title> text minus its last seven characters ('' if missing or
    shorter); score 0.0 and year 0 when they do not parse; director trimmed,
    '' if missing; actors trimmed with every comma removed.
    """
    pattern = "^" + site.replace(".", r"\.") + r"/title/[^/?]+/\?"
    pages = latest_film_pages.where(F.col("url").rlike(pattern) & (F.col("status") == 200)).select(
        F.col(key).alias("url"), "html")
    raw = pages.mapInArrow(_title_batches, _TITLE_FIELDS)
    return raw.select(
        "url",
        clean_title(F.col("title_text")).alias("title"),
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        parse_movie_rating(F.col("rating_text")).alias("score"),
        parse_year(F.col("year_text")).alias("year"),
        F.coalesce(clean_name(F.col("director_text")), F.lit("")).alias("director"),
        F.transform(F.coalesce("actors", F.array().cast("array<string>")), clean_actor).alias("actors"),
    )


def review_pages(latest_film_pages: DataFrame, key: str = "url") -> DataFrame:
    """``url, review_pos, title, score, content`` of the rated reviews of good reviews pages."""
    pages = latest_film_pages.where(F.col("url").endswith("/reviews?ref_=tt_urv") & (F.col("status") == 200)) \
        .select(F.col(key).alias("url"), "html")
    raw = pages.mapInArrow(_review_batches, _REVIEW_FIELDS)
    rated = F.filter("candidates", lambda c: parse_review_rating(c["alt"]).isNotNull())
    return raw.select("url", F.posexplode(rated).alias("review_pos", "r")).select(
        "url", F.col("review_pos").cast("int").alias("review_pos"), F.col("r.title").alias("title"),
        parse_review_rating(F.col("r.alt")).alias("score"), F.col("r.content").alias("content"))


ship_with_tasks(__name__)
