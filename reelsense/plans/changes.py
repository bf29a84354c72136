"""A feed of new and changed movies from repeated crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.operators import pages as P
from reelsense.operators.changes import fetch_spans, new_items, overlap, with_version
from reelsense.plans.crawl import MOVIE_COLUMNS, REVIEW_STRUCT, _with_page_urls
from reelsense.session import new_run_dir
from reelsense.sinks import publish_batch_once, published_batch_ids, published_batches, write_table
from reelsense.sources import read_table


def _listing_spans(pages: DataFrame) -> DataFrame:
    """``name, budget, gross, since, until, copies``: what the listing said about each name, and when."""
    rows = P.listed_films(pages, key="version").where("budget IS NOT NULL AND gross IS NOT NULL")
    # Copies of a fetch list the same rows at the same places.
    rows = rows.dropDuplicates(["page", "place"]).withColumnRenamed("page", "version")
    return (rows.join(fetch_spans(pages), "version").groupBy("name", "budget", "gross", "since", "until")
            .agg(F.count(F.lit(1)).alias("copies")))


def _movie_spans(pages: DataFrame, names: DataFrame) -> DataFrame:
    """``name, since, until, movie``: the movie that each name's lookup gave, and when."""
    spans = fetch_spans(pages).where("status = 200").drop("status")

    def versions(parsed: DataFrame, url: str) -> DataFrame:
        """Spans of the good fetches with what their pages say."""
        said = parsed.withColumnRenamed("url", "version").dropDuplicates(["version"])
        return spans.withColumnRenamed("url", url).join(said, "version", "left").drop("version")

    hits = versions(P.search_hits(pages, key="version"), "search_url").where("hit IS NOT NULL")
    titles = versions(P.title_pages(pages, key="version"), "title_url")
    reviews = (P.review_pages(pages, key="version").dropDuplicates(["url", "review_pos"]).groupBy("url")
               .agg(F.array_sort(F.collect_list(F.struct("review_pos", "title", "score", "content"))).alias("__r")))
    in_order = F.transform("__r", lambda r: F.struct(r["title"].alias("title"), r["score"].alias("score"),
                                                     r["content"].alias("content")))
    reviews = versions(reviews.select("url", in_order.alias("reviews")), "reviews_url").withColumn(
        "reviews", F.coalesce("reviews", F.array().cast(REVIEW_STRUCT)))
    lookups = _with_page_urls(names.withColumn("search_url", P.search_url(F.col("name"))).join(hits, "search_url"))
    found = overlap(overlap(lookups, titles, "title_url"), reviews, "reviews_url")
    return found.select("name", "since", "until", F.struct(*MOVIE_COLUMNS).alias("movie"))


def movie_changes(budget_pages: DataFrame, film_pages: DataFrame, run: str) -> DataFrame:
    """One row for each movie that a fetch made new or different: ``published_at, name, budget, gross`` and its fields.

    Both tables are read as a history: each fetch replaces the one before it of the same url.  Movies of a name
    are compared with those it had last, so a page that fails for a while changes nothing.
    """
    listing = _listing_spans(with_version(budget_pages))
    movies = _movie_spans(with_version(film_pages), listing.select("name").distinct())
    digest = F.sha2(F.to_json("movie", {"ignoreNullFields": "false"}), 256)
    write_table(movies.withColumn("digest", digest), run + "/movies")
    movies = listing.sparkSession.read.parquet(run + "/movies")
    # Texts stay out of the comparison and are joined to what is new.
    offers = overlap(listing, movies.select("name", "since", "until", "digest"), "name")
    added = new_items(offers, "name", ["budget", "gross", "digest"])
    texts = movies.select("name", "digest", "movie").dropDuplicates(["name", "digest"])
    each = F.explode(F.sequence(F.lit(1).cast("long"), F.col("added")))
    return (added.join(texts, ["name", "digest"]).select("*", each)
            .select(F.col("moment").alias("published_at"), "name", "budget", "gross", "movie.*"))


def crawl_changes(spark: SparkSession, data_dir: str, feed: str | None = None) -> DataFrame:
    """New and changed movies of all crawls so far, published to ``topics/raw`` of the folder ``feed``.

    A run on an earlier feed returns and publishes only what fetches after its last entry changed; without
    one a new feed begins.  A run that was stopped before it published its movies is completed by the next.
    """
    run = new_run_dir(spark, "crawl_changes")
    feed = feed or run
    changes = movie_changes(read_table(spark, data_dir, "budget_pages"), read_table(spark, data_dir, "film_pages"), run)
    earlier = published_batch_ids(spark, feed + "/changes")
    if earlier:
        last = published_batches(spark, feed + "/changes", "parquet").agg(F.max("published_at")).first()[0]
        changes = changes.where(F.lit(last).isNull() | (F.col("published_at") > F.lit(last)))
    batch = len(earlier)
    publish_batch_once(changes, feed + "/changes", batch, "parquet")
    message = F.to_json(F.struct("budget", "gross", *MOVIE_COLUMNS), {"ignoreNullFields": "false"}).alias("value")
    for n in set(range(batch + 1)) - set(published_batch_ids(spark, feed + "/topics/raw")):
        stored = published_batches(spark, feed + "/changes", "parquet", batch_ids=[n])
        publish_batch_once(stored.select(message), feed + "/topics/raw", n)
    return published_batches(spark, feed + "/changes", "parquet", batch_ids=[batch]).drop("batch_id")
