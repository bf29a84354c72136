"""The whole service in batch: crawled pages to movies, labelled reviews, movie scores and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.operators.scoring import score_movies
from reelsense.operators.snapshots import leaderboard_snapshots
from reelsense.plans.crawl import MOVIE_COLUMNS, _budget_rows, _fetched_movies, encode_raw_movie
from reelsense.plans.sentiment import sentiment_model
from reelsense.sentiment import model as M
from reelsense.session import materialize, new_run_dir
from reelsense.sinks import publish_by_topic, publish_messages, write_table


def label_movie_reviews(model, movies: DataFrame, key: str = "row_pos") -> DataFrame:
    """Movies with ``sentiment`` set on every review by the classifier, in review order.

    Reviews are exploded to (key, position, content), labelled, regrouped by
    the movie key and zipped back onto the review structs.
    """
    reviews = movies.select(key, F.posexplode("reviews").alias("review_pos", "r")) \
        .select(key, "review_pos", F.col("r.content").alias("content"))
    labels = (M.classify(model, reviews, text_col="content")
              .groupBy(key).agg(F.array_sort(F.collect_list(F.struct("review_pos", "sentiment"))).alias("__l")))
    with_labels = movies.join(labels, key, "left")
    labelled = F.zip_with("reviews", "__l", lambda r, l: r.withField("sentiment", l["sentiment"]))
    return with_labels.withColumn("reviews", labelled).drop("__l")


def _scored_listing_movies(spark: SparkSession, data_dir: str, fetched: DataFrame | None = None) -> DataFrame:
    """Found listing movies with at least one review, labelled and scored."""
    fetched = fetched if fetched is not None else materialize(_fetched_movies(spark, data_dir))
    movies = fetched.where(F.col("found") & (F.size("reviews") > 0))
    labelled = label_movie_reviews(sentiment_model(spark, data_dir), movies)
    return (score_movies(labelled)
            .withColumn("score_exact", F.col("score").cast("string").cast("decimal(28,10)")))


def scored_budget_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget and gross of each found listing row beside its classified sentiment score."""
    return _scored_listing_movies(spark, data_dir).select(
        "row_pos", "title", "budget", "gross", F.col("reviews_count").alias("reviews"), "positives",
        "sentiment_score")


def pages_to_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled pages to the five dashboard snapshots, publishing every intermediate topic.

    Raw movies go to topic ``raw``, enriched movies to ``save`` and the
    snapshots to one folder per snapshot topic; unparsable listing rows are
    quarantined.  The scored movies are written once and reused.
    """
    run = new_run_dir(spark, "pages_to_leaderboards")
    write_table(_fetched_movies(spark, data_dir), run + "/fetched")
    raw = spark.read.parquet(run + "/fetched")
    publish_messages(raw.select(encode_raw_movie(raw).alias("value")), run + "/topics/raw")
    write_table(_budget_rows(spark, data_dir).where(~F.col("valid")), run + "/quarantine")
    write_table(_scored_listing_movies(spark, data_dir, raw), run + "/scored")
    scored = spark.read.parquet(run + "/scored")
    enriched = F.to_json(F.struct("budget", "gross", *MOVIE_COLUMNS), {"ignoreNullFields": "false"})
    publish_messages(scored.select(enriched.alias("value")), run + "/topics/save")
    publish_by_topic(leaderboard_snapshots(scored), run + "/topics/snapshots")
    return spark.read.text(run + "/topics/snapshots").select("topic", F.col("value").alias("snapshot"))
