"""Jobs that label reviews with the saved classifier: raw topic to save topic, and agreement checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.operators.enrich import attach_sentiments, collect_labels, has_reviews
from reelsense.operators.messages import rated_texts, raw_reviews
from reelsense.plans.common import decoded_save_messages
from reelsense.plans.sentiment import documents, sentiment_model, train_sentiment_model
from reelsense.plans.topics import raw_movies
from reelsense.sentiment import model as M
from reelsense.session import materialize, new_run_dir
from reelsense.sinks import publish_messages, write_table


def enrich_movies(model, movies: DataFrame) -> DataFrame:
    """``partition, offset, item, value`` for every raw movie with a non-empty review list.

    Reviews are exploded to (movie key, position, content), labelled by the
    pipeline, regrouped per movie and written back into the movie object.
    """
    kept = movies.where(has_reviews())
    reviews = raw_reviews(kept)
    labelled = M.classify(model, reviews, text_col="content")
    return attach_sentiments(kept, collect_labels(labelled))


def classify_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of every review body of the raw topic from the saved classifier."""
    model = sentiment_model(spark, data_dir)
    reviews = raw_reviews(raw_movies(spark, data_dir))
    return M.classify(model, reviews, text_col="content").select(
        "partition", "offset", "item", "review_pos", "sentiment")


def enrich_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every review of every raw movie and publish the enriched movies to the save topic folder."""
    model = sentiment_model(spark, data_dir)
    enriched = enrich_movies(model, raw_movies(spark, data_dir))
    run = new_run_dir(spark, "enrich_raw_messages")
    write_table(enriched, run + "/enriched")
    result = spark.read.parquet(run + "/enriched")
    publish_messages(result, run + "/topics/save")
    return result


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid save message: reviews, and how many stored sentiments the current classifier agrees with."""
    model = sentiment_model(spark, data_dir)
    decoded = decoded_save_messages(spark, data_dir).where(F.col("ok"))
    reviews = decoded.select("partition", "offset", F.posexplode_outer("reviews").alias("review_pos", "review"))
    labelled = M.classify(model, reviews.withColumn("content", F.col("review.content")), text_col="content")
    agree = F.when(F.col("review_pos").isNotNull() & (F.col("review.sentiment") == F.col("sentiment")), 1).otherwise(0)
    return (labelled.groupBy("partition", "offset")
            .agg(F.count("review_pos").alias("reviews"), F.sum(agree).cast("long").alias("agree")))


def train_on_rated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the raw topic's reviews, labelled by their stars, and compare with the corpus-trained classifier.

    Both are judged on the test documents of the corpus; reviews with the text of one do not train.  The new
    model is saved in the run folder; the corpus model stays the current one.  Where the reviews do not hold
    both labels nothing can be trained: the accuracy is null.
    """
    test = documents(spark, data_dir).where("split = 'test'")
    texts = materialize(rated_texts(raw_movies(spark, data_dir)).join(test.select("text"), "text", "left_anti"))
    n, labels = texts.agg(F.count(F.lit(1)), F.count_distinct("y")).first()
    share = F.lit(None).cast("double")
    if labels == 2:
        model = M.train(texts)
        M.save(model, new_run_dir(spark, "train_on_rated_reviews") + "/model")
        share = M.accuracy(model, test.select("text", "y")).select("accuracy").scalar()
    corpus = train_sentiment_model(spark, data_dir).select(F.lit("corpus").alias("model"), "*")
    return corpus.unionByName(corpus.select(F.lit("ratings").alias("model"), F.lit(n).cast("long").alias("train_docs"),
                                            "test_docs", share.alias("accuracy")))
