"""Inputs shared by several jobs.

Copies of a message are equal rows, so decoding and scoring (narrow,
per-row steps) run before the de-duplication, and only the columns a job
needs are shuffled by (partition, offset) instead of the whole JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.operators.messages import MESSAGE_KEY, decode_movies, distinct_messages
from reelsense.operators.scoring import score_movies
from reelsense.sources import topic_messages

SCORED_COLUMNS = ["title", "genres", "score", "score_exact", "year", "director", "actors", "budget", "gross",
                  "reviews_count", "positives", "sentiment_score"]


def decoded_save_messages(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Save-topic messages decoded and validated, one row per (partition, offset), with ts.

    ``columns`` limits the decoded fields carried through the de-duplication.
    """
    rows = topic_messages(spark, data_dir, "save").select("partition", "offset", "ts", "value")
    decoded = decode_movies(rows, keep=("partition", "offset", "ts"))
    if columns is not None:
        decoded = decoded.select(*MESSAGE_KEY, "ts", *columns)
    return distinct_messages(decoded)


def scored_save_movies(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Valid save-topic movies with their sentiment score, one per message; unscored movies take part in nothing."""
    rows = topic_messages(spark, data_dir, "save").select("partition", "offset", "ts", "value")
    decoded = decode_movies(rows, keep=("partition", "offset", "ts")).where(F.col("ok"))
    scored = score_movies(decoded).where(F.col("sentiment_score").isNotNull())
    return distinct_messages(scored.select(*MESSAGE_KEY, "ts", *(columns or SCORED_COLUMNS)))
