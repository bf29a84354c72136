"""Per-movie sentiment score: the share of positive reviews on a 0-10 scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def score_movies(movies: DataFrame, reviews_col: str = "reviews") -> DataFrame:
    """Adds ``reviews``, ``positives`` and ``sentiment_score``.

    ``sentiment_score = 10 * positives DIV reviews`` in integer arithmetic, so
    2 of 3 gives 6; null when there are no reviews.  No shuffle: the reviews
    are nested in the movie row.
    """
    n = F.size(F.col(reviews_col)).cast("long")
    pos = F.size(F.filter(F.col(reviews_col), lambda r: r["sentiment"] == 1)).cast("long")
    return (movies
            .withColumn("__n", F.when(F.col(reviews_col).isNotNull(), n).otherwise(F.lit(0).cast("long")))
            .withColumn("positives", F.coalesce(pos, F.lit(0).cast("long")))
            .withColumn("sentiment_score",
                        F.when(F.col("__n") > 0, F.expr("(10 * positives) DIV __n")).cast("long"))
            .withColumn("reviews_count", F.col("__n"))
            .drop("__n"))
