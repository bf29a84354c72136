"""Effects of single credits on a score, told apart by a ridge regression."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTY = 10.0  # on the sum of squared effects
MAX_CREDITS = 1 << 30


def ridge_effects(rows: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """``credit, rows, effect`` from rows of ``score`` and an array of distinct ``credits``.

    Base and effects minimise the squared errors of base plus effects, plus ``penalty`` times the squared
    effects.  The base has the null credit and counts all rows; without rows there is no base either.
    The driver holds the names and effects of all credits, as it does for any linear model of MLlib.
    """
    n, spread = rows.agg(F.count(F.lit(1)), F.stddev_samp("score")).first()
    if not n:
        return rows.sparkSession.createDataFrame([], "credit string, rows long, effect double")
    counts = rows.select(F.explode("credits").alias("credit")).groupBy("credit").agg(F.count(F.lit(1)).alias("rows"))
    if not spread:
        # Equal scores: the base explains them all.
        base = rows.agg(F.lit(None).cast("string").alias("credit"), F.count(F.lit(1)).alias("rows"), F.avg("score").alias("effect"))
        return counts.withColumn("effect", F.lit(0.0)).unionByName(base)
    # Without any credit there would be no vocabulary, so every row gets one more, whose effect is 0 as all have it.
    features = CountVectorizer(inputCol="credits", outputCol="features", vocabSize=MAX_CREDITS, binary=True)
    with_common = rows.select(F.col("score").cast("double").alias("score"), F.array_append("credits", "").alias("credits"))
    vocabulary = features.fit(with_common)
    # MLlib divides the errors by the number of rows, and its penalty by the deviation of the scores.
    model = LinearRegression(labelCol="score", solver="l-bfgs", standardization=False, regParam=penalty * spread / n,
                             maxIter=1000, tol=1e-12).fit(vocabulary.transform(with_common))
    effects = [(credit, float(effect)) for credit, effect in zip(vocabulary.vocabulary, model.coefficients) if credit]
    named = rows.sparkSession.createDataFrame(effects, "credit string, effect double")
    base = rows.agg(F.lit(None).cast("string").alias("credit"), F.count(F.lit(1)).alias("rows"),
                    F.lit(float(model.intercept)).alias("effect"))
    return counts.join(named, "credit").unionByName(base)
