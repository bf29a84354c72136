"""The review classifier: TF-IDF features and a linear SVM, saved as one PipelineModel.

Stages: null text becomes '' (SQLTransformer), RegexTokenizer (lower case,
runs of two or more letters, digits or '_'), StopWordsRemover,
CountVectorizer with an unbounded vocabulary, ElementwiseProduct by the
smoothed idf ``ln((1 + N) / (1 + df)) + 1``, L2 Normalizer and LinearSVC.
Spark's own IDF stage lacks the ``+ 1``, so it is used only to count document
frequencies.  The SVM penalty ``C`` maps to ``regParam = 1 / (C * N)``, the
same balance of loss and L2 penalty per training document.  A review is
positive when ``w.x + b > 0``.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import (CountVectorizer, ElementwiseProduct, IDF, Normalizer, RegexTokenizer,
                                SQLTransformer, StopWordsRemover)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.sentiment.features import ENGLISH_STOP_WORDS, TOKEN_PATTERN
from reelsense.session import output_root, path_exists, rename

MAX_VOCABULARY = 1 << 30


def _feature_stages(stop_words) -> list:
    return [
        SQLTransformer(statement="SELECT *, coalesce(text, '') AS __text FROM __THIS__"),
        RegexTokenizer(inputCol="__text", outputCol="__words", pattern=TOKEN_PATTERN, gaps=False,
                       toLowercase=True, minTokenLength=1),
        StopWordsRemover(inputCol="__words", outputCol="__tokens", stopWords=list(stop_words), caseSensitive=True),
        CountVectorizer(inputCol="__tokens", outputCol="__tf", vocabSize=MAX_VOCABULARY, minDF=1.0, minTF=1.0),
    ]


def fit_features(train_docs: DataFrame, stop_words=ENGLISH_STOP_WORDS) -> tuple[PipelineModel, int]:
    """Fitted feature stages (up to L2 normalisation) and the number of training documents.

    ``train_docs`` needs a ``text`` column.
    """
    counting = Pipeline(stages=_feature_stages(stop_words)).fit(train_docs)
    counted = counting.transform(train_docs).select("__tf")
    idf = IDF(inputCol="__tf", outputCol="__idf", minDocFreq=0).fit(counted)
    scaling = Vectors.dense(idf.idf.toArray() + 1.0)
    stages = counting.stages + [
        ElementwiseProduct(scalingVec=scaling, inputCol="__tf", outputCol="__tfidf"),
        Normalizer(p=2.0, inputCol="__tfidf", outputCol="features"),
    ]
    return PipelineModel(stages=stages), int(idf.numDocs)


def fit_svm(data: DataFrame, n_docs: int, c: float = 1.0, max_iter: int = 100):
    """LinearSVC on (features, label) rows with penalty C, i.e. ``regParam = 1 / (C * N)``."""
    return LinearSVC(featuresCol="features", labelCol="label", predictionCol="prediction",
                     rawPredictionCol="rawPrediction", regParam=1.0 / (c * max(n_docs, 1)),
                     standardization=False, fitIntercept=True, maxIter=max_iter, tol=1e-6).fit(data)


def fit_classifier(features: PipelineModel, n_docs: int, train_docs: DataFrame, c: float = 1.0,
                   max_iter: int = 100) -> PipelineModel:
    """Fit the linear SVM on featurised training documents (``text``, ``y``) and return the whole pipeline."""
    data = features.transform(train_docs).select("features", F.col("y").cast("double").alias("label"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        svc = fit_svm(data, n_docs, c, max_iter)
    finally:
        data.unpersist()
    return PipelineModel(stages=list(features.stages) + [svc])


def train(train_docs: DataFrame, c: float = 1.0, stop_words=ENGLISH_STOP_WORDS, max_iter: int = 100) -> PipelineModel:
    """Vectoriser and classifier fitted on ``train_docs`` (columns ``text`` and ``y``)."""
    features, n_docs = fit_features(train_docs, stop_words)
    return fit_classifier(features, n_docs, train_docs, c, max_iter)


def classify(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``sentiment`` (0 or 1) and ``margin`` (w.x + b) to every row of ``df``."""
    cols = df.columns
    scored = model.transform(df.withColumn("text", F.col(text_col)) if text_col != "text" else df)
    return scored.select(*cols, F.col("prediction").cast("int").alias("sentiment"),
                         vector_to_array("rawPrediction")[1].alias("margin"))


def accuracy(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """One row ``docs, accuracy``: the share of documents whose label equals ``y``."""
    return (classify(model, docs).agg(F.count(F.lit(1)).alias("docs"),
                                      F.avg((F.col("sentiment") == F.col("y")).cast("double")).alias("accuracy")))


def coefficients(model: PipelineModel) -> tuple[list[str], list[float], float]:
    """Vocabulary, weights and intercept of a fitted pipeline."""
    cv = next(s for s in model.stages if hasattr(s, "vocabulary"))
    svc = model.stages[-1]
    return list(cv.vocabulary), svc.coefficients.toArray().tolist(), float(svc.intercept)


def model_path(spark: SparkSession, corpus_key: str) -> str:
    """Where the current model trained on a corpus lives, under the shared output folder."""
    digest = hashlib.sha1(corpus_key.encode("utf-8")).hexdigest()[:16]
    return f"{output_root(spark)}/models/sentiment-{digest}"


def save(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def publish_current(spark: SparkSession, model: PipelineModel, corpus_key: str) -> str:
    """Save ``model`` as the current model of its corpus unless one is already there.

    The model is written under a name of its own and then renamed, so no job
    ever finds a half-written one.
    """
    path = model_path(spark, corpus_key)
    if not path_exists(spark, path):
        staging = f"{path}-{uuid.uuid4().hex[:12]}"
        save(model, staging)
        if not rename(spark, staging, path) and not path_exists(spark, path):
            raise OSError(f"could not move the model to {path}")
    return path


def current_model(spark: SparkSession, corpus_key: str, trainer) -> PipelineModel:
    """Load the saved model of a corpus; train and save it first when there is none."""
    path = model_path(spark, corpus_key)
    if not path_exists(spark, path):
        publish_current(spark, trainer(), corpus_key)
    return load(path)
