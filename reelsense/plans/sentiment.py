"""Corpus and classifier jobs: documents, tokens, TF-IDF, training, evaluation and labelling."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.sentiment import model as M
from reelsense.sentiment.corpus import corpus_documents as _documents
from reelsense.sentiment.corpus import corpus_duplicates as _duplicates
from reelsense.sentiment.features import ENGLISH_STOP_WORDS, document_frequencies, tfidf_weights, tokens
from reelsense.session import new_run_dir
from reelsense.sources import read_table
from reelsense.sources.tables import table_path

C_GRID = (0.01, 0.1, 1.0, 10.0)
FOLDS = 5


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _documents(read_table(spark, data_dir, "corpus_files"))


def corpus_key(spark: SparkSession, data_dir: str) -> str:
    """Identity of a corpus version for the model store: its table path, size, file count and change time.

    A corpus rewritten in place gets a new key, so a stale model is never
    reused for it.
    """
    path = table_path(data_dir, "corpus_files")
    if "://" not in path:
        path = os.path.abspath(path)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(jpath)
    changed = fs.getFileStatus(jpath).getModificationTime()
    return f"{path}|{summary.getLength()}|{summary.getFileCount()}|{changed}"


def train_model(spark: SparkSession, data_dir: str, c: float = 1.0):
    train_docs = documents(spark, data_dir).where(F.col("split") == "train").select("text", "y")
    return M.train(train_docs, c=c)


def sentiment_model(spark: SparkSession, data_dir: str):
    """The saved classifier of this corpus, trained and saved on first use."""
    return M.current_model(spark, corpus_key(spark, data_dir), lambda: train_model(spark, data_dir))


# --- jobs -------------------------------------------------------------------


def corpus_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per .txt file of the pos and neg folders of the train and test splits."""
    return documents(spark, data_dir)


def corpus_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts stored as more than one document, with label and split conflicts."""
    return _duplicates(documents(spark, data_dir))


def tokenize_reviews(spark: SparkSession, data_dir: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Lower-case word tokens of every document, stop words removed, repeats kept."""
    return documents(spark, data_dir).select("path", tokens(F.col("text"), stop_words).alias("tokens"))


def _train_tokens(spark: SparkSession, data_dir: str, stop_words) -> DataFrame:
    return (documents(spark, data_dir).where(F.col("split") == "train")
            .select("path", tokens(F.col("text"), stop_words).alias("tokens")))


def tfidf_fit(spark: SparkSession, data_dir: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Vocabulary of the training documents with document frequency and smoothed idf."""
    return document_frequencies(_train_tokens(spark, data_dir, stop_words))


def tfidf_transform(spark: SparkSession, data_dir: str, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """L2-normalised count * idf weight of every known term of every document."""
    vocabulary = tfidf_fit(spark, data_dir, stop_words)
    doc_tokens = tokenize_reviews(spark, data_dir, stop_words)
    return tfidf_weights(doc_tokens, vocabulary)


def linear_score(doc_weights: DataFrame, term_weights: DataFrame, intercept: float,
                 documents_df: DataFrame) -> DataFrame:
    """``path, margin, prediction`` of a linear model over tf-idf rows.

    ``margin = b + sum(weight(term) * tfidf)``; a document with no known term
    gets ``b``.  ``prediction`` is 1 when the margin is positive.
    """
    contrib = doc_weights.join(term_weights.withColumnRenamed("weight", "__w"), "term") \
        .groupBy("path").agg(F.sum(F.col("weight") * F.col("__w")).alias("__dot"))
    scored = documents_df.select("path").join(contrib, "path", "left")
    margin = F.lit(float(intercept)) + F.coalesce(F.col("__dot"), F.lit(0.0))
    return scored.select("path", margin.alias("margin"), (margin > 0).cast("int").alias("prediction"))


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the train split, save the pipeline as one artefact, report test accuracy."""
    docs = documents(spark, data_dir)
    model = train_model(spark, data_dir)
    run = new_run_dir(spark, "train_sentiment_model")
    M.save(model, run + "/model")
    M.publish_current(spark, model, corpus_key(spark, data_dir))
    counts = docs.agg(F.sum((F.col("split") == "train").cast("long")).alias("train_docs"),
                      F.sum((F.col("split") == "test").cast("long")).alias("test_docs"))
    acc = M.accuracy(model, docs.where(F.col("split") == "test").select("text", "y")).select("accuracy").scalar()
    return counts.select(F.coalesce("train_docs", F.lit(0)).alias("train_docs"),
                         F.coalesce("test_docs", F.lit(0)).alias("test_docs"), acc.alias("accuracy"))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the trained pipeline, load it in a new session, and count unchanged test predictions."""
    model = train_model(spark, data_dir)
    run = new_run_dir(spark, "model_roundtrip")
    M.save(model, run + "/model")
    test = documents(spark, data_dir).where(F.col("split") == "test").select("path", "text", "y")
    before = M.classify(model, test).select("path", F.col("sentiment").alias("__before"))
    other = spark.newSession()
    loaded = PipelineModel.read().session(other).load(run + "/model")
    test_other = other.read.parquet(table_path(data_dir, "corpus_files"))
    after = M.classify(loaded, _documents(test_other).where(F.col("split") == "test").select("path", "text", "y"))
    after_rows = after.select("path", F.col("sentiment").alias("__after"))
    after_path = run + "/after"
    after_rows.write.parquet(after_path)
    joined = before.join(spark.read.parquet(after_path), "path", "full")
    return joined.agg(F.count(F.lit(1)).alias("docs"),
                      F.sum((F.col("__before") == F.col("__after")).cast("long")).alias("equal")) \
        .select("docs", F.coalesce("equal", F.lit(0).cast("long")).alias("equal"))


def top_weighted_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most positive and k most negative vocabulary terms of the trained classifier.

    The fitted weights already live on the driver as part of the model, so
    the two top-k selections are taken there and only 2k rows are returned.
    """
    model = sentiment_model(spark, data_dir)
    vocab, weights, _ = M.coefficients(model)
    w = np.asarray(weights)
    terms = np.asarray(vocab, dtype=object)
    pos_order = np.lexsort((terms, -w))[:k]
    neg_order = np.lexsort((terms, w))[:k]
    rows = [("pos", i + 1, str(terms[j]), float(w[j])) for i, j in enumerate(pos_order)]
    rows += [("neg", i + 1, str(terms[j]), float(w[j])) for i, j in enumerate(neg_order)]
    return spark.createDataFrame(rows, "side string, rank int, term string, weight double")


def misclassified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out documents the classifier gets wrong, with their margins."""
    model = sentiment_model(spark, data_dir)
    test = documents(spark, data_dir).where(F.col("split") == "test").select("path", "label", "text", "y")
    scored = M.classify(model, test)
    return scored.where(F.col("sentiment") != F.col("y")).select(
        "path", "label", F.col("sentiment").alias("prediction"), "margin")


def sentiment_model_selection(spark: SparkSession, data_dir: str, grid=C_GRID, folds: int = FOLDS,
                              parallelism: int = 4) -> DataFrame:
    """Five-fold cross-validation of the SVM penalty C on the train split, then test accuracy per C.

    Folds come from a hash of the document path.  The vectoriser is refitted
    on each fold's training part and its features are computed once; the
    fits for the different C values run as concurrent Spark jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark import StorageLevel

    docs = documents(spark, data_dir)
    train_docs = docs.where(F.col("split") == "train").select("path", "text", "y") \
        .withColumn("__fold", F.pmod(F.xxhash64("path"), F.lit(folds)))
    test_docs = docs.where(F.col("split") == "test").select("text", "y")

    def evaluate(fit_part: DataFrame, held_out: DataFrame) -> dict:
        features, n_docs = M.fit_features(fit_part)
        data = features.transform(fit_part).select("features", F.col("y").cast("double").alias("label")) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        held = features.transform(held_out).select("features", "y").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            def one(c: float):
                svc = M.fit_svm(data, n_docs, c)
                row = held.transform(lambda d: svc.transform(d)).agg(
                    F.count(F.lit(1)).alias("docs"),
                    F.avg((F.col("prediction").cast("int") == F.col("y")).cast("double")).alias("accuracy")).first()
                return c, (row["accuracy"] if row["docs"] else None)
            with ThreadPoolExecutor(max_workers=parallelism) as pool:
                return dict(pool.map(one, grid))
        finally:
            data.unpersist()
            held.unpersist()

    splits = [(train_docs.where(F.col("__fold") != fold).select("text", "y"),
               train_docs.where(F.col("__fold") == fold).select("text", "y")) for fold in range(folds)]
    splits.append((train_docs.select("text", "y"), test_docs))
    # Folds are independent: their fits run as concurrent jobs as well.
    with ThreadPoolExecutor(max_workers=max(1, parallelism // 2)) as pool:
        results = list(pool.map(lambda split: evaluate(*split), splits))
    test_acc = results.pop()
    cv_scores = {c: [r[c] for r in results if r[c] is not None] for c in grid}
    rows = [(float(c), float(np.mean(cv_scores[c])) if cv_scores[c] else None, test_acc[c]) for c in grid]
    best = max(rows, key=lambda r: (r[1] if r[1] is not None else -1.0, -r[0]))
    out = [(c, cv, c == best[0], t) for c, cv, t in rows]
    return spark.createDataFrame(out, "c double, cv_accuracy double, chosen boolean, test_accuracy double")


# --- reference SQL (DuckDB) ---------------------------------------------------

_STOP_LIST_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

# Corpus documents and their tokens with the default stop list.
CORPUS_TOKENS_SQL = r"""
docs AS (
    SELECT path,
        regexp_extract(path, '^/corpus/(train|test)/(pos|neg)/([^/]+)$', 1) AS split,
        regexp_extract(path, '^/corpus/(train|test)/(pos|neg)/([^/]+)$', 2) AS label,
        CAST(CASE WHEN regexp_extract(path, '^/corpus/(train|test)/(pos|neg)/([^/]+)$', 2) = 'neg'
             THEN 0 ELSE 1 END AS INTEGER) AS y,
        text
    FROM corpus_files
    WHERE regexp_matches(path, '^/corpus/(train|test)/(pos|neg)/[^/]+$')
      AND ends_with(path, '.txt')
      AND NOT starts_with(regexp_extract(path, '^/corpus/(train|test)/(pos|neg)/([^/]+)$', 3), '.')
),
toks AS (
    SELECT path, split,
        list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}'),
                    lambda t: NOT list_contains(""" + _STOP_LIST_SQL + r""", t)) AS tokens
    FROM docs
),
vocab AS (
    SELECT term, count(*) AS df,
        ln((1 + (SELECT count(*) FROM docs WHERE split = 'train')) / (1 + count(*))) + 1 AS idf
    FROM (SELECT DISTINCT path, unnest(tokens) AS term FROM toks WHERE split = 'train')
    GROUP BY term
),
tf AS (
    SELECT path, term, count(*) AS n FROM (SELECT path, unnest(tokens) AS term FROM toks) GROUP BY path, term
),
raw AS (
    SELECT tf.path, tf.term, tf.n * v.idf AS raw FROM tf JOIN vocab v ON tf.term = v.term
)
"""

CORPUS_DOCUMENTS_SQL = "WITH " + CORPUS_TOKENS_SQL + "SELECT path, split, label, y, text FROM docs"

CORPUS_DUPLICATES_SQL = "WITH " + CORPUS_TOKENS_SQL + """
SELECT text, count(*) AS docs, count(DISTINCT label) AS labels, count(DISTINCT split) AS splits
FROM docs GROUP BY text HAVING count(*) >= 2
"""

TOKENIZE_REVIEWS_SQL = "WITH " + CORPUS_TOKENS_SQL + "SELECT path, tokens FROM toks"

TFIDF_FIT_SQL = "WITH " + CORPUS_TOKENS_SQL + "SELECT term, df, idf FROM vocab"

TFIDF_TRANSFORM_SQL = "WITH " + CORPUS_TOKENS_SQL + """
SELECT path, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY path)) AS weight FROM raw
"""
