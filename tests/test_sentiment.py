"""Corpus, token, TF-IDF and classifier jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelsense.plans import sentiment as S
from reelsense.sentiment import model as M
from reelsense.sentiment.features import ENGLISH_STOP_WORDS, tokens
from tests.oracle import assert_same

CASES = [
    (S.corpus_documents, S.CORPUS_DOCUMENTS_SQL),
    (S.corpus_duplicates, S.CORPUS_DUPLICATES_SQL),
    (S.tokenize_reviews, S.TOKENIZE_REVIEWS_SQL),
    (S.tfidf_fit, S.TFIDF_FIT_SQL),
    (S.tfidf_transform, S.TFIDF_TRANSFORM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_stop_list_is_sparks_default(spark):
    from pyspark.ml.feature import StopWordsRemover
    assert tuple(StopWordsRemover.loadDefaultStopWords("english")) == ENGLISH_STOP_WORDS


def test_tokens_rules(spark):
    df = spark.createDataFrame([("Ça <br /><br />a GREAT_film 42 x déjà-vu",), ("",), (None,)], "text string")
    got = [r[0] for r in df.select(tokens(F.col("text"), ["great_film"])).collect()]
    assert got == [["ça", "br", "br", "42", "déjà", "vu"], [], []]


def test_pipeline_matches_tfidf_table(spark, sf001):
    """The saved pipeline's feature vectors equal the tf-idf table rows."""
    from pyspark.ml.functions import vector_to_array
    docs = S.documents(spark, sf001)
    features, _ = M.fit_features(docs.where(F.col("split") == "train").select("text", "y"))
    cv = next(s for s in features.stages if hasattr(s, "vocabulary"))
    vocab = cv.vocabulary
    sample = docs.orderBy("path").limit(25)
    vecs = {r.path: r.v for r in features.transform(sample).select("path", vector_to_array("features").alias("v")).collect()}
    table = S.tfidf_transform(spark, sf001).join(sample.select("path"), "path").collect()
    by_doc = {}
    for r in table:
        by_doc.setdefault(r.path, {})[r.term] = r.weight
    for path, v in vecs.items():
        expect = by_doc.get(path, {})
        got = {vocab[i]: x for i, x in enumerate(v) if x != 0.0}
        assert set(got) == set(expect), path
        for t in got:
            assert abs(got[t] - expect[t]) < 1e-9


def test_trained_model_accuracy_floor(spark, data_root):
    row = S.train_sentiment_model(spark, f"{data_root}/sf0.1").first()
    assert row.train_docs > 0 and row.test_docs > 0
    assert row.accuracy >= 0.85


def test_model_roundtrip_keeps_predictions(spark, sf001):
    row = S.model_roundtrip(spark, sf001).first()
    assert row.docs > 0 and row.equal == row.docs


def test_top_terms_laws(spark, sf001):
    rows = S.top_weighted_terms(spark, sf001).collect()
    pos = [r.weight for r in rows if r.side == "pos"]
    neg = [r.weight for r in rows if r.side == "neg"]
    assert len(pos) == 20 and len(neg) == 20
    assert min(pos) > max(neg)
    vocab = {r.term for r in S.tfidf_fit(spark, sf001).collect()}
    assert all(r.term in vocab for r in rows)


def test_misclassified_count_matches_accuracy(spark, sf001):
    acc = S.train_sentiment_model(spark, sf001).first()
    wrong = S.misclassified_reviews(spark, sf001).count()
    assert wrong == round(acc.test_docs * (1 - acc.accuracy))


def test_model_selection_rows(spark, data_root):
    rows = S.sentiment_model_selection(spark, f"{data_root}/sf0.1").collect()
    assert sorted(r.c for r in rows) == [0.01, 0.1, 1.0, 10.0]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1
    best = max(r.cv_accuracy for r in rows)
    assert chosen[0].cv_accuracy == best and chosen[0].c == min(r.c for r in rows if r.cv_accuracy == best)
    assert chosen[0].test_accuracy >= 0.85
