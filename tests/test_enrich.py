"""Review labelling jobs: enrichment laws and agreement counts."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from reelsense.plans import enrich as E
from reelsense.plans import leaderboards as L
from reelsense.plans import topics as T
from tests.oracle import _canonical


def _strip_sentiment(movie):
    movie = dict(movie)
    movie["reviews"] = [{k: v for k, v in r.items() if k != "sentiment"} if isinstance(r, dict) else r
                        for r in movie["reviews"]]
    return movie


def test_enrich_law_and_keys(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        out = {(r.partition, r.offset, r.item): json.loads(r.value) for r in E.enrich_raw_messages(spark, d).collect()}
        src = {(r.partition, r.offset, r.item): json.loads(r.movie) for r in T.payload_normalize(spark, d).collect()}
        expected_keys = {k for k, m in src.items() if isinstance(m.get("reviews"), list) and m["reviews"]}
        assert set(out) == expected_keys
        for k, movie in out.items():
            assert all(r.get("sentiment") in (0, 1) for r in movie["reviews"] if isinstance(r, dict))
            assert _canonical(_strip_sentiment(movie)) == _canonical(_strip_sentiment(src[k]))


def test_classify_equal_contents_equal_labels(spark, sf001):
    labels = E.classify_reviews(spark, sf001)
    texts = T.review_texts(spark, sf001)
    joined = labels.join(texts, ["partition", "offset", "item", "review_pos"])
    assert joined.count() == texts.count() == labels.count()
    conflicting = joined.groupBy(F.coalesce("content", F.lit(""))).agg(F.count_distinct("sentiment").alias("n")) \
        .where("n > 1").count()
    assert conflicting == 0


def test_label_agreement_rows(spark, sf001):
    agreement = E.label_agreement(spark, sf001).withColumnRenamed("reviews", "n")
    scores = L.movie_sentiment_score(spark, sf001)
    joined = agreement.join(scores, ["partition", "offset"], "full")
    assert joined.count() == scores.count()
    bad = joined.where((F.col("reviews") != F.col("n")) | (F.col("agree") > F.col("n"))).count()
    assert bad == 0
