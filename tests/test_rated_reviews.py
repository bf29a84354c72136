"""Training on star-rated reviews; the reviews of the first test are made up for it."""

from __future__ import annotations

import json

from reelsense.operators.messages import normalize_payloads, rated_texts
from reelsense.plans.enrich import train_on_rated_reviews


def test_texts_are_labelled_by_their_stars(spark):
    reviews = [("good", 7), ("bad", 4.0), ("so-so", 5), ("torn", 9), ("torn", 1), ("good", 10), ("text", "9"), (None, 9), ("none", None)]
    movie = {"reviews": [{"content": text, "score": stars} for text, stars in reviews] + [5, {"score": 9}]}
    messages = [(0, i, json.dumps(value)) for i, value in enumerate([movie, {"reviews": 1}, {"budget": 1}, [movie]])]
    movies = normalize_payloads(spark.createDataFrame(messages, "partition int, offset long, value string"))
    assert {tuple(r) for r in rated_texts(movies).collect()} == {("good", 1), ("bad", 0)}


def test_both_models_are_judged_on_the_same_documents(spark, sf001):
    rows = {r.model: r for r in train_on_rated_reviews(spark, sf001).collect()}
    assert rows.keys() == {"corpus", "ratings"} and rows["corpus"].test_docs == rows["ratings"].test_docs > 0
    assert rows["ratings"].train_docs > 500 and rows["ratings"].accuracy >= 0.75
