"""Physical plan shape: Python only where pages or dump files are parsed, no needless shuffles or wide scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from reelsense.operators.messages import decode_movies
from reelsense.operators.scoring import score_movies
from reelsense.plans import leaderboards as L
from reelsense.plans import sentiment as S
from reelsense.plans import topics as T
from reelsense.sources import topic_messages

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [L.genre_sentiment, L.sentiment_by_dimension, L.top_actors, L.movie_sentiment_score,
                                 T.message_kinds, T.late_messages, S.tfidf_transform, S.tokenize_reviews],
                         ids=lambda f: f.__name__)
def test_no_python_outside_parsing(spark, sf001, job):
    assert not PYTHON_NODES.search(_plan(job(spark, sf001)))


def test_movie_score_needs_no_shuffle(spark, sf001):
    rows = topic_messages(spark, sf001, "save").select("partition", "offset", "value")
    scored = score_movies(decode_movies(rows, keep=("partition", "offset")).where(F.col("ok")))
    plan = _plan(scored)
    assert "Exchange" not in plan and not PYTHON_NODES.search(plan)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(T.late_messages(spark, sf001))
    schemas = re.findall(r"ReadSchema: (\S+)", plan)
    assert schemas and all("value" not in s and "key" not in s for s in schemas)
    read = "".join(re.findall(r"ReadSchema: (\S+)", _plan(L.genre_sentiment(spark, sf001))))
    assert "value:string" in read and "ts:" not in read and "key:string" not in read
