"""The registered streaming jobs, drained over a whole table, equal their batch counterparts."""

from __future__ import annotations

import json

import pytest

from reelsense.operators.snapshots import chart_points
from reelsense.plans import leaderboards as L
from reelsense.plans import streams as ST
from reelsense.plans import topics as T


@pytest.fixture(scope="module")
def d(data_root):
    return f"{data_root}/sf0.01"


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_leaderboards_and_history(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.topic: json.loads(r.snapshot) for r in ST.stream_leaderboards(spark, d).collect()}
    want = {r.topic: json.loads(r.snapshot) for r in L.save_topic_leaderboards(spark, d).collect()}
    assert got == want
    history = ST.leaderboard_history(spark, d).collect()
    assert {r.topic for r in history} == set(want) and all(r.batch_id >= 0 for r in history)


def test_running_means_and_global(spark, d):
    assert _rows(ST.stream_running_means(spark, d)) == \
        sorted(tuple(r)[:5] for r in L.sentiment_by_dimension(spark, d).collect())
    assert _rows(ST.stream_running_global(spark, d)) == _rows(L.score_vs_sentiment(spark, d))


def test_scores_kinds_and_archive(spark, d):
    assert _rows(ST.stream_movie_scores(spark, d)) == _rows(L.movie_sentiment_score(spark, d))
    assert _rows(ST.stream_message_kinds(spark, d)) == _rows(T.message_kinds(spark, d))
    archived = ST.archive_save_topic(spark, d)
    raw = spark.read.parquet(f"{d}/save_messages.parquet").where("value IS NOT NULL") \
        .select("partition", "offset", "value").distinct()
    assert _rows(archived) == _rows(raw)


def test_dashboard_feed(spark, d):
    got = _rows(ST.dashboard_feed(spark, d))
    want = _rows(chart_points(L.save_topic_leaderboards(spark, d)))
    assert got == want
    assert all(1 <= r[1] <= 200 for r in got)
