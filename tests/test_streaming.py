"""Streams equal batch results for any batching, across a stop and restart, and publish each batch once."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelsense.operators.snapshots import global_from_totals, latest_snapshots, means_from_totals
from reelsense.plans import leaderboards as L
from reelsense.plans import topics as T
from reelsense.sinks import published_batches
from reelsense.sources import topic_stream
from reelsense.streaming import jobs as S
from reelsense.streaming.totals import current_totals

DRAIN = {"availableNow": True}


def _split_topic(src: str, dst_dir: str, name: str, parts: int) -> list[str]:
    """Write a topic table as ``parts`` Parquet files, copies of a row landing in different files."""
    table = pq.read_table(src)
    folder = os.path.join(dst_dir, name + ".parquet")
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.take(list(range(i, table.num_rows, parts))), _hidden(path))
        paths.append(path)
    return paths


def _hidden(path):
    return os.path.join(os.path.dirname(path), "." + os.path.basename(path))


def _reveal(paths, upto):
    """Make the first ``upto`` files visible to the file stream (names starting with '.' are skipped)."""
    for p in paths[:upto]:
        if os.path.exists(_hidden(p)):
            os.rename(_hidden(p), p)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture(scope="module")
def save_stream_run(spark, data_root, tmp_path_factory):
    work = str(tmp_path_factory.mktemp("stream"))
    paths = _split_topic(f"{data_root}/sf0.01/save_messages.parquet", work, "save_messages", 6)
    out, ck = work + "/out", work + "/ck"
    _reveal(paths, 3)
    _run(S.leaderboard_stream(topic_stream(spark, work, "save", max_files_per_trigger=1), out, ck, trigger=DRAIN))
    _reveal(paths, 6)
    _run(S.leaderboard_stream(topic_stream(spark, work, "save", max_files_per_trigger=2), out, ck, trigger=DRAIN))
    return out


def test_snapshots_equal_batch_after_restart(spark, data_root, save_stream_run):
    history = published_batches(spark, save_stream_run + "/snapshots", "parquet")
    assert history.select("batch_id").distinct().count() >= 4
    got = {r.topic: json.loads(r.snapshot) for r in latest_snapshots(history).collect()}
    want = {r.topic: json.loads(r.snapshot) for r in L.save_topic_leaderboards(spark, f"{data_root}/sf0.01").collect()}
    assert got == want


def test_running_means_equal_batch(spark, data_root, save_stream_run):
    state = current_totals(spark, save_stream_run + "/totals")
    got = sorted(tuple(r) for r in means_from_totals(state).collect())
    want = sorted(tuple(r)[:5] for r in L.sentiment_by_dimension(spark, f"{data_root}/sf0.01").collect())
    assert got == want
    g = global_from_totals(state).collect()
    assert [tuple(r) for r in g] == [tuple(r) for r in L.score_vs_sentiment(spark, f"{data_root}/sf0.01").collect()]


def test_archive_and_scores_once_across_restart(spark, data_root, tmp_path):
    work = str(tmp_path)
    paths = _split_topic(f"{data_root}/sf0.01/save_messages.parquet", work, "save_messages", 4)
    _reveal(paths, 2)
    _run(S.archive_stream(topic_stream(spark, work, "save", 1), work + "/arch", work + "/ck_a", trigger=DRAIN))
    _run(S.movie_score_stream(topic_stream(spark, work, "save", 1), work + "/sc", work + "/ck_s", trigger=DRAIN))
    _reveal(paths, 4)
    _run(S.archive_stream(topic_stream(spark, work, "save", 1), work + "/arch", work + "/ck_a", trigger=DRAIN))
    _run(S.movie_score_stream(topic_stream(spark, work, "save", 1), work + "/sc", work + "/ck_s", trigger=DRAIN))
    index = published_batches(spark, work + "/arch/lines", "parquet")
    distinct = spark.read.parquet(f"{data_root}/sf0.01/save_messages.parquet").where("value IS NOT NULL") \
        .select("partition", "offset").distinct()
    assert index.count() == distinct.count() == index.select("partition", "offset").distinct().count()
    assert index.select("line").join(spark.read.parquet(f"{data_root}/sf0.01/save_messages.parquet"),
                                     F.col("line") == F.col("value"), "left_anti").count() == 0
    scores = published_batches(spark, work + "/sc/scores", "parquet").drop("batch_id")
    want = L.movie_sentiment_score(spark, f"{data_root}/sf0.01")
    assert sorted(map(tuple, scores.collect())) == sorted(map(tuple, want.collect()))


def test_publish_batch_once_skips_existing(spark, tmp_path):
    from reelsense.sinks import publish_batch_once
    df = spark.createDataFrame([("a",)], "value string")
    assert publish_batch_once(df, str(tmp_path), 3) is True
    assert publish_batch_once(df, str(tmp_path), 3) is False
    assert spark.read.text(str(tmp_path) + "/batch_id=3").count() == 1


def test_enrich_stream_equals_batch(spark, data_root, tmp_path):
    from reelsense.plans import enrich as E
    from reelsense.plans.sentiment import corpus_key, sentiment_model
    from reelsense.sentiment import model as M
    d = f"{data_root}/sf0.01"
    sentiment_model(spark, d)
    path = M.model_path(spark, corpus_key(spark, d))
    work = str(tmp_path)
    paths = _split_topic(f"{d}/raw_messages.parquet", work, "raw_messages", 4)
    _reveal(paths, 2)
    _run(S.enrich_stream(topic_stream(spark, work, "raw", 1), path, work + "/out", work + "/ck", trigger=DRAIN))
    _reveal(paths, 4)
    _run(S.enrich_stream(topic_stream(spark, work, "raw", 1), path, work + "/out", work + "/ck", trigger=DRAIN))
    got = {(r.partition, r.offset, r.item): json.loads(r.value)
           for r in published_batches(spark, work + "/out/index", "parquet").collect()}
    want = {(r.partition, r.offset, r.item): json.loads(r.value) for r in E.enrich_raw_messages(spark, d).collect()}
    assert got == want
