"""The processing service loses and repeats nothing, wherever it is stopped; running totals store only changes."""

from __future__ import annotations

import glob
import json
import os
import time

from pyspark.sql import functions as F

from reelsense.operators.snapshots import SNAPSHOT_TOPICS
from reelsense.plans import enrich as E
from reelsense.plans import leaderboards as L
from reelsense.plans.sentiment import corpus_key, sentiment_model
from reelsense.plans.streams import processing_service
from reelsense.sentiment import model as M
from reelsense.sinks import published_batches
from reelsense.sources import topic_stream
from reelsense.streaming.jobs import archive_stream
from reelsense.streaming.service import process_until_used_up, start_service
from reelsense.streaming.topics import FolderTopics
from reelsense.streaming.totals import TOTALS, current_totals, publish_totals
from tests.test_streaming import _reveal, _split_topic


def _forget_last_commit(checkpoint: str) -> None:
    """Leaves a checkpoint as a stop between publishing a batch and recording it does."""
    last = max(glob.glob(checkpoint + "/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    for path in (last, f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc"):
        if os.path.exists(path):
            os.remove(path)


def test_service_after_stops_equals_batch(spark, data_root, tmp_path):
    d, work = f"{data_root}/sf0.001", str(tmp_path)
    sentiment_model(spark, d)
    model = M.model_path(spark, corpus_key(spark, d))
    topics = FolderTopics(work + "/topics")
    paths = _split_topic(f"{d}/raw_messages.parquet", work, "raw_messages", 4)

    _reveal(paths, 2)
    process_until_used_up(topic_stream(spark, work, "raw", 1), model, topics, work + "/state")
    for query in ("enrich", "leaderboards", "archive"):
        _forget_last_commit(f"{work}/state/checkpoints/{query}")
    # Stopped while all streams run, as soon as something has been published.
    _reveal(paths, 3)
    before = topics.messages(spark, "save").count()
    running = start_service(topic_stream(spark, work, "raw", 1), model, topics, work + "/state", {"processingTime": "0 seconds"})
    deadline = time.time() + 120
    while topics.messages(spark, "save").count() == before and time.time() < deadline:
        time.sleep(0.2)
    for query in running:
        query.stop()
    _reveal(paths, 4)
    process_until_used_up(topic_stream(spark, work, "raw", 1), model, topics, work + "/state")

    enriched = E.enrich_raw_messages(spark, d)
    saved = topics.messages(spark, "save")
    assert sorted(r.value for r in saved.collect()) == sorted(r.value for r in enriched.collect())
    assert saved.select("partition", "offset").distinct().count() == saved.count()
    assert published_batches(spark, work + "/state/archive/lines", "parquet").count() == saved.count()
    batch = work + "/batch"
    (enriched.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                     F.current_timestamp().alias("ts"), F.lit(None).cast("string").alias("key"), "value")
     .write.parquet(batch + "/save_messages.parquet"))
    want = {r.topic: json.loads(r.snapshot) for r in L.save_topic_leaderboards(spark, batch).collect()}
    assert {r.topic: json.loads(r.snapshot) for r in topics.latest(spark, SNAPSHOT_TOPICS).collect()} == want
    assert {r.topic: json.loads(r.snapshot) for r in processing_service(spark, d).collect()} == want


def test_totals_store_only_changed_keys(spark, tmp_path):
    folder, want = str(tmp_path), {}
    for batch, keys in enumerate([("a", "b"), ("b",), ("c",), ("a", "c"), ("b",)]):
        changed = {("genre", k): (batch + 1, 10 * batch) for k in keys}
        want |= changed
        rows = spark.createDataFrame([(*k, n, None) for k, (n, _) in changed.items()], "dimension string, key string, movies long, t string")
        rows = rows.select("dimension", "key", "movies", F.lit(10 * batch).cast("decimal(38,10)").alias("total"))
        for _ in range(2):  # a batch that is published again changes nothing
            publish_totals(rows, folder, batch, compact_every=2)
        assert published_batches(spark, folder + "/changes", "parquet", TOTALS, [batch]).count() == len(keys)
        assert {(r.dimension, r.key): (r.movies, int(r.total)) for r in current_totals(spark, folder).collect()} == want
    assert current_totals(spark, folder, upto=0).count() == 2
    assert current_totals(spark, folder + "/none").count() == 0


def test_archive_keeps_line_breaks(spark, tmp_path):
    work = str(tmp_path)
    rows = [(0, 0, None, None, "{\n}"), (0, 1, None, None, "a\r\nb"), (0, 2, None, None, None), (0, 3, None, None, "")]
    spark.createDataFrame(rows, "partition int, offset long, ts timestamp, key string, value string").write.parquet(work + "/save_messages.parquet")
    for pair in (False, True):
        query = archive_stream(topic_stream(spark, work, "save"), f"{work}/{pair}", f"{work}/checkpoint-{pair}", pair,
                               {"availableNow": True})
        query.awaitTermination()
        lines = {r.offset: r.line for r in published_batches(spark, f"{work}/{pair}/lines", "parquet").collect()}
        assert lines == {i: f"(null,{v})" if pair else v for _, i, _, _, v in rows if v is not None}
