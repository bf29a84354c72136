"""Streaming jobs: enrichment, archiving, running means and snapshots, movie scores, payload kinds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelsense.operators.aggregates import dimension_totals
from reelsense.operators.enrich import attach_sentiments, collect_labels, has_reviews
from reelsense.operators.messages import decode_movies, normalize_payloads, payload_kind_sql_column, raw_reviews
from reelsense.operators.scoring import score_movies
from reelsense.operators.snapshots import SNAPSHOTS, snapshots_from_totals
from reelsense.sentiment import model as M
from reelsense.sinks import publish_batch_once, published_batches
from reelsense.streaming.totals import current_totals, publish_totals

DEFAULT_TRIGGER = {"processingTime": "2 seconds"}


def _start(stream, checkpoint: str, trigger: dict | None, name: str | None = None) -> StreamingQuery:
    writer = stream.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    return writer.start()


def archive_stream(messages: DataFrame, folder: str, checkpoint: str, pair: bool = False,
                   trigger: dict | None = None) -> StreamingQuery:
    """Archive every distinct non-null message unparsed, one folder ``<folder>/lines/batch_id=N`` a batch.

    The archive has the columns partition, offset and line, ``line`` being the value text
    unchanged or, with ``pair``, ``(null,<value>)``.  It is a Parquet table, since a message may
    contain line breaks.
    """
    distinct = messages.where(F.col("value").isNotNull()).dropDuplicates(["partition", "offset"])

    line = F.concat(F.lit("(null,"), F.col("value"), F.lit(")")) if pair else F.col("value")

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_batch_once(batch.select("partition", "offset", line.alias("line")), folder + "/lines", batch_id, "parquet")

    return _start(distinct.writeStream.foreachBatch(write), checkpoint, trigger)


def enriched_batches(raw: DataFrame, model_path: str, publish: Callable[[DataFrame, int], None], checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Gives ``publish`` the enriched movies (partition, offset, item, value) of each batch of distinct raw messages.

    The model is loaded once.  A batch is read and split into movies once, and its result is kept
    while it is published.
    """
    model = M.load(model_path)
    distinct = raw.select("partition", "offset", "value").dropDuplicates(["partition", "offset"])

    def write(batch: DataFrame, batch_id: int) -> None:
        movies = normalize_payloads(batch).where(has_reviews()).persist()
        labelled = M.classify(model, raw_reviews(movies), text_col="content")
        enriched = attach_sentiments(movies, collect_labels(labelled)).persist()
        try:
            publish(enriched, batch_id)
        finally:
            enriched.unpersist()
            movies.unpersist()

    return _start(distinct.writeStream.foreachBatch(write), checkpoint, trigger)


def enrich_stream(raw: DataFrame, model_path: str, folder: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Classify the reviews of arriving raw messages and publish enriched movies per micro-batch.

    ``<folder>/save/batch_id=N`` holds the messages as text; ``<folder>/index``
    the (partition, offset, item, value) rows.
    """
    def publish(enriched: DataFrame, batch_id: int) -> None:
        publish_batch_once(enriched.select("value"), folder + "/save", batch_id, "text")
        publish_batch_once(enriched, folder + "/index", batch_id, "parquet")

    return enriched_batches(raw, model_path, publish, checkpoint, trigger)


def scored_stream_movies(save: DataFrame) -> DataFrame:
    """Distinct save messages decoded, valid and scored, with the time of the message.

    Decoding and scoring are per-row, so they run before the stateful
    de-duplication, which then shuffles only the scored fields.
    """
    decoded = decode_movies(save.select("partition", "offset", "ts", "value"), keep=("partition", "offset", "ts"))
    scored = score_movies(decoded.where(F.col("ok"))).where(F.col("sentiment_score").isNotNull())
    return scored.select("partition", "offset", "ts", "genres", "director", "actors", "year", "score_exact",
                         "sentiment_score").dropDuplicates(["partition", "offset"])


def leaderboard_stream(save: DataFrame, folder: str, checkpoint: str, k: int = 10, trigger: dict | None = None,
                       publish: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Running totals; after each batch the five snapshots.

    ``<folder>/totals`` keeps the totals of each (dimension, key) as changes, see
    ``streaming.totals``.  ``<folder>/snapshots/batch_id=N`` is the snapshot of every topic
    with keys, as (topic, snapshot), which ``publish`` also gets with the batch id.
    """
    def write(changed: DataFrame, batch_id: int) -> None:
        publish_totals(changed, folder + "/totals", batch_id)
        totals = current_totals(changed.sparkSession, folder + "/totals", upto=batch_id).persist()
        try:
            publish_batch_once(snapshots_from_totals(totals, k), folder + "/snapshots", batch_id, "parquet")
        finally:
            totals.unpersist()
        if publish:
            publish(published_batches(changed.sparkSession, folder + "/snapshots", "parquet", SNAPSHOTS, [batch_id]),
                    batch_id)

    stream = dimension_totals(scored_stream_movies(save)).writeStream.outputMode("update").foreachBatch(write)
    return _start(stream, checkpoint, trigger)


def movie_score_stream(save: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct valid save message's score once: ``<folder>/scores``; rejects in ``<folder>/rejects``."""
    distinct = save.select("partition", "offset", "value").dropDuplicates(["partition", "offset"])

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_movies(batch, keep=("partition", "offset"))
        decoded.persist()
        try:
            scores = score_movies(decoded.where(F.col("ok"))).select(
                "partition", "offset", "title", F.col("reviews_count").alias("reviews"), "positives",
                "sentiment_score")
            publish_batch_once(scores, folder + "/scores", batch_id, "parquet")
            publish_batch_once(decoded.where(~F.col("ok")).select("partition", "offset", "reason"),
                               folder + "/rejects", batch_id, "parquet")
        finally:
            decoded.unpersist()

    return _start(distinct.writeStream.foreachBatch(write), checkpoint, trigger)


def kind_count_streams(messages: DataFrame, folder: str, checkpoint: str,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """Two running counts per (topic, kind): stored rows, and distinct (partition, offset) messages.

    Each is a complete-mode aggregate whose whole state is published after
    every batch under ``<folder>/rows`` and ``<folder>/messages``.
    """
    kinds = messages.withColumn("kind", payload_kind_sql_column())

    def sink(sub: str):
        def write(state: DataFrame, batch_id: int) -> None:
            publish_batch_once(state, f"{folder}/{sub}", batch_id, "parquet")
        return write

    rows = kinds.groupBy("topic", "kind").agg(F.count(F.lit(1)).alias("rows"))
    msgs = (kinds.dropDuplicates(["topic", "partition", "offset"])
            .groupBy("topic", "kind").agg(F.count(F.lit(1)).alias("messages")))
    return [
        _start(rows.writeStream.outputMode("complete").foreachBatch(sink("rows")), checkpoint + "/rows", trigger),
        _start(msgs.writeStream.outputMode("complete").foreachBatch(sink("messages")), checkpoint + "/messages",
               trigger),
    ]
