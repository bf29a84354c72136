"""Streaming jobs run over a topic table until it is drained (``availableNow``), then read back.

Each run gets a fresh output folder and checkpoint under the shared work
folder.  Pointing the same functions in ``reelsense.streaming.jobs`` at a
Kafka topic or a growing folder, with a processing-time trigger, runs them
as long-lived services.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.operators.snapshots import (SNAPSHOT_TOPICS, SNAPSHOTS, chart_points, global_from_totals,
                                           latest_snapshots, means_from_totals)
from reelsense.operators.topic_health import with_topic
from reelsense.plans.archive import archived_value
from reelsense.plans.leaderboards import SCORED_SAVE_MOVIES_SQL
from reelsense.plans.sentiment import corpus_key, sentiment_model
from reelsense.sentiment import model as M
from reelsense.session import new_run_dir
from reelsense.sinks import publish_batch_once, published_batch_ids, published_batches
from reelsense.sources import topic_stream
from reelsense.streaming import charts
from reelsense.streaming import jobs as S
from reelsense.streaming.service import process_until_used_up
from reelsense.streaming.topics import FolderTopics, batch_stream
from reelsense.streaming.totals import current_totals

DRAIN = {"availableNow": True}
SCORES = "partition int, offset long, title string, reviews long, positives long, sentiment_score long"


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _latest_batch(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of the highest published batch of a folder of complete-state batches."""
    return published_batches(spark, folder, "parquet", schema, published_batch_ids(spark, folder)[-1:]).drop("batch_id")


def run_leaderboards(spark: SparkSession, data_dir: str) -> str:
    """Run the running-totals stream over the save topic; returns its output folder."""
    run = new_run_dir(spark, "leaderboard_stream")
    _await(S.leaderboard_stream(topic_stream(spark, data_dir, "save"), run + "/out", run + "/checkpoint",
                                trigger=DRAIN))
    return run + "/out"


def stream_enrich_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed enrichment of the raw topic with the saved classifier, read back from its published batches."""
    sentiment_model(spark, data_dir)
    run = new_run_dir(spark, "stream_enrich_raw")
    _await(S.enrich_stream(topic_stream(spark, data_dir, "raw"), M.model_path(spark, corpus_key(spark, data_dir)),
                           run + "/out", run + "/checkpoint", trigger=DRAIN))
    return (published_batches(spark, run + "/out/index", "parquet", "partition int, offset long, item int, value string")
            .select("partition", "offset", "item", "value"))


def archive_save_topic(spark: SparkSession, data_dir: str, pair: bool = False) -> DataFrame:
    """Archive of the save topic, one folder per micro-batch; returns (partition, offset, line).

    With ``pair`` the archived lines read ``(null,<value>)``, as the original
    saver wrote them; the returned ``line`` is always the value text.
    """
    run = new_run_dir(spark, "archive_save_topic")
    _await(S.archive_stream(topic_stream(spark, data_dir, "save"), run + "/archive", run + "/checkpoint",
                            pair=pair, trigger=DRAIN))
    archived = published_batches(spark, run + "/archive/lines", "parquet", "partition int, offset long, line string")
    return archived.select("partition", "offset", archived_value("line").alias("line") if pair else "line")


def stream_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last published snapshot of every topic after streaming the save topic."""
    out = run_leaderboards(spark, data_dir)
    return latest_snapshots(published_batches(spark, out + "/snapshots", "parquet", SNAPSHOTS))


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot published after each micro-batch, with its batch id."""
    out = run_leaderboards(spark, data_dir)
    return published_batches(spark, out + "/snapshots", "parquet", SNAPSHOTS).select("batch_id", "topic", "snapshot")


def stream_running_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running (dimension, key) sums, counts and truncated means after streaming the save topic."""
    out = run_leaderboards(spark, data_dir)
    return means_from_totals(current_totals(spark, out + "/totals"))


def stream_running_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running global means of rating and sentiment score."""
    out = run_leaderboards(spark, data_dir)
    return global_from_totals(current_totals(spark, out + "/totals"))


def stream_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores appended once per valid save message as the topic streams in."""
    run = new_run_dir(spark, "stream_movie_scores")
    _await(S.movie_score_stream(topic_stream(spark, data_dir, "save"), run + "/out", run + "/checkpoint",
                                trigger=DRAIN))
    return published_batches(spark, run + "/out/scores", "parquet", SCORES).drop("batch_id")


def stream_message_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running payload-kind counts of both topics."""
    run = new_run_dir(spark, "stream_message_kinds")
    both = with_topic(topic_stream(spark, data_dir, "raw"), "raw").unionByName(
        with_topic(topic_stream(spark, data_dir, "save"), "save"))
    _await(*S.kind_count_streams(both, run + "/out", run + "/checkpoint", trigger=DRAIN))
    rows = _latest_batch(spark, run + "/out/rows", "topic string, kind string, rows long")
    messages = _latest_batch(spark, run + "/out/messages", "topic string, kind string, messages long")
    return messages.join(rows, ["topic", "kind"], "full").select(
        "topic", "kind", F.coalesce("messages", F.lit(0)).alias("messages"), F.coalesce("rows", F.lit(0)).alias("rows"))


def dashboard_feed(spark: SparkSession, data_dir: str, limit: int = 200) -> DataFrame:
    """Chart points from the latest published snapshots, refreshed by a stream over the snapshot history.

    The history folder of a leaderboard run is read as a stream; a running
    latest-per-topic aggregate feeds ``chart_points`` after every new batch
    of snapshots, and each refresh is published as a new chart version.
    """
    out = run_leaderboards(spark, data_dir)
    stream = batch_stream(spark, out + "/snapshots", SNAPSHOTS)
    latest = stream.groupBy("topic").agg(F.max_by("snapshot", "batch_id").alias("snapshot"))
    run = new_run_dir(spark, "dashboard_feed")

    def refresh(snaps: DataFrame, batch_id: int) -> None:
        publish_batch_once(chart_points(snaps, limit), run + "/charts", batch_id, "parquet")

    q = (latest.writeStream.outputMode("complete").foreachBatch(refresh)
         .option("checkpointLocation", run + "/checkpoint").trigger(availableNow=True).start())
    _await(q)
    return _latest_batch(spark, run + "/charts", "chart string, position int, key string, value int")


def processing_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole service on the raw topic: the last snapshot of every topic once all messages have passed.

    Reviews are classified, enriched movies published to topic ``save``, read back,
    archived and scored, and the snapshots published to a topic each.
    """
    sentiment_model(spark, data_dir)
    run = new_run_dir(spark, "processing_service")
    topics = FolderTopics(run + "/topics")
    process_until_used_up(topic_stream(spark, data_dir, "raw"), M.model_path(spark, corpus_key(spark, data_dir)), topics,
                          run + "/work")
    return topics.latest(spark, SNAPSHOT_TOPICS)


def weekly_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly charts of genres, directors, actors and years after streaming the save topic."""
    run = new_run_dir(spark, "weekly_charts")
    _await(charts.chart_stream(topic_stream(spark, data_dir, "save"), run + "/out", run + "/checkpoint", DRAIN))
    return charts.current_charts(spark, run + "/out")


# --- reference SQL (DuckDB) ---------------------------------------------------

WEEKLY_CHARTS_SQL = "WITH " + SCORED_SAVE_MOVIES_SQL + """,
dated AS (SELECT *, CAST(date_trunc('week', ts) AS DATE) AS week FROM movies),
entries AS (
    SELECT week, 'genre' AS dimension, unnest(genres) AS key, sentiment_score FROM dated
    UNION ALL SELECT week, 'actor', unnest(actors), sentiment_score FROM dated
    UNION ALL SELECT week, 'director', director, sentiment_score FROM dated WHERE director IS NOT NULL
    UNION ALL SELECT week, 'year', CAST(year AS VARCHAR), sentiment_score FROM dated WHERE year > 0),
means AS (
    SELECT week, dimension, key, count(*) AS movies, CAST(sum(sentiment_score) // count(*) AS INTEGER) AS avg_score
    FROM entries GROUP BY ALL),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY week, dimension ORDER BY avg_score DESC,
        CASE WHEN dimension = 'year' THEN CAST(key AS BIGINT) END, key) AS INTEGER) AS rank
    FROM means)
SELECT r.week, r.dimension, r.rank, r.key, r.movies, r.avg_score, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p
    ON p.week = r.week - INTERVAL 7 DAY AND p.dimension = r.dimension AND p.key = r.key
WHERE r.dimension = 'genre' OR r.rank <= 10
"""
