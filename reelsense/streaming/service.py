"""The processing service: raw movies in; enriched movies, an archive and dashboard snapshots out.

Three streams are chained through topic ``save``.  The first classifies the reviews of arriving
raw movies and publishes the enriched movies.  The other two read them back: one archives
every message, one keeps the running totals and publishes the five snapshots.  Each has a
checkpoint of its own under the work folder and publishes a batch once, so the service may be
stopped at any point and started again with the same folders.

Run it with

    spark-submit reelsense/streaming/service.py --raw /data/raw --topics /data/topics --model /data/model --work /data/work

where ``--raw`` is a folder that producers add Parquet files to, or with ``--kafka SERVERS`` in place
of ``--raw`` and ``--topics`` to use a broker.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelsense.operators.snapshots import SNAPSHOT_TOPICS
from reelsense.streaming.jobs import archive_stream, enriched_batches, leaderboard_stream
from reelsense.streaming.topics import MESSAGES, FolderTopics, KafkaTopics

SAVE_TOPIC = "save"


def start_enrichment(raw: DataFrame, model_path: str, topics: FolderTopics | KafkaTopics, work: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Publishes every raw movie with reviews to topic ``save``, each review with its sentiment."""
    def publish(enriched: DataFrame, batch_id: int) -> None:
        message_id = F.concat_ws(":", "partition", "offset", "item")
        topics.publish(enriched.select("value", message_id.alias("id")), SAVE_TOPIC, batch_id)

    return enriched_batches(raw, model_path, publish, work + "/checkpoints/enrich", trigger)


def start_reporting(spark: SparkSession, topics: FolderTopics | KafkaTopics, work: str,
                    trigger: dict | None = None) -> list[StreamingQuery]:
    """Archives topic ``save`` and publishes its running snapshots, each to the topic of its name."""
    def publish(snapshots: DataFrame, batch_id: int) -> None:
        for topic in SNAPSHOT_TOPICS:
            of_topic = snapshots.where(F.col("topic") == topic)
            topics.publish(of_topic.select(F.col("snapshot").alias("value"), F.lit(str(batch_id)).alias("id")), topic,
                           batch_id)

    return [
        archive_stream(topics.stream(spark, SAVE_TOPIC), work + "/archive", work + "/checkpoints/archive", trigger=trigger),
        leaderboard_stream(topics.stream(spark, SAVE_TOPIC), work + "/leaderboards", work + "/checkpoints/leaderboards",
                           trigger=trigger, publish=publish),
    ]


def wait_for(queries: list[StreamingQuery]) -> None:
    """Returns when all queries have ended; if one fails, stops the others and raises its error."""
    try:
        for query in queries:
            while query.isActive and all(q.isActive or q.exception() is None for q in queries):
                query.awaitTermination(5)
            for failed in filter(None, (q.exception() for q in queries)):
                raise failed
    finally:
        for query in queries:
            query.stop()


def start_service(raw: DataFrame, model_path: str, topics: FolderTopics | KafkaTopics, work: str,
                  trigger: dict | None = None) -> list[StreamingQuery]:
    """All streams of the service, running until they are stopped."""
    return [start_enrichment(raw, model_path, topics, work, trigger),
            *start_reporting(raw.sparkSession, topics, work, trigger)]


def process_until_used_up(raw: DataFrame, model_path: str, topics: FolderTopics | KafkaTopics, work: str) -> None:
    """Processes everything that has arrived and returns."""
    drain = {"availableNow": True}
    wait_for([start_enrichment(raw, model_path, topics, work, drain)])
    wait_for(start_reporting(raw.sparkSession, topics, work, drain))


def main(argv: list[str] | None = None) -> None:
    from reelsense.session import build_session

    parser = argparse.ArgumentParser(description="Run the processing service until it is stopped.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--raw", help="folder of Parquet files with the columns of a topic table")
    source.add_argument("--kafka", help="bootstrap servers of a Kafka cluster with a topic named raw")
    parser.add_argument("--topics", help="folder to publish topics to; required with --raw")
    parser.add_argument("--model", required=True, help="folder of the trained classifier")
    parser.add_argument("--work", required=True, help="folder for checkpoints, totals and the archive")
    parser.add_argument("--once", action="store_true", help="process what has arrived and stop")
    args = parser.parse_args(argv)
    if args.raw and not args.topics:
        parser.error("--raw needs --topics")
    spark = build_session()
    topics = KafkaTopics(args.kafka) if args.kafka else FolderTopics(args.topics)
    raw = topics.stream(spark, "raw") if args.kafka else spark.readStream.schema(MESSAGES).parquet(args.raw)
    if args.once:
        process_until_used_up(raw, args.model, topics, args.work)
    else:
        wait_for(start_service(raw, args.model, topics, args.work))


if __name__ == "__main__":
    main()
