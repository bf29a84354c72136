"""Message topics that the service publishes to and reads from.

Messages are keyless texts.  ``FolderTopics`` keeps each topic as a folder of Parquet
files with the columns of a topic table, so it needs no broker; ``KafkaTopics`` uses one.  Both
have ``publish`` and ``stream``, and with both a batch that is published again after
a failure adds nothing to what a reader sees.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.sinks import publish_batch_once, published_batches
from reelsense.session import make_folder

MESSAGES = "partition int, offset long, ts timestamp, key string, value string"


def batch_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A stream over the batches published to a folder, present and future, with their ``batch_id``."""
    make_folder(spark, folder)
    return spark.readStream.schema(schema + ", batch_id long").parquet(folder)


@dataclass(frozen=True)
class FolderTopics:
    """Topics in sub-folders of ``folder``."""

    folder: str

    def publish(self, messages: DataFrame, topic: str, batch_id: int) -> None:
        """Publishes the column ``value`` of one batch; the batch appears as a whole or not at all."""
        # Offsets of a partition rise from batch to batch: the batch in the high bits, the row in the low ones.
        row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        rows = messages.select(F.spark_partition_id().alias("partition"), (row + (batch_id << 33)).alias("offset"),
                               F.current_timestamp().alias("ts"), F.lit(None).cast("string").alias("key"), "value")
        publish_batch_once(rows, f"{self.folder}/{topic}", batch_id, "parquet")

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        return batch_stream(spark, f"{self.folder}/{topic}", MESSAGES).drop("batch_id")

    def messages(self, spark: SparkSession, topic: str) -> DataFrame:
        """All messages of a topic so far, with their ``batch_id``; none for an unknown topic."""
        return published_batches(spark, f"{self.folder}/{topic}", "parquet", MESSAGES)

    def latest(self, spark: SparkSession, topics: tuple[str, ...]) -> DataFrame:
        """``topic, snapshot``: the last message of each topic that has any."""
        read = [self.messages(spark, t).select(F.lit(t).alias("topic"), "value", "batch_id") for t in topics]
        return (reduce(DataFrame.unionByName, read).groupBy("topic")
                .agg(F.max_by("value", "batch_id").alias("snapshot")))


@dataclass(frozen=True)
class KafkaTopics:
    """Topics of a Kafka cluster; needs Spark's Kafka connector on the class path.

    Kafka may get a batch twice after a failure.  Every message therefore carries its
    ``id`` in a header, and the reader keeps one message of each id.
    """

    servers: str

    def publish(self, messages: DataFrame, topic: str, batch_id: int) -> None:
        """Publishes the columns ``value`` and ``id`` of one batch."""
        header = F.struct(F.lit("id").alias("key"), F.col("id").cast("binary").alias("value"))
        (messages.select("value", F.array(header).alias("headers")).write.format("kafka")
         .option("kafka.bootstrap.servers", self.servers).option("kafka.acks", "all")
         .option("includeHeaders", "true").option("topic", topic).save())

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        own_id = F.expr("CAST(filter(headers, h -> h.key = 'id')[0].value AS STRING)")
        return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", self.servers)
                .option("subscribe", topic).option("startingOffsets", "earliest").option("includeHeaders", "true").load()
                .select("partition", "offset", F.col("timestamp").alias("ts"), F.col("key").cast("string").alias("key"),
                        F.col("value").cast("string").alias("value"),
                        F.coalesce(own_id, F.concat_ws(":", "partition", "offset")).alias("id"))
                .dropDuplicates(["id"]).drop("id"))
