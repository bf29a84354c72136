"""Delivery checks on topic tables: copies, late producer times, offset ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets per chunk for the running maximum of producer times.
OFFSET_CHUNK = 1 << 16


def with_topic(df: DataFrame, topic: str) -> DataFrame:
    return df.withColumn("topic", F.lit(topic))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """(topic, partition, offset) held by two or more rows, with whether all copies agree.

    All copies agree exactly when the least and greatest row, in struct order
    over every other column, are equal (nulls compare equal in that order).
    """
    row = F.struct("ts", "key", "value")
    grouped = (messages.groupBy("topic", "partition", "offset")
               .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("__lo"), F.max(row).alias("__hi")))
    return (grouped.where(F.col("copies") >= 2)
            .select("topic", "partition", "offset", "copies",
                    F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical")))


def late_messages(messages: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Messages whose ts is earlier than the greatest ts of any lower offset of the same partition.

    A topic has few partitions, so a window over a whole partition would put
    all of its messages in one task.  Offsets are cut into chunks instead: the
    greatest ts of every earlier chunk comes from a prefix maximum over the
    small per-chunk table, and the window runs within each chunk only.
    """
    keyed = messages.withColumn("__chunk", F.floor(F.col("offset") / F.lit(chunk)))
    part = ["topic", "partition"]
    chunk_max = (keyed.groupBy(*part, "__chunk").agg(F.max("ts").alias("__chunk_max"))
                 .withColumn("__before", F.max("__chunk_max").over(
                     Window.partitionBy(*part).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)))
                 .select(*part, "__chunk", "__before"))
    within = Window.partitionBy(*part, "__chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    withprior = (keyed.withColumn("__in_chunk", F.max("ts").over(within))
                 .join(chunk_max, [*part, "__chunk"])
                 .withColumn("prior_max", F.greatest("__in_chunk", "__before")))
    late = withprior.where(F.col("ts") < F.col("prior_max"))
    return late.select("topic", "partition", "offset", "ts",
                       (F.unix_micros("prior_max") - F.unix_micros("ts")).alias("lateness_us"))


def partition_summary(messages: DataFrame) -> DataFrame:
    """Offset range, message count, offset gaps and time range per topic partition."""
    return (messages.groupBy("topic", "partition")
            .agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count(F.lit(1)).alias("messages"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .select("topic", "partition", "min_offset", "max_offset", "messages",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
                    "first_ts", "last_ts"))


def kind_counts(rows: DataFrame) -> DataFrame:
    """Per (topic, kind): distinct messages and table rows, rows stored twice counted once in messages."""
    per_message = rows.groupBy("topic", "kind", "partition", "offset").agg(F.count(F.lit(1)).alias("__rows"))
    return (per_message.groupBy("topic", "kind")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("__rows").cast("long").alias("rows")))
