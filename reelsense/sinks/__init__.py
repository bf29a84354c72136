"""Writers for job outputs: tables, rejects and topic folders.

Every writer refuses to overwrite: a job writes into a fresh run folder, so a
retried or repeated job never mixes its files with an earlier run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table at ``path``; fails if it exists."""
    df.write.mode("errorifexists").parquet(path)


def publish_messages(df: DataFrame, folder: str, value_col: str = "value") -> None:
    """Publish one JSON message per row into a topic folder, as text lines.

    A topic folder holds one sub-folder per published batch; a batch job is
    batch 0.
    """
    df.select(value_col).write.mode("errorifexists").text(folder.rstrip("/") + "/batch_id=0")


def publish_by_topic(df: DataFrame, folder: str, topic_col: str = "topic", value_col: str = "snapshot") -> None:
    """Publish rows to per-topic folders ``<folder>/topic=<name>/``."""
    (df.select(topic_col, value_col).write.mode("errorifexists")
     .partitionBy(topic_col).text(folder))


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch_id={batch_id}"


def publish_batch_once(df: DataFrame, folder: str, batch_id: int, fmt: str = "text") -> bool:
    """Write one micro-batch into ``<folder>/batch_id=N`` unless that batch is already published.

    The batch is written under a unique staging name and renamed into place,
    so a retried batch id never rewrites or duplicates a published folder and
    a failed attempt never leaves a partial one.  Returns whether it wrote.
    """
    spark = df.sparkSession
    target = batch_folder(folder, batch_id)
    fs, target_path = _fs(spark, target)
    if fs.exists(target_path):
        return False
    staging = f"{folder.rstrip('/')}/_staging/batch_id={batch_id}-{uuid.uuid4().hex[:12]}"
    df.write.format(fmt).save(staging)
    _, staging_path = _fs(spark, staging)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path):
        return False
    if not fs.rename(staging_path, target_path):
        raise OSError(f"could not publish batch {batch_id} to {target}")
    return True


def published_batch_ids(spark, folder: str) -> list[int]:
    """The batches published in a folder, in order; none where the folder is missing."""
    fs, path = _fs(spark, folder.rstrip("/") + "/batch_id=*")
    return sorted(int(found.getPath().getName().removeprefix("batch_id=")) for found in fs.globStatus(path) or [])


def published_batches(spark, folder: str, fmt: str = "text", schema: str | None = None,
                      batch_ids: list[int] | None = None) -> DataFrame:
    """Every published batch of a folder, or those named, with its ``batch_id`` from the folder name.

    With a ``schema`` a folder where nothing has been published gives an empty table.
    """
    if batch_ids is None:
        batch_ids = published_batch_ids(spark, folder)
    if schema is not None and not batch_ids:
        return spark.createDataFrame([], schema + ", batch_id long")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema + ", batch_id long")
    return reader.option("basePath", folder).load([batch_folder(folder, n) for n in batch_ids])
