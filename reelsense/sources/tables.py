"""Table and topic readers.

A table is a Parquet file or folder named ``<name>.parquet`` inside a data
folder.  Topics (``raw``, ``save``) are tables of ``(partition, offset, ts,
key, value)``; a topic folder that producers keep appending files to is read
as a stream with the same schema.  Schemas are declared, never inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelsense.schemas import TABLE_SCHEMAS, TOPIC_SCHEMA

TOPIC_TABLES = {"raw": "raw_messages", "save": "save_messages"}


def table_path(data_dir: str, name: str) -> str:
    return data_dir.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one raw table; column pruning and filters reach the scan."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a table.

    A folder ``<name>.parquet`` is read as a growing set of files.  A single
    Parquet file is read through its parent folder with a file-name filter,
    because a file stream needs a folder to watch.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS.get(name, TOPIC_SCHEMA))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_plain_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(data_dir)
    return reader.parquet(path)


def topic_messages(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Batch read of a topic table (``raw`` or ``save``)."""
    return read_table(spark, data_dir, TOPIC_TABLES.get(topic, topic))


def topic_stream(spark: SparkSession, data_dir: str, topic: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic table (``raw`` or ``save``)."""
    return stream_table(spark, data_dir, TOPIC_TABLES.get(topic, topic), max_files_per_trigger)


def _is_plain_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(hconf)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()
