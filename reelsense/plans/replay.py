"""Replay of saved crawl dumps into the raw topic, alone or ahead of a fresh crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.operators.dumps import dump_members, typed_movie
from reelsense.operators.indexing import global_index
from reelsense.plans.crawl import MOVIE_COLUMNS, _fetched_movies, encode_raw_movie
from reelsense.session import new_run_dir
from reelsense.sinks import write_table
from reelsense.sources import read_table

FIELDS = ["budget", "gross"] + MOVIE_COLUMNS
ROWS_PER_CHUNK = 1 << 16


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return dump_members(read_table(spark, data_dir, "dump_files"))


def replay_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie value of every dump file that is one JSON object; bad files are reported.

    Written once to the run folder: the members, the report of bad files and
    the raw topic messages (the movie values, keys dropped).
    """
    run = new_run_dir(spark, "replay_dump_files")
    write_table(_members(spark, data_dir), run + "/members")
    members = spark.read.parquet(run + "/members")
    write_table(members.where(F.col("error").isNotNull()).select("path", "error"), run + "/bad_files")
    good = members.where(F.col("error").isNull())
    good.select(F.col("member").alias("value")).write.text(run + "/topics/raw/batch_id=0")
    return good.select("path", "key", *typed_movie())


def fetch_with_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump movies, then freshly crawled movies, numbered in publishing order and published to one raw topic.

    Dump rows order by file path, then member position; crawl rows by listing
    position.  Nothing is de-duplicated.  Dump messages form batch 0 of the
    topic folder and crawl messages batch 1, written in that order.
    """
    members = _members(spark, data_dir).where(F.col("error").isNull())
    dump = global_index(members, "path", [F.col("pos")], "seq")
    dump_rows = dump.select("seq", F.lit("dump").alias("source"),
                            F.concat(F.col("path"), F.lit("#"), F.col("key")).alias("ref"), *typed_movie(),
                            F.col("member").alias("__value"))
    crawl = _fetched_movies(spark, data_dir)
    crawl = crawl.withColumn("__value", encode_raw_movie(crawl))
    crawl = global_index(crawl, F.floor(F.col("row_pos") / ROWS_PER_CHUNK), [F.col("row_pos")], "__i")
    n_dump = dump_rows.agg(F.count(F.lit(1))).scalar()
    crawl_rows = crawl.select(
        (n_dump + F.col("__i")).alias("seq"), F.lit("crawl").alias("source"),
        F.col("row_pos").cast("string").alias("ref"),
        *[F.col(c) for c in FIELDS], "__value")
    rows = dump_rows.unionByName(crawl_rows)
    run = new_run_dir(spark, "fetch_with_replay")
    write_table(rows, run + "/rows")
    result = spark.read.parquet(run + "/rows")
    topic = run + "/topics/raw"
    result.where(F.col("source") == "dump").orderBy("seq").select(F.col("__value").alias("value")) \
        .write.text(topic + "/batch_id=0")
    result.where(F.col("source") == "crawl").orderBy("seq").select(F.col("__value").alias("value")) \
        .write.text(topic + "/batch_id=1")
    return result.drop("__value")
