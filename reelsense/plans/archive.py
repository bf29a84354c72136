"""Jobs over the text archive of the save topic: rebuilds, backfills and retry traces."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.operators.messages import decode_movies
from reelsense.operators.scoring import score_movies
from reelsense.operators.snapshots import leaderboard_snapshots
from reelsense.plans.leaderboards import MOVIES_FROM_MESSAGES_SQL
from reelsense.plans.pipeline import label_movie_reviews
from reelsense.plans.sentiment import sentiment_model
from reelsense.session import new_run_dir, rename
from reelsense.sinks import batch_folder, publish_by_topic, published_batch_ids, write_table
from reelsense.sources import read_table


def archived_value(line: str) -> F.Column:
    """The message in a column of archive lines: the text inside ``(null,`` ... ``)``, or the line itself."""
    paired = F.col(line).startswith("(null,") & F.col(line).endswith(")")
    return F.when(paired, F.expr(f"substring({line}, 7, char_length({line}) - 7)")).otherwise(F.col(line))


def _decoded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "archive_lines")
    return decode_movies(lines.select("path", archived_value("line").alias("value"), "line"),
                         keep=("path", "line"))


def rebuild_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five snapshots rebuilt from every archived line; rejected lines are reported with their path."""
    run = new_run_dir(spark, "rebuild_from_archive")
    write_table(_decoded_lines(spark, data_dir), run + "/decoded")
    decoded = spark.read.parquet(run + "/decoded")
    write_table(decoded.where(~F.col("ok")).select("path", "line", "reason"), run + "/rejects")
    movies = score_movies(decoded.where(F.col("ok"))).where(F.col("sentiment_score").isNotNull())
    publish_by_topic(leaderboard_snapshots(movies), run + "/topics")
    return spark.read.text(run + "/topics").select("topic", F.col("value").alias("snapshot"))


def reclassify_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel every archived review with the current classifier and rebuild the snapshots.

    The relabelled movies are written as a new archive version in the run
    folder; the original archive is only read.
    """
    run = new_run_dir(spark, "reclassify_archive")
    decoded = _decoded_lines(spark, data_dir).where(F.col("ok")).drop("line", "ok", "reason") \
        .withColumn("line_id", F.monotonically_increasing_id())
    write_table(decoded, run + "/decoded")
    movies = spark.read.parquet(run + "/decoded")
    relabelled = label_movie_reviews(sentiment_model(spark, data_dir), movies, key="line_id")
    write_table(relabelled, run + "/relabelled")
    relabelled = spark.read.parquet(run + "/relabelled")
    fields = ["budget", "gross", "title", "genres", "score", "year", "director", "actors", "reviews"]
    relabelled.select(F.to_json(F.struct(*fields)).alias("value")).write.text(run + "/archive")
    scored = score_movies(relabelled).where(F.col("sentiment_score").isNotNull())
    publish_by_topic(leaderboard_snapshots(scored), run + "/topics")
    return spark.read.text(run + "/topics").select("topic", F.col("value").alias("snapshot"))


def archived_batches(lines: DataFrame) -> DataFrame:
    """``day, batch, message, path`` of archive lines, batch and its UTC day from the folder's milliseconds."""
    millis = F.regexp_extract("path", "^/archive/save-([0-9]+)[.]txt/part-[0-9]+$", 1)
    batch = F.expr("try_cast(millis AS bigint)")
    day = F.date_from_unix_date(F.floor(F.col("batch") / F.lit(86_400_000)).cast("int"))
    return (lines.select("path", archived_value("line").alias("message"), millis.alias("millis"))
            .withColumn("batch", batch).select(day.alias("day"), "batch", "message", "path"))


COMPACTED = "day date, batch long, message string"


def compact_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Adds the lines of archive files not yet in ``folder`` to it, by day, and returns all lines there.

    A run writes its days and the list of the files they came from under one new name and moves
    both into place together, so a run that fails adds nothing and a second run finds no
    file left to add.  Days are written in as few files as their size allows.  The archive itself is
    only read.
    """
    spark = lines.sparkSession
    done = published_batch_ids(spark, folder)
    batches = archived_batches(lines)
    if done:
        known = spark.read.schema("path string").parquet(*[f"{batch_folder(folder, n)}/files" for n in done])
        batches = batches.join(known, "path", "left_anti")
    number = done[-1] + 1 if done else 0
    staging = f"{folder}/_staging/{uuid.uuid4().hex[:12]}"
    batches.select("path").distinct().write.parquet(staging + "/files")
    added = spark.read.schema("path string").parquet(staging + "/files")
    if not added.isEmpty():
        batches.drop("path").hint("rebalance", "day").write.partitionBy("day").parquet(staging + "/lines")
        if not rename(spark, staging, batch_folder(folder, number)):
            raise OSError(f"could not move batch {number} into {folder}; another run may have added it")
        done.append(number)
    if not done:
        return spark.createDataFrame([], COMPACTED)
    read = [spark.read.schema(COMPACTED).parquet(f"{batch_folder(folder, n)}/lines") for n in done]
    return reduce(DataFrame.unionByName, read).select("day", "batch", "message")


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive of the save topic, one small folder every two seconds, as one partition a day."""
    return compact_lines(read_table(spark, data_dir, "archive_lines"), new_run_dir(spark, "compact_archive"))


def archive_duplicate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive batch folder: its lines, and how many repeat a line of a folder with smaller millis.

    Lines are first counted per (folder, line), then each line's earliest
    folder is found by a partial aggregate and joined back, so a line text
    repeated across the whole archive never lands in one task.
    """
    lines = read_table(spark, data_dir, "archive_lines")
    folder = F.substring_index(F.col("path"), "/part-", 1)
    per_folder = (lines.select(folder.alias("folder"), "line")
                  .withColumn("millis", F.regexp_extract("folder", r"save-(\d+)\.txt", 1).try_cast("bigint"))
                  .groupBy("folder", "millis", "line").agg(F.count(F.lit(1)).alias("__n")))
    first = per_folder.groupBy("line").agg(F.min("millis").alias("__first"))
    flagged = per_folder.join(first, "line").withColumn(
        "__repeat", F.when(F.col("__first") < F.col("millis"), F.col("__n")).otherwise(F.lit(0)))
    return (flagged.groupBy("folder", "millis")
            .agg(F.sum("__n").cast("long").alias("lines"), F.sum("__repeat").cast("long").alias("repeated")))


# --- reference SQL (DuckDB) ---------------------------------------------------

# Archive lines as messages: every line counts, keyed by its row number.
ARCHIVE_MESSAGES_SQL = """
msg AS (
    SELECT CAST(row_number() OVER () AS INTEGER) AS partition, CAST(0 AS BIGINT) AS "offset",
           CAST(NULL AS TIMESTAMP) AS ts,
           CASE WHEN starts_with(line, '(null,') AND ends_with(line, ')')
                THEN substring(line, 7, length(line) - 7) ELSE line END AS value
    FROM archive_lines
),
"""

REBUILD_FROM_ARCHIVE_SQL = ("WITH " + ARCHIVE_MESSAGES_SQL + MOVIES_FROM_MESSAGES_SQL
                            + "SELECT topic, CAST(snapshot AS VARCHAR) AS snapshot FROM leaderboards")

ARCHIVE_DUPLICATE_BATCHES_SQL = r"""
WITH l AS (
    SELECT line, CASE WHEN strpos(path, '/part-') > 0 THEN substr(path, 1, strpos(path, '/part-') - 1)
                      ELSE path END AS folder
    FROM archive_lines
),
m AS (SELECT *, TRY_CAST(regexp_extract(folder, 'save-(\d+)\.txt', 1) AS BIGINT) AS millis FROM l),
f AS (SELECT *, min(millis) OVER (PARTITION BY line) AS first_millis FROM m)
SELECT folder, millis, count(*) AS lines, count(*) FILTER (WHERE first_millis < millis) AS repeated
FROM f GROUP BY folder, millis
"""

COMPACT_ARCHIVE_SQL = """
WITH batches AS (
    SELECT line, TRY_CAST(nullif(regexp_extract(path, '^/archive/save-([0-9]+)[.]txt/part-[0-9]+$', 1), '') AS BIGINT) AS batch
    FROM archive_lines)
SELECT CAST(DATE '1970-01-01' + CAST(batch // 86400000 AS INTEGER) AS DATE) AS day, batch,
    CASE WHEN starts_with(line, '(null,') AND ends_with(line, ')') THEN line[7:-2] ELSE line END AS message
FROM batches
"""
