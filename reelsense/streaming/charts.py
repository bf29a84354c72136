"""Weekly charts kept from the arriving save topic.

Totals are kept by the week of the message, however late it arrives.  A batch that changes the
totals of a week publishes the charts of that week again, and those of the week after it, whose entries
show their rank in the week before.  The current chart of a week is the last one published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelsense.operators.aggregates import dimension_totals
from reelsense.operators.ranking import rank_within_dimension
from reelsense.operators.snapshots import means_from_totals
from reelsense.sinks import publish_batch_once, published_batches
from reelsense.streaming.jobs import _start, scored_stream_movies
from reelsense.streaming.totals import TOTAL_KEYS, TOTALS, current_totals, publish_totals

CHART_SIZE = 10
WEEKLY_TOTALS, WEEKLY_KEYS = "week date, " + TOTALS, ("week", *TOTAL_KEYS)
CHARTS = ("week date, dimension string, rank int, key string, movies long, avg_score int, previous_rank int")


def week_of(ts: Column) -> Column:
    """The Monday of a time's week in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday


def weekly_charts(totals: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Charts of every week in ``totals``: all genres and the first ``size`` directors, actors and years.

    ``previous_rank`` is the rank in the week before among all keys, null if the key had no movie then.
    """
    means = means_from_totals(totals, ("week",))
    ranked = rank_within_dimension(means, within=("week",))
    before = ranked.select(F.date_add("week", 7).alias("week"), "dimension", "key", F.col("rank").alias("previous_rank"))
    shown = ranked.where((F.col("dimension") == "genre") | (F.col("rank") <= size))
    return (shown.join(before, ["week", "dimension", "key"], "left")
            .select("week", "dimension", "rank", "key", "movies", "avg_score", "previous_rank"))


def chart_stream(save: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps ``<folder>/totals`` and publishes the charts that a batch changes to ``<folder>/charts/batch_id=N``."""
    def write(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        publish_totals(changed, folder + "/totals", batch_id, WEEKLY_TOTALS, WEEKLY_KEYS)
        touched = published_batches(spark, folder + "/totals/changes", "parquet", WEEKLY_TOTALS, [batch_id])
        stale = touched.select(F.explode(F.array("week", F.date_add("week", 7))).alias("stale")).distinct()
        needed = stale.select(F.explode(F.array("stale", F.date_add("stale", -7))).alias("week")).distinct()
        totals = current_totals(spark, folder + "/totals", WEEKLY_TOTALS, WEEKLY_KEYS, batch_id)
        charts = weekly_charts(totals.join(needed, "week", "left_semi"))
        publish_batch_once(charts.join(stale, F.col("week") == F.col("stale"), "left_semi"), folder + "/charts", batch_id,
                           "parquet")

    weekly = dimension_totals(scored_stream_movies(save).withColumn("week", week_of(F.col("ts"))), by=("week",))
    return _start(weekly.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def current_charts(spark: SparkSession, folder: str) -> DataFrame:
    """The last published chart of every week."""
    charts = published_batches(spark, folder + "/charts", "parquet", CHARTS)
    last = charts.groupBy("week").agg(F.max("batch_id").alias("batch_id"))
    return charts.join(last, ["week", "batch_id"]).drop("batch_id")
