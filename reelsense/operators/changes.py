"""What changed from one fetch to the next: page versions in time, and a feed of new items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOREVER = "9999-12-31"


def with_version(pages: DataFrame) -> DataFrame:
    """Adds ``version``, which names one fetch of one url."""
    return pages.withColumn("version", F.concat_ws(" ", F.unix_micros("fetched_at"), "url"))


def fetch_spans(pages: DataFrame) -> DataFrame:
    """``url, version, status, since, until``: how long each fetch was the latest of its url, without page bodies."""
    fetches = pages.select("url", "version", "status", F.col("fetched_at").alias("since")).dropDuplicates(["version"])
    following = F.lead("since").over(Window.partitionBy("url").orderBy("since"))
    return fetches.withColumn("until", F.coalesce(following, F.lit(FOREVER).cast("timestamp")))


def overlap(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Joins rows with equal ``on`` whose spans meet; the result holds for the time that both do."""
    renamed = right.withColumnsRenamed({"since": "__since", "until": "__until"})
    meets = (F.col("since") < F.col("__until")) & (F.col("__since") < F.col("until"))
    return (left.join(renamed, on).where(meets)
            .withColumns({"since": F.greatest("since", "__since"), "until": F.least("until", "__until")})
            .drop("__since", "__until"))


def new_items(spans: DataFrame, owner: str, item: list[Column | str]) -> DataFrame:
    """``owner, item..., moment, added``: items that an owner has more of than when it last had any.

    ``spans`` holds ``copies`` of an item from ``since`` to ``until``.  Every span adds its copies at its
    start and takes them away at its end.  Changes at moments when the owner has nothing count towards the
    next moment when it has something, so a gap by itself adds nothing.
    """
    moved = F.inline(F.array(F.struct(F.col("since").alias("at"), F.col("copies").alias("change")),
                             F.struct(F.col("until").alias("at"), (-F.col("copies")).alias("change"))))
    changes = (spans.select(owner, *item, "since", "until", "copies").select(owner, *item, moved)
               .groupBy(owner, *item, "at").agg(F.sum("change").alias("change")))
    in_time = Window.partitionBy(owner).orderBy("at")
    held = (changes.groupBy(owner, "at").agg(F.sum("change").alias("change"))
            .withColumn("held", F.sum("change").over(in_time)))
    from_here = in_time.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    moments = held.select(owner, "at", F.min(F.when(F.col("held") > 0, F.col("at"))).over(from_here).alias("moment"))
    return (changes.join(moments.where("moment IS NOT NULL"), [owner, "at"])
            .groupBy(owner, *item, "moment").agg(F.sum("change").alias("added")).where("added > 0"))
