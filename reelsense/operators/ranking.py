"""Leaderboards: top-k by truncated mean, and dense numbering within a dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(means: DataFrame, k: int = 10, key_col: str = "key", score_col: str = "avg_score") -> DataFrame:
    """The ``k`` rows with the highest ``score_col``, ties broken by key ascending; adds ``rank``.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own top k and only k rows per task reach the final merge.  The rank window
    then runs over at most k rows.
    """
    order = [F.col(score_col).desc(), F.col(key_col).asc()]
    top = means.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_within_dimension(means: DataFrame, score_col: str = "avg_score", within: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``rank``: 1, 2, ... within each dimension by score descending, then key.

    With ``within`` each combination of these columns and the dimension is ranked by itself.
    Years order numerically, other keys by code point.  Rows are
    range-partitioned in rank order and checkpointed (so the sampled range
    bounds cannot change if a task is recomputed); each range is numbered by
    its own task and shifted by the sizes of the ranges before it.  No task
    ever holds a whole dimension or a whole score bucket.
    """
    from reelsense.operators.indexing import global_index
    from reelsense.session import materialize

    groups = [*within, "dimension"]
    keyed = means.withColumn("__num", F.when(F.col("dimension") == "year", F.col("key").cast("long")))
    order = [*[F.col(g).asc() for g in groups], F.col(score_col).desc(), F.col("__num").asc_nulls_last(),
             F.col("key").asc()]
    ranged = materialize(keyed.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()))
    indexed = global_index(ranged, "__part", order, "__idx")
    # One row per group, of which there are four for each combination of ``within``.
    starts = indexed.groupBy(*groups).agg(F.min("__idx").alias("__start"))
    return (indexed.join(starts if within else F.broadcast(starts), groups)
            .withColumn("rank", (F.col("__idx") - F.col("__start") + 1).cast("int"))
            .drop("__num", "__part", "__idx", "__start"))
