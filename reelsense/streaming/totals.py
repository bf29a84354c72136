"""Running totals kept as changes.

A batch stores the new totals of the keys it touched and nothing else.  From time to
time the totals of all keys are written as one table, so that readers combine that table
with a bounded number of batches.  Nothing is rewritten or removed; batches up to the newest
full table may be deleted by whoever looks after the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.sinks import publish_batch_once, published_batch_ids, published_batches

COMPACT_EVERY = 50
TOTALS = "dimension string, key string, movies long, total decimal(38,10)"
TOTAL_KEYS = ("dimension", "key")


def publish_totals(changed: DataFrame, folder: str, batch_id: int, schema: str = TOTALS,
                   keys: tuple[str, ...] = TOTAL_KEYS, compact_every: int = COMPACT_EVERY) -> None:
    """Stores the rows of ``changed`` as the current totals of their keys; a batch seen before changes nothing."""
    publish_batch_once(changed, folder + "/changes", batch_id, "parquet")
    if (batch_id + 1) % compact_every == 0:
        whole = current_totals(changed.sparkSession, folder, schema, keys, batch_id)
        publish_batch_once(whole, folder + "/compacted", batch_id, "parquet")


def current_totals(spark: SparkSession, folder: str, schema: str = TOTALS, keys: tuple[str, ...] = TOTAL_KEYS,
                   upto: int | None = None) -> DataFrame:
    """The totals of every key after batch ``upto``, or after the last one."""
    def until(ids: list[int]) -> list[int]:
        return [n for n in ids if upto is None or n <= upto]

    full = until(published_batch_ids(spark, folder + "/compacted"))[-1:]
    later = [n for n in until(published_batch_ids(spark, folder + "/changes")) if not full or n > full[0]]
    rows = published_batches(spark, folder + "/changes", "parquet", schema, later)
    if full:
        rows = rows.unionByName(published_batches(spark, folder + "/compacted", "parquet", schema, full))
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("newest"))
            .select(*keys, "newest.*"))
