"""Consecutive numbering of rows in a global order without a single-task window.

Rows are numbered within coarse groups (a page, a file, a range of
positions) by a window per group, and each group is shifted by the total
size of the groups before it.  Only the per-group size table, one row per
group, passes through a global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_index(df: DataFrame, group: Column | str, order: list, name: str = "idx",
                 group_order: list | None = None) -> DataFrame:
    """Adds ``name``: 0, 1, ... over all rows ordered by group, then ``order`` within the group.

    ``group`` must sort in the same direction as the global order (for
    example a page number, a file path or ``position DIV chunk``).
    """
    g = F.col(group) if isinstance(group, str) else group
    keyed = df.withColumn("__group", g)
    sizes = keyed.groupBy("__group").agg(F.count(F.lit(1)).alias("__size"))
    g_order = group_order or [F.col("__group")]
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(
        Window.orderBy(*g_order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("__size")
    within = F.row_number().over(Window.partitionBy("__group").orderBy(*order)) - 1
    return (keyed.join(offsets, "__group")
            .withColumn(name, (F.col("__offset") + within).cast("long"))
            .drop("__group", "__offset"))
