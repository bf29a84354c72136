"""Exact de-duplication by content hash, with a byte comparison inside groups.

Texts are equal when they agree after white space is deleted.  Every text gets
a 128-bit hash; only hashes and lengths of all documents are shuffled.  The
texts themselves move only for documents whose hash occurs more than once:
they are grouped by hash and text, so Spark compares the bytes.  Where a hash
turns out to stand for several texts, its documents are told apart by the
texts themselves.  Copies collapse in the map-side part of that grouping, so a
group holding a third of the corpus costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.text import once, text_or_empty, without_white_space
from reelsense.session import materialize
from reelsense.sources.tables import read_table

LARGE_GROUPS = 1_000


def content_hash() -> Column:
    """The 128-bit hash of the column ``normalised``."""
    return F.unhex(F.md5("normalised"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document stays for each distinct text.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256, content_hash``.  Of equal texts the row with the most code
    points before normalisation stays, then the one with the smallest id (null
    ids last); of wholly repeated rows exactly one is kept.  A null text counts
    as empty, and all empty texts are equal.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    hashed = once(texts, normalised=without_white_space(F.col("text")))
    digests = materialize(hashed.select(
        "doc_id", content_hash().alias("content_hash"), F.sha2("normalised", 256).alias("text_sha256"),
        F.length("text").alias("n_chars"), F.monotonically_increasing_id().alias("row")))

    repeated = digests.groupBy("content_hash").count().where("count > 1").select("content_hash")
    suspects = digests.join(repeated, "content_hash", "left_semi").select("doc_id").distinct()
    compared = (once(texts.join(suspects, texts.doc_id.eqNullSafe(suspects.doc_id), "left_semi"),
                     normalised=without_white_space(F.col("text")))
                .select(content_hash().alias("content_hash"), "normalised")
                .groupBy("content_hash", "normalised").agg(F.count(F.lit(1)).alias("rows")))
    clashes = materialize(compared.groupBy("content_hash").agg(F.count(F.lit(1)).alias("texts"))
                          .where("texts > 1").select("content_hash"))
    # ``bytes`` names a class of equal texts: the hash, followed by the text where the hash has several.
    members = digests.withColumn("bytes", F.col("content_hash"))
    if not clashes.isEmpty():
        apart = once(texts, normalised=without_white_space(F.col("text"))).select(
            "doc_id", content_hash().alias("content_hash"), F.sha2("normalised", 256).alias("text_sha256"),
            F.length("text").alias("n_chars"), F.monotonically_increasing_id().alias("row"),
            F.concat(content_hash(), F.encode("normalised", "UTF-8")).alias("bytes"))
        members = materialize(members.join(clashes, "content_hash", "left_anti").select(*apart.columns)
                              .unionByName(apart.join(clashes, "content_hash", "left_semi")))

    best = F.min(F.struct((-F.col("n_chars")).alias("shortness"), F.col("doc_id").isNull().alias("no_id"),
                          "doc_id", "row"))
    groups = materialize(members.groupBy("bytes").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
                         .where("group_size > 1"))
    # At most LARGE_GROUPS groups hold more than this; they are broadcast, so their rows need not meet.
    large = F.col("group_size") > members.count() / LARGE_GROUPS
    hot = F.broadcast(groups.where(large))
    decided = members.join(hot, "bytes").unionByName(
        members.join(hot, "bytes", "left_anti").join(groups.where(~large), "bytes", "left"), allowMissingColumns=True)
    return decided.select(
        "doc_id", F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256", "content_hash")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns.

    Decisions are joined back by id and digest, so documents that share an id but
    not a text are told apart; wholly repeated rows leave one row.  Repeats are
    dropped where the join has already put them, without another shuffle.
    """
    key = ["id", "text_sha256"]
    as_text = lambda c: F.to_json(F.struct(F.col(c).alias("id"))).alias("id")  # equal for null ids, too
    kept = exact_copies(docs, id_col, text_col).where("kept").select(as_text("doc_id"), "text_sha256")
    packed = docs.select(as_text(id_col), F.sha2(without_white_space(text_or_empty(text_col)), 256).alias("text_sha256"),
                         F.struct("*").alias("document"))
    return packed.join(kept, key, "left_semi").dropDuplicates(key).select("document.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_copies(read_table(spark, data_dir, "documents"))
