"""Near-duplicate documents by MinHash and banded joins.

A document is its set of five-word shingles, however often each occurs in it.
Dart signatures of 125 coordinates are cut into 25 bands of 5; documents that
agree in a band meet there with probability 0.9999 at a similarity of 0.8.

Not all members of a bucket are paired up: each is compared with two picked for
that bucket.  Members of buckets of more than three that then still hold several
classes meet by their rarest shingles, which brings every similar pair among them
together and leaves out pairs that have only common text in common.  There each
row is first compared with the most central one; only rows that stay in other
classes are compared with all.
Documents with equal signatures count as one
from the start.  Pairs whose signatures leave doubt about the threshold are
settled by their exact similarity.  Linked documents form classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.tasks import ship_with_tasks
from reelsense.llm.components import connected_components
from reelsense.llm.dart_minhash import mix, signatures
from reelsense.llm.text import once, text_or_empty, words_of
from reelsense.session import new_run_dir
from reelsense.sources.tables import read_table

ship_with_tasks(__name__)

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
# An estimate from 125 coordinates is off by 0.036 (one standard deviation) at the threshold.
DOUBT = 0.2
WORDS_AT_ONCE = 200_000
FILTER_BITS = 1 << 24

_SIGNED = "doc_id long, hash long, signature array<smallint>"


def shingles(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of documents laid end to end: hash and document.

    ``starts`` has each document's first word and, last, the number of words.  A
    document shorter than a shingle is one shingle, also if it has no word.
    """
    lengths = np.diff(starts)
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    counts = np.maximum(lengths - SHINGLE_WORDS + 1, 1)
    owner = np.repeat(np.arange(len(lengths)), counts)
    first = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + starts[:-1][owner]
    value = np.zeros(len(first), np.uint64)
    for i in range(SHINGLE_WORDS):
        inside = first + i < starts[1:][owner]
        value = mix(value + np.uint64(i + 1) + np.where(inside, padded[np.minimum(first + i, len(hashes))], np.uint64(0)))
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], owner[new]


def _text_hash(text_col: str) -> Column:
    """Tells apart the texts of rows that share an id or have none."""
    return F.xxhash64(text_or_empty(text_col))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("words")
        offsets = lists.offsets.to_numpy().astype(np.int64)
        hashes = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
        low = 0
        while low < len(batch):
            # As many documents as hold a few hundred thousand words, at least one.
            high = int(np.searchsorted(offsets, offsets[low] + WORDS_AT_ONCE, "right")) - 1
            high = min(max(high, low + 1), low + 2_000, len(batch))
            value, owner = shingles(hashes[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
            signed = signatures(value, np.ones(len(value)), owner, high - low, BANDS * ROWS)
            # Sixteen bits tell apart the darts of a coordinate.
            parts = (signed >> np.uint64(48)).astype(np.uint16).view(np.int16).ravel()
            ends = np.arange(0, len(parts) + 1, BANDS * ROWS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(low, high - low) for c in ("doc_id", "hash")),
                                              pa.ListArray.from_arrays(pa.array(ends), pa.array(parts))],
                                             names=["doc_id", "hash", "signature"])
            low = high


def sign_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, hash, signature`` of every whole text; null counts as empty."""
    words = docs.select(F.col(id_col).cast("long").alias("doc_id"), _text_hash(text_col).alias("hash"), F.transform(
        words_of(text_or_empty(text_col)), lambda w: F.xxhash64(w)).alias("words"))
    return words.mapInArrow(_sign, _SIGNED)


def _stored(table: DataFrame) -> DataFrame:
    """``table`` written to the shared folder and read back.

    It is computed once, later steps read only the columns they need, and Spark
    knows its true size when it picks a join.
    """
    path = new_run_dir(table.sparkSession, "near_dedup")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _bands() -> Column:
    """A hash of each band of a signature."""
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.xxhash64(
        band, F.slice("signature", band * ROWS + 1, F.lit(ROWS))))


def _shingle_set(words: Column) -> Column:
    """The distinct shingles of a text's words as hashes, for the exact similarity."""
    last = F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(
        F.slice(words, i, F.lit(SHINGLE_WORDS)))))


def _meetings(keys: DataFrame) -> DataFrame:
    """``row, band, pick, crowded``: each member of a bucket with its least and greatest row."""
    # Buckets of one group share these picks, and most pairs repeat.
    picks = (keys.groupBy("band").agg(F.min("row").alias("low"), F.max("row").alias("high"),
                                      (F.count(F.lit(1)) > 3).alias("crowded")).where("low != high")
             .select("band", "crowded", F.explode(F.array("low", "high")).alias("pick")))
    return keys.join(picks, "band").where("row != pick").select("row", "band", "pick", "crowded")


def _rare_shingles(unsettled: DataFrame, sets: DataFrame) -> DataFrame:
    """``row, n, left, shingle``: shingles by which all rows meet that can be similar enough.

    Two sets as similar as the threshold differ in at most a fifth of each, so they
    share one of the rarest shingles of both, if so many and one more are taken.
    ``n`` is the size of a row's set and ``left`` what is left of it from this shingle on.
    """
    each = _stored(unsettled.join(sets, "row").select("row", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")))
    often = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    ranked = each.join(often, "shingle", "left").groupBy("row", "n").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("rows", F.lit(1)).alias("rows"), "shingle"))).alias("by_rows"))
    # The small addition keeps a product that should be whole from being rounded down.
    rarest = F.slice("by_rows", F.lit(1), F.floor(F.col("n") * (1 - SIMILARITY) + 1e-6).cast("int") + 1)
    return (ranked.select("row", "n", F.posexplode(rarest).alias("at", "rare")).where("rare.rows > 1")
            .select("row", "n", (F.col("n") - F.col("at")).alias("left"), "rare.shingle"))


def _can_link(other: str) -> Column:
    """Whether a row and ``other`` can be similar enough if the shingle they meet by is the first they share.

    What is left of both must still hold their overlap.
    """
    overlap = (F.col("n") + F.col(f"{other}.n")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    return F.least("left", f"{other}.left") >= overlap


def _with_centres(rare: DataFrame) -> DataFrame:
    """``rare`` with the most central row of each shingle (``centre``).

    Central is a row with few rarer shingles, so with little text that the others lack.
    """
    centres = rare.groupBy("shingle").agg(F.max(F.struct(
        (F.col("left") / F.col("n")).alias("shared"), "row", "component", "n", "left")).alias("centre"))
    return rare.join(centres, "shingle")


def _outsiders(rare: DataFrame) -> DataFrame:
    """Rows that are not in the class of the central row with the same shingle, beside that row."""
    return _with_centres(rare).where("component != centre.component")


def _central_meetings(rare: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b``: outsiders with the central rows that they can be similar enough to."""
    return _outsiders(rare).where(_can_link("centre")).select(F.col("row").alias("a"), F.col("centre.row").alias("b"))


def _edited_meetings(rare: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b``: rows with the least edited row of another class that lacks the same shingle of their central row.

    Two copies of a text that were edited in many places are similar only if they
    share some of these places.
    """
    around = _with_centres(rare).where(_can_link("centre")).select(
        "row", "component", F.col("centre.row").alias("centre"), (F.col("component") != F.col("centre.component")).alias("outside")).distinct()
    around = _stored(around.join(around.where("outside").select("centre").distinct(), "centre", "left_semi"))
    of_centre = sets.select(F.col("row").alias("centre"), F.col("shingles").alias("whole"))
    lacking = around.join(of_centre, "centre").join(sets, "row").select(
        "row", "component", "centre", "outside", F.array_except("whole", "shingles").alias("lacking"))
    each = _stored(lacking.select("row", "component", "centre", "outside", F.size("lacking").alias("edits"), F.explode("lacking").alias("shingle")))
    least = each.groupBy("centre", "shingle").agg(F.min(F.struct("edits", "row", "component")).alias("least"))
    return each.where("outside").join(least, ["centre", "shingle"]).where("component != least.component").select(
        F.col("row").alias("a"), F.col("least.row").alias("b"))


def _rare_meetings(rare: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b``: all pairs of rows of different classes that can be similar enough.

    One row of each pair is an outsider, so a large class is never paired with itself.
    """
    other = rare.select("shingle", F.struct("row", "component", "n", "left").alias("pick"))
    # Two outsiders meet twice.
    once_each = (F.col("row") < F.col("pick.row")) | (F.col("pick.component") == F.col("centre.component"))
    return _outsiders(rare).join(other, "shingle").where(
        (F.col("component") != F.col("pick.component")) & once_each & _can_link("pick")).select(
        F.col("row").alias("a"), F.col("pick.row").alias("b"))


def _named(rows: DataFrame, components: DataFrame) -> DataFrame:
    """``rows`` with the ``component`` of each; a row without links is its own."""
    return rows.join(components, rows.row == components.node, "left").select(
        *(rows[c] for c in rows.columns), F.coalesce("component", "row").alias("component"))


def _likely(meetings: DataFrame, signed: DataFrame) -> DataFrame:
    """``a, b``: the pairs among those that met whose signatures do not rule out a link."""
    pairs = _stored(meetings.select(F.least("row", "pick").alias("a"), F.greatest("row", "pick").alias("b")).distinct())
    side = lambda name: signed.select(F.col("row").alias(name), F.col("signature").alias(f"{name}_signature"))
    agreeing = F.size(F.filter(F.zip_with("a_signature", "b_signature", lambda x, y: x == y), lambda same: same))
    return _stored(pairs.join(side("a"), "a").join(side("b"), "b")
                   .where(agreeing >= (SIMILARITY - DOUBT) * BANDS * ROWS).select("a", "b"))


def _links(likely: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets are similar enough."""
    of = lambda name: sets.select(F.col("row").alias(name), F.col("shingles").alias(f"{name}_set"))
    compared = once(likely.join(of("a"), "a").join(of("b"), "b"),
                    common=F.size(F.array_intersect("a_set", "b_set")))
    either = F.size("a_set") + F.size("b_set") - F.col("common")
    return _stored(compared.where(F.col("common") >= SIMILARITY * either).select("a", "b"))


def _mostly(table: DataFrame, wanted: DataFrame, by: list[str]) -> DataFrame:
    """The rows of ``table`` that may have a partner in ``wanted``, told by one bit for each value of a hash.

    It spares most texts the shuffle of the join that follows.  The bits take ``FILTER_BITS`` at
    most, whatever the size of the tables.
    """
    value = F.pmod(F.xxhash64(*by), F.lit(FILTER_BITS))
    bits = (wanted.select(value.alias("value")).groupBy(F.floor(F.col("value") / 64).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, CAST(value % 64 AS INT))")).alias("bits")))
    marked = table.join(F.broadcast(bits), F.floor(value / 64) == F.col("word"))
    return marked.where(F.getbit("bits", (value % 64).cast("int")) == 1).drop("word", "bits")


def _classes(keys: DataFrame, signed: DataFrame, source: DataFrame) -> DataFrame:
    """``node, component`` of all linked rows among ``keys`` (``row, band``)."""
    meetings = _stored(_meetings(keys))
    likely = _likely(meetings, signed)
    crowded = _stored(meetings.where("crowded").select("row", "band").distinct())
    # Texts are read once more, for the sets of all documents that may be compared.
    compared = likely.select(F.explode(F.array("a", "b")).alias("row")).union(crowded.select("row")).distinct()
    compared = _stored(signed.join(compared, "row", "left_semi").select("doc_id", "hash", "row"))
    # Rows repeated whole have one set.
    texts = _mostly(source, compared, ["doc_id", "hash"]).join(compared, ["doc_id", "hash"]).select("row", "text").dropDuplicates(["row"])
    sets = _stored(once(texts, words=words_of(F.col("text"))).select("row", _shingle_set(F.col("words")).alias("shingles")))
    links = _links(likely, sets)
    components = _stored(connected_components(links))
    # Buckets of a single class are settled; members of the others are compared with all that can be similar.
    named = _named(crowded, components)
    mixed = named.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    unsettled = _stored(named.join(mixed, "band", "left_semi").select("row").distinct())
    rare = _stored(_rare_shingles(unsettled, sets))
    # Central rows link nearly all that belongs together, which leaves few rows to compare with all others.
    for meet in (_central_meetings, _edited_meetings, _rare_meetings):
        # Pairs that share a rare shingle are so close to the threshold that signatures would rule out hardly any.
        pairs = meet(_named(rare, components), sets).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        found = _links(_stored(pairs.distinct()), sets)
        if not found.isEmpty():
            components = _stored(connected_components(components.union(found)))
    return components


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every document: ``doc_id, class_id, class_size, kept``, one row per input row.

    Two texts are linked when the sets of their five-word shingles have a Jaccard
    similarity of 0.8 or more; linked documents share a class, named after the
    smallest id in it, and one row of each class is kept.  Texts of under five
    words are alike only if they have the same words; empty and null texts are
    alike.  Rows without an id or with a shared one are compared each by its own text.
    """
    return _judged(docs, id_col, text_col).drop("hash")


def _judged(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The result of ``near_copies`` with the hash of each row's text."""
    no_id = F.lit(-(1 << 63))
    source = docs.select(F.coalesce(F.col(id_col).cast("long"), no_id).alias("doc_id"),
                         text_or_empty(text_col).alias("text"), _text_hash(text_col).alias("hash"))
    signed = _stored(sign_documents(source).withColumn("row", F.monotonically_increasing_id()))
    # Equal signatures: one member stands for all from here on.
    digests = signed.select("doc_id", "hash", "row", F.xxhash64("signature").alias("digest"),
                            F.xxhash64(F.lit(1), "signature").alias("check"))
    alike = digests.groupBy("digest", "check").agg(F.min("row").alias("leader"))
    members = _stored(digests.join(alike, ["digest", "check"]).select("doc_id", "hash", "row", "leader"))
    leaders = signed.join(members.where("row = leader"), "row", "left_semi")

    components = _classes(leaders.select("row", F.explode(_bands()).alias("band")), signed, source)
    placed = members.join(components, members.leader == components.node, "left").select(
        "doc_id", "hash", "row", F.coalesce("component", "leader").alias("component"))
    classes = placed.groupBy("component").agg(
        F.min(F.struct((F.col("doc_id") == no_id).alias("no_id"), "doc_id", "row")).alias("best"),
        F.count(F.lit(1)).alias("class_size"))
    return placed.join(classes, "component").select(
        F.nullif("doc_id", no_id).alias("doc_id"), F.nullif(F.col("best.doc_id"), no_id).alias("class_id"),
        "class_size", (F.col("row") == F.col("best.row")).alias("kept"), "hash")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class, with all its columns; rows repeated whole leave one row."""
    kept = _judged(docs, id_col, text_col).where("kept").select(F.col("doc_id").alias("id"), "hash")
    packed = docs.select(F.col(id_col).cast("long").alias("id"), F.struct("*").alias("document"),
                         _text_hash(text_col).alias("hash"))
    same = packed.id.eqNullSafe(kept.id) & (packed.hash == kept.hash)
    return packed.join(kept, same, "left_semi").dropDuplicates(["id", "hash"]).select("document.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_copies(read_table(spark, data_dir, "documents"))
