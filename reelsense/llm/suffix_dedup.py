"""Repeated passages found with sparse suffix arrays that are merged across tasks.

A passage is repeated if it has ``LENGTH`` bytes that also start somewhere else in
the corpus.  Sorting the suffixes of every position would cost many times the
corpus, so one position stands for many: of the places in a window of ``LENGTH``
bytes, the anchor is that with the least hash of the ``ANCHOR`` bytes there.  Equal
windows have equal anchors at equal distances, hence

    a window that starts s bytes before its anchor is repeated if and only if
    another anchor has the same s bytes before it and LENGTH - s from it on.

Only anchors whose hash occurs twice or more can matter.  Their suffixes are
sorted within each task, front-coded, exchanged by hash and merged by a loser tree
that knows common prefixes.  The merged order and its common-prefix lengths give
the classes of equal right sides for every s; the order of the reversed left
sides gives the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.tasks import ship_with_tasks
from reelsense.llm.dart_minhash import mix
from reelsense.llm.lcp_merge import common_prefix, front_code, merge_runs
from reelsense.llm.text import text_or_empty
from reelsense.session import materialize, new_run_dir
from reelsense.sources.tables import read_table

ship_with_tasks(__name__)

LENGTH = 200
ANCHOR = 24
PLACES = LENGTH - ANCHOR + 1  # of an anchor in a window
SEGMENT = 1 << 20  # windows looked at together; bounds memory for very long texts
SUFFIXES_PER_TASK = 50_000
DOCS_PER_RUN = 2_000

_RUN = ("part int, shared array<smallint>, rest array<binary>, left array<binary>, key array<long>, at array<long>, "
        "nearest array<smallint>, farthest array<smallint>")


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows of a text: position, hash, and the first and last window start that each serves."""
    found = []
    for low in range(0, len(text) - LENGTH + 1, SEGMENT):
        part = text[low:low + SEGMENT + LENGTH - 1]
        eight = np.ndarray((len(part) - 7,), "<u8", part, strides=(1,))  # the eight bytes from each position on
        n = len(part) - ANCHOR + 1
        hashes = mix(mix(mix(eight[:n]) + eight[8:n + 8]) + eight[16:n + 16])
        # Equal hashes in one window: the first place wins, as the low bits hold the position.
        ranks = (hashes & ~np.uint64((1 << 24) - 1)) | np.arange(n, dtype=np.uint64)
        blocks = np.full(-(-n // PLACES) * PLACES, np.uint64((1 << 64) - 1))
        blocks[:n] = ranks
        blocks = blocks.reshape(-1, PLACES)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = n - PLACES + 1
        best = np.minimum(behind[:windows], ahead[PLACES - 1:PLACES - 1 + windows])
        at = (best & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        last = np.append(first[1:], windows) - 1
        found.append((at[first] + low, hashes[at[first]].view(np.int64), first + low, last + low))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _anchor_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for key, text in zip(batch.column("key").to_pylist(), batch.column("bytes")):
            own = anchors(text.as_py())[1]
            keys.append(np.full(len(own), key))
            hashes.append(own)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(hashes))],
                                         names=["key", "anchor"])


def _sorted_runs(parts: int):
    """Makes a task's suffixes into one sorted, front-coded run for each part of the hash range."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in (whole.slice(low, DOCS_PER_RUN) for whole in batches for low in range(0, len(whole), DOCS_PER_RUN)):
            rows = []
            for key, text, repeated in zip(*(batch.column(c).to_pylist() for c in ("key", "bytes", "anchors"))):
                at, hashes, first, last = anchors(text)
                chosen = np.isin(hashes, np.array(repeated, np.int64))
                for a, h, x, y in zip(*(v[chosen].tolist() for v in (at, hashes, first, last))):
                    rows.append((h % parts, text[a:y + LENGTH], text[x:a][::-1], key, a, a - y, a - x))
            rows.sort(key=lambda row: row[:3])
            table = pd.DataFrame(rows, columns=["part", "right", "left", "key", "at", "nearest", "farthest"])
            runs = []
            for part, run in table.groupby("part", sort=False):
                shared, rest = front_code(run["right"].tolist())
                runs.append({"part": part, "shared": shared, "rest": rest,
                             **{c: run[c].tolist() for c in ("left", "key", "at", "nearest", "farthest")}})
            schema = schema or pa.schema([
                ("part", pa.int32()), ("shared", pa.list_(pa.int16())), ("rest", pa.list_(pa.binary())),
                ("left", pa.list_(pa.binary())), ("key", pa.list_(pa.int64())), ("at", pa.list_(pa.int64())),
                ("nearest", pa.list_(pa.int16())), ("farthest", pa.list_(pa.int16()))])
            yield pa.RecordBatch.from_pylist(runs, schema=schema)
    return sort


def repeated_windows(right_shared: np.ndarray, left_order: np.ndarray, left_shared: np.ndarray,
                     nearest: np.ndarray, farthest: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Repeated windows as (anchors, s, first s) for each stretch of distances that ends before s.

    Anchors are numbered in the order of their right sides.  ``right_shared`` and
    ``left_shared`` are common-prefix lengths with the one before in the order of
    right sides and of left sides, ``left_order`` lists the anchors in the latter.
    """
    n = len(right_shared)
    since = np.full(n, -1)
    for s in range(int(nearest.min()), int(farthest.max()) + 2):
        inside = np.flatnonzero((nearest <= s) & (s <= farthest))
        left = np.empty(n, np.int64)
        left[left_order] = np.cumsum(left_shared < s)
        both = left[inside] * (n + 1) + np.cumsum(right_shared < LENGTH - s)[inside]
        order = np.argsort(both)
        equal = both[order][1:] == both[order][:-1]
        repeated = np.zeros(n, bool)
        repeated[inside[order[1:][equal]]] = True
        repeated[inside[order[:-1][equal]]] = True
        ended = np.flatnonzero((since >= 0) & ~repeated)
        if len(ended):
            yield ended, s, since[ended]
            since[ended] = -1
        since[repeated & (since < 0)] = s


def _merge_part(runs: pd.DataFrame) -> pd.DataFrame:
    """Merges the runs of one part and returns the repeated spans of each document."""
    of_run, place, shared = merge_runs(list(zip(runs["shared"], runs["rest"])))
    starts = np.cumsum([0, *map(len, runs["key"])])[:-1]
    order = starts[np.array(of_run)] + np.array(place)
    gather = lambda name: np.concatenate(runs[name].tolist())[order]
    left = gather("left")
    left_order = np.array(sorted(range(len(left)), key=left.__getitem__))
    left_shared = [0] + [common_prefix(left[a], left[b]) for a, b in zip(left_order, left_order[1:])]
    key, at = gather("key"), gather("at")
    spans = [(key[a], at[a] - s + 1, at[a] - since + LENGTH) for a, s, since in repeated_windows(
        np.array(shared), left_order, np.array(left_shared), gather("nearest"), gather("farthest"))]
    columns = [np.concatenate(c) if spans else np.zeros(0, np.int64) for c in (zip(*spans) if spans else [()] * 3)]
    return pd.DataFrame(dict(zip(("key", "start", "end"), columns)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins overlapping spans and takes them out of the text."""
    for batch in batches:
        spans, kept = [], []
        for text, found in zip(batch.column("bytes").to_pylist(), batch.column("spans").to_pylist()):
            joined: list[dict] = []
            for span in sorted(found or [], key=lambda x: x["start"]):
                if joined and span["start"] <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], span["end"])
                else:
                    joined.append(dict(span))
            edges = [0, *(edge for span in joined for edge in (span["start"], span["end"])), None]
            spans.append(joined)
            kept.append(None if text is None else b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), batch.column("whole_sha256"), pa.array(spans, span_type),
             pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "whole_sha256", "spans", "kept"])


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Repeated passages of every document: ``doc_id, n_bytes, spans, kept_sha256``, one row per input row.

    Texts are taken as UTF-8 bytes; a null text is empty.  ``spans`` lists the
    longest runs of bytes that windows of 200 repeated bytes cover, as start and end; a
    window counts as repeated if it also starts elsewhere, in the same text or
    another one, repeated rows included.  ``kept_sha256`` is the digest of the rest.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.encode(text_or_empty(text_col), "UTF-8").alias("bytes"))
    # Rows with the same id and text share a key: they have the same spans.
    texts = texts.select("doc_id", "bytes", F.xxhash64("doc_id", "bytes").alias("key"))

    hashes = materialize(texts.where(F.length("bytes") >= LENGTH).select("key", "bytes")
                         .mapInArrow(_anchor_hashes, "key long, anchor long"))
    repeated = hashes.groupBy("anchor").count().where("count > 1").select("anchor")
    candidates = hashes.join(repeated, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("anchors"))

    # Written once: texts only of documents that may have a repeat.
    path = new_run_dir(spark, "suffix_dedup")
    (texts.join(candidates, "key", "left").select(
        "doc_id", "key", "anchors", F.length("bytes").cast("long").alias("n_bytes"),
        F.when(F.col("anchors").isNull(), F.sha2("bytes", 256)).alias("whole_sha256"),
        F.when(F.col("anchors").isNotNull(), F.col("bytes")).alias("bytes")).write.parquet(path))
    placed = spark.read.parquet(path)

    suspects = placed.where("anchors IS NOT NULL")
    suffixes = suspects.agg(F.sum(F.size("anchors"))).first()[0] or 0
    parts = -(-suffixes // SUFFIXES_PER_TASK) or 1
    runs = suspects.select("key", "bytes", "anchors").mapInArrow(_sorted_runs(parts), _RUN)
    found = runs.groupBy("part").applyInPandas(_merge_part, "key long, start long, end long")
    spans = found.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    cut = (placed.join(spans, "key", "left").select("doc_id", "n_bytes", "whole_sha256", "spans", "bytes")
           .mapInArrow(_cut, "doc_id long, n_bytes long, whole_sha256 string, "
                             "spans array<struct<start: long, end: long>>, kept binary"))
    return cut.select("doc_id", "n_bytes", "spans",
                      F.coalesce("whole_sha256", F.sha2("kept", 256)).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
